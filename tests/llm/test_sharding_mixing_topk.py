import math
import random
import zlib
from collections import Counter

from rafline.llm import mixing, sharding, topk


def test_shards_are_even_gapless_and_whole(spark):
    texts = [None, "", "é", "same", "same"] + [f"text {i}" for i in range(1000)]
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.shard_evenly(docs, 16).collect()
    raw = [(t or "").encode() for t in texts]
    assert sorted((r["doc_id"] or 0, r["size"], r["text_crc32"]) for r in rows) == [(i, len(t) + 1, zlib.crc32(t)) for i, t in enumerate(raw)]
    counts = Counter(r["shard"] for r in rows)
    assert len(counts) == 16 and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert sharding.shard_evenly(docs.limit(0)).count() == 0


def test_matrix_sums_and_hypergeometric_mean():
    parts = [0, 1, 7, 400, 1000]
    matrix = sharding.communication_matrix(parts, 7, 1)
    assert [sum(r) for r in matrix] == parts
    columns = [sum(c) for c in zip(*matrix)]
    assert max(columns) - min(columns) <= 1
    rng = random.Random(2)
    drawn = [sharding.draw_hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(sum(drawn) / 4000 - 6) < 0.1
    assert abs(sum((x - 6) ** 2 for x in drawn) / 4000 - 20 * 0.3 * 0.7 * 80 / 99) < 0.3


def test_mixture_has_target_shares_and_is_stable(spark):
    rows = [(i, f"{'x' * 50}{i:05d}", "big" if i % 10 else "small", i) for i in range(20000)] + [(None, None, None, 0), (-1, "", "other", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rate int")
    mixed = mixing.mix_sources(docs, {"big": 1.0, "small": 1.0})
    assert mixed.columns == docs.columns + ["copy_number"]
    got = mixed.collect()
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(5), {"big": 1.0, "small": 1.0}).collect())
    count = Counter(r["source"] for r in got)
    assert set(count) == {"big", "small"}
    assert abs(count["small"] - 10000) < 600 and abs(count["big"] - 10000) < 600
    repeats = Counter(Counter(r["doc_id"] for r in got if r["source"] == "small").values())
    assert abs(repeats[5] / 2000 - math.exp(-5) * 5**5 / 120) < 0.04
    assert mixing.mix_sources(docs).filter("source IS NULL").count() >= 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_small_source_reaches_a_large_share(spark):
    rows = [(i, f"{'x' * 50}{i:05d}", "small" if i < 5 else "big") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for weights, expected in (({"big": 0.8, "small": 0.2}, 1000), ({"small": 1.0}, 5000)):
        counts = Counter(r["doc_id"] for r in mixing.mix_sources(docs, weights).filter("source = 'small'").collect())
        assert abs(counts.total() - expected) < 5 * expected**0.5
        assert len(set(counts.values())) > 1 and all(abs(n - expected / 5) < 5 * (expected / 5) ** 0.5 for n in counts.values())


def test_nearest_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 100)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 5)
    rng = random.Random(4)
    vectors = {i: [rng.gauss(0, 1) for _ in range(8)] for i in range(400)}
    vectors |= {i: [rng.random() / 4 for _ in range(8)] for i in range(700, 1000)}  # scores close together
    vectors |= {i: [0.5] * 8 for i in range(400, 700)}
    odd = [(None, [1.0] * 8), (1000, None), (1001, [None] + [9.0] * 7), (1050, [float("nan")] * 8), (1051, [float("inf")] * 8), (1002, []), (7, vectors[7])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").selectExpr("*", "0 AS score")
    exact = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in table.filter("vec_id < 1000").collect()}
    expected = []
    for q in range(0, 1000, 50):
        scores = sorted((-sum(a * b for a, b in zip(exact[q], v)), i) for i, v in exact.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, topk.nearest(table).collect())) == expected
    assert topk.nearest(table.filter("vec_id in (0, 3)")).count() == 1
    assert topk.nearest(table.limit(0)).count() == 0


def test_mixed_rows_can_be_mixed_again(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "ab"[i % 2]) for i in range(40)], "doc_id long, text string, source string")
    once = mixing.mix_sources(docs)
    again = mixing.mix_sources(once)
    assert again.columns == once.columns and again.filter("copy_number < 1").isEmpty()
