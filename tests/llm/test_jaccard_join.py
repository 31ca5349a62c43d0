import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rafline.llm import fingerprints, jaccard_join


def shingles(text, width):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(texts, width, percent):
    """Smallest row in reach of each row, comparing all pairs."""
    sets, label = [shingles(t, width) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [len(s) for s in sets], label


def made_up_texts():
    rng = random.Random(3)
    line = "the same line stands in every other text here"
    texts = [None, "", " \n\t ", "One", "one", "one two", "One\ttwo\n"]
    for size in (8, 12, 15, 21, 25, 31, 40, 60, 150, 400):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + size // 12)):
                words[rng.randrange(size)] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(words) + (f" {line}" if rng.random() < 0.5 else ""))
    return texts


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, monkeypatch, width, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component long")
    sizes, labels = brute_force(texts, width, percent)
    for block in (jaccard_join.BLOCK_SHINGLES, 900):
        monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(docs, width, percent).collect()}
        assert got == {i: (sizes[i], labels[i]) for i in range(len(texts))}


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (5, "A B c"), (9, "x")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in jaccard_join.similar_documents(docs).collect())
    assert got == [(0, None), (5, 5), (7, 5), (7, 5), (9, 9)]
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_size_classes_have_more_ranges_than_allowed_differences():
    for percent in (80, 90):
        for small in range(1, 600):
            large = small * 100 // percent
            shared = set(jaccard_join.size_classes(small, percent)) & set(jaccard_join.size_classes(large, percent))
            allowed = (small + large) * (100 - percent) // (100 + percent)
            assert any(ranges - spare > allowed for _, ranges, spare in shared)


@pytest.mark.parametrize("words", [13, 22])
def test_a_common_phrase_makes_no_candidates_of_short_texts(words):
    rng = random.Random(words)
    draw = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    texts = pa.array([f"{draw(words // 2)} one phrase that all share {draw(words - words // 2 - 5)}" for _ in range(3000)])
    met = Counter(k for s in jaccard_join._sets(texts, 3) for k in jaccard_join._range_keys(s, 90).tolist())
    assert max(met.values()) < 40


def test_bands_find_every_pair_near_the_threshold():
    rng = random.Random(9)
    bands = missed = 0
    for _ in range(2000):
        shared, own = rng.randrange(40, 400), rng.randrange(1, 10)
        draw = lambda n: np.array([rng.getrandbits(64) for _ in range(n)], np.uint64)
        both = draw(shared)
        a, b = (np.unique(np.append(both, draw(max(1, shared * own // 80)))) for _ in range(2))
        if 100 * shared >= 80 * (len(a) + len(b) - shared):
            bands += 1
            missed += not np.isin(fingerprints.band_keys(a), fingerprints.band_keys(b)).any()
    assert bands > 1000 and missed == 0
