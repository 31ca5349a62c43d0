import hashlib
import random

from rafline.llm import fingerprints


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_response_to_edits_over_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BUCKET_CHARS", 1000)
    rng = random.Random(8)
    texts = {i * i: " ".join(f"é{rng.randrange(500)}" for _ in range(rng.randrange(300))) for i in range(150)}
    texts |= {5: "", 7: "one", 8: texts[4]}
    docs = spark.createDataFrame([(i, t or None, 1.0) for i, t in texts.items()], "doc_id long, text string, place double")
    got = {r["doc_id"]: r for r in fingerprints.edit_response(docs).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(got) == sorted(texts)
    error = 0.0
    for i, following in zip(order, [*order[1:], order[0]]):
        text, end = texts[i], len(texts[i]) // 3
        edited = text[: len(text) - end] + texts[following][:end]
        row = got[i]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text), shingles(edited)
        true = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(row["near_edited"] - true) < 0.25
        error += row["near_edited"] - true
        assert (row["near_next"] == 1) == (shingles(texts[following]) == a)
    assert abs(error / len(texts)) < 0.02
    assert got[8]["fingerprint"] == got[4]["fingerprint"]


def test_large_ids_close_together_keep_their_order(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BUCKET_CHARS", 100)
    texts = {2**60 + 50 * i: f"{i} " * 9 for i in range(60)} | {-(2**63) + i: f"low {i} " * 9 for i in range(3)} | {None: "last " * 9}
    got = {r["doc_id"]: r["edited_sha256"] for r in fingerprints.edit_response(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    order = [*sorted(texts.keys() - {None}, reverse=True), None]
    for i, following in zip(order, [*order[1:], order[0]]):
        text, end = texts[i], len(texts[i]) // 3
        assert got[i] == hashlib.sha256((text[: len(text) - end] + texts[following][:end]).encode()).hexdigest()


def test_near_duplicates_and_odd_rows(spark):
    base = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(base)), (2, " ".join(base[:-2])), (3, " ".join(base[50:])), (4, None), (None, ""), (5, ""), (6, " ".join(base))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {r["doc_id"]: r["component_id"] for r in fingerprints.near_duplicates(docs).collect()}
    assert classes == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 1, None: None}
    assert fingerprints.edit_response(docs).count() == len(rows)
    assert fingerprints.edit_response(docs.limit(0)).count() == 0
    assert fingerprints.edit_response(docs.limit(1)).first()["near_next"] == 1.0
