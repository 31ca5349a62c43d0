import hashlib
import random

from rafline.llm import repeats


def covered(texts, length):
    """Bytes of each text under a window that occurs more than once, by brute force."""
    seen = {}
    for i, text in enumerate(texts):
        for start in range(len(text) - length + 1):
            seen.setdefault(text[start : start + length], []).append((i, start))
    marks = [bytearray(len(t)) for t in texts]
    for places in seen.values():
        if len(places) > 1:
            for i, start in places:
                marks[i][start : start + length] = b"\1" * length
    return marks


def made_up_texts():
    rng = random.Random(5)
    draw = lambda n: "".join(rng.choice("abcdé fgh\n") for _ in range(n))
    shared, base = draw(90), draw(400)
    texts = [draw(200) + shared + draw(150) for _ in range(8)] + [base, base]
    for _ in range(12):
        edited = list(base)
        for _ in range(6):
            edited[rng.randrange(len(edited))] = "#"
        texts.append("".join(edited))
    return texts + ["ab" * 100, "x" * 75, "x" * 49, "", None, shared[:50], shared[:49], "q" * 30]


def test_removed_bytes_equal_brute_force(spark, monkeypatch):
    texts = made_up_texts()
    raw = [(t or "").encode() for t in texts]
    marks = covered(raw, 50)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for block in (repeats.BLOCK_RUNS, 2):
        monkeypatch.setattr(repeats, "BLOCK_RUNS", block)
        got = {r["doc_id"]: r for r in repeats.remove_repeats(docs, 50).collect()}
        assert len(got) == len(texts)
        for i, (text, mark) in enumerate(zip(raw, marks)):
            kept = bytes(c for c, m in zip(text, mark) if not m)
            spans = sum(m and not p for m, p in zip(mark, b"\0" + mark))
            assert (got[i]["n_removed"], got[i]["n_spans"]) == (sum(mark), spans)
            assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(None, "Start here " + passage.upper()), (None, passage), (3, "alone"), (3, "alone"), (4, passage + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(r["kept_text"] for r in repeats.remove_repeats(docs, 50, "words").collect())
    assert got == ["", "Start here ", "alone", "alone", "end"]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
