import hashlib
import random

import numpy as np

from rafline.llm import periodic_runs as pr


def brute_runs(words, least, repeats):
    """Every maximal stretch with its smallest period, by comparing words one period apart."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + q - start >= max(least, repeats * q):
                    found.setdefault((start, i + q), q)
                start = None
    return sorted((a, q, b) for (a, b), q in found.items())


def made_up_words(rng):
    """Random words of few kinds, with phrases that repeat, some of them damaged."""
    words = [rng.choice("abc") for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(4)):
        phrase = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(1, 14))]
        part = phrase * rng.randint(2, 12)
        if rng.random() < 0.3:
            part[rng.randrange(len(part))] = "x"
        words += part[: len(part) - rng.randrange(len(phrase))] + [rng.choice("abcdefgh") for _ in range(rng.randrange(30))]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for least in (24, 6):
        for _ in range(150):
            texts = [made_up_words(rng) for _ in range(rng.randint(1, 6))]
            texts += texts[:1]
            bounds = np.cumsum([0] + [len(t) for t in texts])
            ids = np.array([ord(w) for t in texts for w in t], np.int64)
            start, end, period = pr.periodic_runs(ids, bounds, least)
            got = sorted(zip(start.tolist(), period.tolist(), end.tolist()))
            assert got == [(a + s, q, b + s) for s, t in zip(bounds.tolist(), texts) for a, q, b in brute_runs(t, least, 3)]


def test_long_repetition_takes_little_work():
    words = np.concatenate([np.arange(1000), np.zeros(300_000, np.int64), np.tile(np.arange(7), 40_000)])
    start, end, period = pr.periodic_runs(words, np.array([0, len(words)]))
    assert list(zip(start, end, period)) == [(1000, 301_001, 1), (301_000, 581_000, 7)]


def test_collapsed_texts_and_summary(spark):
    phrase = "Buy now\tor never. "
    rows = [(1, "Start  " + phrase * 8 + "end", 0), (2, None, 0), (None, " \n", 0), (4, "a b", 0), (4, "a b", 0), (5, "x " * 30, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = pr.find_runs(docs)
    got = {r["doc_id"]: r for r in found.collect()}
    assert got[1]["collapsed_text"] == "Start Buy now or never. end"
    assert [tuple(r) for r in got[1]["runs"]] == [(1, 32, 4)]
    assert (got[2]["n_words"], got[2]["runs"], got[2]["collapsed_text"]) == (got[None]["n_words"], [], "") == (0, [], "")
    assert got[5]["collapsed_text"] == "x"
    sums = [r for r in pr.run_summary(found).collect()]
    assert len(sums) == 6
    one = next(r for r in sums if r["doc_id"] == 1)
    assert tuple(one)[1:6] == (1, 1, 32, 4, 8000)
    assert one["runs_sha256"] == hashlib.sha256(b"1,32,4\n").hexdigest()
    assert one["collapsed_sha256"] == hashlib.sha256(b"Start Buy now or never. end").hexdigest()
    none = next(r for r in sums if r["doc_id"] == 2)
    assert tuple(none) == (2, 0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
    assert pr.find_runs(docs.limit(0)).count() == 0
