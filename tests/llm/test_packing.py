import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from rafline.llm import packing


def test_plan_places_every_piece_in_few_bins():
    rng = np.random.default_rng(1)
    for lengths in (rng.integers(1, 1025, 50_000), np.array([1]), np.array([1024, 513, 512]), np.full(7, 2), np.zeros(0, int)):
        counts = np.bincount(lengths, minlength=1025)
        bins = packing.plan_bins(counts)
        placed = np.zeros(1025, np.int64)
        for held, n in bins:
            assert n > 0 and 0 < sum(held) <= 1024
            np.add.at(placed, list(held), n)
        assert (placed == counts).all()
        least = max(-(-int(lengths.sum()) // 1024), int((lengths > 512).sum()))
        assert sum(n for _, n in bins) <= 1.002 * least + 1


def test_configurations_beat_best_fit_where_few_fit():
    counts = np.bincount(np.random.default_rng(1).integers(300, 420, 10_000), minlength=1025)
    assert sum(n for _, n in packing.plan_bins(counts)) < 0.95 * sum(n for _, n in packing._plan(counts, 1024, 48, 2))


def test_tokens_survive_packing(spark):
    rng = random.Random(2)
    texts = [None, "", "  two  spaces \n\n", "It's <|endoftext|> 42!\t", "<|endoftext|><|endoftext|>\n"] + [" ".join(rng.choice(["the", "née", "Wörter", "x%%%", "12"]) for _ in range(n)) for n in (5, 300, 900, 3000, 40, 40)]
    docs = spark.createDataFrame([(i or None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.pack(packing.token_pieces(docs.union(docs.filter("doc_id = 9")), folder)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted((r for r in rows if r["doc_id"] == (i or None)), key=lambda r: r["piece"])
        if i == 9:
            assert [r["ids"] for r in own] == [expected] * 2
            continue
        assert [t for r in own for t in r["ids"]] == expected
        assert [r["start"] for r in own] == [sum(len(x["ids"]) for x in own[:k]) for k in range(len(own))]
        assert all(len(r["ids"]) == 1024 for r in own[1:])
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4")) for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and sum(places[-1]) <= 1024
        assert all(sum(a) == b[0] for a, b in zip(places, places[1:]))
    assert packing.pack(packing.token_pieces(docs.limit(0), folder)).count() == 0


def test_white_space_of_any_length():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("a" + " " * 1_000_100 + "b<|endoftext|>", "\n" * 1_200_000 + "b", "a" + " " * 390_000 + "b"):
        assert packing.encode(text, folder) == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_rows_can_be_packed_again(spark):
    pieces = spark.createDataFrame([(1, 600), (2, 400), (3, 500)], "doc_id long, length long")
    once = packing.pack(pieces)
    again = packing.pack(once)
    assert again.columns == once.columns and sorted(again.collect()) == sorted(once.collect())
