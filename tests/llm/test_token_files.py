import glob
import os
import random

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from rafline.llm import token_files


@pytest.fixture(scope="module")
def vocabulary():
    return token_files.vocabulary_path(os.environ["TOKENIZER_DIR"])


def odd_texts():
    rng = random.Random(8)
    pieces = ["It's", "THE", "the", "'s", "été", "́", "<|endoftext|>", "<|ENDOFTEXT|>x", "<|endoftext|>\u0338", "ÀÉ", "e\u0301", "Σίσυφος", "ΟΔΟΣ", "12a3", "...", " ", "\x1c", "\x85", "日本語", "ﬁ", "İI", "🙂👍🏽", "a-b_c", " ", "x" * 300]
    return [None, "", " \n ", "<|startoftext|> a"] + [rng.choice((" ", "\n", "\t ", "")).join(rng.choice(pieces) for _ in range(rng.randint(1, 30))) for _ in range(300)]


def test_documents_survive_the_files(spark, vocabulary, tmp_path):
    texts = odd_texts()
    rows = [(i * 3 - 100 if i > 2 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(docs, vocabulary, folder, part_bytes=1000)
    got = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert len(got) == len(ordered)
    for row, (doc_id, text, _) in zip(got, ordered):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(want))
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        start += len(want)
    some = token_files.read_tokens(spark, folder, [-2, 5, 200, 201]).collect()
    assert sorted(r["doc_id"] for r in some) == [5, 200]


def test_any_reader_unpacks_a_file(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string").coalesce(1)
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(docs, vocabulary, folder)
    raw = b""
    for path in sorted(glob.glob(folder + "/part-*")):
        with open(path, "rb") as file:
            raw += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    ids = Tokenizer.from_file(vocabulary)
    assert np.frombuffer(raw, "<u4").tolist() == ids.encode("one two").ids + [1] + ids.encode("three").ids + [1]


def test_damage_concerns_one_document():
    content = token_files.pack_file([(7, b"\1\0\0\0" * 50), (8, bytes(range(200))), (9, b"\2\0\0\0")])
    keys, entries = token_files.read_index(memoryview(content))
    assert keys == [7, 8, 9] and entries["unpacked"].tolist() == [200, 200, 4]
    content[int(entries["packed"][0]) + 30] ^= 1

    def read(wanted):
        import pyarrow as pa

        batch = pa.RecordBatch.from_arrays([pa.array([bytes(content)], pa.binary()), pa.array([0])], ["content", "base"])
        return [b["doc_id"].to_pylist() for b in token_files._read_documents(wanted)([batch])]

    assert read([7, 9]) == [[7, 9]]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        read(None)
    with pytest.raises(ValueError):
        token_files.read_index(memoryview(b"something else"))


def test_only_recurring_words_are_remembered(vocabulary, monkeypatch):
    """Words met once do not pile up in a worker's memory, and those that recur are not encoded again."""
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 50)
    token_files._vocabulary.cache_clear()
    known = token_files._vocabulary(vocabulary)[2]
    for part in range(4):
        token_files._word_ids(["the", *(f"w{part}x{i}" for i in range(60))], vocabulary)
        assert "the" in known and len(known) < 80
    encoded, encode = [], token_files._encode
    monkeypatch.setattr(token_files, "_encode", lambda t, words: (encoded.extend(words), encode(t, words))[1])
    token_files._word_ids(["the", "unheard"], vocabulary)
    assert "unheard" in encoded and "the" not in encoded


def test_no_documents(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, vocabulary, str(tmp_path / "tokens"))
    assert token_files.read_tokens(spark, str(tmp_path / "tokens")).count() == 0
