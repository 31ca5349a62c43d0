"""Token ids of documents in compressed files that can be read one document at a time.

A file holds one zstandard frame per document, in ascending order of ids, with the document's token
ids as little-endian unsigned 32-bit integers. Two skippable frames follow: the document ids, and the
seek table of zstandard's public seekable format, which gives each frame's sizes and checksum. So any
zstandard tool can unpack a file, and a reader decompresses only the documents it wants.

Spark's text writer commits the files, so a lost task leaves no half-written ones, and
any storage that Spark reaches will do.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from rafline.llm import hashing, tables

END_TOKEN = 1
#: Text of one file, in bytes. A task holds a whole file, so this bounds its memory.
PART_BYTES = 16_000_000
#: Words whose ids a Python worker remembers before it drops those not met again, and the longest one it does.
KNOWN_WORDS = 100_000
KNOWN_LENGTH = 64
#: Text encoded at once, in bytes, and how many of its new words.
CHUNK_BYTES = 4_000_000
WORDS_AT_ONCE = 5_000

#: Signs that often end a word and are split from its letters.
SIGNS = frozenset(".,;:!?")
#: Words that Unicode normalisation leaves as they are, as all of their letters are simple ones.
_SIMPLE = re.compile("[\0-\u02ff]*")

_DOCUMENT_IDS = 0x184D2A50
_SEEK_TABLE = 0x184D2A5E
_CHECKSUMS = 1 << 7
_LAST_BYTES = struct.pack("<I", 0x8F92EAB1)
_ENTRY = np.dtype([("packed", "<u4"), ("unpacked", "<u4"), ("checksum", "<u4")])


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[Tokenizer, Tokenizer, dict[str, bytes]]:
    """The tokenizer, a copy that only lower-cases words before it splits them, and the ids of known words."""
    simple = Tokenizer.from_file(path)
    simple.normalizer = normalizers.Lowercase()
    return Tokenizer.from_file(path), simple, {}


def _encode(tokenizer: Tokenizer, words: list[str]) -> Iterator[tuple[str, bytes]]:
    for at in range(0, len(words), WORDS_AT_ONCE):
        part = words[at : at + WORDS_AT_ONCE]
        coded = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(coded.ids, "<u4").tobytes()
        edges = 4 * np.searchsorted(np.array(coded.word_ids, np.int64), np.arange(len(part) + 1))
        yield from ((w, ids[a:b]) for w, a, b in zip(part, edges[:-1].tolist(), edges[1:].tolist()))


def _parts(word: str) -> tuple[str, str]:
    """A word as it is looked up: plain ones in lower case, without the sign that ends them."""
    if not word.isascii() or "<|" in word:
        return word, ""
    word = word.lower()
    return (word[:-1], word[-1]) if word[-1:] in SIGNS and word[:-1].isalpha() else (word, "")


def _word_ids(words: list[str], path: str) -> list[bytes]:
    """Ids of each word; words are remembered between batches.

    Most words need no normalisation but lower case, which halves the work. A special token in a word is
    found before normalisation, so such words take the full way too.
    """
    full, simple, known = _vocabulary(path)
    parts = [_parts(w) for w in words]
    if len(known) > KNOWN_WORDS:
        again = {p: known[p] for p, _ in parts if p in known}
        known.clear()
        known.update(again)
    new = {p for p, _ in parts if p not in known} | {*SIGNS, ""}
    plain = {w for w in new if _SIMPLE.fullmatch(w) and "<|" not in w}
    known.update(_encode(full, list(new - plain)))
    known.update(_encode(simple, list(plain)))
    ids = [known[word] + known[sign] if sign else known[word] for word, sign in parts]
    for word in new:
        if len(word) > KNOWN_LENGTH:
            del known[word]
    return ids


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and the bounds of each text's ids.

    The vocabulary at ``path`` must drop white space and join nothing across it. Then a word's ids
    do not depend on its neighbours, and each distinct word is encoded once.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten().dictionary_encode()
    coded = _word_ids(words.dictionary.to_pylist(), path)
    sizes = np.array([len(c) // 4 for c in coded], np.int64)
    ids, begin = np.frombuffer(b"".join(coded), "<u4"), np.cumsum(sizes) - sizes
    order = words.indices.to_numpy()
    length = sizes[order]
    ends = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(ends[-1]) + np.repeat(begin[order] - ends[:-1], length)
    return ids[at], ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


def _skippable(kind: int, content: bytes) -> bytes:
    return struct.pack("<II", kind, len(content)) + content


def pack_file(documents: Iterator[tuple[int | None, bytes]]) -> bytearray:
    """The bytes of a file of (document id, token ids), which come in order, those without an id first."""
    compressor = zstandard.ZstdCompressor()
    content, entries, keys = bytearray(), [], []
    for key, ids in documents:
        frame = compressor.compress(ids)
        content += frame
        entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        keys.append(key)
    nameless = keys.count(None)
    names = struct.pack("<Q", nameless) + np.array(keys[nameless:], "<i8").tobytes()
    table = np.array(entries, _ENTRY).tobytes() + struct.pack("<IB", len(entries), _CHECKSUMS) + _LAST_BYTES
    content += _skippable(_DOCUMENT_IDS, names) + _skippable(_SEEK_TABLE, table)
    return content


def read_index(content: memoryview) -> tuple[list[int | None], np.ndarray]:
    """Document ids and seek table entries of a file."""
    if bytes(content[-4:]) != _LAST_BYTES:
        raise ValueError("not a file of token ids: it does not end with a seek table")
    count = struct.unpack("<I", content[-9:-5])[0]
    at = len(content) - 9 - count * _ENTRY.itemsize
    entries = np.frombuffer(content[at:-9], _ENTRY)
    at = int(entries["packed"].sum(dtype=np.int64)) + 8
    nameless = struct.unpack("<Q", content[at : at + 8])[0]
    return [None] * nameless + np.frombuffer(content[at + 8 : at + 8 + 8 * (count - nameless)], "<i8").tolist(), entries


def _write_file(path: str, end_token: int):
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
        end = struct.pack("<I", end_token)
        for batch in batches:
            texts = batch["text"].cast(pa.large_string())
            for row, _, bounds in hashing.chunks(texts, CHUNK_BYTES):
                ids, edges = encode_texts(texts.slice(row, len(bounds) - 1), path)
                for key, a, b in zip(batch["doc_id"].slice(row, len(bounds) - 1).to_pylist(), edges[:-1], edges[1:]):
                    yield key, ids[a:b].tobytes() + end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = documents(batches)
        first = next(rows, None)
        if first is not None:
            content = pack_file(row for part in ([first], rows) for row in part)
            # The writer ends the row with the file's last bytes.
            del content[-len(_LAST_BYTES) :]
            yield pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

    return run


def write_tokens(docs: DataFrame, vocabulary: str, folder: str, end_token: int = END_TOKEN, part_bytes: int = PART_BYTES) -> None:
    """Encode every text, with ``end_token`` after it, and store the ids in a new ``folder`` in order of ``doc_id``.

    Takes ``doc_id`` and ``text``; other columns are not read. Null is an empty text, which is one
    end token. Rows without an id come first, and rows that share one are ordered by text.
    ``vocabulary`` is the path of a ``tokenizers`` file on every executor.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // part_bytes))
    ordered = docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    content = ordered.mapInArrow(_write_file(vocabulary, end_token), "content binary").select(F.col("content").cast("string"))
    content.write.options(lineSep=_LAST_BYTES.decode("latin-1"), encoding="ISO-8859-1", compression="none").text(folder)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [read_index(memoryview(c.as_buffer())) for c in batch["content"]]
        arrays = [batch["path"], pa.array([k[0] for k, _ in found], pa.int64()), pa.array([int(e["unpacked"].sum(dtype=np.int64)) // 4 for _, e in found], pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["path", "first_id", "n_tokens"])


def _read_documents(wanted: Collection[int] | None):
    wanted = None if wanted is None else frozenset(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for content, base in zip(batch["content"], batch["base"].to_pylist()):
                content = memoryview(content.as_buffer())
                keys, entries = read_index(content)
                places = np.cumsum(entries["packed"], dtype=np.int64) - entries["packed"]
                starts = base + (np.cumsum(entries["unpacked"], dtype=np.int64) - entries["unpacked"]) // 4
                picked = [i for i, key in enumerate(keys) if wanted is None or key in wanted]
                for at in range(0, len(picked), 1000):
                    rows, ids = picked[at : at + 1000], []
                    for i in rows:
                        ids.append(unpack.decompress(content[places[i] : places[i] + entries["packed"][i]]))
                        if xxhash.xxh64_intdigest(ids[-1]) & 0xFFFFFFFF != entries["checksum"][i]:
                            raise ValueError(f"token ids of document {keys[i]} are damaged")
                    columns = [pa.array([keys[i] for i in rows], pa.int64()), pa.array(starts[rows]), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return run


def read_tokens(spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None) -> DataFrame:
    """Documents stored by ``write_tokens``: ``doc_id, start, n_tokens, ids``.

    ``ids`` are little-endian unsigned 32-bit integers, and ``start`` counts the ids of all documents
    before. With ``doc_ids``, only these documents are decompressed. A damaged document raises an error when it is read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).filter("length > 0").select("path", "content")
    # One row per file of PART_BYTES of text, so a single window over them stays small.
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    bases = files.mapInArrow(_sum_up, "path string, first_id long, n_tokens long").select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    placed = files.join(tables.small(tables.cut(bases)), "path")
    return placed.select("content", "base").mapInArrow(_read_documents(doc_ids), "doc_id long, start long, n_tokens long, ids binary")


def vocabulary_path(folder: str) -> str:
    return os.path.join(folder, "word_bpe_49k.json")
