"""Removal of passages that occur more than once in a corpus.

A passage is a window of ``length`` symbols (bytes or words). Windows are sorted
as a depth-limited radix sort does: each pass deals them by one more digit of
their content, drops those left alone, and stops at depth ``length``, where equal
groups are exactly the repeated windows. No order beyond that depth is made.

The first digit of a window is the smallest hash among its short grams. Neighbouring
windows mostly share it, so a run of them travels as one row. A digit seen once ends
its run; where all runs of a digit are equal, all their windows repeat. Only the other
runs are taken apart to single windows. A block of many first digits is ordered by one pass
for each of ``DIGITS`` stretches of the content, from the first to the last. Windows of a
digit with more than ``BLOCK_RUNS`` runs are dealt as rows that are counted before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rafline.llm import hashing, tables

BLOCK_RUNS = 20_000
DIGITS = 8
_KEY = "doc_id long, row_key long"


def _sequence(text: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of a text and their bounds in bytes."""
    if unit == "bytes":
        return hashing.byte_symbols(text), np.arange(len(text) + 1)
    words, starts, _ = hashing.word_hashes(text, np.array([0, len(text)]))
    return words, np.append(starts, len(text))


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    data, bounds = hashing.utf8(column)
    return (data[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


def _runs(ranges: hashing.RangeHash, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """First digit, first and last window, content and inner repeats of each run."""
    grams, span, n = ranges.windows(gram), length - gram + 1, len(ranges.sums) - length
    least, width = grams, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[span - width : span - width + n])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], n) - 1
    digit = least[first]
    inner = np.array([np.count_nonzero(grams[a : b + span] == d) > 1 for a, b, d in zip(first, last, digit)], bool)
    return digit, first, last, ranges.of(first, last + length), inner


def _find_runs(unit: str, length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], []
            for row, text in enumerate(_texts(batch["text"])):
                symbols, _ = _sequence(text, unit)
                if len(symbols) >= length:
                    found.append(_runs(hashing.RangeHash(symbols), length, gram))
                    rows.append(np.full(len(found[-1][0]), row))
            if found:
                digit, first, last, content, inner = (np.concatenate(x) for x in zip(*found))
                keys = batch.select(["doc_id", "row_key"]).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(digit.view(np.int64)), pa.array(first), pa.array(last), pa.array(content.view(np.int64)), pa.array(inner)],
                    ["doc_id", "row_key", "digit", "first", "last", "content", "inner"],
                )

    return run


def _cut_pieces(unit: str, length: int):
    """Text under each open run, so that the last passes need not read whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for row, (text, spots) in enumerate(zip(_texts(batch["text"]), batch["spots"].to_pylist())):
                _, edges = _sequence(text, unit)
                for spot in spots:
                    rows.append(row)
                    out.append((spot["digit"], spot["runs"], spot["first"], text[edges[spot["first"]] : edges[spot["last"] + length]].tobytes()))
            if out:
                keys = batch.select(["doc_id", "row_key"]).take(pa.array(rows))
                digit, runs, first, piece = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(digit, pa.int64()), pa.array(runs, pa.int64()), pa.array(first, pa.int64()), pa.array(piece, pa.binary())],
                    ["doc_id", "row_key", "digit", "runs", "first", "piece"],
                )

    return run


def _windows(pieces: pa.Array, unit: str, length: int, digits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Row and place of every window of the pieces, and where its digits stand.

    The digits of the window ``i`` are ``values[at[i] + step]`` for each of the steps.
    """
    width = -(-length // digits)
    values = [hashing.RangeHash(_sequence(np.frombuffer(p.as_buffer(), np.uint8), unit)[0]).windows(width) for p in pieces]
    sizes = np.array([len(v) for v in values], np.int64)
    counts = np.maximum(sizes - (length - width), 0)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(np.cumsum(sizes) - sizes, counts) + place
    steps = [*range(0, length - width, width), length - width]
    return np.concatenate([*values, np.zeros(0, np.uint64)]), at, np.repeat(np.arange(len(counts)), counts), place, steps


def _equal_windows(values: np.ndarray, at: np.ndarray, steps: list[int]) -> np.ndarray:
    """Which windows have an equal one, by one pass for each digit.

    Groups lie together. A pass sorts those whose digits differ and drops what is left alone.
    """
    left, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for step in steps:
        if not len(left):
            break
        digit = values[at[left] + step]
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        mixed = np.flatnonzero(np.logical_or.reduceat(digit != digit[starts][group], starts)[group])
        order = mixed[np.lexsort((digit[mixed], group[mixed])) if step else np.argsort(digit[mixed])]
        left[mixed], digit[mixed] = left[order], digit[order]
        new = np.concatenate([[True], (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])])
        more = ~(new & np.append(new[1:], True))
        left, group = left[more], np.cumsum(new[more]) - 1
    again = np.zeros(len(at), bool)
    again[left] = True
    return again


def _repeated_in_block(unit: str, length: int):
    """Repeated spans among all runs of some digits."""

    def run(block: pa.Table) -> pa.Table:
        values, at, row, place, steps = _windows(block["piece"].combine_chunks(), unit, length, DIGITS)
        again = _equal_windows(values, at, steps)
        row, place = row[again], place[again]
        edge = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)])) if len(row) else row
        end = np.append(edge[1:], len(row)) - 1 if len(row) else row
        picked = block.select(["doc_id", "row_key", "first"]).take(pa.array(row[edge]))
        first = picked["first"].to_numpy()
        return pa.table(
            {"doc_id": picked["doc_id"], "row_key": picked["row_key"], "start": first + place[edge], "end": first + place[end] + length},
            schema=pa.schema([("doc_id", pa.int64()), ("row_key", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]),
        )

    return run


def _list_windows(unit: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                values, at, row, place, steps = _windows(part["piece"], unit, length, 2)
                keys = part.select(["doc_id", "row_key", "first"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [keys["doc_id"], keys["row_key"], *(pa.array(values[at + s].view(np.int64)) for s in (steps[0], steps[-1])), pa.array(keys["first"].to_numpy() + place)],
                    ["doc_id", "row_key", "head", "tail", "start"],
                )

    return run


def repeated_spans(docs: DataFrame, length: int = 400, unit: str = "bytes") -> DataFrame:
    """Spans covered by windows that also start elsewhere, the same text included.

    ``docs`` comes from ``tables.keyed``. Returns ``doc_id, row_key, start, end`` in
    symbols; spans of one text may overlap. Texts shorter than ``length`` have none.
    """
    gram = max(1, length * 8 // 25)
    runs = docs.mapInArrow(
        _find_runs(unit, length, gram), f"{_KEY}, digit long, first long, last long, content long, inner boolean"
    )
    seen = (
        runs.groupBy("digit")
        .agg(F.count("*").alias("runs"), F.min("content").alias("low"), F.max("content").alias("high"), F.max("inner").alias("again"))
        .filter("runs > 1 OR again")
    )
    met = tables.cut(runs.drop("inner").join(seen, "digit"))
    whole: Column = (F.col("runs") > 1) & (F.col("low") == F.col("high"))
    spots = met.filter(~whole).groupBy("doc_id", "row_key").agg(F.collect_set(F.struct("digit", "runs", "first", "last")).alias("spots"))
    pieces = tables.cut(
        docs.join(spots, tables.same_row(docs, spots))
        .select(docs["doc_id"], docs["row_key"], "text", "spots")
        .mapInArrow(_cut_pieces(unit, length), f"{_KEY}, digit long, runs long, first long, piece binary")
    )
    blocks = pieces.count() // BLOCK_RUNS * 4 + 24
    few = (
        pieces.filter(F.col("runs") <= BLOCK_RUNS)
        .groupBy(F.pmod(F.xxhash64("digit"), F.lit(blocks)).alias("block"))
        .applyInArrow(_repeated_in_block(unit, length), f"{_KEY}, start long, end long")
    )
    windows = pieces.filter(F.col("runs") > BLOCK_RUNS).mapInArrow(_list_windows(unit, length), f"{_KEY}, head long, tail long, start long")
    twice = windows.groupBy("head", "tail").agg(F.count("*").alias("n")).filter("n > 1").select("head", "tail")
    many = windows.join(twice, ["head", "tail"]).select("doc_id", "row_key", "start", (F.col("start") + length).alias("end"))
    full = met.filter(whole).select("doc_id", "row_key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    return full.union(few).union(many)


def _keep_rest(unit: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(_texts(batch["text"]), batch["spans"]):
                removed = merged = 0
                kept, at = [], 0
                if spans.is_valid:
                    edges = _sequence(text, unit)[1]
                    pairs = np.stack([spans.values.field("start").to_numpy(), spans.values.field("end").to_numpy()], 1)
                    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
                    reach = np.maximum.accumulate(pairs[:, 1])
                    new = np.flatnonzero(np.concatenate([[True], pairs[1:, 0] > reach[:-1]]))
                    merged = len(new)
                    for start, end in zip(edges[pairs[new, 0]], edges[reach[np.append(new[1:], len(pairs)) - 1]]):
                        kept.append(text[at:start].tobytes())
                        removed, at = removed + int(end - start), end
                kept.append(text[at:].tobytes())
                rest = b"".join(kept)
                out.append((len(text), removed, merged, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore")))
            n_bytes, n_removed, n_spans, digest, text = zip(*out) if out else ((),) * 5
            ints = [pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in batch.schema.names if c not in ("text", "spans")), *ints, pa.array(digest, pa.string()), pa.array(text, pa.string())],
                [*(c for c in batch.schema.names if c not in ("text", "spans")), "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"],
            )

    return run


def remove_repeats(docs: DataFrame, length: int = 400, unit: str = "bytes", whole: bool = False) -> DataFrame:
    """Every text without the passages of ``length`` or more that occur elsewhere.

    Takes any DataFrame with ``doc_id`` and ``text``. Returns one row per input row:
    ``doc_id, row_key, n_bytes, n_removed, n_spans, kept_sha256, kept_text``, and with
    ``whole`` the other columns in the struct ``row``. All
    copies of a passage go, so two rows with the same long text both end up empty.
    Null and empty texts have no spans and the digest of no bytes. ``unit="words"``
    compares words, with A-Z in lower case, and removes a word with the space after
    it. Where a byte span cuts a character, ``kept_text`` leaves its rest out; the
    digest holds the exact bytes.
    """
    others = [F.struct(F.lit(True).alias("_"), *(F.col(c) for c in docs.columns if c != "text")).alias("row")] * whole
    texts = tables.keyed(docs, *others)
    spans = repeated_spans(texts.select("doc_id", "row_key", "text"), length, unit)
    spans = spans.groupBy("doc_id", "row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    keys = [texts[c] for c in texts.columns if c != "text"]
    joined = texts.join(spans, tables.same_row(texts, spans), "left").select(*keys, "text", "spans")
    made = [F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans")] + [F.lit("").alias(c) for c in ("kept_sha256", "kept_text")]
    return joined.mapInArrow(_keep_rest(unit), joined.drop("text", "spans").select("*", *made).schema)
