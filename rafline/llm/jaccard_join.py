"""Exact similarity join of documents on the Jaccard similarity of word shingles.

Two texts link when their shingle sets overlap by the threshold. The join has two levels:

1. Hashes are cut into so many ranges that two sets within the threshold must agree
   in one whole range (each difference can spoil one range only). Ranges of small sets
   would hold a shingle or two; these sets must agree in several of their smallest hashes
   instead. Sets that agree in none are never compared. This holds for each pair, so no
   link is lost.
2. Sets that are connected by such agreements form the input of a signature tree. Its
   nodes hold the OR of token bitmaps and the range of set sizes below them. Pairs of
   nodes are traversed from the top and dropped when even their largest possible overlap
   is too small, or when all below them are in one component already. A group with more
   than ``BLOCK_SHINGLES`` shingles is cut into blocks, and a task takes two of them.

Classes of linked documents are the result, so copies are never expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafline.llm import hashing, tables
from rafline.llm.components import components

BLOCK_SHINGLES = 2_000_000
FANOUT = 8
SMALL_SET = 28
SUBSETS = 24
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, bounds in hashing.chunks(column):
        words, _, edges = hashing.word_hashes(data, bounds)
        hashes, edges = hashing.shingle_hashes(words, edges, width)
        for a, b in zip(edges[:-1], edges[1:]):
            yield np.unique(hashes[a:b])


def _count_shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), xxhash.xxh3_128_digest(s) if len(s) else None) for s in _sets(batch["text"], width)]
            sizes, ids = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n_shingles", "set_id"])

    return run


@lru_cache(maxsize=1 << 16)
def size_classes(n: int, percent: int) -> list[tuple[int, int, int]]:
    """Classes of a set of ``n`` shingles: low size, number of ranges, spare ranges.

    A pair meets in the class of its smaller set. Ranges outnumber the differences
    that the threshold allows by one, and by the ranges likely to be empty in both.
    """
    out, low = [], 1
    while low <= n:
        high = max(low + 1, low * 3 // 2)
        if n <= (high - 1) * 100 // percent:
            differences = (high - 1) * (100 - percent) // percent
            ranges, spare = differences + 1, 0
            for _ in range(5 if differences else 0):
                empty = ranges * math.exp(-low / ranges)
                spare = math.ceil(empty + 5 * math.sqrt(empty)) + 1
                ranges = differences + 1 + spare
            out.append((low, ranges, spare))
        low = high
    return out


@lru_cache(maxsize=1 << 10)
def _shared_hashes(low: int, percent: int) -> int:
    """How many hashes a key of small sets holds: as many as ``SUBSETS`` keys for a set allow.

    Different sets within the threshold share ``percent / (100 - percent)`` shingles at least.
    """
    largest = (max(low + 1, low * 3 // 2) - 1) * 100 // percent
    others = largest * (100 - percent) // 100
    shared = 1
    while shared < percent // max(1, 100 - percent) and math.comb(others + shared + 1, others) <= SUBSETS:
        shared += 1
    return shared


@lru_cache(maxsize=1 << 10)
def _choices(n: int, k: int) -> np.ndarray:
    return np.array(list(combinations(range(n), k)), np.int64)


def _subset_keys(hashes: np.ndarray, percent: int, low: int) -> np.ndarray:
    """Keys of a small set, one of which it has in common with every set that it links to.

    The smallest hashes that two linked sets share are among the smallest of each set, with
    no more others before them than the threshold allows. Every choice of so many is a key.
    """
    shared = _shared_hashes(low, percent)
    if len(hashes) < shared:
        return np.zeros(0, np.uint64)
    first = hashing.mix(hashes[: len(hashes) * (100 - percent) // 100 + shared])
    return hashing.mix(first[_choices(len(first), shared)].sum(1, dtype=np.uint64) + np.uint64(low << 32))


def _range_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """One key for each hash range: equal keys mean equal shingles there."""
    keys = []
    for low, ranges, spare in size_classes(len(hashes), percent):
        if low < SMALL_SET:
            keys.append(_subset_keys(hashes, percent, low))
            continue
        edges = np.searchsorted(hashes, (np.arange(ranges) * ((1 << 64) / ranges)).astype(np.uint64))
        sizes = np.diff(edges, append=len(hashes))
        sums = np.zeros(ranges, np.uint64)
        sums[sizes > 0] = np.add.reduceat(hashing.mix(hashes), edges[sizes > 0])
        key = hashing.mix(sums + np.arange(ranges, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(low << 32))
        # Ranges that are empty on both sides say nothing; only sets with more of them than are spare need them.
        keys.append(key if (sizes == 0).sum() > spare else key[sizes > 0])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _list_keys(width: int, make_keys: Callable[[np.ndarray], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, keys = batch["doc_id"].to_numpy(zero_copy_only=False), []
            rows = []
            for row, hashes in enumerate(_sets(batch["text"], width)):
                own = xxhash.xxh3_64_intdigest(hashes)
                if len(hashes) and own not in seen:
                    seen.add(own)
                    keys.append(make_keys(hashes))
                    rows.append(np.full(len(keys[-1]), ids[row]))
            for i in range(0, len(keys), 500):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys[i : i + 500]).view(np.int64)), pa.array(np.concatenate(rows[i : i + 500]).astype(np.int64))], ["key", "doc_id"]
                )

    return run


class SignatureTree:
    """Sets of one group under nodes that bound the overlap of all sets below them."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
        self.sets, self.order, self.percent = [sets[i] for i in order], order, percent
        sizes = np.array([len(s) for s in self.sets])
        width = 1 << min(16, max(6, int(4 * sizes.mean()).bit_length()))  # all bitmaps take a few bits for each shingle
        bits = np.zeros((len(sets), width), bool)
        for row, s in zip(bits, self.sets):
            row[(s & np.uint64(width - 1)).astype(np.int64)] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        merged = sizes - np.bitwise_count(bitmaps).sum(1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, merged)]
        while len(self.levels[-1][1]) > 1:
            bitmaps, low, high, merged = self.levels[-1]
            cuts = np.arange(0, len(low), FANOUT)
            self.levels.append(
                (np.bitwise_or.reduceat(bitmaps, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts), np.maximum.reduceat(merged, cuts))
            )
        self.labels = np.arange(len(sets))

    def _may_link(self, level: int, i: int, j: int) -> bool:
        bitmaps, low, high, merged = self.levels[level]
        step = FANOUT**level
        mine, others = self.labels[i * step : (i + 1) * step], self.labels[j * step : (j + 1) * step]
        if mine[0] == others[0] and (mine == mine[0]).all() and (others == mine[0]).all():
            return False
        if 100 * high[i] < self.percent * low[j] or 100 * high[j] < self.percent * low[i]:
            return False
        most = int(np.bitwise_count(bitmaps[i] & bitmaps[j]).sum(dtype=np.int64)) + min(merged[i], merged[j])
        return most * (100 + self.percent) >= self.percent * (low[i] + low[j])

    def _open_pairs(self, i: int, j: int) -> list[tuple[int, int]]:
        """Pairs of sets below two lowest nodes that may link and are not connected yet."""
        bitmaps, sizes, _, merged = self.levels[0]
        a, b = (slice(k * FANOUT, (k + 1) * FANOUT) for k in (i, j))
        most = np.bitwise_count(bitmaps[a, None] & bitmaps[None, b]).sum(2, dtype=np.int64) + np.minimum.outer(merged[a], merged[b])
        may = most * (100 + self.percent) >= self.percent * np.add.outer(sizes[a], sizes[b])
        left, right = np.nonzero(may & (self.labels[a, None] != self.labels[None, b]))
        return [(i * FANOUT + x, j * FANOUT + y) for x, y in zip(left.tolist(), right.tolist()) if i != j or x < y]

    def links(self) -> Iterator[tuple[int, int]]:
        """Links enough to connect every two sets that a chain of links connects."""
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, i, j = stack.pop()
            if i != j and not self._may_link(level, i, j):
                continue
            if level > 1:
                n = len(self.levels[level - 1][1])
                left, right = (range(k * FANOUT, min(n, (k + 1) * FANOUT)) for k in (i, j))
                stack += [(level - 1, a, b) for a in left for b in right if i != j or a <= b]
                continue
            for a, b in self._open_pairs(i, j):
                if self.labels[a] != self.labels[b]:
                    both = len(np.intersect1d(self.sets[a], self.sets[b], assume_unique=True))
                    if 100 * both >= self.percent * (len(self.sets[a]) + len(self.sets[b]) - both):
                        self.labels[self.labels == self.labels[b]] = self.labels[a]
                        yield self.order[a], self.order[b]


def _link_groups(width: int, percent: int):
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([("group", "ascending"), ("left", "ascending"), ("right", "ascending")])
        ids = block["doc_id"].to_numpy()
        sets = list(_sets(block["text"].combine_chunks(), width))
        keys = np.stack([block[c].to_numpy() for c in ("group", "left", "right")], 1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        out = [
            (ids[a + i], ids[a + j])
            for a, b in zip([0, *cuts], [*cuts, len(ids)])
            if b - a > 1
            for i, j in SignatureTree(sets[a:b], percent).links()
        ]
        return pa.Table.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], schema=_LINKS)

    return run


def similar_documents(
    docs: DataFrame, width: int = 5, percent: int = 80, make_keys: Callable[[np.ndarray], np.ndarray] | None = None
) -> DataFrame:
    """Class of each document under links of at least ``percent`` Jaccard similarity.

    Takes ``doc_id`` and ``text``; other columns are not read. Returns ``doc_id``,
    ``n_shingles`` (distinct shingles of ``width`` words, A-Z in lower case) and
    ``component_id`` (the smallest ``doc_id`` in reach by links), one row per input row.
    Texts that are null or without words have no shingles and link with nothing. Rows
    without an id have no component. Rows that share an id count as one document and
    link what either of them links. ``make_keys`` may replace the keys, one of which two
    sets must share to be compared; only the default ones lose no link.
    """
    make_keys = make_keys or partial(_range_keys, percent=percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = tables.cut(texts.mapInArrow(_count_shingles(width), "doc_id long, n_shingles long, set_id binary"))
    texts = texts.filter("doc_id IS NOT NULL")
    sets = sizes.filter("doc_id IS NOT NULL AND n_shingles > 0")
    firsts = sets.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"))
    copies = tables.cut(sets.join(firsts, "set_id").select("doc_id", "first_id", "n"))
    equal = copies.select("doc_id", "first_id")

    keys = tables.cut(texts.mapInArrow(_list_keys(width, make_keys), "key long, doc_id long"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("last_id > first_id")
    met = keys.join(shared, "key").filter("doc_id > first_id").select("doc_id", "first_id").distinct()
    groups = components(met.union(equal)).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "group")
    members = copies.filter("doc_id = first_id").select("doc_id", "n").distinct().join(groups, "doc_id")
    weights = members.groupBy("group").agg(F.count("*").alias("members"), F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks")).filter("members > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    partners = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), own)
    )
    placed = members.join(weights, "group").select("doc_id", "n", "group", own.alias("own"), F.explode(partners).alias("partner"))
    placed = tables.cut(placed.select("doc_id", "n", "group", F.least("own", "partner").alias("left"), F.greatest("own", "partner").alias("right")))
    tasks = int((placed.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES * 4 + 24)
    links = (
        texts.join(placed, "doc_id")
        .groupBy(F.pmod(F.xxhash64("group", "left", "right"), F.lit(tasks)).alias("task"))
        .applyInArrow(_link_groups(width, percent), "a long, b long")
    )
    found = components(tables.cut(links).union(equal))
    return sizes.join(found, sizes["doc_id"] == found["node"], "left").select(
        sizes["doc_id"], "n_shingles", F.coalesce("component", sizes["doc_id"]).alias("component_id")
    )
