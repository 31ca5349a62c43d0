"""Packing documents of tokens into few sequences of a fixed length.

Only the number of pieces of each length matters for a plan, and there are no more lengths
than tokens in a sequence, so the plan is made from those counts, whatever the corpus's size:

1. Large lengths, in falling order, are cut into groups of equal cardinality and rounded up to
   the largest of their group (linear grouping). With few sizes, the best mix of
   configurations is a small linear program, solved by column generation.
2. The actual lengths take the places of the rounded ones.
3. What is left, and all small lengths, go where they fit best.

Bins with equal contents are kept as one entry with a count. Each piece then finds its
sequence by its number among the pieces of its length.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rafline.llm import tables

CAPACITY = 1024
END_TOKEN = 2
GROUPS = 48
#: A length is large if it exceeds one of these shares of a sequence; the best one is taken.
LARGE = (2, 4, 8)
PIECES_PER_PART = 100_000
#: The vocabulary's rule for splitting a text before merging: contractions, then runs of
#: letters, digits or other signs with a space before them, then white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: The rule keeps a way back for each white-space character in a row, and fails at a million of them.
#: Every run of twice this length holds a slice of this length that starts at a multiple of it.
SPACE_SLICE = 200_000

Bins = list[tuple[tuple[int, ...], int]]


@lru_cache(maxsize=1)
def encoder(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=1)
def unlimited_encoder(folder: str) -> Tokenizer:
    """Gives the same ids as ``encoder``, several times slower, for white space of any length."""
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def encode(text: str, folder: str) -> list[int]:
    """Token ids of a text; an added token of the vocabulary that stands in it is one id."""
    if any(text[i : i + SPACE_SLICE].isspace() for i in range(0, len(text) - SPACE_SLICE + 1, SPACE_SLICE)):
        return unlimited_encoder(folder).encode(text, add_special_tokens=False).ids
    return encoder(folder).encode(text, allowed_special="all")


def _tokenize(folder: str, capacity: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, ids_out = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py() or "", folder), END_TOKEN], "<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity)
                    part = ids[start:end]
                    out.append((doc_id, piece, start, end - start, zlib.crc32(part)))
                    ids_out.append(part.astype(np.int32) if keep_ids else None)
            columns = list(zip(*out)) if out else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                arrays, names = [*arrays, pa.array(ids_out, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return run


def token_pieces(docs: DataFrame, folder: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """Tokens of each document with an end token, cut where they exceed ``capacity``.

    Takes ``doc_id`` and ``text``; null is an empty text, which is one end token. All pieces
    but the first of a document are full. ``folder`` holds the vocabulary, on every executor.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_tokenize(folder, capacity, keep_ids), schema)


def _best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Counts of each size that fit together with the greatest total value."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        total = best[room - sizes[fits]] + values[fits]
        k = int(total.argmax())
        best[room], choice[room] = (total[k], fits[k]) if total[k] > best[room - 1] else (best[room - 1], -1)
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (columns) and how often to use each, to meet ``demand`` with few bins."""
    basis = np.diag((capacity // sizes).astype(float))
    used = demand / np.diag(basis)
    for _ in range(20 * len(sizes)):
        values = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = _best_configuration(sizes, values, capacity)
        if column @ values <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, column)
        ratio = np.full(len(sizes), np.inf)
        np.divide(used, change, out=ratio, where=change > 1e-9)
        leaves = int(ratio.argmin())
        used = np.maximum(used - ratio[leaves] * change, 0)
        basis[:, leaves], used[leaves] = column, ratio[leaves]
    return basis.astype(int), used


def _fill_configurations(counts: np.ndarray, capacity: int, groups: int, share: int) -> Bins:
    """Bins of large lengths by linear grouping; takes what it places out of ``counts``."""
    large = [n for n in range(capacity - 1, capacity // share, -1) if counts[n]]
    total = int(sum(counts[n] for n in large))
    groups = min(groups, len(large))
    if not groups:
        return []
    edges = [total * g // groups for g in range(groups + 1)]
    members, at = [[] for _ in range(groups)], 0
    for length in large:
        left = int(counts[length])
        while left:
            g = int(np.searchsorted(edges, at, "right")) - 1
            n = min(left, edges[g + 1] - at)
            members[g].append([length, n])
            at, left = at + n, left - n
    members = [m for m in members if m]
    shapes, used = configurations(np.array([m[0][0] for m in members]), np.array([float(sum(n for _, n in m)) for m in members]), capacity)
    bins = []
    for shape, times in zip(shapes.T, np.floor(used + 1e-6).astype(int)):
        slots = np.repeat(np.arange(len(members)), shape)
        while times and all(sum(n for _, n in members[g]) >= shape[g] for g in set(slots)):
            # As many equal bins as the present length of each group allows.
            n = min([int(times), *(members[g][0][1] // shape[g] for g in set(slots))])
            taken = []
            for g in slots:
                taken.append(members[g][0][0])
                members[g][0][1] -= max(n, 1)
                counts[taken[-1]] -= max(n, 1)
                if not members[g][0][1]:
                    members[g].pop(0)
                    if not members[g]:
                        members[g].append([0, 0])
            bins.append((tuple(taken), int(max(n, 1))))
            times -= max(n, 1)
    return bins


def plan_bins(counts: np.ndarray, capacity: int = CAPACITY, groups: int = GROUPS) -> Bins:
    """Contents of the bins that hold ``counts[n]`` pieces of each length ``n``."""
    plans = [_plan(counts, capacity, groups, share) for share in LARGE]
    return min(plans, key=lambda bins: sum(n for _, n in bins))


def _plan(counts: np.ndarray, capacity: int, groups: int, share: int) -> Bins:
    counts = counts.copy()
    bins: Bins = [((capacity,), int(counts[capacity]))] if counts[capacity] else []
    counts[capacity] = 0
    open_bins: dict[int, Bins] = defaultdict(list)
    for held, n in _fill_configurations(counts, capacity, groups, share):
        open_bins[capacity - sum(held)].append((held, n))
    for length in range(capacity - 1, 0, -1):
        left = int(counts[length])
        while left:
            room = next((r for r in range(length, capacity) if open_bins.get(r)), None)
            held, n = open_bins[room].pop() if room else ((), -(-left // (capacity // length)))
            room, filled = room or capacity, min(n, left)
            if n > filled:
                open_bins[room].append((held, n - filled))
            open_bins[room - length].append(((*held, length), filled))
            left -= filled
    return bins + [b for some in open_bins.values() for b in some]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    Takes any table with a ``length`` from 1 to ``capacity`` and returns all its columns.
    No sequence exceeds ``capacity``, and offsets in it have no gaps. Equal rows are pieces of
    their own. Input columns ``sequence_id`` and ``offset`` give way to the new ones.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = np.zeros(capacity + 1, np.int64)
    content = [c for c in pieces.columns if c != "ids"]
    pieces = tables.cut(pieces)
    parts = max(64, pieces.count() // PIECES_PER_PART)
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64(*content), F.lit(parts)))
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan, placed, sequences = [], np.zeros(capacity + 1, np.int64), 0
    for held, n in plan_bins(counts, capacity):
        offset = 0
        for length in held:
            plan.append((length, int(placed[length]), int(placed[length]) + n, sequences, offset))
            placed[length] += n
            offset += length
        sequences += n
    plan = pieces.sparkSession.createDataFrame(plan, "length long, _first long, _last long, _sequence long, offset long")

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = pieces.groupBy("length", "_part").agg(F.count("*").alias("n")).select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*content)) - 1
    number = F.col("_base") + F.col("_within")
    return (
        pieces.withColumn("_within", within)
        .join(bases, ["length", "_part"])
        .withColumn("_number", number)
        .join(F.broadcast(plan), "length")
        .filter("_number >= _first AND _number < _last")
        .withColumn("sequence_id", F.col("_sequence") + F.col("_number") - F.col("_first"))
        .select(*(c for c in pieces.columns if c != "_part"), "sequence_id", "offset")
    )
