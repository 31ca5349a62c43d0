"""Periodic runs of words: passages that repeat a phrase over and over.

A run is a stretch of words that equals itself shifted by its period and holds at least ``REPEATS``
periods. Texts are compressed by Re-Pair: round by round, frequent pairs of neighbouring symbols
become one new symbol, until hardly any pair recurs; what is left is joined two by two, so that each
text ends as one symbol. Every run lies across the border between the two halves of some symbol, and
within it. So each distinct symbol is searched once, for the runs across its border, which
then hold wherever the symbol stands. Pieces of longer runs are merged into them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafline.llm import hashing

MIN_WORDS = 24
REPEATS = 3
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _frequent(pairs: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Places of recurring pairs to replace: each outranks its neighbours, so no two overlap.

    Counts are kept in a hashed table. A clash there can only name a pair that occurs once.
    """
    bits = len(pairs).bit_length() + 2
    slots = (pairs >> np.uint64(64 - bits)).astype(np.int64)
    counts = np.bincount(slots[inside], minlength=1 << bits)[slots]
    rank = (counts.astype(np.uint64) << np.uint64(40)) | (pairs >> np.uint64(24))
    rank[(counts < 2) | ~inside] = 0
    # Equal neighbours are one symbol many times over, of which every second pair is taken.
    first = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]]))
    value, length = rank[first], np.diff(first, append=len(rank))
    top = (value > np.concatenate([[0], value[:-1]]).astype(np.uint64)) & (value > np.concatenate([value[1:], [0]]).astype(np.uint64))
    place = np.arange(len(rank)) - np.repeat(first, length)
    return np.flatnonzero(np.repeat(top, length) & (place % 2 == 0))


def new_symbols(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The symbols made in each round: names, and first word, border and end of each occurrence.

    ``words`` are ids, ``bounds`` the first word of each text and the end. Equal names mean equal words.
    """
    names = hashing.mix(words.astype(np.uint64) + np.uint64(1))
    start, end = np.arange(len(words)), np.arange(1, len(words) + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    recurring = True
    while True:
        inside = text[1:] == text[:-1]
        if not inside.any():
            return
        pairs = hashing.mix(names[:-1] * _MIX + names[1:])
        chosen = _frequent(pairs, inside) if recurring else np.zeros(0, np.int64)
        if len(chosen) * 50 < len(names):
            recurring = False
            place = np.arange(len(text)) - np.searchsorted(text, text)
            chosen = np.flatnonzero(inside & (place[:-1] % 2 == 0))
        yield pairs[chosen], start[chosen], start[chosen + 1], end[chosen + 1]
        names[chosen], end[chosen] = pairs[chosen], end[chosen + 1]
        kept = np.ones(len(names), bool)
        kept[chosen + 1] = False
        names, start, end, text = names[kept], start[kept], end[kept], text[kept]


def _agree(ranges: hashing.RangeHash, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from ``a`` and ``b`` on (``step`` 1), or before them (-1), up to ``most``."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (low < high).any():
        half = (low + high + 1) // 2
        if step > 0:
            same = ranges.of(a, a + half) == ranges.of(b, b + half)
        else:
            same = ranges.of(a - half, a) == ranges.of(b - half, b)
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return low


def _across(ranges: hashing.RangeHash, grams: np.ndarray, gram: int, low: np.ndarray, border: np.ndarray, high: np.ndarray, min_words: int, repeats: int) -> tuple[np.ndarray, ...]:
    """Runs across each border within [low, high): which one, start, end and period.

    Half of a run lies on one side of the border. There, the words next to the border recur
    one period away, which ``grams`` tells at a glance.
    """
    found = []
    for after in (True, False):
        most = np.minimum((high - low) // repeats, (high - border if after else border - low) - gram)
        most = np.maximum(most, 0)
        which = np.repeat(np.arange(len(low)), most)
        period = np.arange(1, len(which) + 1) - np.repeat(np.cumsum(most) - most, most)
        at = border[which] - (0 if after else gram)
        same = grams[at] == grams[at + period if after else at - period]
        which, period = which[same], period[same]
        at = border[which] - (0 if after else period)
        back = _agree(ranges, at, at + period, at - low[which], -1)
        start, end = at - back, at + period + _agree(ranges, at, at + period, high[which] - at - period, 1)
        runs = (end - start >= np.maximum(min_words, repeats * period)) & (start < border[which]) & (end > border[which])
        found.append((which[runs], start[runs], end[runs], period[runs]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _longest(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which intervals are runs: not part of another of the same period, and with the least period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    other = np.concatenate([[True], period[1:] != period[:-1]])
    reach = end + np.cumsum(other) * (end.max() + 1)
    whole = other | np.concatenate([[True], reach[1:] > np.maximum.accumulate(reach)[:-1]])
    order = order[whole]
    start, end, period = start[whole], end[whole], period[whole]
    by_place = np.lexsort((period, end, start))
    start, end = start[by_place], end[by_place]
    least = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])
    return order[by_place[least]]


def periodic_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS, repeats: int = REPEATS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and smallest period of every run of the texts, by start and period.

    A run has ``min_words`` words and ``repeats`` (3 or more) periods at least.
    """
    gram = min((max(min_words, repeats * q) + 1) // 2 - q for q in range(1, min_words + 1))
    ranges = hashing.RangeHash(hashing.mix(words.astype(np.uint64) + np.uint64(1)))
    grams = ranges.windows(gram) if len(words) >= gram else np.zeros(0, np.uint64)
    found = []
    for names, start, border, end in new_symbols(words, bounds):
        large = np.flatnonzero(end - start >= min_words)
        if not len(large):
            continue
        _, first, symbol = np.unique(names[large], return_index=True, return_inverse=True)
        own = large[first]
        which, low, high, period = _across(ranges, grams, gram, start[own], border[own], end[own], min_words, repeats)
        if not len(which):
            continue
        # Every occurrence of a symbol takes over the runs of the one that was searched.
        order = np.argsort(symbol, kind="stable")
        times = np.bincount(symbol, minlength=len(own))
        rows = np.repeat(np.arange(len(which)), times[which])
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(times[which]) - times[which], times[which])
        places = start[large[order[(np.cumsum(times) - times)[which[rows]] + nth]]] - start[own[which[rows]]]
        found.append((low[rows] + places, high[rows] + places, period[rows]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, end, period = (np.concatenate(x) for x in zip(*found))
    runs = _longest(start, end, period)
    runs = runs[np.lexsort((period[runs], start[runs]))]
    return start[runs], end[runs], period[runs]


def _collapse(texts: pa.Array, min_words: int, repeats: int) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Number of words, runs, and text without repetitions of each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, edges = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    solid = pc.not_equal(words, "")
    edges = np.concatenate([[0], np.cumsum(solid.to_numpy(zero_copy_only=False))])[edges]
    words = words.filter(solid)
    ids = words.dictionary_encode().indices.to_numpy()
    start, end, period = periodic_runs(ids, edges, min_words, repeats)
    text = np.searchsorted(edges, start, "right") - 1
    shape = pa.StructArray.from_arrays([pa.array(start - edges[text]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, edges), pa.int32()), shape)
    drop = np.zeros(len(words) + 1, np.int64)
    np.add.at(drop, start + period, 1)
    np.add.at(drop, end, -1)
    kept = np.cumsum(drop[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[edges]
    lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), words.filter(pa.array(kept)))
    return np.diff(edges), runs, pc.binary_join(lists, pa.scalar(" ", words.type))


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = REPEATS) -> DataFrame:
    """Periodic runs of every text, and the text with each run cut down to its first period.

    Takes ``doc_id`` and ``text``; words end at ASCII white space and are compared exactly. Returns one row per
    input row: ``doc_id``, ``n_words``, ``runs`` (an array of ``start`` as word number from 0, ``length`` and
    ``period``, by start and period) and ``collapsed_text``, its words joined by one space.
    A word goes if any run holds it after that run's first period. Null and empty texts have
    no words and no runs. Each text is handled whole, in one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_string())
            for row, _, bounds in hashing.chunks(texts):
                n_words, runs, collapsed = _collapse(texts.slice(row, len(bounds) - 1), min_words, repeats)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(bounds) - 1), pa.array(n_words, pa.int64()), runs, collapsed.cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed_text"])

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def run_summary(found: DataFrame) -> DataFrame:
    """One row per document: its most repetitive run, and digests of all runs and of the collapsed text.

    The run with the greatest exact ratio of length to period comes first, then the smallest start and
    period. Without runs its four columns are null and the digest is that of no bytes.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("ratio"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
