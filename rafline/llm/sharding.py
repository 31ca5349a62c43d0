"""Uniform shuffle of a corpus into shards of exact sizes.

Rows lie in ``parts`` by a hash of their content. How many rows each part sends to each
shard is drawn at once for all rows: a matrix of hypergeometric counts, whose rows sum
to the parts and whose columns sum to the shards. Then each part deals its rows in a
random order by those counts, and each shard puts what it gets in a random order again.
That equals dealing out one random order of the whole corpus, but no task sees more than
one part of it or one cell of a shard.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rafline.llm import tables

ROWS_PER_PART = 100_000
MOST_PARTS = 4096


def draw_hypergeometric(rng: random.Random, good: int, bad: int, picks: int) -> int:
    """How many of ``picks`` items drawn without replacement are good.

    Inverts the distribution outwards from its mode, so the work grows with its
    standard deviation only.
    """
    low, high = max(0, picks - bad), min(picks, good)
    mode = min(high, max(low, (picks + 1) * (good + 1) // (good + bad + 2)))
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    up = down = math.exp(choose(good, mode) + choose(bad, picks - mode) - choose(good + bad, picks))
    left, above, below = rng.random() - up, mode, mode
    while left > 0 and (above < high or below > low):
        if above < high:
            up *= (good - above) * (picks - above) / ((above + 1) * (bad - picks + above + 1))
            above, left = above + 1, left - up
            if left <= 0:
                return above
        if below > low:
            down *= below * (bad - picks + below) / ((good - below + 1) * (picks - below + 1))
            below, left = below - 1, left - down
            if left <= 0:
                return below
        if up + down < 1e-300:
            break
    return mode


def communication_matrix(parts: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each part sends to each shard; shard sizes differ by one at most."""
    rng, total = random.Random(seed), sum(parts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in parts:
        free, sent = sum(room), []
        for s in range(shards):
            free -= room[s]
            sent.append(draw_hypergeometric(rng, room[s], free, rows))
            rows -= sent[s]
            room[s] -= sent[s]
        matrix.append(sent)
    return matrix


def _drawn(seed: int, step: int) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(step), "doc_id", "text_crc32")


def shard_evenly(docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """Deal all rows into ``shards`` whose row counts differ by one at most.

    Takes ``doc_id`` and ``text``; other columns are not read. Returns one row per
    input row: ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard`` and
    ``slot``, the place in the shard, without gaps from 0. Null texts count as empty, rows
    without an id are dealt like others, and equal rows are interchangeable.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    parts = min(MOST_PARTS, max(256, docs.count() // ROWS_PER_PART))
    rows = tables.cut(rows.withColumn("part", F.pmod(_drawn(seed, 1), F.lit(parts))))
    held = rows.groupBy("part").count().orderBy("part").collect()

    ranges = []
    for (part, _), sent in zip(held, communication_matrix([r["count"] for r in held], shards, seed)):
        start = 0
        for shard, n in enumerate(sent):
            ranges.append((part, shard, start, start + n))
            start += n
    plan = spark.createDataFrame(ranges, "part long, shard int, first long, last long")
    place = F.row_number().over(Window.partitionBy("part").orderBy(_drawn(seed, 2), "doc_id", "text_crc32")) - 1
    sent = rows.withColumn("place", place).join(F.broadcast(plan), "part").filter("place >= first AND place < last")
    sent = tables.cut(sent.withColumn("cell", F.pmod(_drawn(seed, 3), F.lit(parts))).select("doc_id", "size", "text_crc32", "shard", "cell"))

    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = sent.groupBy("shard", "cell").agg(F.count("*").alias("n")).withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(_drawn(seed, 4), "doc_id", "text_crc32")) - 1
    return (
        sent.withColumn("within", within)
        .join(F.broadcast(cells), ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("within")).alias("slot"))
    )
