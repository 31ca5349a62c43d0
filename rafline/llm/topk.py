"""Exact top-k search by inner product, by refining score histograms.

Vectors are stored once, in blocks, and blocks of queries are sent to all of them in turn, so
stored data grow with the table only. A round counts, for each query, how many
scores fall into each bin of the interval that holds its kth best score, and narrows the
interval to one bin. When bins are one unit wide, the kth score is known; a last pass keeps
the scores above it and the smallest ids among those equal to it. Only counts and
results are shuffled, at most k rows from each block and query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rafline.llm import tables
from rafline.settings import run_dir

BINS = 4096
QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192


def _pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """One row with the ids and the components of a block of vectors."""
    ids, units = rows["vec_id"].to_numpy(), rows["units"].combine_chunks().flatten().to_numpy()
    return pa.table({"length": pa.array([key[0].as_py()], pa.int32()), "block": pa.array([key[1].as_py()], pa.int64()), "ids": [ids.tobytes()], "units": [units.tobytes()]})


def _in_blocks(rows: DataFrame, blocks: int, ids: str, units: str) -> DataFrame:
    """Vectors of equal length packed into about ``blocks`` rows, with names for both matrices."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    packed = rows.groupBy(F.size("units").alias("length"), block).applyInArrow(_pack, "length int, block long, ids binary, units binary")
    return tables.cut(packed.withColumnsRenamed({"ids": ids, "units": units}))


def _scores(row: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's id with the ids and scores of the other vectors."""
    query_ids, vec_ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "vec_ids"))
    if len(query_ids) and len(vec_ids):
        queries, vectors = (np.frombuffer(row[c], np.int64).reshape(len(i), -1) for c, i in (("queries", query_ids), ("vectors", vec_ids)))
        largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
        kind = np.float64 if largest < 2**53 else np.int64  # floats are exact up to there, and faster
        vectors = vectors.T.astype(kind)
        for i in range(0, len(query_ids), 256):
            for query, found in zip(query_ids[i : i + 256], (queries[i : i + 256].astype(kind) @ vectors).astype(np.int64)):
                other = vec_ids != query
                yield query, vec_ids[other], found[other]


def _count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fullest description needed of each query's interval: its top bins, down to the kth score."""
    for batch in batches:
        for row in batch.to_pylist():
            state = {s["query_id"]: s for s in row["state"]}
            out = []
            for query, _, found in _scores(row):
                low, high, step, need = (state[query][c] for c in ("low", "high", "step", "need"))
                bins, counts = np.unique((found[(found >= low) & (found < high)] - low) // step, return_counts=True)
                top = max(0, len(bins) - 1 - int(np.searchsorted(np.cumsum(counts[::-1]), need)))
                out += [(query, int(b), int(n)) for b, n in zip(bins[top:], counts[top:])]
            columns = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "bin", "n"])


def _keep_best(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                least = {s["query_id"]: s["low"] for s in row["state"]}
                out = []
                for query, ids, found in _scores(row):
                    near = np.flatnonzero(found >= least[query])
                    best = near[np.lexsort((ids[near], -found[near]))[:k]]
                    out += [(query, int(i), int(s)) for i, s in zip(ids[best], found[best])]
                columns = zip(*out) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, is_query: str = "vec_id % 50 = 0", k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Takes ``vec_id`` and ``embedding``; components become ``floor(scale * x)``. Rows for which
    ``is_query`` holds are queries, and every other row is a candidate, queries included.
    Returns ``query_id, rank, vec_id, score``, ties to the smaller id, fewer than ``k`` rows where
    there are fewer candidates. Null ids, null vectors, and vectors with a null or non-finite
    component take no part. Rows that share an id count once, with the smaller vector. Vectors
    are compared with those of their own length only.
    """
    component = F.col("embedding").cast("array<double>")
    sound = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    units = F.transform(component, lambda x: F.floor(x * scale).cast("long"))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound & (F.size("embedding") > 0))
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(units).alias("units"))
    rows = tables.cut(rows.withColumn("is_query", F.coalesce(F.expr(is_query), F.lit(False))))
    square = F.aggregate("units", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    found = rows.agg(F.count("*"), F.count_if("is_query"), F.max(square)).first()
    reach = int(min(found[2] or 0.0, 2.0**61)) + 1  # no inner product is beyond the longest vector's square

    turns = found[1] // QUERY_BLOCK + 1
    stored = _in_blocks(rows.select("vec_id", "units"), found[0] // VECTOR_BLOCK + 1, "vec_ids", "vectors").drop("block")
    asked = _in_blocks(rows.filter("is_query").select("vec_id", "units"), turns, "query_ids", "queries")
    ids = rows.filter("is_query").select(F.col("vec_id").alias("query_id"), F.size("units").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(turns)).alias("block"))
    folder = run_dir(vectors.sparkSession, "nearest")
    for turn in range(turns):
        own = F.col("block") == turn
        _best_of_block(stored, asked.filter(own).drop("block"), ids.filter(own).drop("block"), k, reach).write.mode("append").parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


def _best_of_block(stored: DataFrame, asked: DataFrame, ids: DataFrame, k: int, reach: int) -> DataFrame:
    """The ``k`` best vectors for each query of one block, which is small enough to be sent everywhere."""
    step = -(-(2 * reach + 1) // BINS)
    state = ids.select("query_id", "length", F.lit(-reach).alias("low"), F.lit(reach + 1).alias("high"), F.lit(step).alias("step"), F.lit(k).cast("long").alias("need"))

    def with_state(state: DataFrame) -> DataFrame:
        known = state.groupBy("length").agg(F.collect_list(F.struct("query_id", "low", "high", "step", "need")).alias("state"))
        return stored.join(F.broadcast(asked.join(known, "length")), "length")

    above = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    while True:
        counts = with_state(state).mapInArrow(_count_scores, "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        ranked = counts.withColumn("upto", F.sum("n").over(above)).join(state, "query_id")
        # The bin that holds the kth score, or the last one where there are fewer scores.
        reached = F.max(F.when(F.col("upto") >= F.col("need"), F.struct("bin", (F.col("upto") - F.col("n")).alias("over"))))
        last = F.min(F.struct("bin", (F.col("upto") - F.col("n")).alias("over")))
        held = ranked.groupBy("query_id", "length", "low", "high", "step", "need").agg(F.coalesce(reached, last).alias("held"))
        finer = -(-step // BINS)
        low = F.col("low") + F.col("held.bin") * F.col("step")
        need = F.col("need") - F.col("held.over")
        state = tables.cut(held.select("query_id", "length", low.alias("low"), (low + F.col("step")).alias("high"), F.lit(finer).cast("long").alias("step"), need.alias("need")))
        if step == 1:
            break
        step = finer

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        with_state(state)
        .mapInArrow(_keep_best(k), "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
