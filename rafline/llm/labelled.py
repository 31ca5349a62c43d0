"""What the text classifiers share: samples of labelled texts, features, and scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rafline.llm import hashing

#: Features of one batch: positions in the weight table, and their bounds per text.
Features = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
Fit = Callable[[list[np.ndarray], np.ndarray], tuple[np.ndarray, float]]


def held_out() -> Column:
    """Rows kept for measuring accuracy, which no model may learn from: one id in three."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` texts of each label, picked by a hash of their ids."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(~held_out() & F.col("doc_id").isNotNull())
    picked = [known.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("doc_id", "text", "label")


def adjacent(words: np.ndarray, bounds: np.ndarray, gap: int) -> np.ndarray:
    """First words of the pairs that lie ``gap`` apart in the same text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    first = np.arange(len(words))
    return first[first + gap < ends]


def text_features(column: pa.Array, features: Features) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    for _, data, bounds in hashing.chunks(column):
        found, edges = features(data, bounds)
        for a, b in zip(edges[:-1], edges[1:]):
            yield np.unique(found[a:b])


def gather(parts: list[tuple[np.ndarray, np.ndarray]], texts: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Join (text, hash) lists into table positions ordered by text, and their bounds."""
    rows = np.concatenate([r for r, _ in parts])
    order = np.argsort(rows, kind="stable")
    found = (np.concatenate([h for _, h in parts]) >> np.uint64(64 - bits)).astype(np.int32)
    return found[order], np.searchsorted(rows[order], np.arange(texts + 1))


def _fit(features: Features, fit: Fit):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, np.ndarray]] = []
        for batch in batches:
            for doc_id, label, found in zip(batch["doc_id"].to_pylist(), batch["label"].to_pylist(), text_features(batch["text"], features)):
                rows.append((doc_id, label, found))
        if not rows:
            return
        rows.sort(key=lambda r: (r[0] * 0x9E3779B97F4A7C15 % (1 << 64), r[1], len(r[2])))
        weights, bias = fit([r[2] for r in rows], np.array([r[1] for r in rows], np.int64))
        used = np.flatnonzero(weights).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array([used.tobytes()], pa.binary()), pa.array([weights[used].astype(np.float32).tobytes()], pa.binary()), pa.array([float(bias)])],
            ["used", "weights", "bias"],
        )

    return run


def fit_weights(sample: DataFrame, features: Features, fit: Fit, bits: int) -> tuple[np.ndarray, float]:
    """Fit a model on a bounded sample in one task; returns its weight table and bias.

    An empty sample gives a model without evidence.
    """
    found = sample.repartition(1).mapInArrow(_fit(features, fit), "used binary, weights binary, bias double").first()
    weights = np.zeros(1 << bits, np.float32)
    if found is None:
        return weights, 0.0
    weights[np.frombuffer(found["used"], np.int32)] = np.frombuffer(found["weights"], np.float32)
    return weights, found["bias"]


def score_texts(docs: DataFrame, features: Features, weights: np.ndarray, bias: float, scale_by_size: bool, whole: bool = False) -> DataFrame:
    """``doc_id`` and the ``score`` (0 to 1) of every text; null is an empty text.

    With ``whole``, all columns of the input come along in the struct ``row``.
    """
    table = docs.sparkSession.sparkContext.broadcast((weights, bias))
    columns = [F.col("doc_id").cast("long").alias("doc_id"), *[F.struct("*").alias("row")] * whole]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = table.value
        for batch in batches:
            names = [n for n in batch.schema.names if n != "text"]
            sums = [weights[f].sum(dtype=np.float64) / (len(f) ** 0.5 if scale_by_size and len(f) else 1) for f in text_features(batch["text"], features)]
            score = 1 / (1 + np.exp(-np.clip(np.array(sums, np.float64) + bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(score)], [*names, "score"])

    return docs.select(*columns, "text").mapInArrow(run, docs.select(*columns, F.lit(0.0).alias("score")).schema)
