"""Toxicity classifier: logistic regression by FTRL-proximal over hashed n-grams.

Features are words, word beginnings (which inflected forms share), pairs of neighbouring words and
pairs with one word between them. Each weight has its own learning rate, and the L1 term keeps it at
zero until its evidence is strong, so the model is small enough to send to every executor.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafline.llm import hashing, labelled

BITS = 20
PER_CLASS = 5000
THRESHOLD = 0.7
BEGINNING = 5


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, starts, edges = hashing.word_hashes(data, bounds, hashing.SIGNS)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(edges))
    parts = [(rows, words)]
    inside = starts + BEGINNING <= bounds[rows + 1]
    long = starts[inside]
    letters = np.where(hashing.SIGNS[data], np.uint8(0), data | np.uint8(0x20) * ((data >= 65) & (data <= 90)))
    begun = np.zeros(len(long), np.uint64)
    for k in range(BEGINNING):
        begun = begun * np.uint64(256) + letters[long + k]
    whole = np.all([letters[long + k] > 0 for k in range(BEGINNING)], 0) if len(long) else np.zeros(0, bool)
    parts.append((rows[inside][whole], hashing.mix(begun[whole] + np.uint64(1 << 60))))
    for gap in (1, 2):
        first = labelled.adjacent(words, edges, gap)
        parts.append((rows[first], hashing.mix(words[first] * np.uint64(2 * gap + 1) + words[first + gap])))
    return labelled.gather(parts, len(bounds) - 1, BITS)


def fit(texts: list[np.ndarray], labels: np.ndarray, alpha: float = 0.5, beta: float = 1.0, l1: float = 4.0, l2: float = 1.0, passes: int = 5) -> tuple[np.ndarray, float]:
    """Per-coordinate FTRL-proximal over the sample; the last coordinate is the bias, without L1."""
    gradients, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = gradients[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(squares[at])) / alpha + l2)

    bias = lambda: -gradients[-1] / ((beta + squares[-1] ** 0.5) / alpha + l2)
    for _ in range(passes):
        for found, label in zip(texts, labels):
            own = weights(found)
            error = 1 / (1 + np.exp(-np.clip(own.sum() + bias(), -30, 30))) - label
            for at, weight in ((found, own), (-1, bias())):
                step = (np.sqrt(squares[at] + error * error) - np.sqrt(squares[at])) / alpha
                gradients[at] += error - step * weight
                squares[at] += error * error
    return weights(slice(0, -1)), float(bias())


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """Score every text from 0 (harmless) to 1 (toxic).

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The model
    learns from at most ``per_class`` labelled texts of each class that are not held out, and
    from nothing but their text. Returns one row per input row: ``doc_id``, ``held_out``,
    ``score`` and ``predicted`` (1 from a score of 0.7). Null and empty texts get the score
    of a text without features; without labels, all scores are 0.5.
    """
    weights, bias = labelled.fit_weights(labelled.labelled_sample(docs, labels, "toxic", per_class), features, fit, BITS)
    scored = labelled.score_texts(docs, features, weights, bias, scale_by_size=False)
    return scored.select("doc_id", labelled.held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
