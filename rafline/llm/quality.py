"""Quality classifier: support vectors on naive Bayes features.

Features tell which n-grams a text contains: words and pairs of words, and runs of up to
three word forms. A form holds a word's case, its last sign and whether it repeats the word before,
so that layout junk is known by its make, in any vocabulary. Each indicator is scaled by
the log ratio of its shares in the two classes; a linear model with hinge loss is then
fitted by dual coordinate descent.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafline.llm import hashing, labelled

BITS = 18
PER_CLASS = 4000
THRESHOLD = 0.5
_KINDS = np.array([0 if b < 33 else 1 if chr(b).isdigit() else 2 if 65 <= b <= 90 else 3 if 97 <= b <= 122 else 4 if b > 127 else b for b in range(256)], np.uint64)


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, starts, edges = hashing.word_hashes(data, bounds)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(edges))
    solid = np.flatnonzero(_KINDS[data] > 0)
    before = np.append(-1, solid)[np.searchsorted(solid, np.append(starts[1:], len(data)))] if len(starts) else starts
    last = np.maximum(starts, before)
    again = np.zeros(len(words), np.uint64)
    again[1:] = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    first = _KINDS[data[starts]]
    second = np.where(last > starts, _KINDS[data[np.minimum(starts + 1, len(data) - 1)]] if len(data) else first, np.uint64(0))
    form = hashing.mix(((first * np.uint64(256) + second) * np.uint64(256) + _KINDS[data[last]]) * np.uint64(2) + again + np.uint64(1))
    one, two = labelled.adjacent(words, edges, 1), labelled.adjacent(words, edges, 2)
    pair = hashing.mix(form[one] * np.uint64(3) + form[one + 1])
    triple = hashing.mix((form[two] * np.uint64(5) + form[two + 1]) * np.uint64(5) + form[two + 2])
    parts = [(rows, words), (rows[one], hashing.mix(words[one] * np.uint64(3) + words[one + 1])), (rows, form), (rows[one], pair), (rows[two], triple)]
    return labelled.gather(parts, len(bounds) - 1, BITS)


def fit(texts: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of the scaled model, with margins stretched to a probability."""
    ratio = np.zeros(1 << BITS)
    for sign, own in ((1, labels == 1), (-1, labels == 0)):
        chosen = [t for t, o in zip(texts, own) if o]
        seen = np.bincount(np.concatenate([*chosen, np.zeros(0, np.int32)]), minlength=1 << BITS) + 1.0
        ratio += sign * np.log(seen / (len(chosen) + 2))
    values = [np.append(ratio[t] / max(1, len(t)) ** 0.5, 1.0) for t in texts]
    places = [np.append(t, 1 << BITS) for t in texts]
    weights, dual = np.zeros((1 << BITS) + 1), np.zeros(len(texts))
    squares, signs = np.array([v @ v for v in values]), np.where(labels == 1, 1.0, -1.0)
    rng = np.random.default_rng(3)
    for _ in range(passes):
        for i in rng.permutation(len(texts)):
            slope = signs[i] * (weights[places[i]] @ values[i]) - 1
            new = min(max(dual[i] - slope / squares[i], 0.0), cost)
            if new != dual[i]:
                weights[places[i]] += (new - dual[i]) * signs[i] * values[i]
                dual[i] = new
    return weights[:-1] * ratio * 4, weights[-1] * 4


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """Score every text from 0 (junk) to 1 (good).

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The
    model learns from at most ``per_class`` labelled texts of each class that are not held
    out, and from nothing but their text. Returns one row per input row: ``doc_id``,
    ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5). Null and empty texts get the
    score of a text without features; without labels, all scores are 0.5.
    """
    weights, bias = labelled.fit_weights(labelled.labelled_sample(docs, labels, "quality", per_class), features, fit, BITS)
    scored = labelled.score_texts(docs, features, weights, bias, scale_by_size=True)
    return scored.select("doc_id", labelled.held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``score_quality`` predicts to be good."""
    weights, bias = labelled.fit_weights(labelled.labelled_sample(docs, labels, "quality", per_class), features, fit, BITS)
    scored = labelled.score_texts(docs, features, weights, bias, scale_by_size=True, whole=True)
    return scored.filter(F.col("score") >= THRESHOLD).select("row.*")
