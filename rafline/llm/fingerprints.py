"""MinHash fingerprints of texts, and near duplicates found by their bands.

A fingerprint holds one byte of the smallest hash of a text's word shingles under each of
``PERMUTATIONS`` universal hash functions. The share of equal bytes, less what chance gives,
estimates the Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafline.llm import hashing
from rafline.llm.jaccard_join import similar_documents

WIDTH = 5
PERMUTATIONS = 128
BAND_ROWS = 4
BUCKET_CHARS = 16_000_000
MOST_BUCKETS = 20_000
_DRAWN = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 32, (2, PERMUTATIONS), np.uint32)
_FACTORS, _MASKS = _DRAWN[0] | np.uint32(1), _DRAWN[1]


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of bytes for each text, from its shingle hashes; zeros without any."""
    out = np.zeros((len(bounds) - 1, PERMUTATIONS), np.uint8)
    some = np.flatnonzero(np.diff(bounds))
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for k in range(PERMUTATIONS if len(some) else 0):
        least = np.minimum.reduceat((short ^ _MASKS[k]) * _FACTORS[k], bounds[some])
        out[some, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out


def fingerprints(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a column of texts, and which of them have words."""
    found, filled = [np.zeros((0, PERMUTATIONS), np.uint8)], [np.zeros(0, bool)]
    for _, data, bounds in hashing.chunks(texts):
        words, _, edges = hashing.word_hashes(data, bounds)
        hashes, edges = hashing.shingle_hashes(words, edges, width)
        found.append(signatures(hashes, edges))
        filled.append(np.diff(edges) > 0)
    return np.concatenate(found), np.concatenate(filled)


def likeness(a: np.ndarray, b: np.ndarray, a_filled: np.ndarray, b_filled: np.ndarray) -> np.ndarray:
    """Estimated similarity, 0 to 1; texts without words are like each other only."""
    equal = (a == b).mean(1)
    return np.where(a_filled & b_filled, np.clip((256 * equal - 1) / 255, 0, 1), (a_filled == b_filled).astype(float))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key for each band of ``BAND_ROWS`` smallest hashes of a shingle set."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    parts = [((short[i : i + 8192] ^ _MASKS[:, None]) * _FACTORS[:, None]).min(1) for i in range(0, len(short), 8192)]
    key = np.arange(PERMUTATIONS // BAND_ROWS, dtype=np.uint64)
    for column in np.min(parts, 0).reshape(-1, BAND_ROWS).T:
        key = hashing.mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = 80) -> DataFrame:
    """Classes of near duplicates among texts that share a band of their fingerprints.

    Exact Jaccard similarity decides on every link. A pair of similarity 0.8 shares no band with
    a chance of 5 in 10**8, and less above. Columns and odd rows are as in ``similar_documents``.
    """
    return similar_documents(docs, width, percent, band_keys)


def _compare_neighbours(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row before, whose successor comes with the next part
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                marks, filled = fingerprints(part["text"], width)
                rows = list(zip(part["bucket"].to_pylist(), part["helper"].to_pylist(), part["doc_id"].to_pylist(), part["text"].to_pylist(), marks, filled))
                rows = [held, *rows] if held else rows
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[1]]
                held = rows[-1]
                if not pairs:
                    continue
                edited = [a[3][: len(a[3]) - len(a[3]) // 3] + b[3][: len(a[3]) // 3] for a, b in pairs]
                new, new_filled = fingerprints(pa.array(edited, pa.large_string()), width)
                own, following = (np.stack([x[k][4] for x in pairs]) for k in (0, 1))
                own_filled, next_filled = (np.array([x[k][5] for x in pairs]) for k in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([a[2] for a, _ in pairs], pa.int64()),
                        pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                        pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]),
                        pa.array([m.tobytes().hex() for m in own]),
                        pa.array([m.tobytes().hex() for m in new]),
                        pa.array(likeness(own, new, own_filled, new_filled)),
                        pa.array(likeness(own, following, own_filled, next_filled)),
                    ],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    return run


def edit_response(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Show how far each fingerprint moves when the last third of the text is replaced.

    The new ending is the beginning of the document that follows in descending ``doc_id``;
    the first follows the last. Takes ``doc_id`` and ``text``; other columns are not read.
    Returns one row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, both
    fingerprints in hexadecimal, and the likeness of the text to the edited and to the next
    one. Null texts count as empty. Rows without an id come last; rows that share an id
    follow each other by text.

    Ids are cut into buckets of neighbours at their quantiles, for which they are rounded, and each bucket also gets the
    first document of the next one, so texts are shuffled once. There are at most ``MOST_BUCKETS``, so that the list of their
    first ids stays small; a task sorts its bucket on disk and streams through it.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("double"), F.lit(-(2.0**63))).alias("place"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = min(max(64, chars // BUCKET_CHARS), MOST_BUCKETS)
    cuts = rows.select("place").approxQuantile("place", [i / buckets for i in range(1, buckets)], 0.2 / buckets)
    splits = sorted({float("-inf"), 0.0, *cuts, float("inf")})
    bucketed = Bucketizer(splits=splits, inputCol="place", outputCol="bucket")
    heads = bucketed.transform(rows.select("doc_id", "place")).groupBy("bucket").agg(F.max("doc_id").alias("head")).orderBy("bucket").collect()
    follows = [(r["head"], heads[(i + 1) % len(heads)]["bucket"]) for i, r in enumerate(heads)]
    follows = docs.sparkSession.createDataFrame(follows, "head long, before double")
    places = F.array(F.struct("bucket", F.lit(False).alias("helper")), F.struct(F.col("before").alias("bucket"), F.lit(True).alias("helper")))
    return (
        bucketed.transform(rows)
        .join(F.broadcast(follows), F.col("doc_id").eqNullSafe(F.col("head")), "left")
        .select("doc_id", "text", F.explode(F.filter(places, lambda x: x["bucket"].isNotNull())).alias("to"))
        .select("doc_id", "text", "to.bucket", "to.helper")
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", "helper", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
        .select("bucket", "helper", "doc_id", "text")
        .mapInArrow(
            _compare_neighbours(width),
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
        )
    )
