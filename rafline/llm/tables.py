"""Reading corpus tables, row keys and lineage cuts shared by the operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rafline.settings import work_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def keyed(docs: DataFrame, *others: Column) -> DataFrame:
    """``doc_id``, ``row_key``, ``text`` and ``others``, with null texts as empty ones.

    The key tells rows apart that share an id or have none; rows equal in id
    and text share a key and get equal results.
    """
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.coalesce("text", F.lit("")).alias("text"),
        *others,
    )


def same_row(left: DataFrame, right: DataFrame):
    """Join condition on the key of ``keyed``, under which null ids match."""
    return (left["row_key"] == right["row_key"]) & left["doc_id"].eqNullSafe(right["doc_id"])


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from there."""
    folder = work_dir(df.sparkSession)
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcasting if a count proves that it has at most ``rows``."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
