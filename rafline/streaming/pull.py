"""Pulling a paged feed into Bronze, from where the last pull ended.

A pull lands its records as gzipped newline-delimited JSON in a folder of its own. Only when its last page
has landed is the pull noted, with the cursor that the next one sends. A pull that stopped half-way is not
noted, so its folder never counts and the next pull asks for the same records again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rafline.sources import paged_feed, tables
from rafline.streaming import ingest

PULLS = "pull int, folder string, cursor string, landed bigint"


def finished_pulls(spark: SparkSession, base: str) -> DataFrame:
    """One row per finished pull: its number from 1, folder, the cursor it left, and its records."""
    noted = os.path.join(base, "pulls")
    return spark.read.schema(PULLS).parquet(noted) if tables.path_exists(spark, noted) else spark.createDataFrame([], PULLS)


def last_cursor(spark: SparkSession, base: str) -> str | None:
    last = finished_pulls(spark, base).orderBy(F.col("pull").desc()).first()
    return last and last.cursor


def pull(spark: SparkSession, base: str, feed: Mapping[str, str], cursor: str | None = None) -> int:
    """Land everything newer than the last cursor under ``base``; returns the number of records.

    ``feed`` holds the options of ``paged_feed.PagedFeed``. ``cursor`` is where the first pull begins.
    When nothing is newer, nothing lands and the cursor stays.
    """
    last = finished_pulls(spark, base).orderBy(F.col("pull").desc()).first()
    number, cursor = (last.pull + 1, last.cursor) if last else (1, cursor)
    asked = {**feed, **({"updatedAfter": cursor} if cursor else {})}
    if not paged_feed.fetch_page(asked, 1)["total_records"]:
        return 0
    folder = f"pull-{number}-{uuid.uuid4().hex[:12]}"
    spark.dataSource.register(paged_feed.PagedFeed)
    spark.read.format("paged_feed").options(**asked).load().write.json(os.path.join(base, "bronze_claims", folder), compression="gzip")
    found = ingest.advance_cursor(landed_records(spark, base, [folder]), cursor).first()
    spark.createDataFrame([(number, folder, found.cursor, found.landed)], PULLS).coalesce(1).write.mode("append").parquet(os.path.join(base, "pulls"))
    return found.landed


def landed_records(spark: SparkSession, base: str, folders: list[str]) -> DataFrame:
    """Records of the given pull folders with the ``page`` that brought them."""
    schema = paged_feed.PagedFeed({}).schema()
    return spark.read.schema(schema).json([os.path.join(base, "bronze_claims", f) for f in folders])


def pulled_records(spark: SparkSession, base: str, after: int = 0) -> DataFrame:
    """Records of all finished pulls later than number ``after``, with the ``pull`` and ``page`` that brought them."""
    pulls = finished_pulls(spark, base).filter(F.col("pull") > after)
    folders = [r.folder for r in pulls.select("folder").collect()]
    schema = paged_feed.PagedFeed({}).schema()
    if not folders:
        return spark.createDataFrame([], schema).select(F.lit(0).alias("pull"), "*")
    number = F.regexp_extract(F.col("_metadata.file_path"), "/pull-([0-9]+)-", 1).cast("int")
    return landed_records(spark, base, folders).select(number.alias("pull"), *schema.fieldNames())
