"""Reading the landed tables by name from a data folder.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reads are lazy
so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLAIM_FEED = "claim_feed"
CLAIM_PAGES = "claim_pages"
BENEFICIARY_SUMMARY = "beneficiary_summary"
ICD9_CROSSWALK = "icd9_crosswalk"
HCC_HIERARCHY = "hcc_hierarchy"
HCC_WEIGHTS = "hcc_weights"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Silver table written by ``write_partitioned``; prunes on claim_year."""
    return spark.read.parquet(path)


def write_buckets(df: DataFrame, path: str, by: str, buckets: int) -> DataFrame:
    """Write ``df``, which is partitioned into ``buckets`` parts by column ``by``, as one file each, and read it back.

    Spark then knows which rows lie together. It learns of buckets only through a table name, which is
    dropped at once; the files stay.
    """
    spark, name = df.sparkSession, f"rafline_buckets_{uuid.uuid4().hex[:10]}"
    df.write.format("parquet").bucketBy(buckets, by).option("path", path).saveAsTable(name)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``; errors other than a missing path are raised."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def _listing(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> DataFrame:
    """The files of the named tables, without reading them: path, length and modification time."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([table_path(data_dir, n) for n in names])
        .select("path", "length", "modificationTime")
    )


def content_tag(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """A tag that changes when a file of the named tables is added, replaced or removed.

    It reads the file listing only: paths, sizes and modification times.
    """
    listed = (
        _listing(spark, data_dir, names)
        .agg(F.count(F.lit(1)).alias("files"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("hash"))
        .first()
    )
    return f"{listed.files}-{(listed.hash or 0) & (2**64 - 1):016x}"


def file_versions(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Size and modification time of each file of a table, by path."""
    version = F.concat_ws(" ", "length", F.unix_micros("modificationTime")).alias("version")
    return {r.path: r.version for r in _listing(spark, data_dir, (name,)).select("path", version).collect()}
