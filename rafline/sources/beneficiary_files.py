"""Yearly beneficiary summary files landed as CSV under ``year=YYYY`` folders.

Every source column is read as declared text: inferring types would drop
leading zeros from state and county codes. The payment year comes from the
landing folder, not from the file content; files landed outside a year
folder get a NULL year, which ``recover_year`` can fill from the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 32 columns of a yearly beneficiary summary file, in file order.
BENEFICIARY_SOURCE_COLUMNS = (
    "desynpuf_id", "bene_birth_dt", "bene_death_dt", "bene_sex_ident_cd", "bene_race_cd",
    "bene_esrd_ind", "sp_state_code", "bene_county_cd", "bene_hi_cvrage_tot_mons",
    "bene_smi_cvrage_tot_mons", "bene_hmo_cvrage_tot_mons", "plan_cvrg_mos_num",
    "sp_alzhdmta", "sp_chf", "sp_chrnkidn", "sp_cncr", "sp_copd", "sp_depressn",
    "sp_diabetes", "sp_ischmcht", "sp_osteoprs", "sp_ra_oa", "sp_strketia",
    "medreimb_ip", "benres_ip", "pppymt_ip", "medreimb_op", "benres_op", "pppymt_op",
    "medreimb_car", "benres_car", "pppymt_car",
)
TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BENEFICIARY_SOURCE_COLUMNS]
    + [T.StructField("source_file", T.StringType())]
)
YEAR_FOLDER = r"[/\\]year=([0-9]{4})[/\\]"
FOUR_DIGIT_RUN = r"(?<![0-9])([0-9]{4})(?![0-9])"


def read_beneficiary_csv(spark: SparkSession, root: str, schema: T.StructType = TEXT_SCHEMA) -> DataFrame:
    """All CSV files under ``root`` with a header row, as text plus ``year``.

    Files are found recursively; ``year`` is the number in the nearest
    ``year=YYYY`` folder of the file's path, NULL when there is none. Empty
    fields read as NULL.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(root)
    )
    year = F.regexp_extract(F.col("_metadata.file_path"), YEAR_FOLDER, 1)
    with_year = df.withColumn("year", F.when(year != "", year.cast("int")))
    return with_year.select(*BENEFICIARY_SOURCE_COLUMNS, "year", "source_file")


def recover_year(df: DataFrame) -> DataFrame:
    """Fill a missing year from the first four-digit number in ``source_file``.

    ``year_source`` says where the year came from: 'path' or 'file_name'.
    """
    from_name = F.regexp_extract(F.col("source_file"), FOUR_DIGIT_RUN, 1)
    name_year = F.when(from_name != "", from_name.cast("int"))
    return df.select(
        "desynpuf_id",
        "source_file",
        F.coalesce(F.col("year").cast("int"), name_year).alias("year_filled"),
        F.when(F.col("year").isNotNull(), F.lit("path"))
        .when(name_year.isNotNull(), F.lit("file_name"))
        .alias("year_source"),
    )
