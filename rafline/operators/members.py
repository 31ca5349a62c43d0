"""Beneficiary rows -> staged beneficiaries -> member demographics.

Staging hashes the patient id with the same expression and salt as Silver
claims, so the two sides join. Demographics derive age, sex, the scoring
model and the age-sex cell; the ``otherwise`` branches deliberately absorb
bad data (unknown sex is 'M', unknown coverage is Community, unknown age is
the top band) exactly like the scoring rules they feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafline.functions import compact_date, demographic_cell, plain_int, pseudonym, route_model, sex_code

STAGED_BENEFICIARY_COLUMNS = (
    "desynpuf_id",
    "year",
    "bene_birth_dt",
    "bene_sex_ident_cd",
    "bene_smi_cvrage_tot_mons",
)


def stage_beneficiaries(bronze: DataFrame, salt: str) -> DataFrame:
    """One typed row per beneficiary row; ``desynpuf_id`` holds the hash here."""
    return bronze.select(
        pseudonym("desynpuf_id", salt).alias("desynpuf_id"),
        F.col("year").cast("int").alias("year"),
        compact_date("bene_birth_dt").alias("bene_birth_dt"),
        F.col("bene_sex_ident_cd").cast("string").alias("bene_sex_ident_cd"),
        plain_int("bene_smi_cvrage_tot_mons").alias("bene_smi_cvrage_tot_mons"),
    )


def patient_demographics(staged: DataFrame, min_months: int = 12) -> DataFrame:
    """Age, sex, scoring model and age-sex cell per staged member-year.

    Age is the payment year minus the birth year; month and day are ignored.
    """
    df = staged.select(
        F.col("desynpuf_id").alias("patient_id_hash"),
        F.col("year").alias("payment_year"),
        (F.col("year") - F.year("bene_birth_dt")).cast("int").alias("age"),
        sex_code("bene_sex_ident_cd").alias("sex_code"),
        route_model("bene_smi_cvrage_tot_mons", min_months).alias("model_type"),
    )
    return df.withColumn(
        "base_demographic_variable_code", demographic_cell("sex_code", "age")
    )


def select_cohort(df: DataFrame, model_type: str = "Community", column: str = "model_type") -> DataFrame:
    """Restrict members or weights to one scoring model."""
    return df.filter(F.col(column) == F.lit(model_type))
