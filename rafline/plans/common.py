"""Shared building blocks of the jobs: inputs, Silver, conditions and scores.

Every job takes a Spark session and the folder holding the landed tables,
and returns a DataFrame. Intermediate relations stay lazy unless a job's
purpose is to materialize them, so Catalyst prunes the ~80 feed columns down
to the few each job reads and pushes filters into the scans.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rafline.functions import pseudonym
from rafline.operators import conditions as cond
from rafline.operators import members as mem
from rafline.operators import scoring
from rafline.operators import silver as sil
from rafline.operators.joins import large
from rafline.settings import phi_salt, run_dir
from rafline.sources import reference, tables


SCORED_COLUMNS = (
    *sil.CLAIM_KEY,
    "claim_year",
    "claim_start_date",
    "claim_end_date",
    "claim_payment_amount",
    *(f"ICD9_DGNS_CD_{i}" for i in range(1, 11)),
)


@dataclass
class Lookups:
    refs: reference.ReferenceTables
    rows: dict[str, int]

    @property
    def crosswalk_rows(self) -> int:
        return self.rows[tables.ICD9_CROSSWALK]

    @property
    def hierarchy_rows(self) -> int:
        return self.rows[tables.HCC_HIERARCHY]

    @property
    def weights_rows(self) -> int:
        return self.rows[tables.HCC_WEIGHTS]


def validated_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Load the lookups and stop unless all three are valid."""
    refs = reference.load_reference_tables(spark, data_dir)
    rows = reference.require_valid(reference.validate_reference_tables(refs))
    return Lookups(refs, rows)


def bronze_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.CLAIM_FEED)


def beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.BENEFICIARY_SUMMARY)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver claims as a lazy plan over the landed feed."""
    return sil.silver_claims(bronze_claims(spark, data_dir), phi_salt(spark))


def claims_with(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    """Landed claims with the columns that every job reads and the columns ``also``."""
    landed, read = bronze_claims(spark, data_dir), {sil.RAW_PATIENT_ID, "CLM_ID", *sil.READ_COLUMNS, *also, "updated_at"}
    return landed.select([c for c in landed.columns if c in read])


def silver_with(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    """Silver with landed columns that only some jobs read; they take part in breaking ties."""
    return sil.silver_claims(claims_with(spark, data_dir, *also), phi_salt(spark), every_column=True)


def stored_silver(spark: SparkSession, data_dir: str, job: str = "silver") -> DataFrame:
    """The Silver columns that scores and labels read, written once and read back.

    Jobs that read Silver more than once use this, so deduplication runs
    once and later stages restart from the stored table, not from Bronze.
    """
    path = os.path.join(run_dir(spark, job), "silver_claims")
    sil.write_partitioned(silver(spark, data_dir).select(*SCORED_COLUMNS), path)
    return tables.read_silver(spark, path)


def silver_and_members(spark: SparkSession, data_dir: str, job: str, *also: str) -> tuple[DataFrame, DataFrame]:
    """Stored Silver as in ``stored_silver``, and demographics, both in the same buckets of patients.

    Whatever is grouped, ordered or joined by patient stays in its bucket, so claims are shuffled
    only once, on their way to Silver. Landed columns ``also`` are kept as in ``silver_with``.
    """
    buckets, salt = int(spark.conf.get("spark.sql.shuffle.partitions")), phi_salt(spark)
    landed = claims_with(spark, data_dir, *also)
    claims = sil.silver_by_patient(landed, salt, buckets, every_column=bool(also)).select(*SCORED_COLUMNS, *also)
    stored = tables.write_buckets(claims, os.path.join(run_dir(spark, job), "silver_claims"), sil.PATIENT, buckets)
    people = beneficiaries(spark, data_dir).repartition(buckets, pseudonym("desynpuf_id", salt))
    return stored, large(mem.patient_demographics(mem.stage_beneficiaries(people, salt)))


def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = mem.stage_beneficiaries(beneficiaries(spark, data_dir), phi_salt(spark))
    return mem.patient_demographics(staged)


def conditions_from_silver(silver_df: DataFrame, lookups: Lookups) -> DataFrame:
    codes = cond.diagnosis_codes_long(silver_df)
    mapped = cond.map_conditions(codes, lookups.refs.crosswalk, lookups.crosswalk_rows)
    return cond.patient_year_conditions(mapped, lookups.refs.hierarchy, lookups.hierarchy_rows)


def scores_from(
    silver_df: DataFrame, members: DataFrame, lookups: Lookups, with_cells: bool = False, by_patient: bool = False
) -> DataFrame:
    conditions = conditions_from_silver(silver_df, lookups)
    disease = scoring.disease_weights(conditions, lookups.refs.weights, lookups.weights_rows)
    score = scoring.risk_scores_with_cells if with_cells else scoring.risk_scores
    return score(members, disease, lookups.refs.weights, lookups.weights_rows, by_patient=by_patient)


def risk_scores(spark: SparkSession, data_dir: str, with_cells: bool = False) -> DataFrame:
    """Risk scores as a lazy plan from the landed tables (lookups validated)."""
    lookups = validated_lookups(spark, data_dir)
    return scores_from(silver(spark, data_dir), demographics(spark, data_dir), lookups, with_cells)
