"""Data-check jobs: not-null assertions, score consistency, overlap, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rafline.operators import checks
from rafline.operators import conditions as cond
from rafline.operators import members as mem
from rafline.operators import silver as sil
from rafline.plans import common
from rafline.settings import phi_salt


def staging_not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four patient-id not-null assertions; raises when any of them fails."""
    silver_df = common.silver(spark, data_dir)
    source = common.beneficiaries(spark, data_dir)
    results = checks.not_null_checks(
        [
            ("beneficiary_source.desynpuf_id", source, "desynpuf_id"),
            ("silver_claims.patient_id_hash", silver_df, "patient_id_hash"),
            ("staged_beneficiaries.desynpuf_id", mem.stage_beneficiaries(source, phi_salt(spark)), "desynpuf_id"),
            ("staged_claims.patient_id_hash", sil.stage_claims(silver_df), "patient_id_hash"),
        ]
    )
    return checks.require_passed(results)


def check_score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether demographic plus disease weight equals the score on every row."""
    return checks.check_score_components(common.risk_scores(spark, data_dir))


def check_join_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient-years matched between kept conditions and Community members."""
    lookups = common.validated_lookups(spark, data_dir)
    conditions = common.conditions_from_silver(common.silver(spark, data_dir), lookups)
    return checks.check_join_overlap(conditions, common.demographics(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per relation and year from Bronze through scores.

    Silver is stored once and every later relation reads the stored copy.
    """
    lookups = common.validated_lookups(spark, data_dir)
    silver_df = common.stored_silver(spark, data_dir, "reconcile")
    conditions = common.conditions_from_silver(silver_df, lookups)
    kept = conditions.filter("kept")
    flag_rows = conditions.select(*cond.PATIENT_YEAR).distinct()
    scores = common.scores_from(silver_df, common.demographics(spark, data_dir), lookups)
    return checks.reconcile_counts(
        [
            ("bronze_claims", common.bronze_claims(spark, data_dir), None),
            ("silver_claims", silver_df, "claim_year"),
            ("beneficiaries", common.beneficiaries(spark, data_dir), "year"),
            ("conditions", conditions, "claim_year"),
            ("conditions_kept", kept, "claim_year"),
            ("flag_rows", flag_rows, "claim_year"),
            ("risk_scores", scores, "payment_year"),
        ]
    )
