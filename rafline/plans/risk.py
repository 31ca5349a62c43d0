"""Jobs from the claim feed to Silver, conditions and risk scores."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rafline.operators import conditions as cond
from rafline.operators import members as mem
from rafline.operators import scoring
from rafline.operators import silver as sil
from rafline.operators.joins import lookup
from rafline.plans import common
from rafline.settings import phi_salt, run_dir
from rafline.sources import feed, reference, tables


def refresh_silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the whole feed, write it partitioned by claim year, read it back."""
    out = os.path.join(run_dir(spark, "silver"), "silver_claims")
    sil.write_partitioned(sil.silver_claims(common.bronze_claims(spark, data_dir), phi_salt(spark), every_column=True), out)
    return tables.read_silver(spark, out)


def silver_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of what a Silver refresh reads, drops, finds undated, dedups and writes."""
    return sil.run_audit(common.bronze_claims(spark, data_dir), phi_salt(spark))


def stage_silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver projected to the sixteen typed columns read downstream."""
    return sil.stage_claims(common.silver(spark, data_dir))


def stage_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beneficiary rows pseudonymized with the claims salt and typed."""
    return mem.stage_beneficiaries(common.beneficiaries(spark, data_dir), phi_salt(spark))


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, sex, scoring model and age-sex cell per member-year."""
    return common.demographics(spark, data_dir)


def diagnosis_codes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Silver claim and filled diagnosis slot."""
    return cond.diagnosis_codes_long(common.silver(spark, data_dir))


def patient_year_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories per patient-year and whether each survives suppression."""
    lookups = common.validated_lookups(spark, data_dir)
    return common.conditions_from_silver(common.silver(spark, data_dir), lookups)


def hcc_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide 0/1 flags ``hcc_1..hcc_177`` per patient-year after suppression."""
    lookups = common.validated_lookups(spark, data_dir)
    conditions = common.conditions_from_silver(common.silver(spark, data_dir), lookups)
    return cond.condition_flags(conditions, kept_only=True)


def disease_weights_by_patient_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disease burden per dated patient-year, flagging those with a Community member row."""
    lookups = common.validated_lookups(spark, data_dir)
    conditions = common.conditions_from_silver(common.silver(spark, data_dir), lookups)
    disease = scoring.disease_weights(conditions, lookups.refs.weights, lookups.weights_rows)
    members = (
        mem.select_cohort(common.demographics(spark, data_dir))
        .select("patient_id_hash", F.col("payment_year").alias("claim_year"))
        .distinct()
        .withColumn("has_member", F.lit(True))
    )
    return disease.join(members, ["patient_id_hash", "claim_year"], "left").select(
        "patient_id_hash",
        "claim_year",
        F.col("kept_categories").cast("bigint").alias("kept_categories"),
        "disease_weight",
        F.coalesce("has_member", F.lit(False)).alias("has_member"),
    )


def patient_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: Community risk score per member and payment year.

    Validates the lookups (and stops on a bad one), materializes Silver
    partitioned by claim year, scores from the stored Silver and stores the
    score table, which is what it returns. Reruns give the same table.
    """
    lookups = common.validated_lookups(spark, data_dir)
    base = run_dir(spark, "scores")
    scores_path = os.path.join(base, "patient_risk_scores")
    stored_silver = common.stored_silver(spark, data_dir, "scores")
    scores = common.scores_from(stored_silver, common.demographics(spark, data_dir), lookups)
    scores.write.mode("overwrite").parquet(scores_path)
    return spark.read.parquet(scores_path)


def condition_recapture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that counted for a Community member last year but are not coded this year.

    ``weight`` is what the category adds to the score; without claims in the year no stay could have carried it.
    """
    lookups = common.validated_lookups(spark, data_dir)
    silver_df = common.stored_silver(spark, data_dir, "recapture").filter(F.col("claim_year") != sil.UNDATED_YEAR)
    gaps = cond.recapture_gaps(common.conditions_from_silver(silver_df, lookups), lookups.refs.hierarchy, lookups.hierarchy_rows)
    members = mem.select_cohort(common.demographics(spark, data_dir)).select(
        "patient_id_hash", F.col("payment_year").alias("claim_year")
    )
    claims = silver_df.groupBy(*cond.PATIENT_YEAR).agg(F.count(F.lit(1)).alias("claims_in_year"))
    weights = lookup(scoring.category_weights(lookups.refs.weights), lookups.weights_rows)
    return (
        gaps.join(members, list(cond.PATIENT_YEAR), "left_semi")
        .join(claims, list(cond.PATIENT_YEAR), "left")
        .join(weights, "cc_category", "left")
        .select(
            "patient_id_hash",
            F.col("claim_year").alias("payment_year"),
            "cc_category",
            F.coalesce("weight", F.lit(0)).cast(scoring.SCORE).alias("weight"),
            F.coalesce("claims_in_year", F.lit(0)).cast("bigint").alias("claims_in_year"),
        )
    )


def risk_score_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose disease weight changes once the later feed pages are applied, and by how much.

    Only patients named in the pages can change, so both sides are built for them alone.
    """
    lookups = common.validated_lookups(spark, data_dir)
    pages = feed.flatten_claim_pages(tables.read_table(spark, data_dir, tables.CLAIM_PAGES)).drop("pull_id", "page")
    landed = common.bronze_claims(spark, data_dir).select(pages.columns)
    landed = landed.join(pages.select(sil.RAW_PATIENT_ID).distinct(), sil.RAW_PATIENT_ID, "left_semi").select(pages.columns)

    def weights(records: DataFrame, name: str) -> DataFrame:
        conditions = common.conditions_from_silver(sil.silver_claims(records, phi_salt(spark)), lookups)
        disease = scoring.disease_weights(conditions, lookups.refs.weights, lookups.weights_rows)
        return disease.select("patient_id_hash", F.col("claim_year").alias("payment_year"), F.col("disease_weight").alias(name))

    key = ["patient_id_hash", "payment_year"]
    before, after = "disease_weight_before", "disease_weight_after"
    both = weights(landed, before).join(weights(landed.unionByName(pages), after), key, "full_outer").na.fill(0, [before, after])
    changed = both.select(*key, *[F.col(c).cast(scoring.SCORE).alias(c) for c in (before, after)]).filter(F.col(before) != F.col(after))
    members = mem.select_cohort(common.demographics(spark, data_dir))
    return changed.join(members, key, "left_semi").withColumn("score_change", (F.col(after) - F.col(before)).cast(scoring.SCORE))


def validate_reference_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, malformed rows and repeated keys of each lookup, and whether it is valid."""
    refs = reference.load_reference_tables(spark, data_dir)
    return reference.validate_reference_tables(refs)


def hcc_hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs reachable along suppression edges, marking those given directly."""
    refs = reference.load_reference_tables(spark, data_dir)
    return cond.hierarchy_closure(refs.hierarchy)
