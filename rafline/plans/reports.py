"""Report jobs over Silver claims, conditions and risk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rafline.operators import conditions as cond
from rafline.operators import reports
from rafline.plans import common


def risk_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean risk score and member rows by payment year."""
    return reports.risk_trend_by_year(common.risk_scores(spark, data_dir))


def risk_tier_distribution(spark: SparkSession, data_dir: str, low: float = 1.0, high: float = 2.0) -> DataFrame:
    """Member-years per Low / Medium / High risk tier."""
    return reports.risk_tier_distribution(common.risk_scores(spark, data_dir), low, high)


def risk_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic and disease parts of the score by payment year and age-sex cell."""
    return reports.risk_decomposition(common.risk_scores(spark, data_dir, with_cells=True))


def score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the risk-score table."""
    return reports.score_profile(common.risk_scores(spark, data_dir))


def approx_raf_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and upper percentiles of risk scores per payment year."""
    return reports.approx_raf_quantiles(common.risk_scores(spark, data_dir))


def claims_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, payments and payment adjustments per claim year of Silver."""
    return reports.claims_by_year(common.silver(spark, data_dir))


def approx_distinct_patients_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and an estimate of distinct patients per claim year."""
    return reports.approx_distinct_patients_by_year(common.silver(spark, data_dir))


def approx_payment_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and upper percentiles of claim payments per claim year."""
    return reports.approx_payment_quantiles_by_year(common.silver(spark, data_dir))


def condition_prevalence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per condition category and year, before and after suppression."""
    lookups = common.validated_lookups(spark, data_dir)
    return reports.condition_prevalence_by_year(common.conditions_from_silver(common.silver(spark, data_dir), lookups))


def unmapped_code_frequency(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """The most frequent cleaned diagnosis codes that map to no category."""
    lookups = common.validated_lookups(spark, data_dir)
    codes = cond.diagnosis_codes_long(common.silver(spark, data_dir))
    return reports.unmapped_code_frequency(codes, lookups.refs.crosswalk, lookups.crosswalk_rows, top)
