"""Population reports over Silver claims, conditions and risk scores.

All are grouped aggregates that Spark runs as partial + final aggregation,
so a hot group is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rafline.operators.joins import lookup
from rafline.operators.silver import UNDATED_YEAR

SUM_SCORE = "decimal(28,3)"
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 20_000
DISTINCT_RSD = 0.01


def risk_trend_by_year(scores: DataFrame) -> DataFrame:
    """Member rows and mean score components per payment year (NULL is a year)."""
    return scores.groupBy("payment_year").agg(
        F.count(F.lit(1)).alias("member_rows"),
        F.avg(F.col("raw_raf_score").cast("double")).alias("avg_raf"),
        F.avg(F.col("demographic_weight").cast("double")).alias("avg_demographic"),
        F.avg(F.col("disease_weight").cast("double")).alias("avg_disease"),
    )


def risk_tier_distribution(scores: DataFrame, low: float = 1.0, high: float = 2.0) -> DataFrame:
    """Rows per risk tier and their share: Low below ``low``, Medium below ``high``."""
    s = F.col("raw_raf_score")
    tier = F.when(s < F.lit(low), "Low").when(s < F.lit(high), "Medium").otherwise("High")
    counts = scores.groupBy(tier.alias("tier")).agg(F.count(F.lit(1)).alias("patient_years"))
    everything = Window.partitionBy()
    return counts.withColumn(
        "share", (F.col("patient_years") / F.sum("patient_years").over(everything)).cast("double")
    )


def risk_decomposition(scores_with_cells: DataFrame) -> DataFrame:
    """Demographic against disease share of the score per payment year and cell."""
    out = scores_with_cells.groupBy("payment_year", "cell").agg(
        F.count(F.lit(1)).alias("member_rows"),
        F.sum("demographic_weight").cast(SUM_SCORE).alias("sum_demographic"),
        F.sum("disease_weight").cast(SUM_SCORE).alias("sum_disease"),
        F.sum("raw_raf_score").cast(SUM_SCORE).alias("sum_raf"),
    )
    return out.withColumn(
        "disease_share",
        F.when(F.col("sum_raf") != 0, (F.col("sum_disease") / F.col("sum_raf")).cast("double")),
    )


def score_profile(scores: DataFrame) -> DataFrame:
    """One row summarizing the score table."""
    return scores.agg(
        F.count(F.lit(1)).alias("score_rows"),
        F.count_distinct("patient_id_hash").alias("distinct_patients"),
        F.avg(F.col("raw_raf_score").cast("double")).alias("mean_raf"),
        F.max("raw_raf_score").alias("max_raf"),
        F.count_if(F.col("raw_raf_score") < 0).alias("negative_scores"),
        F.count_if(F.col("disease_weight") > 0).alias("rows_with_disease"),
        F.sum("disease_weight").cast(SUM_SCORE).alias("total_disease_weight"),
    )


def claims_by_year(silver: DataFrame) -> DataFrame:
    """Claims, total payment and payment adjustments per claim year."""
    return silver.groupBy("claim_year").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("claim_payment_amount").cast("decimal(28,2)").alias("total_payment"),
        F.count_if("is_payment_adjustment").alias("adjustments"),
    )


def condition_prevalence_by_year(conditions: DataFrame) -> DataFrame:
    """Patients per category and year, before and after suppression.

    Condition rows are distinct per patient, year and category, so counting
    rows counts distinct patients exactly without a distinct aggregation.
    """
    dated = conditions.filter(F.col("claim_year") != F.lit(UNDATED_YEAR))
    return dated.groupBy("claim_year", "cc_category").agg(
        F.count(F.lit(1)).alias("patients_before"),
        F.count_if("kept").alias("patients_after"),
    )


def unmapped_code_frequency(
    codes: DataFrame, crosswalk: DataFrame, crosswalk_rows: int | None, top: int = 50
) -> DataFrame:
    """The ``top`` most frequent non-empty codes that match no crosswalk code.

    Ties on the count are broken by code in ascending binary order. The
    anti-join against the broadcast crosswalk runs before any shuffle.
    """
    unmapped = codes.filter(F.col("icd9_code") != F.lit("")).join(
        lookup(crosswalk.select("icd9_code"), crosswalk_rows), "icd9_code", "left_anti"
    )
    per_claim = unmapped.groupBy("icd9_code", "patient_id_hash", "claim_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_patient = per_claim.groupBy("icd9_code", "patient_id_hash").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("claims")
    )
    per_code = per_patient.groupBy("icd9_code").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.sum("claims").cast("bigint").alias("claims"),
        F.count(F.lit(1)).alias("patients"),
    )
    return per_code.orderBy(F.col("occurrences").desc(), F.col("icd9_code").asc()).limit(top)


def approx_distinct_patients_by_year(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact claim count and a HyperLogLog++ estimate of distinct patients per year."""
    return silver.groupBy("claim_year").agg(
        F.count(F.lit(1)).alias("claims"),
        F.approx_count_distinct("patient_id_hash", rsd).cast("double").alias("patients_estimate"),
    )


def _quantiles(df: DataFrame, key: str, value: str, count_name: str, accuracy: int) -> DataFrame:
    q = F.percentile_approx(F.col(value), list(QUANTILES), accuracy)
    out = df.filter(F.col(value).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name), q.alias("_q")
    )
    return out.select(
        key,
        count_name,
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_payment_quantiles_by_year(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of claim payments per claim year."""
    return _quantiles(silver, "claim_year", "claim_payment_amount", "n", accuracy)


def approx_raf_quantiles(scores: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of risk scores per payment year."""
    return _quantiles(scores, "payment_year", "raw_raf_score", "n", accuracy)
