"""Risk scores: demographic weight plus the weights of the kept categories.

``raw_raf_score = demographic_weight + disease_weight``. All three are exact
decimals; only the total is rounded. Members drive the result: members
without claims score their demographic weight alone, and condition data
without a Community member row is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafline.operators.conditions import PATIENT_YEAR
from rafline.operators.joins import join_patient_years, lookup
from rafline.operators.silver import UNDATED_YEAR

SCORE = "decimal(18,3)"
SCORE_COLUMNS = ("patient_id_hash", "payment_year", "demographic_weight", "disease_weight", "raw_raf_score")


def model_weights(weights: DataFrame, model_type: str = "Community") -> DataFrame:
    return weights.filter(F.col("model_type") == F.lit(model_type)).select("variable_code", "weight")


def category_weights(weights: DataFrame, model_type: str = "Community") -> DataFrame:
    """``(cc_category, weight)`` from the ``HCC<n>`` variables of one model, ``n`` without leading zeros."""
    return (
        model_weights(weights, model_type)
        .filter(F.col("variable_code").rlike(r"^HCC(0|[1-9][0-9]*)$"))
        .select(F.substring("variable_code", 4, 10).cast("int").alias("cc_category"), "weight")
    )


def disease_weights(
    conditions: DataFrame, weights: DataFrame, weights_rows: int | None, model_type: str = "Community"
) -> DataFrame:
    """Per dated patient-year with a kept category: count and summed weight.

    A category without a weight counts 0. The grouping key equals the
    condition table's partitioning, so this adds no shuffle.
    """
    kept = conditions.filter(F.col("kept") & (F.col("claim_year") != F.lit(UNDATED_YEAR)))
    cw = lookup(category_weights(weights, model_type), weights_rows)
    return (
        kept.join(cw, "cc_category", "left")
        .groupBy(*PATIENT_YEAR)
        .agg(
            F.count(F.lit(1)).alias("kept_categories"),
            F.coalesce(F.sum("weight"), F.lit(0)).cast(SCORE).alias("disease_weight"),
        )
    )


def risk_scores(
    members: DataFrame,
    disease: DataFrame,
    weights: DataFrame,
    weights_rows: int | None,
    model_type: str = "Community",
    by_patient: bool = False,
) -> DataFrame:
    """Score each member row of ``model_type``; repeated member rows repeat.

    ``members`` are demographics rows; ``disease`` is ``disease_weights``.
    Diagnoses score in the same year only: the join is on the patient and
    ``payment_year = claim_year``. ``by_patient`` says that both lie together by patient.
    """
    return risk_scores_with_cells(members, disease, weights, weights_rows, model_type, by_patient).select(
        *SCORE_COLUMNS
    )


def risk_scores_with_cells(
    members: DataFrame,
    disease: DataFrame,
    weights: DataFrame,
    weights_rows: int | None,
    model_type: str = "Community",
    by_patient: bool = False,
) -> DataFrame:
    """Scores plus the member's age-sex cell, age and sex, for breakdowns."""
    cohort = members.filter(F.col("model_type") == F.lit(model_type))
    burden = disease.select(
        "patient_id_hash", F.col("claim_year").alias("payment_year"), "disease_weight"
    )
    cells = lookup(
        model_weights(weights, model_type).select(
            F.col("variable_code").alias("base_demographic_variable_code"),
            F.col("weight").alias("demographic_weight"),
        ),
        weights_rows,
    )
    scored = join_patient_years(cohort, burden, "left", by_patient).join(
        cells, "base_demographic_variable_code", "left"
    )
    demo = F.coalesce(F.col("demographic_weight"), F.lit(0)).cast(SCORE)
    dis = F.coalesce(F.col("disease_weight"), F.lit(0)).cast(SCORE)
    return scored.select(
        "patient_id_hash",
        "payment_year",
        F.col("base_demographic_variable_code").alias("cell"),
        F.col("age"),
        F.col("sex_code"),
        demo.alias("demographic_weight"),
        dis.alias("disease_weight"),
        F.round(demo + dis, 3).cast(SCORE).alias("raw_raf_score"),
    )
