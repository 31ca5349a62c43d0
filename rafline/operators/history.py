"""Condition categories and scores as they were known at given moments.

Each version of a claim holds from its feed stamp until a better version arrives. The moments
at which it held become bits of one number, so categories, suppression and weights are worked out
for all moments in a single pass instead of once for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rafline.operators import conditions as cond
from rafline.operators import scoring
from rafline.operators import silver as sil
from rafline.operators.joins import lookup

#: Moments that fit into one number.
MOST_MOMENTS = 60


def version_intervals(claims: DataFrame) -> DataFrame:
    """The versions of each claim that were the best known for a time, with ``known_from`` and ``known_until``.

    ``claims`` are cleaned records with their fingerprint. The best version starts earliest; among equals the
    latest stamp wins, then the smallest fingerprint. ``known_until`` is null for the present version. Records
    without a stamp are left out. Repeats are cut to one version per claim and stamp before the versions are compared.
    """
    stamp = [*sil.CLAIM_KEY, "updated_at"]
    order = Window.partitionBy(*stamp).orderBy(F.col("claim_start_date").asc_nulls_last(), sil.FINGERPRINT)
    versions = claims.filter("updated_at IS NOT NULL").withColumn("_n", F.row_number().over(order)).filter("_n = 1").drop("_n")
    claim = Window.partitionBy(*sil.CLAIM_KEY).orderBy("updated_at")
    start = F.coalesce("claim_start_date", F.lit("9999-12-31").cast("date"))
    best = versions.withColumn("_start", start).withColumn("_least", F.min("_start").over(claim)).filter("_start = _least")
    return best.withColumns({"known_from": F.col("updated_at"), "known_until": F.lead("updated_at").over(claim)}).drop("_start", "_least")


def known_at(moments: list[str]) -> Column:
    """A number whose bit i tells whether the version held at moment i."""
    held = [(F.col("known_from") <= m) & (F.col("known_until").isNull() | (F.col("known_until") > m)) for m in moments]
    return sum((F.when(h, F.lit(1 << i)).otherwise(F.lit(0)) for i, h in enumerate(held)), F.lit(0)).cast("long")


def disease_weights_at(
    claims: DataFrame,
    moments: list[str],
    crosswalk: DataFrame,
    crosswalk_rows: int | None,
    hierarchy: DataFrame,
    hierarchy_rows: int | None,
    weights: DataFrame,
    weights_rows: int | None,
) -> DataFrame:
    """Disease weight of each dated patient-year at every moment, in the array ``weights_at``."""
    versions = version_intervals(claims).withColumn("_known", known_at(moments)).filter(f"_known != 0 AND claim_year != {sil.UNDATED_YEAR}")
    codes = versions.select(*cond.PATIENT_YEAR, "_known", F.explode(F.array_distinct(F.array(*sil.DIAGNOSIS_SLOTS))).alias("icd9_code"))
    mapped = codes.join(lookup(crosswalk, crosswalk_rows), "icd9_code")
    present = mapped.groupBy(*cond.PATIENT_YEAR, "cc_category").agg(F.bit_or("_known").alias("known"))
    years = present.groupBy(*cond.PATIENT_YEAR).agg(F.collect_list(F.struct("cc_category", "known")).alias("coded"))
    coded = years.select(*cond.PATIENT_YEAR, "coded", F.inline("coded"))
    parents = lookup(cond.suppression_parents(hierarchy), hierarchy_rows).withColumnRenamed("excluded_hcc", "cc_category")
    above = F.aggregate(
        F.filter("coded", lambda c: F.coalesce(F.array_contains("parents", c["cc_category"]), F.lit(False))),
        F.lit(0).cast("long"),
        lambda known, c: known.bitwiseOR(c["known"]),
    )
    kept = F.col("known").bitwiseAND(F.bitwise_not(above))
    weighted = coded.join(parents, "cc_category", "left").join(lookup(scoring.category_weights(weights), weights_rows), "cc_category")
    sums = [F.sum(F.when(F.col("_kept").bitwiseAND(F.lit(1 << i).cast("long")) != 0, F.col("weight"))) for i in range(len(moments))]
    return (
        weighted.withColumn("_kept", kept)
        .groupBy(*cond.PATIENT_YEAR)
        .agg(F.array(*[F.coalesce(s, F.lit(0)).cast(scoring.SCORE) for s in sums]).alias("weights_at"))
    )


def scores_at(members: DataFrame, disease: DataFrame, moments: list[str], weights: DataFrame, weights_rows: int | None) -> DataFrame:
    """Risk scores of every Community member row at each moment, as ``scoring.risk_scores`` defines them."""
    burden = disease.select("patient_id_hash", F.col("claim_year").alias("payment_year"), "weights_at")
    cells = scoring.model_weights(weights).select(
        F.col("variable_code").alias("base_demographic_variable_code"), F.col("weight").alias("demographic_weight")
    )
    scored = (
        members.filter("model_type = 'Community'")
        .join(burden, ["patient_id_hash", "payment_year"], "left")
        .join(lookup(cells, weights_rows), "base_demographic_variable_code", "left")
    )
    none = F.array(*[F.lit(0).cast(scoring.SCORE)] * len(moments))
    known = F.arrays_zip(F.array(*map(F.lit, moments)).alias("as_of"), F.coalesce("weights_at", none).alias("disease_weight"))
    demographic = F.coalesce("demographic_weight", F.lit(0)).cast(scoring.SCORE)
    return scored.select("patient_id_hash", "payment_year", demographic.alias("demographic_weight"), F.inline(known).alias("as_of", "disease_weight")).select(
        "as_of",
        *scoring.SCORE_COLUMNS[:4],
        (F.col("demographic_weight") + F.col("disease_weight")).cast(scoring.SCORE).alias("raw_raf_score"),
    )
