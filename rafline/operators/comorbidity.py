"""Rules about condition categories that come together in a patient's year."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafline.operators.conditions import PATIENT_YEAR
from rafline.operators.silver import UNDATED_YEAR


def comorbidity_rules(conditions: DataFrame, support: str = "0.01", confidence: str = "0.2") -> DataFrame:
    """Which category (``implied``) tends to come with a set of others (``conditions``), and how often.

    ``conditions`` are patient-year categories with ``kept``. A rule holds for at least the share ``support`` of all
    patient-years and the share ``confidence`` of those that have the set. Both are decimal texts, so that
    a rule at exactly the limit is kept; the search itself runs with limits a little lower.
    """
    years = conditions.filter(F.col("kept") & (F.col("claim_year") != UNDATED_YEAR)).groupBy(*PATIENT_YEAR).agg(F.collect_set("cc_category").alias("items"))
    years = years.select("items").checkpoint()
    total = years.count()
    least = Fraction(support), Fraction(confidence)
    model = FPGrowth(itemsCol="items", minSupport=float(least[0]) * (1 - 1e-9), minConfidence=float(least[1]) * (1 - 1e-9)).fit(years)
    counted = model.associationRules.withColumn("both", F.round(F.col("support") * total).cast("long")).withColumn("first", F.round(F.col("both") / F.col("confidence")).cast("long"))
    exact = (F.col("both") * least[0].denominator >= total * least[0].numerator) & (
        F.col("both") * least[1].denominator >= F.col("first") * least[1].numerator
    )
    return counted.filter(exact).select(
        F.array_sort("antecedent").alias("conditions"),
        F.col("consequent")[0].alias("implied"),
        F.col("both").alias("patient_years"),
        (F.col("both") / total).alias("support"),
        (F.col("both") / F.col("first")).alias("confidence"),
        "lift",
    )
