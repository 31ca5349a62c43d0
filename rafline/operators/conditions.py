"""Diagnoses -> condition categories per patient-year, with hierarchy suppression.

Condition data is kept in long form ``(patient_id_hash, claim_year,
cc_category)`` rather than 177 flag columns: one scan unpivots the ten
diagnosis slots, one broadcast join maps codes, and one grouping per
patient-year collects the (at most 177) categories, which is all the
suppression step needs. The wide flag table is produced only on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafline.operators.joins import lookup
from rafline.settings import work_dir
from rafline.sources.reference import MAX_HCC

PATIENT_YEAR = ("patient_id_hash", "claim_year")


def diagnosis_codes_long(silver: DataFrame, slots: int = 10) -> DataFrame:
    """One row per claim and filled diagnosis slot: ``(..., slot, icd9_code)``.

    ``""`` and repeated codes stay; only NULL slots are skipped. A single
    ``inline`` over one scan replaces a ten-way union of the same input.
    """
    present = [i for i in range(1, slots + 1) if f"ICD9_DGNS_CD_{i}" in silver.columns]
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("slot"), F.col(f"ICD9_DGNS_CD_{i}").cast("string").alias("icd9_code"))
            for i in present
        ]
    )
    return (
        silver.select("patient_id_hash", "claim_id", "claim_year", F.inline(pairs))
        .filter(F.col("icd9_code").isNotNull())
    )


def map_conditions(codes: DataFrame, crosswalk: DataFrame, crosswalk_rows: int | None) -> DataFrame:
    """Exact-code inner join to the crosswalk; unmapped codes vanish here.

    The crosswalk is broadcast (its size is counted during validation), so
    unmapped codes are dropped before any shuffle.
    """
    return codes.join(lookup(crosswalk, crosswalk_rows), "icd9_code").select(
        *PATIENT_YEAR, "cc_category"
    )


def suppression_parents(hierarchy: DataFrame) -> DataFrame:
    """Each suppressible category with the list of its parents."""
    return hierarchy.groupBy("excluded_hcc").agg(F.collect_set("parent_hcc").alias("parents"))


def patient_year_conditions(
    mapped: DataFrame, hierarchy: DataFrame, hierarchy_rows: int | None
) -> DataFrame:
    """Distinct categories per patient-year with ``kept`` after suppression.

    A category is dropped when any of its parents is present in the same
    patient-year before suppression. It is one pass over the original set: a
    suppressed parent still suppresses, and nothing recurses.

    The grouping ships at most one set of at most 177 categories per
    patient-year and map task, so a patient with many claims is combined
    before the shuffle. Exploding the set keeps the patient-year
    partitioning, so later per-patient-year steps need no further shuffle.
    """
    sets = mapped.groupBy(*PATIENT_YEAR).agg(F.collect_set("cc_category").alias("present"))
    exploded = sets.select(*PATIENT_YEAR, "present", F.explode("present").alias("cc_category"))
    parents = lookup(suppression_parents(hierarchy), hierarchy_rows)
    joined = exploded.join(parents, exploded.cc_category == parents.excluded_hcc, "left")
    suppressed = F.coalesce(F.arrays_overlap("parents", "present"), F.lit(False))
    return joined.select(*PATIENT_YEAR, "cc_category", (~suppressed).alias("kept"))


def recapture_gaps(conditions: DataFrame, hierarchy: DataFrame, hierarchy_rows: int | None) -> DataFrame:
    """Categories kept in one year that the next year codes neither directly nor through a parent.

    Returns ``patient_id_hash, claim_year, cc_category``, where ``claim_year`` is the year of the gap.
    """
    coded = conditions.groupBy(*PATIENT_YEAR).agg(F.collect_set("cc_category").alias("coded"))
    due = conditions.filter("kept").select("patient_id_hash", (F.col("claim_year") + 1).alias("claim_year"), "cc_category")
    parents = lookup(suppression_parents(hierarchy), hierarchy_rows).withColumnRenamed("excluded_hcc", "cc_category")
    covered = F.array_contains("coded", F.col("cc_category")) | F.coalesce(F.arrays_overlap("coded", "parents"), F.lit(False))
    return (
        due.join(coded, list(PATIENT_YEAR), "left")
        .join(parents, "cc_category", "left")
        .filter(~F.coalesce(covered, F.lit(False)))
        .select(*PATIENT_YEAR, "cc_category")
    )


def condition_flags(conditions: DataFrame, kept_only: bool = False, max_hcc: int = MAX_HCC) -> DataFrame:
    """Wide 0/1 table ``hcc_1 .. hcc_<max_hcc>`` per patient-year (year 1900 kept).

    Use ``kept_only=True`` for flags after suppression. Rows are the
    patient-years with at least one mapped category either way. Each is one small set of
    categories until its row is written, so memory does not hold wide rows.
    """
    flagged = F.when(F.col("kept"), F.col("cc_category")) if kept_only else F.col("cc_category")
    sets = conditions.groupBy(*PATIENT_YEAR).agg(F.collect_set(flagged).alias("_flagged"))
    return sets.select(
        *PATIENT_YEAR,
        *[F.array_contains("_flagged", F.lit(v)).cast("int").alias(f"hcc_{v}") for v in range(1, max_hcc + 1)],
    )


def hierarchy_closure(hierarchy: DataFrame) -> DataFrame:
    """Transitive closure of the suppression edges, marking the given pairs.

    Path doubling: each round joins the reachable pairs with themselves, so
    ``ceil(log2(longest path))`` rounds reach the fixpoint. The pair set is
    bounded by the square of the category count, and each round is
    checkpointed to keep the plan from doubling with it.
    """
    edges = hierarchy.select("parent_hcc", "excluded_hcc").distinct()
    work_dir(hierarchy.sparkSession)
    reach = edges.checkpoint(eager=True)
    size = reach.count()
    while True:
        left = reach.select(F.col("parent_hcc").alias("a"), F.col("excluded_hcc").alias("m"))
        right = reach.select(F.col("parent_hcc").alias("m"), F.col("excluded_hcc").alias("b"))
        longer = left.join(right, "m").select(
            F.col("a").alias("parent_hcc"), F.col("b").alias("excluded_hcc")
        )
        nxt = reach.unionByName(longer).distinct().checkpoint(eager=True)
        nxt_size = nxt.count()
        reach = nxt
        if nxt_size == size:
            break
        size = nxt_size
    given = edges.withColumn("given", F.lit(True))
    return reach.join(given, ["parent_hcc", "excluded_hcc"], "left").select(
        "parent_hcc", "excluded_hcc", F.coalesce("given", F.lit(False)).alias("given")
    )
