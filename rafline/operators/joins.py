"""Join helpers that broadcast only inputs with a known size bound, and never those without one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every executor. The
# scoring lookups hold a few thousand rows; beyond this the planner decides.
BROADCAST_ROW_LIMIT = 1_000_000


def lookup(df: DataFrame, rows: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its counted size ``rows`` is within ``limit``.

    Without a count, or above the limit, the join is left to the planner
    (sort-merge, or an adaptive broadcast once runtime sizes are known).
    """
    if rows is not None and rows <= limit:
        return F.broadcast(df)
    return df


def large(df: DataFrame) -> DataFrame:
    """Mark ``df``, which grows with the claims, to be joined by shuffling.

    From a few columns of a wide, well compressed table the planner expects so little that it
    would gather millions of rows on the driver to broadcast them.
    """
    return df.hint("merge")


def join_patient_years(left: DataFrame, right: DataFrame, how: str = "inner", by_patient: bool = True) -> DataFrame:
    """Join on ``patient_id_hash`` and ``payment_year``.

    With the year among the join keys, Spark shuffles rows that lie together by patient again. So for
    such sides, ``by_patient`` compares the year afterwards, among the few years of a patient.
    """
    if not by_patient:
        return left.join(right, ["patient_id_hash", "payment_year"], how)
    other = right.withColumnsRenamed({"patient_id_hash": "_patient", "payment_year": "_year"})
    same_year = F.col("payment_year").cast("long") - F.col("_year") == 0
    return left.join(other, (F.col("patient_id_hash") == F.col("_patient")) & same_year, how).drop("_patient", "_year")
