"""Alerts about patients who are back in hospital soon after a discharge, while claims arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafline.functions import compact_date, pseudonym

ALERT_DAYS = 30


#: How stays are kept between batches. Patients are pseudonyms, as bytes.
STAYS = "patient binary, claim_id string, first_day int, last_day int"
KEY = ["patient_id_hash", "discharge_claim_id", "claim_id"]


def readmission_alerts(records: DataFrame, salt: str, days: int = ALERT_DAYS) -> DataFrame:
    """One row per patient and pair of claims where one begins 1 to ``days`` days after the other ends.

    ``records`` are landed claim records in any order; those without a patient, claim or real dates are left
    out. A stream gives its stays instead, which ``run_alerts`` pairs with those of earlier batches.
    """
    stays = (
        records.filter("DESYNPUF_ID != '' AND CLM_ID != ''")
        .select(
            F.unhex(pseudonym("DESYNPUF_ID", salt)).alias("patient"),
            F.col("CLM_ID").alias("claim_id"),
            F.unix_date(compact_date("CLM_FROM_DT")).alias("first_day"),
            F.unix_date(compact_date("CLM_THRU_DT")).alias("last_day"),
        )
        .filter("first_day IS NOT NULL AND last_day IS NOT NULL")
    )
    return stays if records.isStreaming else returns(stays, stays, days).dropDuplicates(KEY)


def returns(discharged: DataFrame, admitted: DataFrame, days: int = ALERT_DAYS) -> DataFrame:
    """Stays of ``admitted`` that begin 1 to ``days`` days after a stay of another claim in ``discharged`` ends.

    Both sides meet by patient and stretch of ``days`` days, so a patient with very many claims is
    spread over many tasks.
    """

    def stretch(day):
        return F.floor(day / days)

    ends = F.col("last_day")
    discharges = discharged.select(
        "patient",
        F.col("claim_id").alias("discharge_claim_id"),
        "last_day",
        F.explode(F.array_distinct(F.array(stretch(ends + 1), stretch(ends + days)))).alias("stretch"),
    )
    admissions = admitted.select("patient", "claim_id", "first_day", stretch(F.col("first_day")).alias("stretch"))
    gap = F.col("first_day") - F.col("last_day")
    pairs = discharges.join(admissions, ["patient", "stretch"]).filter(gap.between(1, days) & (F.col("claim_id") != F.col("discharge_claim_id")))
    return pairs.select(F.lower(F.hex("patient")).alias("patient_id_hash"), "discharge_claim_id", "claim_id", gap.cast("int").alias("days_between"))


def run_alerts(stays: DataFrame, folder: str, checkpoint: str, days: int = ALERT_DAYS) -> None:
    """Store the alerts of all records that have arrived in ``folder``, going on from ``checkpoint``.

    ``stays`` is what ``readmission_alerts`` makes of a stream. Each pair alerts once, whichever of its records comes
    last. Records may come late without limit, so all stays are kept beside the checkpoint, in a table that every
    batch joins with its own. A batch that was stopped is done again and replaces what it had stored.
    """
    kept = os.path.join(checkpoint, "stays")

    def alert(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        batch.distinct().write.mode("overwrite").parquet(os.path.join(kept, f"batch={number}"))
        known = spark.read.schema(f"{STAYS}, batch long").parquet(kept)
        new, earlier = known.filter(F.col("batch") == number), known.filter(F.col("batch") < number)
        found = returns(new, new, days)
        if number:
            found = found.unionByName(returns(earlier, new, days)).unionByName(returns(new, earlier, days))
            alerted = spark.read.parquet(folder).filter(F.col("batch") < number)
            found = found.join(alerted, KEY, "left_anti")
        found.dropDuplicates(KEY).write.mode("overwrite").parquet(os.path.join(folder, f"batch={number}"))

    query = stays.writeStream.foreachBatch(alert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
