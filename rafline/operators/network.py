"""The network of providers that share patients.

Two providers are linked when they share patients, and the number they share is the link's weight. Links are
never listed pair by pair for a patient with many providers: sums run over the patients instead, and
neighbours are counted in bitmaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafline.operators.joins import lookup
from rafline.settings import work_dir

DAMPING = 0.85
#: Larger sets of providers hand their members a bitmap instead of a list.
LISTED_PROVIDERS = 50


def _linked_providers(members: DataFrame, listed: int) -> DataFrame:
    """``provider, linked_providers``: how many others each provider of ``members`` shares a group with."""
    bucket, bit = F.bitmap_bucket_number("other").alias("bucket"), F.bitmap_bit_position("other")
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    sized = members.join(sizes, "group").select("group", "provider", "size")
    others = sized.withColumnRenamed("provider", "other")
    small = sized.filter(F.col("size") <= listed).join(others.drop("size"), "group")
    near = small.groupBy("provider", bucket).agg(F.bitmap_construct_agg(bit).alias("bits"))
    maps = others.filter(F.col("size") > listed).groupBy("group", bucket).agg(F.bitmap_construct_agg(bit).alias("bits"))
    far = sized.filter(F.col("size") > listed).join(maps, "group").select("provider", "bucket", "bits")
    united = near.unionByName(far).groupBy("provider", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    return united.groupBy("provider").agg((F.sum(F.bitmap_count("bits")) - 1).alias("linked_providers"))


def _influence(members: DataFrame, providers: DataFrame, base: float, error: float) -> DataFrame:
    """Solve influence = base + DAMPING * (weighted influence of neighbours) by Chebyshev iteration.

    ``members`` has ``group, patients, provider``; a group are the providers of ``patients`` people.
    ``providers`` has ``provider``, its ``shared`` patients with others and the ``total`` weight of its links.
    """
    count = providers.count()
    state = providers.withColumns({"now": F.lit(base), "before": F.lit(0.0)})
    relax, change = 1.0, 1.0
    while change > error:
        given = lookup(state.select("provider", (F.col("now") / F.col("total")).alias("given")), count)
        sums = members.join(given, "provider").groupBy("group").agg(F.sum("given").alias("sum"))
        received = members.join(sums, "group").groupBy("provider").agg(F.sum(F.col("patients") * F.col("sum")).alias("received"))
        # Each provider is in the sums of its own patients too.
        new = base + DAMPING * (F.col("received") - F.col("shared") * F.col("now") / F.col("total"))
        state = (
            state.join(lookup(received, count), "provider")
            .select("provider", "shared", "total", (relax * (new - F.col("before")) + F.col("before")).alias("next"), F.col("now").alias("before"))
            .withColumnRenamed("next", "now")
            .checkpoint()
        )
        change = state.agg(F.max(F.abs(F.col("now") - F.col("before")) / F.col("now"))).first()[0]
        relax = 1 / (1 - DAMPING**2 / 2) if relax == 1.0 else 1 / (1 - DAMPING**2 * relax / 4)
    return state.select("provider", F.col("now").alias("influence"))


def provider_network(visits: DataFrame, error: float = 1e-5, listed: int = LISTED_PROVIDERS) -> DataFrame:
    """Patients, linked providers and influence of every provider.

    ``visits`` has one row per ``patient`` and ``provider`` at least; repeats change nothing. ``influence`` adds up to 1.
    It is what a random walk over the links, which restarts anywhere in 15 % of its steps and after
    every provider without links, spends at each provider. Rounds end when no value moves by more than
    the share ``error``.
    """
    work_dir(visits.sparkSession)
    visits = visits.select("patient", "provider").distinct().checkpoint()
    patients = visits.groupBy("provider").agg(F.count("*").alias("patients")).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    count = patients.count()
    known = visits.join(lookup(patients.select("provider", "id"), count), "provider")
    # Patients with the same providers count as one group.
    groups = known.groupBy("patient").agg(F.array_sort(F.collect_list("id")).alias("ids")).filter("size(ids) > 1").groupBy("ids").agg(F.count("*").alias("patients"))
    groups = groups.withColumn("group", F.monotonically_increasing_id()).checkpoint()
    groups = groups.select("group", "patients", F.size("ids").alias("size"), F.explode("ids").alias("provider"))
    totals = groups.groupBy("provider").agg(F.sum("patients").alias("shared"), F.sum(F.col("patients") * (F.col("size") - 1)).alias("total")).checkpoint()
    alone = count - totals.count()
    base = (1 - DAMPING) / (count - DAMPING * alone) if count else 0.0
    members = groups.select("group", "patients", "provider")
    found = patients.withColumnRenamed("provider", "PRVDR_NUM").withColumnRenamed("id", "provider")
    if alone < count:
        found = found.join(_linked_providers(members, listed), "provider", "left").join(_influence(members, totals, base, error), "provider", "left")
    else:
        found = found.withColumns({"linked_providers": F.lit(0), "influence": F.lit(None).cast("double")})
    return found.select("PRVDR_NUM", "patients", F.coalesce("linked_providers", F.lit(0)).cast("long").alias("linked_providers"), F.coalesce("influence", F.lit(base)).alias("influence"))
