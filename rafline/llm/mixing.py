"""Mixing the sources of a corpus to target weights by Poisson replication.

The mean number of times that a document should occur is its source's target share of
the text over its actual share. Each document's count is drawn from the Poisson
distribution of that mean, by inverting it at a uniform number hashed from the document. Large
means are drawn as a sum of several counts, as exp(-mean) would vanish. So a
count depends on nothing but the document, the seed and its source's rate, and a rerun or a
lost executor draws it again alike. Copies are then dealt out and sorted by another hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rafline.llm import tables

#: The largest mean that is drawn as one count.
MEAN_AT_ONCE = 100.0


def tempered(chars: Column, power: float = 0.7) -> Column:
    """Weight of a source by its size, flattened so that small sources count for more."""
    return F.pow(chars, F.lit(power))


def _poisson_bounds(rate: Column) -> Column:
    """The distribution function at 0, 1, ... for the mean ``rate``, far into its tail."""
    last = (F.ceil(rate + 12 * F.sqrt(rate)) + 20).cast("int")
    first = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), last),
        first,
        lambda acc, k: F.struct(
            (acc["p"] * rate / k).alias("p"), F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + acc["p"] * rate / k)).alias("sums")
        ),
        lambda acc: acc["sums"],
    )


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0) -> DataFrame:
    """Mean repetitions for each source, over the whole corpus.

    ``weights`` gives each source's share of the result, by characters, in any unit; sources
    that it leaves out get none. Without it, ``tempered`` sizes are used. The result is
    expected to hold ``epochs`` times the characters of ``docs``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + 1).alias("chars"))
    if weights is None:
        sizes = sizes.withColumn("weight", tempered(F.col("chars")))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        sizes = sizes.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("name")), "left").fillna({"weight": 0.0})
    chars, weight = sizes.agg(F.sum("chars"), F.sum("weight")).first()
    rate = F.col("weight") / (weight or 1.0) * (chars or 0) * epochs / F.col("chars")
    return sizes.select("source", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, seed: int = 29) -> DataFrame:
    """Repeat each document as its source's target share asks, in a random order.

    Takes ``doc_id``, ``text`` and ``source``. Returns all columns of ``docs`` and
    ``copy_number``, from 1; documents with a count of 0 are absent. Null is a source of its
    own. Rows equal in id and text get equal counts. Null and empty texts are drawn too. An
    input column ``copy_number`` gives way to the new one.
    """
    docs = docs.drop("copy_number")
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / MEAN_AT_ONCE)).cast("int")
    rates = tables.cut(source_rates(docs, weights, epochs)).select(
        F.col("source").alias("_source"), draws.alias("_draws"), _poisson_bounds(F.col("rate") / draws).alias("_bounds")
    )

    def count(drawn: Column) -> Column:
        uniform = (F.shiftrightunsigned(drawn, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.size(F.filter("_bounds", lambda bound: bound < uniform))

    more = F.sequence(F.lit(2), F.col("_draws"))
    copies = F.when(F.col("_draws") == 1, count(F.col("_drawn"))).otherwise(
        F.aggregate(more, count(F.col("_drawn")), lambda total, k: total + count(F.xxhash64("_drawn", k)))
    )
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "copy_number", "text")
    return (
        docs.withColumn("_drawn", F.xxhash64(F.lit(seed), "doc_id", "text"))
        .join(tables.small(rates), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .filter("_copies > 0")
        .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy_number"))
        .withColumn("_order", order)
        .repartition("_order")
        .sortWithinPartitions("_order")
        .drop("_order")
    )
