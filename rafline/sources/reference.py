"""The three scoring lookups: code crosswalk, category hierarchy and weights.

They are input tables, not code, so a new model version needs no code change.
Code columns are always read as declared text: inferring a type would turn
``0389`` into ``389`` and silently unmap the code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rafline.sources import tables

MAX_HCC = 177

CROSSWALK_SCHEMA = T.StructType(
    [
        T.StructField("icd9_code", T.StringType()),
        T.StructField("cc_category", T.IntegerType()),
    ]
)
HIERARCHY_SCHEMA = T.StructType(
    [
        T.StructField("parent_hcc", T.IntegerType()),
        T.StructField("excluded_hcc", T.IntegerType()),
    ]
)
WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("factor_code", T.StringType()),
        T.StructField("weight", T.DecimalType(18, 3)),
        T.StructField("model_type", T.StringType()),
        T.StructField("variable_code", T.StringType()),
    ]
)

SCHEMAS = {
    tables.ICD9_CROSSWALK: CROSSWALK_SCHEMA,
    tables.HCC_HIERARCHY: HIERARCHY_SCHEMA,
    tables.HCC_WEIGHTS: WEIGHTS_SCHEMA,
}


@dataclass(frozen=True)
class ReferenceTables:
    crosswalk: DataFrame
    hierarchy: DataFrame
    weights: DataFrame


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_reference_tables(spark: SparkSession, data_dir: str) -> ReferenceTables:
    """Load the lookups from Parquet tables, conformed to their declared types."""
    return ReferenceTables(
        crosswalk=conform(tables.read_table(spark, data_dir, tables.ICD9_CROSSWALK), CROSSWALK_SCHEMA),
        hierarchy=conform(tables.read_table(spark, data_dir, tables.HCC_HIERARCHY), HIERARCHY_SCHEMA),
        weights=conform(tables.read_table(spark, data_dir, tables.HCC_WEIGHTS), WEIGHTS_SCHEMA),
    )


def read_reference_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one lookup from CSV with a header, using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).option("header", True).csv(path)


def _summary(name: str, df: DataFrame, bad: F.Column, keys: list[str]) -> DataFrame:
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(bad).alias("bad"),
    )
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("bad_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_keys"),
    )


def validate_reference_tables(refs: ReferenceTables) -> DataFrame:
    """One row per lookup with its size, malformed rows and repeated keys.

    Crosswalk codes must be 3 to 5 characters of A-Z and 0-9 and categories
    lie in 1..177; hierarchy categories lie in 1..177 with parent different
    from child; weights need a weight, a model and a variable. Keys are the
    code, the (parent, child) pair and (model, variable).
    """

    def in_range(c: str) -> F.Column:
        return F.col(c).isNotNull() & F.col(c).between(1, MAX_HCC)

    def blank(c: str) -> F.Column:
        return F.col(c).isNull() | (F.trim(F.col(c)) == F.lit(""))

    crosswalk_bad = ~F.coalesce(F.col("icd9_code").rlike(r"^[A-Z0-9]{3,5}$"), F.lit(False)) | ~in_range(
        "cc_category"
    )
    hierarchy_bad = (
        ~in_range("parent_hcc")
        | ~in_range("excluded_hcc")
        | F.coalesce(F.col("parent_hcc") == F.col("excluded_hcc"), F.lit(False))
    )
    weights_bad = F.col("weight").isNull() | blank("model_type") | blank("variable_code")

    out = _summary(tables.ICD9_CROSSWALK, refs.crosswalk, crosswalk_bad, ["icd9_code"])
    out = out.unionByName(
        _summary(tables.HCC_HIERARCHY, refs.hierarchy, hierarchy_bad, ["parent_hcc", "excluded_hcc"])
    )
    out = out.unionByName(
        _summary(tables.HCC_WEIGHTS, refs.weights, weights_bad, ["model_type", "variable_code"])
    )
    return out.withColumn(
        "valid", (F.col("bad_rows") == 0) & (F.col("duplicate_keys") == 0)
    )


class InvalidReferenceTables(ValueError):
    pass


def require_valid(validation: DataFrame) -> dict[str, int]:
    """Stop when any lookup is invalid; otherwise return each lookup's row count.

    The result has one row per lookup, so collecting it is bounded. The row
    counts are the proven size bounds used to decide broadcasting.
    """
    rows = validation.collect()
    bad = [r.table_name for r in rows if not r.valid]
    if bad:
        raise InvalidReferenceTables(f"invalid lookup tables: {', '.join(sorted(bad))}")
    return {r.table_name: int(r.row_count) for r in rows}


# Model prefix of a coefficient name and the scoring model it denotes.
MODEL_PREFIXES = {"CE": "Community", "INS": "Institutional", "NE": "New_Enrollee"}


def coefficients_to_long(wide: DataFrame) -> DataFrame:
    """Reshape a coefficient sheet with one column per factor into the weight lookup.

    Each column becomes a row: ``factor_code`` is the column name, the text
    before its first underscore names the model and the rest is the
    variable. Every row of the sheet is unpivoted, so sheets for several
    model versions stack.
    """
    cols = list(wide.columns)
    long = wide.select(
        *[F.col(f"`{c}`").cast(T.DecimalType(18, 3)).alias(c) for c in cols]
    ).unpivot([], cols, "factor_code", "weight")
    prefix = F.substring_index("factor_code", "_", 1)
    models = F.create_map(*[x for k, v in MODEL_PREFIXES.items() for x in (F.lit(k), F.lit(v))])
    return long.select(
        "factor_code",
        "weight",
        models[prefix].alias("model_type"),
        F.expr("substr(factor_code, instr(factor_code, '_') + 1)").alias("variable_code"),
    )
