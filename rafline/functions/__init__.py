"""Column expressions shared by the operators.

Every function here returns a ``pyspark.sql.Column`` built from built-in
functions only, so each stays inside whole-stage code generation.
"""

from rafline.functions.columns import (
    AGE_BAND_EDGES,
    AGE_BAND_LABELS,
    DEMOGRAPHIC_BANDS,
    age_band_indicator,
    clean_code,
    compact_date,
    demographic_cell,
    is_present,
    money,
    plain_int,
    pseudonym,
    route_model,
    sex_code,
)

__all__ = [
    "AGE_BAND_EDGES",
    "AGE_BAND_LABELS",
    "DEMOGRAPHIC_BANDS",
    "age_band_indicator",
    "clean_code",
    "compact_date",
    "demographic_cell",
    "is_present",
    "money",
    "plain_int",
    "pseudonym",
    "route_model",
    "sex_code",
]
