"""Scalar column expressions for raw claim and beneficiary values.

Raw feed values are text. Missing values arrive as ``""`` and dirty values
(short dates, thousands separators, impossible days) must become NULL rather
than fail the job, so every parser uses a ``try_`` form and works with ANSI
mode left on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive age bands of the CMS-HCC demographic cells, lowest first. Any age
# outside them (including NULL and negative ages) falls into "95_GT".
DEMOGRAPHIC_BANDS = (
    (0, 34, "0_34"),
    (35, 44, "35_44"),
    (45, 54, "45_54"),
    (55, 59, "55_59"),
    (60, 64, "60_64"),
    (65, 69, "65_69"),
    (70, 74, "70_74"),
    (75, 79, "75_79"),
    (80, 84, "80_84"),
    (85, 89, "85_89"),
    (90, 94, "90_94"),
)
TOP_DEMOGRAPHIC_BAND = "95_GT"

# Age bands of the readmission model: right-closed intervals on these edges,
# (0, 65], (65, 70], ..., (85, 200], with these labels in the same order.
AGE_BAND_EDGES = (0, 65, 70, 75, 80, 85, 200)
AGE_BAND_LABELS = ("0_64", "65_69", "70_74", "75_79", "80_84", "85_plus")

_EIGHT_DIGITS = r"^[0-9]{8}$"
_PLAIN_INT = r"^-?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: Column | str) -> Column:
    """True when a key is neither NULL nor the empty string.

    Whitespace-only keys pass on purpose: the gate counts blank keys, it does
    not clean them. The value is compared as text so numeric keys work too.
    """
    text = _col(c).cast("string")
    return text.isNotNull() & (text != F.lit(""))


def compact_date(c: Column | str) -> Column:
    """Parse ``yyyyMMdd`` text (or a number) into a date; anything else is NULL.

    Only exactly eight digits naming a real calendar day parse, so ``""``,
    7-digit values and February 31 all give NULL.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(_EIGHT_DIGITS), F.try_to_date(text, "yyyyMMdd"))


def money(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Cast amount text to an exact decimal; malformed amounts become NULL."""
    return _col(c).cast("string").try_cast(f"decimal({precision},{scale})")


def plain_int(c: Column | str) -> Column:
    """Text as an integer when it is a plain (optionally negative) integer."""
    text = _col(c).cast("string")
    return F.when(text.rlike(_PLAIN_INT), text.try_cast("int"))


def clean_code(c: Column | str) -> Column:
    """Upper-case and trim a diagnosis or procedure code.

    Only spaces are trimmed; tabs and lost leading zeros are left alone, so
    such codes keep failing the exact crosswalk match and stay visible.
    """
    return F.trim(F.upper(_col(c)))


def pseudonym(c: Column | str, salt: str) -> Column:
    """Lowercase hex SHA-256 of the id followed directly by the salt.

    Claims and beneficiaries must use this one expression and one salt, or the
    patient-level joins between them silently stop matching.
    """
    if salt is None:
        raise ValueError("a pseudonymization salt is required")
    return F.sha2(F.concat(_col(c).cast("string"), F.lit(salt)), 256)


def sex_code(c: Column | str) -> Column:
    """'F' for the source code '2'; every other value, NULL included, is 'M'."""
    return F.when(_col(c) == F.lit("2"), F.lit("F")).otherwise(F.lit("M"))


def route_model(months: Column | str, min_months: int = 12) -> Column:
    """Scoring model of a member-year: fewer coverage months means new enrollee."""
    return (
        F.when(_col(months) < F.lit(min_months), F.lit("New_Enrollee"))
        .otherwise(F.lit("Community"))
    )


def demographic_cell(sex: Column | str, age: Column | str) -> Column:
    """Sex followed by the inclusive age band, e.g. ``F70_74`` or ``M95_GT``."""
    age_c = _col(age)
    band = None
    for lo, hi, label in DEMOGRAPHIC_BANDS:
        cond = age_c.between(lo, hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    band = band.otherwise(F.lit(TOP_DEMOGRAPHIC_BAND))
    return F.concat(_col(sex), band)


def age_band_indicator(age: Column | str, label: str) -> Column:
    """1 when the age falls in the right-closed model band ``label``, else 0."""
    i = AGE_BAND_LABELS.index(label)
    lo, hi = AGE_BAND_EDGES[i], AGE_BAND_EDGES[i + 1]
    age_c = _col(age)
    return F.when((age_c > F.lit(lo)) & (age_c <= F.lit(hi)), F.lit(1)).otherwise(F.lit(0))
