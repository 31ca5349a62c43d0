"""Edge cases and properties of the operators on small rows built here."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from rafline.functions import (
    age_band_indicator,
    clean_code,
    compact_date,
    demographic_cell,
    is_present,
    money,
    plain_int,
    route_model,
    sex_code,
)
from rafline.operators import conditions


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_dates_money_ints_and_keys(spark):
    df = one_col(spark, ["20080512", "20080230", "2008051", "", None, " 20080512", "20081301"])
    got = [r[0] for r in df.select(compact_date("v")).collect()]
    assert got == [dt.date(2008, 5, 12), None, None, None, None, None, None]
    df = one_col(spark, ["-20.00", "1,234.00", "", "1.005", None, "12"])
    assert [r[0] for r in df.select(money("v")).collect()] == [
        Decimal("-20.00"), None, None, Decimal("1.01"), None, Decimal("12.00")]
    df = one_col(spark, ["12", "", "x", "-3", " 4", None])
    assert [r[0] for r in df.select(plain_int("v")).collect()] == [12, None, None, -3, None, None]
    df = one_col(spark, ["", " ", None, "7"])
    assert [r[0] for r in df.select(is_present("v")).collect()] == [False, True, False, True]
    numeric = spark.createDataFrame([(20080512,)], "v long")
    assert numeric.select(compact_date("v")).first()[0] == dt.date(2008, 5, 12)


def test_codes_trim_spaces_only(spark):
    df = one_col(spark, [" v4511 ", "\t0389", "0389 ", None])
    assert [r[0] for r in df.select(clean_code("v")).collect()] == ["V4511", "\t0389", "0389", None]


def test_demographic_rules(spark):
    sexes = one_col(spark, ["2", "1", "0", "", None])
    assert [r[0] for r in sexes.select(sex_code("v")).collect()] == ["F", "M", "M", "M", "M"]
    months = spark.createDataFrame([(11,), (12,), (None,), (0,)], "v int")
    assert [r[0] for r in months.select(route_model("v")).collect()] == [
        "New_Enrollee", "Community", "Community", "New_Enrollee"]
    ages = spark.createDataFrame([(a,) for a in [0, 34, 35, 64, 65, 69, 94, 95, None, -1]], "v int")
    cells = [r[0] for r in ages.select(demographic_cell(F.lit("F"), "v")).collect()]
    assert cells == ["F0_34", "F0_34", "F35_44", "F60_64", "F65_69", "F65_69", "F90_94", "F95_GT", "F95_GT", "F95_GT"]


def test_model_age_bands_are_right_closed(spark):
    ages = spark.createDataFrame([(a,) for a in [0, 1, 65, 66, 85, 86, 200, 201, None]], "v int")
    first = [r[0] for r in ages.select(age_band_indicator("v", "0_64")).collect()]
    second = [r[0] for r in ages.select(age_band_indicator("v", "65_69")).collect()]
    top = [r[0] for r in ages.select(age_band_indicator("v", "85_plus")).collect()]
    assert first == [0, 1, 1, 0, 0, 0, 0, 0, 0]
    assert second == [0, 0, 0, 1, 0, 0, 0, 0, 0]
    assert top == [0, 0, 0, 0, 0, 1, 1, 0, 0]


def test_suppression_is_one_pass(spark):
    mapped = spark.createDataFrame(
        [("p", 2008, 1), ("p", 2008, 2), ("p", 2008, 3), ("q", 2008, 2), ("q", 2008, 3), ("q", 2008, 3)],
        "patient_id_hash string, claim_year int, cc_category int",
    )
    hierarchy = spark.createDataFrame([(1, 2), (2, 3)], "parent_hcc int, excluded_hcc int")
    got = {(r.patient_id_hash, r.cc_category): r.kept for r in conditions.patient_year_conditions(mapped, hierarchy, 2).collect()}
    assert got == {("p", 1): True, ("p", 2): False, ("p", 3): False, ("q", 2): True, ("q", 3): False}


def test_hierarchy_closure(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (2, 3), (5, 6), (6, 5)], "parent_hcc int, excluded_hcc int")
    got = {(r.parent_hcc, r.excluded_hcc): r.given for r in conditions.hierarchy_closure(edges).collect()}
    assert got == {(1, 2): True, (2, 3): True, (1, 3): False, (5, 6): True, (6, 5): True, (5, 5): False, (6, 6): False}


def _bronze(spark, rows):
    cols = ["DESYNPUF_ID", "CLM_ID", "CLM_FROM_DT", "CLM_THRU_DT", "CLM_PMT_AMT", "ICD9_DGNS_CD_1", "updated_at"]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y != 1]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_flags_are_spread_out_only_when_rows_are_written(spark):
    rows = [("a", 2008, 1, True), ("a", 2008, 177, False), ("b", 1900, 2, False)]
    found = conditions.condition_flags(spark.createDataFrame(rows, "patient_id_hash string, claim_year int, cc_category int, kept boolean"), kept_only=True)
    assert {r.patient_id_hash: sum(r[2:]) for r in found.collect()} == {"a": 1, "b": 0} and found.filter("hcc_1 = 1").count() == 1
    assert "pivot" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
