"""Feed pages and lookups in the forms in which other jobs store them."""

import datetime
import os
import re

from rafline.operators.conditions import hierarchy_closure
from rafline.operators.scoring import category_weights
from rafline.plans import common, reports


def test_only_the_exact_variable_weighs_a_category(spark):
    weights = spark.createDataFrame([("HCC8", 1.0, "Community"), ("HCC08", 2.0, "Community")], "variable_code string, weight double, model_type string")
    assert [tuple(r) for r in category_weights(weights).collect()] == [(8, 1.0)]


def test_closure_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 40)], "parent_hcc int, excluded_hcc int")
    assert hierarchy_closure(chain).count() == 40 * 39 // 2


def test_reports_scan_only_the_columns_they_need(spark, small_dir):
    for report in (reports.claims_by_year(spark, small_dir), common.silver(spark, small_dir).select("claim_year")):
        plan = report._jdf.queryExecution().executedPlan().toString()
        scanned = re.search(r"ReadSchema: struct<([^>]*)", plan)[1]
        assert "HCPCS_CD" not in scanned and "PRVDR_NUM" not in scanned
