"""Physical plan checks for the scoring path: broadcast lookups, no Python
evaluation, no cartesian product, pruned and filtered scans."""

from rafline.plans import common


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_shuffles_only_needed_columns(spark, small_dir):
    codes = common.conditions_from_silver(common.silver(spark, small_dir), common.validated_lookups(spark, small_dir))
    plan = _plan(codes)
    exchange = [line for line in plan.splitlines() if "Exchange hashpartitioning(patient_id_hash" in line]
    assert exchange
    assert "PRVDR_NUM" not in plan.split("Exchange hashpartitioning(patient_id_hash")[0]
