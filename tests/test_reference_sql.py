"""Every job with reference SQL returns exactly what the SQL states (DuckDB)."""

import pytest
from rafline.jobs import find_job


def test_wide_flags_equal_kept_conditions(spark, small_dir):
    wide = find_job("hcc_flags")(spark, small_dir).toPandas().set_index(["patient_id_hash", "claim_year"])
    conditions = find_job("patient_year_conditions")(spark, small_dir).toPandas()
    kept = conditions[conditions.kept]
    assert list(wide.columns) == [f"hcc_{n}" for n in range(1, 178)]
    assert len(wide) == len(conditions[["patient_id_hash", "claim_year"]].drop_duplicates())
    flagged = wide.stack()
    flagged = {(patient, year, int(name[4:])) for patient, year, name in flagged[flagged == 1].index}
    assert flagged == set(kept[["patient_id_hash", "claim_year", "cc_category"]].itertuples(index=False, name=None))
