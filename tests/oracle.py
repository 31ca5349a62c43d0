"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "claim_feed",
    "claim_pages",
    "beneficiary_summary",
    "icd9_crosswalk",
    "hcc_hierarchy",
    "hcc_weights",
)


def duck_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"create view {t} as select * from read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, float):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    lowered = {c.lower(): c for c in df.columns}
    out = [tuple(_norm(v) for v in row) for row in df[[lowered[c.lower()] for c in cols]].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: dict[str, float] | None = None, keys: list[str] | None = None) -> list[str]:
    """Differences between two results as multisets of rows (empty when equal).

    ``rel`` gives a relative tolerance per column (default 1e-9); ``keys``
    pairs rows by key columns instead of by sorting whole rows, needed when
    a column may differ within tolerance.
    """
    rel = rel or {}
    cols = [c for c in spark_pdf.columns]
    missing = {c.lower() for c in cols} ^ {c.lower() for c in duck_pdf.columns}
    if missing:
        return [f"column sets differ: {sorted(missing)}"]
    if len(spark_pdf) != len(duck_pdf):
        return [f"row counts differ: spark {len(spark_pdf)} sql {len(duck_pdf)}"]
    if keys:
        order = keys + [c for c in cols if c not in keys]
    else:
        order = cols
    a, b = _rows(spark_pdf, order), _rows(duck_pdf, order)
    problems = []
    for ra, rb in zip(a, b):
        for c, x, y in zip(order, ra, rb):
            if not _close(x, y, rel.get(c, 1e-9)):
                problems.append(f"{c}: spark {x!r} sql {y!r} in row {ra[:3]}")
                break
        if len(problems) >= 5:
            break
    return problems
