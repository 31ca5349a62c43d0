"""Find a job by name and run it from the command line.

    python -m rafline.jobs patient_risk_scores /data/landed --show 20

Jobs live in the ``rafline.plans`` modules as functions of
``(spark, data_dir)``; the job name is the function name.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable

PLAN_MODULES = ("risk", "reports", "checks", "readmission", "model", "ingest", "refresh", "care")


def find_job(name: str) -> Callable:
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"rafline.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise KeyError(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    from pyspark.sql import SparkSession

    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("data_dir", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rafline-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
