"""Run one job from the command line and write its result as Parquet.

    python -m quayside --list
    python -m quayside JOB TABLES_DIR OUTPUT_DIR [--as-of YYYY-MM-DD]

``TABLES_DIR`` holds the landing tables; the job's own working files go
below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from quayside.plans import catalog, employee, incremental, profiles, vendor

PLAN_MODULES = (employee, incremental, profiles, vendor, catalog)


def jobs() -> dict:
    """Every public (spark, tables_dir) function of the plan modules."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quayside", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--as-of", help="processing date for curation jobs (YYYY-MM-DD)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir or not args.output_dir:
        parser.error("give a listed job, the tables folder and an output folder")
    fn = available[args.job]
    spark = SparkSession.builder.appName(f"quayside-{args.job}").getOrCreate()
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = dt.date.fromisoformat(args.as_of)
    fn(spark, args.tables_dir, **kwargs).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
