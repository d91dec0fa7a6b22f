"""Access to the landing tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "landed_files",
    "emp_lines",
    "vendor_lines",
    "vendor_rules",
    "intake_requests",
    "run_files",
    "path_versions",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``{tables_dir}/{name}.parquet``; filters and projections applied
    later reach the Parquet scan through Catalyst."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
