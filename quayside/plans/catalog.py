"""Catalog jobs: register the landing tables by name and read them back
through the locations the catalog resolves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.catalog import register_parquet_zone, resolve_location, scan_location
from quayside.sources.tables import LANDING_TABLES

TABLE_PREFIX = "landing_"


def register_landing_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """External catalog tables over the landing tables; returns their names."""
    names = []
    for t in LANDING_TABLES:
        name = f"{TABLE_PREFIX}{t}"
        register_parquet_zone(spark, name, f"{tables_dir.rstrip('/')}/{t}.parquet")
        names.append(name)
    return names


def resolve_catalog_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register each landing table, resolve its name to (location, format)
    and scan that location: one row per table with what the scan holds.

    The scans are unioned into one job; each contributes only a count.
    """
    scans = []
    for name in register_landing_tables(spark, tables_dir):
        location, provider = resolve_location(spark, name)
        scans.append(
            scan_location(spark, name).select(
                F.lit(name).alias("table_name"), F.lit(location).alias("location"), F.lit(provider).alias("provider")
            )
        )
    union = scans[0]
    for s in scans[1:]:
        union = union.unionByName(s)
    return union.groupBy("table_name", "location", "provider").agg(F.count(F.lit(1)).alias("rows"))
