"""The employee refresh: discover the raw zone, flag new files, curate new
processed rows, register the curated zone. Stages run in order and the
first failure stops the refresh (it propagates), so a failed flag stage
never leaves a half-curated zone behind.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import quality as q
from quayside.sources import catalog
from quayside.streaming.employee import CurateStream, FlagStream


CURATED_PARTITIONS = ("year", "month", "day", "run_id")


@dataclass
class RefreshLayout:
    """Where the refresh keeps its zones and state (all in shared storage)."""

    landing_root: str
    zone: str
    processed_root: str
    curated_root: str
    state_root: str
    raw_table: str = "employee_raw"
    curated_table: str = "employee_curated"


class RefreshFailed(RuntimeError):
    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"employee refresh stopped at stage '{stage}': {cause}")
        self.stage = stage


def refresh_employees(
    spark: SparkSession, layout: RefreshLayout, listing: DataFrame, as_of: dt.date = q.DEFAULT_AS_OF
) -> DataFrame:
    """Run all stages and return the curated table.

    ``listing`` maps landed paths to file ids (see FlagStream). Both the
    flag and the curate stage are availableNow streams with checkpoints, so
    each run takes only files not taken before. The curated table lists a
    partition for each day and batch.
    """
    raw_root = f"{layout.landing_root.rstrip('/')}/{layout.zone.strip('/')}"

    def stage(name, fn):
        try:
            return fn()
        except Exception as e:
            raise RefreshFailed(name, e) from e

    columns = stage("discover raw zone", lambda: catalog.discover_csv_zone(spark, raw_root))
    stage("register raw zone", lambda: catalog.register_csv_zone(spark, layout.raw_table, raw_root, columns))
    flag = FlagStream(
        spark, layout.landing_root, layout.zone, listing, f"{layout.state_root}/flag_checkpoint", layout.processed_root
    )
    stage("flag", flag.run)
    curate = CurateStream(
        spark, layout.processed_root, layout.curated_root, f"{layout.state_root}/curate_checkpoint", as_of
    )
    stage("curate", curate.run)
    stage(
        "register curated zone",
        lambda: catalog.register_parquet_zone(spark, layout.curated_table, layout.curated_root, CURATED_PARTITIONS),
    )
    return spark.table(layout.curated_table).select(*q.CURATED_COLUMNS)

