"""Bookmarks: which inputs earlier runs of a job committed.

A bookmark table has one row per (run_id, input) with the run's final state.
Only ``SUCCEEDED`` rows count as committed; inputs taken by ``FAILED`` or
``STOPPED`` runs are taken again. A job writes its output first and commits
afterwards, and the next run id is derived from the committed state, so a
crash between the two replays the same run id into the same directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quayside.functions.text import file_name
from quayside.sources.runs import read_parquet_or_none

SUCCEEDED = "SUCCEEDED"
RETRY_STATES = ("FAILED", "STOPPED")
FLAG_JOB = "emp_flag"
EMPLOYEE_ZONE = "landing/emp/"

BOOKMARK_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("job_name", StringType()),
        StructField("file_id", LongType()),
        StructField("run_state", StringType()),
        StructField("ended_at", TimestampType()),
    ]
)


def zone_candidates(landed: DataFrame, zone: str = EMPLOYEE_ZONE) -> DataFrame:
    """Objects of a zone that a job takes: names starting '_' or '.' are skipped."""
    name = file_name(F.col("file_path"))
    return landed.where(
        F.col("file_path").startswith(zone) & ~name.startswith("_") & ~name.startswith(".")
    )


def committed(bookmarks: DataFrame, job_name: str = FLAG_JOB) -> DataFrame:
    return (
        bookmarks.where((F.col("job_name") == job_name) & (F.col("run_state") == SUCCEEDED))
        .select("file_id")
        .distinct()
    )


def pending_files(candidates: DataFrame, bookmarks: DataFrame, job_name: str = FLAG_JOB) -> DataFrame:
    """Candidates no successful run committed (anti join on file_id)."""
    return candidates.join(committed(bookmarks, job_name), "file_id", "left_anti")


def restart_pending(bookmarks: DataFrame, job_name: str = FLAG_JOB) -> DataFrame:
    """Files taken by a failed or stopped run and by no successful one."""
    state = F.col("run_state")
    per_file = (
        bookmarks.where(F.col("job_name") == job_name)
        .groupBy("file_id")
        .agg(
            F.max(F.when(state == SUCCEEDED, 1).otherwise(0)).alias("ok"),
            F.max(F.when(state.isin(*RETRY_STATES), 1).otherwise(0)).alias("retry"),
            F.max_by(F.struct("run_id", "run_state"), F.col("run_id")).alias("last"),
            F.count_distinct("run_id").alias("attempts"),
        )
    )
    return per_file.where((F.col("ok") == 0) & (F.col("retry") == 1)).select(
        "file_id",
        F.col("last.run_id").alias("last_run_id"),
        F.col("last.run_state").alias("last_state"),
        F.col("attempts").cast("bigint"),
    )


class BookmarkStore:
    """A bookmark table kept as Parquet in a shared folder, appended per commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        df = read_parquet_or_none(self.spark, self.path)
        if df is None:
            return self.spark.createDataFrame([], BOOKMARK_SCHEMA)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in BOOKMARK_SCHEMA.fields])

    def seed(self, history: DataFrame) -> None:
        """Start from an existing history of runs (e.g. a scheduler's run log)."""
        history.select(*[F.col(f.name).cast(f.dataType) for f in BOOKMARK_SCHEMA.fields]).write.mode(
            "append"
        ).parquet(self.path)

    def next_run_id(self) -> int:
        top = self.read().agg(F.max("run_id")).first()[0]
        return 1 if top is None else int(top) + 1

    def commit(self, run_id: int, files: DataFrame, job_name: str = FLAG_JOB) -> None:
        """Record the run's files as committed; call only after its output is written."""
        files.select(
            F.lit(run_id).cast("bigint").alias("run_id"),
            F.lit(job_name).alias("job_name"),
            F.col("file_id").cast("bigint"),
            F.lit(SUCCEEDED).alias("run_state"),
            F.current_timestamp().alias("ended_at"),
        ).write.mode("append").parquet(self.path)
