"""Incremental employee runs driven by a bookmark of committed files.

The run log of the flag job (``run_files``) is the bookmark: a file counts as
done only when a ``SUCCEEDED`` run of ``emp_flag`` took it. Each incremental
run flags the rows of pending files, writes them under its own run directory,
and only then commits the files, so a crash in between replays the same run
id into the same directory instead of duplicating output.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import utc_date
from quayside.operators import incremental as inc
from quayside.operators import quality as q
from quayside.operators.files import VENDOR_ZONE
from quayside.operators.waits import long_silences
from quayside.operators.joins import bounded_broadcast
from quayside.plans.employee import ALL_FLAGS_PASS, EMPLOYEE_FLAGS_SQL, curated_rows_sql
from quayside.session import fresh_dir
from quayside.sinks.files import write_run, write_run_partitions
from quayside.sources.runs import PROCESSED_COLUMNS, read_parquet_or_none
from quayside.sources.tables import read_table

AS_OF = q.DEFAULT_AS_OF


def new_files_since_bookmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-zone files that no successful flag run has committed."""
    landed = read_table(spark, tables_dir, "landed_files")
    bookmarks = read_table(spark, tables_dir, "run_files")
    return inc.pending_files(inc.zone_candidates(landed), bookmarks).select(
        "file_id", "file_path", "modified_at"
    )


def overdue_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times when the employee zone or a vendor's folder stayed without a new
    file for far longer than usual there. No schedule has to be stated."""
    landed = read_table(spark, tables_dir, "landed_files")
    at = F.col("modified_at").alias("at")
    folder = F.regexp_extract("file_path", f"^({VENDOR_ZONE}[^/]+)/", 1).alias("sender")
    employees = inc.zone_candidates(landed).select(F.lit(inc.EMPLOYEE_ZONE.rstrip("/")).alias("sender"), at)
    events = employees.unionByName(landed.select(folder, at).where("sender != ''"))
    return long_silences(events, landed.agg(F.max(F.unix_micros("modified_at"))).first()[0] or 0)


def restart_pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a failed or stopped run took that no successful run committed."""
    return inc.restart_pending(read_table(spark, tables_dir, "run_files"))


def _pending_rows(rows: DataFrame, pending: DataFrame) -> DataFrame:
    # A semi join keeps every row of a pending file exactly once; the pending
    # list has one row per file, so it is broadcast behind the size check.
    return rows.join(bounded_broadcast(pending.select("file_id")), "file_id", "left_semi")


def empty_batch_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the next incremental run has rows to write.

    Counts are reduced per file before the join, so the listing joins one
    partial count per file.
    """
    pending = new_files_since_bookmark(spark, tables_dir).select("file_id")
    per_file = read_table(spark, tables_dir, "emp_lines").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = pending.join(per_file, "file_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("pending_files"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("pending_rows"),
    ).withColumn("writes_output", F.col("pending_rows") > 0)


@dataclass
class IncrementalRun:
    """What one incremental run did."""

    run_id: int
    output_path: str | None
    curated_path: str | None = None


class IncrementalFlagJob:
    """Flag only pending employee files; commit them after the output is written."""

    def __init__(self, spark: SparkSession, bookmarks: inc.BookmarkStore, processed_root: str):
        self.spark = spark
        self.bookmarks = bookmarks
        self.processed_root = processed_root

    def pending(self, landed: DataFrame) -> DataFrame:
        return inc.pending_files(inc.zone_candidates(landed), self.bookmarks.read())

    def run(
        self,
        landed: DataFrame,
        rows: DataFrame,
        curated_root: str | None = None,
        as_of: dt.date = AS_OF,
    ) -> IncrementalRun:
        run_id = self.bookmarks.next_run_id()
        pending = self.pending(landed).select("file_id").checkpoint()
        flagged = q.flag_employees(_pending_rows(rows, pending)).select(*PROCESSED_COLUMNS)
        output = curated = None
        if not flagged.isEmpty():
            output = write_run(flagged, self.processed_root, run_id)
            if curated_root is not None:
                curated = self._curate(output, curated_root, run_id, self._date_of_run(run_id, as_of))
        # Commit even when nothing was written, so empty files are not retaken.
        self.bookmarks.commit(run_id, pending)
        return IncrementalRun(run_id, output, curated)

    def _date_of_run(self, run_id: int, as_of: dt.date) -> dt.date:
        """The date a run was first curated for. A run repeated after a crash,
        maybe on another day, so writes to the same partition again."""
        path = f"{self.processed_root}/_dates/run_id={run_id}"
        saved = read_parquet_or_none(self.spark, path)
        if saved is None:
            self.spark.createDataFrame([(as_of,)], "as_of date").write.parquet(path)
            return as_of
        return saved.first()["as_of"]

    def _curate(self, run_dir: str, curated_root: str, run_id: int, as_of: dt.date) -> str | None:
        processed = self.spark.read.parquet(run_dir)
        curated = q.curate(q.filter_valid(processed), as_of).withColumn(
            "run_id", F.lit(run_id).cast("bigint")
        )
        if curated.isEmpty():
            return None
        write_run_partitions(curated, curated_root)
        d = as_of
        return f"{curated_root}/year={d.year}/month={d.month}/day={d.day}/run_id={run_id}"


def _job(spark: SparkSession, tables_dir: str) -> IncrementalFlagJob:
    bookmarks = inc.BookmarkStore(spark, fresh_dir(spark, "bookmarks"))
    bookmarks.seed(read_table(spark, tables_dir, "run_files"))
    return IncrementalFlagJob(spark, bookmarks, fresh_dir(spark, "processed"))


def emp_flag_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental flag run over the files pending in the run log."""
    job = _job(spark, tables_dir)
    done = job.run(read_table(spark, tables_dir, "landed_files"), read_table(spark, tables_dir, "emp_lines"))
    if done.output_path is None:
        return spark.createDataFrame([], q.flag_employees(read_table(spark, tables_dir, "emp_lines")).schema)
    return spark.read.parquet(done.output_path).select(*PROCESSED_COLUMNS)


def emp_curate_incremental(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One incremental run: flag pending files, curate that run's valid rows
    into the processing date's partition, then commit."""
    job = _job(spark, tables_dir)
    curated_root = fresh_dir(spark, "curated")
    done = job.run(
        read_table(spark, tables_dir, "landed_files"),
        read_table(spark, tables_dir, "emp_lines"),
        curated_root=curated_root,
        as_of=as_of,
    )
    if done.curated_path is None:
        return q.curate(read_table(spark, tables_dir, "emp_lines"), as_of).limit(0)
    return spark.read.parquet(curated_root).where(F.col("run_id") == done.run_id).select(*q.CURATED_COLUMNS)


# --- reference SQL -------------------------------------------------------------
# DuckDB statements over the landing tables that state what the queries above
# return; the tests compare each query with its statement.

PENDING_FILES_SQL = """
SELECT file_id, file_path, modified_at FROM landed_files
WHERE starts_with(file_path, 'landing/emp/')
  AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '_')
  AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '.')
  AND file_id NOT IN (SELECT file_id FROM run_files WHERE job_name = 'emp_flag' AND run_state = 'SUCCEEDED')
"""

RESTART_PENDING_SQL = """
SELECT file_id, max(run_id) AS last_run_id, arg_max(run_state, run_id) AS last_state,
       count(DISTINCT run_id) AS attempts
FROM run_files WHERE job_name = 'emp_flag'
GROUP BY file_id
HAVING sum(CASE WHEN run_state = 'SUCCEEDED' THEN 1 ELSE 0 END) = 0
   AND sum(CASE WHEN run_state IN ('FAILED', 'STOPPED') THEN 1 ELSE 0 END) > 0
"""

PENDING_BATCH_SIZE_SQL = f"""
SELECT count(*) AS pending_files, CAST(coalesce(sum(n), 0) AS BIGINT) AS pending_rows,
       coalesce(sum(n), 0) > 0 AS writes_output
FROM ({PENDING_FILES_SQL}) p
LEFT JOIN (SELECT file_id, count(*) AS n FROM emp_lines GROUP BY file_id) e USING (file_id)
"""

PENDING_FLAGGED_ROWS_SQL = f"""
SELECT * FROM ({EMPLOYEE_FLAGS_SQL}) WHERE file_id IN (SELECT file_id FROM ({PENDING_FILES_SQL}))
"""

PENDING_CURATED_ROWS_SQL = curated_rows_sql(
    "2025-05-26",
    f"SELECT file_id, emp_id, emp_name, dob, email, salary FROM ({PENDING_FLAGGED_ROWS_SQL}) WHERE {ALL_FLAGS_PASS}",
)


def emp_freshness_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day, how long employee files waited for a successful flag
    run, and how many still wait."""
    files = inc.zone_candidates(read_table(spark, tables_dir, "landed_files")).select("file_id", "modified_at")
    commits = (
        read_table(spark, tables_dir, "run_files")
        .where((F.col("job_name") == inc.FLAG_JOB) & (F.col("run_state") == inc.SUCCEEDED))
        .groupBy("file_id")
        .agg(F.min("ended_at").alias("committed_at"), F.lit(True).alias("done"))
    )
    hours = (F.unix_micros("committed_at") - F.unix_micros("modified_at")) / 3_600_000_000
    return (
        files.join(commits, "file_id", "left")
        .groupBy(utc_date(F.col("modified_at")).alias("landed_date"))
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.count("done").alias("committed"),
            F.count_if(F.col("done").isNull()).alias("waiting"),
            F.avg(hours).alias("average_wait_hours"),
            F.max(hours).alias("longest_wait_hours"),
        )
    )


DAILY_FRESHNESS_SQL = """
WITH files AS (
  SELECT file_id, modified_at FROM landed_files
  WHERE starts_with(file_path, 'landing/emp/') AND regexp_extract(file_path, '[^/]*$') NOT SIMILAR TO '[_.].*'),
commits AS (
  SELECT file_id, min(ended_at) AS committed_at FROM run_files
  WHERE job_name = 'emp_flag' AND run_state = 'SUCCEEDED' GROUP BY file_id),
waits AS (
  SELECT CAST(f.modified_at AS DATE) AS landed_date, c.file_id AS done,
         (epoch_us(c.committed_at) - epoch_us(f.modified_at)) / 3600000000.0 AS hours
  FROM files f LEFT JOIN commits c USING (file_id))
SELECT landed_date, count(*) AS file_count, count(done) AS committed, count(*) - count(done) AS waiting,
       avg(hours) AS average_wait_hours, max(hours) AS longest_wait_hours
FROM waits GROUP BY landed_date
"""
