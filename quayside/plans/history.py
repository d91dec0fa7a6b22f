"""Employee jobs over all past deliveries: histories, backfills and the
recovery of rows rejected for the way their birth date is written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import date_in_format, format_of, iso_date, utc_date
from quayside.functions.text import parse_decimal
from quayside.operators import quality as q
from quayside.operators.joins import bounded_broadcast
from quayside.operators.record_links import probable_links
from quayside.operators.timeline import versions
from quayside.plans.employee import (
    EMPLOYEE_FLAGS_SQL,
    SALARY_NUMBER,
    VALID_EMPLOYEE_ROWS_SQL,
    flagged_rows,
)
from quayside.session import fresh_dir
from quayside.sinks.files import empty_partition, write_run, write_run_partitions
from quayside.sources.runs import read_parquet_or_none
from quayside.sources.tables import read_table

#: Ways in which senders write birth dates besides yyyy-MM-dd.
RECOVERED_FORMATS = ("dd-MM-yyyy", "yyyy/MM/dd", "dd-MMM-yyyy")


def _landed_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of listed files with the time each file landed."""
    landed = read_table(spark, tables_dir, "landed_files").select("file_id", "modified_at")
    return q.filter_valid(flagged_rows(spark, tables_dir)).join(bounded_broadcast(landed), "file_id")


# --- history -------------------------------------------------------------------

def delivered_states(valid: DataFrame) -> DataFrame:
    """One state (name, birth date, salary) per employee id and delivery: the
    least of the id's rows there."""
    # Adding 0.0 turns -0.0 into 0.0, so that the two are one state.
    salary = parse_decimal(F.col("salary")) + F.lit(0.0)
    state = F.struct(
        F.col("emp_name").alias("employee_name"), iso_date(F.col("dob")).alias("date_of_birth"), salary.alias("salary")
    )
    return valid.where("emp_id is not null").groupBy(
        F.col("emp_id").alias("employee_id"), "file_id", "modified_at"
    ).agg(F.min(state).alias("state"))


def load_history(spark: SparkSession, root: str, states: DataFrame, load_id: int) -> DataFrame:
    """Add a load of deliveries to the history table below ``root`` and return
    the table: one row per version of an employee, closed when the next began.

    The delivered states are kept beside the history, so deliveries may come
    in any order and any number of loads. A repeated load replaces itself.
    """
    write_run(states, f"{root}/states", load_id)
    known = spark.read.parquet(f"{root}/states").drop("run_id").dropDuplicates(["employee_id", "file_id"])
    history = versions(known, "employee_id", "modified_at", "file_id", "state")
    path = write_run(
        history.select("employee_id", "version", "state.*", "valid_from", "valid_to"), f"{root}/history", load_id
    )
    return spark.read.parquet(path)


def emp_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of every employee id, loaded as two runs would: first the
    older half of the deliveries, then the newer half."""
    states = delivered_states(_landed_valid_rows(spark, tables_dir)).checkpoint()
    landed_at = F.unix_micros("modified_at")
    cut = read_table(spark, tables_dir, "landed_files").agg(F.percentile_approx(landed_at, 0.5)).first()[0] or 0
    root = fresh_dir(spark, "employee_history")
    load_history(spark, root, states.where(landed_at <= cut), 1)
    return load_history(spark, root, states.where(landed_at > cut), 2)


def current_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, birth date and mail address that each employee id has now. Of
    several addresses, the first in binary order counts."""
    addresses = q.filter_valid(flagged_rows(spark, tables_dir)).groupBy(F.col("emp_id").alias("employee_id")).agg(
        F.min(F.lower("email")).alias("email")
    )
    latest = emp_history_job(spark, tables_dir).where("valid_to is null")
    return latest.select("employee_id", "employee_name", "date_of_birth").join(addresses, "employee_id", "left")


def employee_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of employee ids that are probably one person."""
    return probable_links(current_employees(spark, tables_dir))


# --- backfill ------------------------------------------------------------------

def backfill(valid: DataFrame, curated_root: str, landed: DataFrame | None = None) -> None:
    """Curate valid rows as of the day their file landed, each day in its own
    partition. The days present are replaced, others stay as they are.

    ``landed`` lists the files of the backfill (modified_at). A day on which
    files landed but that has no valid row is left empty.
    """
    curated = q.curate(valid, utc_date(F.col("modified_at")))
    days = ("year", "month", "day")
    # Rebalancing gathers a day in few files and splits a day that is large.
    write_run_partitions(curated.hint("rebalance", *[F.col(c) for c in days]), curated_root, days)
    held = read_parquet_or_none(valid.sparkSession, curated_root)
    if landed is None or held is None:
        return
    day = utc_date(F.col("modified_at"))
    covered = landed.select(F.year(day).alias("year"), F.month(day).alias("month"), F.day(day).alias("day")).distinct()
    without_rows = covered.join(curated.select(*days).distinct(), list(days), "left_anti")
    # At most one row per calendar day.
    for r in held.select(*days).distinct().join(without_rows, list(days), "left_semi").collect():
        empty_partition(held.drop(*days), curated_root, {c: r[c] for c in days})


def emp_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated zone rebuilt from all past deliveries."""
    curated_root = fresh_dir(spark, "backfill")
    valid = _landed_valid_rows(spark, tables_dir)
    backfill(valid, curated_root, read_table(spark, tables_dir, "landed_files"))
    built = read_parquet_or_none(spark, curated_root)
    if built is None:
        return q.curate(valid, utc_date(F.col("modified_at"))).limit(0)
    return built.select(*q.CURATED_COLUMNS)


# --- recovery of birth dates -----------------------------------------------------

def recover_dates(
    flagged: DataFrame, curated_root: str, quarantine_root: str, run_id: int, as_of: dt.date = q.DEFAULT_AS_OF
) -> None:
    """Add rows rejected only for the format of their birth date to the
    curated zone, with the format found; write all other rejected rows to
    quarantine. Both go to folders of this run, which a repeat replaces."""
    only_date_failed = (F.col(q.NULL_FLAG) == 1) & (F.col(q.CHAR_FLAG) == 1) & (F.col(q.DATE_FLAG) == 0)
    found = F.when(only_date_failed, format_of(F.col("dob"), RECOVERED_FORMATS))
    rejected = q.filter_rejected(flagged).withColumn("source_format", found)
    date = F.coalesce(
        *[F.when(F.col("source_format") == f, date_in_format(F.col("dob"), f)) for f in RECOVERED_FORMATS]
    )
    recovered = rejected.where("source_format is not null").withColumn("dob", date.cast("string"))
    curated = q.curate(recovered, as_of, keep=("source_format",)).withColumn("run_id", F.lit(run_id))
    write_run_partitions(curated, curated_root)
    write_run(rejected.where("source_format is null").drop("source_format"), quarantine_root, run_id)


def emp_recover_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate the valid rows, then recover rejected ones into the same zone
    and return those."""
    flagged = flagged_rows(spark, tables_dir)
    root = fresh_dir(spark, "recovered")
    valid = q.curate(q.filter_valid(flagged), q.DEFAULT_AS_OF).withColumn("run_id", F.lit(1))
    write_run_partitions(valid, f"{root}/curated")
    recover_dates(flagged, f"{root}/curated", f"{root}/quarantine", 2)
    columns = (*q.CURATED_COLUMNS, "source_format")
    added = read_parquet_or_none(spark, f"{root}/curated/*/*/*/run_id=2", base_path=f"{root}/curated")
    if added is None:
        return valid.withColumn("source_format", F.lit("")).select(*columns).limit(0)
    return added.select(*columns)


# --- reference SQL -------------------------------------------------------------
# DuckDB statements over the landing tables that state what the queries above
# return; the tests compare each query with its statement.

EMPLOYEE_VERSIONS_SQL = f"""
WITH states AS (
  SELECT v.emp_id AS employee_id, l.file_id, l.modified_at,
         min({{'n': v.emp_name, 'd': CAST(v.dob AS DATE), 's': coalesce({SALARY_NUMBER} + 0.0, '-infinity')}}) AS s
  FROM ({VALID_EMPLOYEE_ROWS_SQL}) v JOIN landed_files l USING (file_id)
  WHERE v.emp_id IS NOT NULL GROUP BY 1, 2, 3),
changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY employee_id ORDER BY modified_at, file_id)
  QUALIFY row_number() OVER w = 1 OR s IS DISTINCT FROM lag(s) OVER w)
SELECT employee_id, CAST(row_number() OVER w AS INTEGER) AS version, s.n AS employee_name, s.d AS date_of_birth,
       nullif(s.s, '-infinity') AS salary, modified_at AS valid_from, lead(modified_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY employee_id ORDER BY modified_at, file_id)
"""

BACKFILLED_ROWS_SQL = f"""
SELECT emp_id AS employee_id, emp_name AS employee_name, CAST(dob AS DATE) AS date_of_birth,
       {SALARY_NUMBER} AS salary, landed AS processed_date,
       CAST(trunc(date_diff('day', CAST(dob AS DATE), landed) / 365.25) AS INTEGER) AS age,
       CAST(year(landed) AS INTEGER) AS year, CAST(month(landed) AS INTEGER) AS month,
       CAST(day(landed) AS INTEGER) AS day
FROM ({VALID_EMPLOYEE_ROWS_SQL})
JOIN (SELECT file_id, CAST(timezone('UTC', modified_at) AS DATE) AS landed FROM landed_files) USING (file_id)
"""

RECOVERED_ROWS_SQL = f"""
WITH rejected AS (
  SELECT *, CASE WHEN regexp_full_match(dob, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN 'dd-MM-yyyy'
                 WHEN regexp_full_match(dob, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN 'yyyy/MM/dd'
                 WHEN regexp_full_match(dob, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN 'dd-MMM-yyyy' END AS source_format
  FROM ({EMPLOYEE_FLAGS_SQL})
  WHERE emp_name_null_check_flag = 1 AND emp_name_char_check_flag = 1 AND dob_date_check_flag = 0),
dated AS (
  SELECT *, CAST(CASE source_format WHEN 'dd-MM-yyyy' THEN try_strptime(dob, '%d-%m-%Y')
                                    WHEN 'yyyy/MM/dd' THEN try_strptime(dob, '%Y/%m/%d')
                                    WHEN 'dd-MMM-yyyy' THEN try_strptime(dob, '%d-%b-%Y') END AS DATE) AS born
  FROM rejected)
SELECT emp_id AS employee_id, emp_name AS employee_name, born AS date_of_birth, {SALARY_NUMBER} AS salary,
       DATE '2025-05-26' AS processed_date,
       CAST(trunc(date_diff('day', born, DATE '2025-05-26') / 365.25) AS INTEGER) AS age,
       2025 AS year, 5 AS month, 26 AS day, source_format
FROM dated WHERE born IS NOT NULL
"""
