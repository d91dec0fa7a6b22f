"""Employee jobs: quality flags, quarantine, curation and the quality reports.

Every public function takes ``(spark, tables_dir)``, where ``tables_dir``
holds the landing tables as Parquet, and returns a DataFrame. Jobs that write
put their files in a fresh folder under ``spark.checkpoint.dir`` and return
what they read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import iso_date, utc_date
from quayside.functions.text import parse_decimal
from quayside.operators import quality as q
from quayside.session import fresh_dir
from quayside.sinks.files import append_partitioned, run_path, write_run, write_run_partitions
from quayside.sources.runs import PROCESSED_COLUMNS, read_processed_runs
from quayside.sources.tables import read_table
from quayside.streaming.employee import CurateStream

AS_OF = q.DEFAULT_AS_OF
INPUT_COLUMNS = ("file_id",) + q.EMPLOYEE_COLUMNS


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "emp_lines").select(*INPUT_COLUMNS)


def flagged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row with its three quality flags."""
    return q.flag_employees(_rows(spark, tables_dir))


# --- single checks -----------------------------------------------------------

def flag_null_emp_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag rows whose name is NULL or empty (0), others 1."""
    return q.flag_null(_rows(spark, tables_dir), "emp_name")


def flag_pattern_emp_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag names holding anything but ASCII letters and spaces (0); NULL passes."""
    return q.flag_pattern(_rows(spark, tables_dir), "emp_name", q.NAME_PATTERN)


def flag_date_dob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag birth dates that are not real yyyy-MM-dd dates (0); NULL fails."""
    return q.flag_date_format(_rows(spark, tables_dir), "dob", q.DOB_FORMAT)


def filter_valid_emp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input rows passing all three flags, columns unchanged."""
    return q.filter_valid(flagged_rows(spark, tables_dir)).select(*INPUT_COLUMNS)


def rejected_emp_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: rows failing any flag, with the flags, written apart from
    the curated zone and read back."""
    rejected = q.filter_rejected(flagged_rows(spark, tables_dir))
    path = fresh_dir(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*PROCESSED_COLUMNS)


# --- curation steps ----------------------------------------------------------

def project_curated_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated names of the kept text columns, for every row."""
    return _rows(spark, tables_dir).select(
        F.col("emp_id").cast("string").alias("employee_id"),
        F.col("emp_name").alias("employee_name"),
    )


def optional_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary text as a number, NULL when absent or not a number."""
    return _rows(spark, tables_dir).select(
        "file_id", "emp_id", parse_decimal(F.col("salary")).alias("salary_value")
    )


def parse_dob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth date text as a date, NULL unless a real yyyy-MM-dd date."""
    return _rows(spark, tables_dir).select(
        "file_id", "emp_id", "dob", iso_date(F.col("dob")).alias("date_of_birth")
    )


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.filter_valid(flagged_rows(spark, tables_dir))


def stamp_processed_date(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each valid row stamped with the run's processing date."""
    return _valid(spark, tables_dir).select(
        "file_id", "emp_id", q.as_of_literal(as_of).alias("processed_date")
    )


def derive_age(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Age in whole 365.25-day years on the processing date, per valid row."""
    dob = iso_date(F.col("dob"))
    return _valid(spark, tables_dir).select(
        "file_id",
        "emp_id",
        dob.alias("date_of_birth"),
        q.age_years(dob, q.as_of_literal(as_of)).alias("age"),
    )


def derive_partition_columns(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Rows per (year, month, day) partition of the processing date."""
    curated = q.curate(_valid(spark, tables_dir), as_of)
    return curated.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))


# --- jobs --------------------------------------------------------------------

def run_flag_job(flagged: DataFrame, processed_root: str, run_id: int | str) -> str | None:
    """Write one run's flagged rows; nothing (and no directory) when empty."""
    if flagged.isEmpty():
        return None
    return write_run(flagged.select(*PROCESSED_COLUMNS), processed_root, run_id)


def run_curate_job(
    spark: SparkSession,
    processed_root: str,
    curated_root: str,
    as_of: dt.date | str = AS_OF,
    run_paths: list[str] | None = None,
) -> bool:
    """Read processed runs (all, or the given ones), keep valid rows, curate
    and add them under the processing date's partition, one ``run_id``
    sub-folder per processed run. Each run's sub-folder is replaced on
    replay (dynamic partition overwrite) and other runs, of the same day or
    earlier days, are never touched. Returns whether anything was written."""
    processed = read_processed_runs(spark, processed_root, run_paths)
    curated = q.curate(q.filter_valid(processed), as_of, keep=("run_id",))
    if curated.isEmpty():
        return False
    write_run_partitions(curated, curated_root)
    return True


def flag_delivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag every delivered row as it stands in the table and write the
    result as one processed run (the file-reading job is FlagStream)."""
    root = fresh_dir(spark, "processed")
    path = run_flag_job(flagged_rows(spark, tables_dir), root, 1)
    if path is None:
        return flagged_rows(spark, tables_dir).limit(0)
    return spark.read.parquet(path).select(*PROCESSED_COLUMNS)


def write_processed_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flagged rows under a run directory twice (a replay) and read
    the run back: the replay replaces, never duplicates."""
    root = fresh_dir(spark, "processed")
    flagged = flagged_rows(spark, tables_dir).select(*PROCESSED_COLUMNS)
    write_run(flagged, root, 1)
    write_run(flagged, root, 1)
    return spark.read.parquet(run_path(root, 1)).select(*PROCESSED_COLUMNS)


def emp_curate_job(spark: SparkSession, tables_dir: str, as_of: dt.date | None = AS_OF) -> DataFrame:
    """Flag into a processed run, then curate the processed zone into
    year/month/day partitions (each processed file taken once, recorded only
    after its batch is written) and read the curated zone back. Without a date the rows get the day of the run."""
    as_of = as_of or q.run_date()
    work = fresh_dir(spark, "curate_job")
    run_flag_job(flagged_rows(spark, tables_dir), f"{work}/processed", 1)
    stream = CurateStream(spark, f"{work}/processed", f"{work}/curated", f"{work}/curate_checkpoint", as_of)
    stream.run()
    out = stream.output()
    return out if out is not None else q.curate(_valid(spark, tables_dir), as_of).limit(0)


def emp_curate_undated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate on the day of the run and report what that day's partition holds."""
    return emp_curate_job(spark, tables_dir, None).groupBy("processed_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("age").alias("youngest"), F.max("age").alias("oldest")
    )


def write_curated_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the curated rows for two processing days under one root and
    count what each day's partition holds after both appends."""
    curated_root = fresh_dir(spark, "curated")
    valid = _valid(spark, tables_dir)
    for day in (dt.date(2025, 5, 26), dt.date(2025, 5, 27)):
        append_partitioned(q.curate(valid, day), curated_root)
    return (
        spark.read.parquet(curated_root)
        .groupBy("year", "month", "day")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# --- reports -----------------------------------------------------------------

def dq_summary_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: rows, failures per flag and fully valid rows."""
    return q.quality_counts(flagged_rows(spark, tables_dir), "file_id")


def _landing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files").select(
        "file_id", utc_date(F.col("modified_at")).alias("landed_date")
    )


def dq_summary_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: files, rows and quality failures.

    Rows are first reduced to one partial count per delivery, so the join
    with the file listing carries one row per file, not per row.
    """
    per_file = q.quality_counts(flagged_rows(spark, tables_dir), "file_id")
    days = per_file.join(_landing_days(spark, tables_dir), "file_id")
    return days.groupBy("landed_date").agg(
        F.count(F.lit(1)).alias("files"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "null_failed", "char_failed", "date_failed", "valid_rows")],
    )


def age_band_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Curated rows and mean salary per ten-year age band."""
    curated = q.curate(_valid(spark, tables_dir), as_of)
    band = (F.floor(F.col("age") / F.lit(10)) * F.lit(10)).cast("int")
    return curated.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("salary").alias("salary_rows"),
        F.avg("salary").alias("avg_salary"),
    )


# --- reference SQL -------------------------------------------------------------
# DuckDB statements over the landing tables (registered as views under their
# names) that state what the queries above return; the tests compare each
# query with its statement.

EMPLOYEE_FLAGS_SQL = """
SELECT file_id, emp_id, emp_name, dob, email, salary,
       CASE WHEN emp_name IS NULL OR emp_name = '' THEN 0 ELSE 1 END AS emp_name_null_check_flag,
       CASE WHEN emp_name IS NOT NULL AND NOT regexp_full_match(emp_name, '[a-zA-Z ]+') THEN 0 ELSE 1 END
           AS emp_name_char_check_flag,
       CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(dob AS DATE) IS NOT NULL
            THEN 1 ELSE 0 END AS dob_date_check_flag
FROM emp_lines
"""

NULL_NAME_FLAG_SQL = f"""
SELECT file_id, emp_id, emp_name, dob, email, salary, emp_name_null_check_flag FROM ({EMPLOYEE_FLAGS_SQL})
"""

NAME_PATTERN_FLAG_SQL = f"""
SELECT file_id, emp_id, emp_name, dob, email, salary, emp_name_char_check_flag FROM ({EMPLOYEE_FLAGS_SQL})
"""

DOB_FORMAT_FLAG_SQL = f"""
SELECT file_id, emp_id, emp_name, dob, email, salary, dob_date_check_flag FROM ({EMPLOYEE_FLAGS_SQL})
"""

ALL_FLAGS_PASS = "emp_name_null_check_flag = 1 AND emp_name_char_check_flag = 1 AND dob_date_check_flag = 1"

VALID_EMPLOYEE_ROWS_SQL = f"""
SELECT file_id, emp_id, emp_name, dob, email, salary FROM ({EMPLOYEE_FLAGS_SQL}) WHERE {ALL_FLAGS_PASS}
"""

REJECTED_EMPLOYEE_ROWS_SQL = f"""
SELECT * FROM ({EMPLOYEE_FLAGS_SQL}) WHERE NOT ({ALL_FLAGS_PASS})
"""

CURATED_NAMES_SQL = "SELECT emp_id AS employee_id, emp_name AS employee_name FROM emp_lines"

SALARY_NUMBER = (
    "CASE WHEN regexp_full_match(trim(salary), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim(salary) AS DOUBLE) END"
)

SALARY_VALUE_SQL = f"SELECT file_id, emp_id, {SALARY_NUMBER} AS salary_value FROM emp_lines"

BIRTH_DATE_SQL = f"""
SELECT file_id, emp_id, dob, CASE WHEN dob_date_check_flag = 1 THEN CAST(dob AS DATE) END AS date_of_birth
FROM ({EMPLOYEE_FLAGS_SQL})
"""

PROCESSED_DATE_SQL = f"""
SELECT file_id, emp_id, DATE '2025-05-26' AS processed_date FROM ({VALID_EMPLOYEE_ROWS_SQL})
"""

AGE_ON_PROCESSING_DATE_SQL = f"""
SELECT file_id, emp_id, CAST(dob AS DATE) AS date_of_birth,
       CAST(trunc(date_diff('day', CAST(dob AS DATE), DATE '2025-05-26') / 365.25) AS INTEGER) AS age
FROM ({VALID_EMPLOYEE_ROWS_SQL})
"""


def curated_rows_sql(as_of: str = "2025-05-26", valid_rows_sql: str = VALID_EMPLOYEE_ROWS_SQL) -> str:
    """Curated rows of the given valid employee rows for one processing date."""
    y, m, d = (int(x) for x in as_of.split("-"))
    return f"""
SELECT emp_id AS employee_id, emp_name AS employee_name, CAST(dob AS DATE) AS date_of_birth,
       {SALARY_NUMBER} AS salary, DATE '{as_of}' AS processed_date,
       CAST(trunc(date_diff('day', CAST(dob AS DATE), DATE '{as_of}') / 365.25) AS INTEGER) AS age,
       {y} AS year, {m} AS month, {d} AS day
FROM ({valid_rows_sql})
"""


CURATED_ROWS_SQL = curated_rows_sql()

ROWS_PER_PARTITION_SQL = f"""
SELECT year, month, day, count(*) AS rows FROM ({CURATED_ROWS_SQL}) GROUP BY year, month, day
"""

ROWS_PER_APPENDED_PARTITION_SQL = f"""
SELECT year, month, day, count(*) AS rows
FROM ({CURATED_ROWS_SQL} UNION ALL {curated_rows_sql("2025-05-27")}) GROUP BY year, month, day
"""

QUALITY_COUNTS = """
count(*) AS rows,
CAST(sum(CASE WHEN emp_name_null_check_flag = 0 THEN 1 ELSE 0 END) AS BIGINT) AS null_failed,
CAST(sum(CASE WHEN emp_name_char_check_flag = 0 THEN 1 ELSE 0 END) AS BIGINT) AS char_failed,
CAST(sum(CASE WHEN dob_date_check_flag = 0 THEN 1 ELSE 0 END) AS BIGINT) AS date_failed,
CAST(sum(CASE WHEN emp_name_null_check_flag = 1 AND emp_name_char_check_flag = 1
              AND dob_date_check_flag = 1 THEN 1 ELSE 0 END) AS BIGINT) AS valid_rows
"""

QUALITY_BY_FILE_SQL = f"SELECT file_id, {QUALITY_COUNTS} FROM ({EMPLOYEE_FLAGS_SQL}) GROUP BY file_id"

QUALITY_BY_LANDING_DAY_SQL = f"""
SELECT CAST(timezone('UTC', l.modified_at) AS DATE) AS landed_date, count(DISTINCT f.file_id) AS files, {QUALITY_COUNTS}
FROM ({EMPLOYEE_FLAGS_SQL}) f JOIN landed_files l USING (file_id)
GROUP BY 1
"""

AGE_BANDS_SQL = f"""
SELECT CAST(floor(age / 10.0) * 10 AS INTEGER) AS band, count(*) AS rows, count(salary) AS salary_rows,
       avg(salary) AS avg_salary
FROM ({CURATED_ROWS_SQL}) GROUP BY 1
"""
