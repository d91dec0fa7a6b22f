"""Reports over delivered employee rows: duplicates, hot ids, shared mail
addresses, attribute drift, identity clusters, late and repeated deliveries,
approximate profiles and the latest curated row per employee."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import iso_date, utc_date
from quayside.functions.text import file_name, parse_decimal
from quayside.operators import duplicates as dup
from quayside.operators import identity, profiling
from quayside.operators import quality as q
from quayside.operators.joins import bounded_broadcast
from quayside.operators.merge import merge_latest
from quayside.plans.employee import AS_OF, flagged_rows
from quayside.session import fresh_dir
from quayside.sources.tables import read_table

VALUE_COLUMNS = q.EMPLOYEE_COLUMNS


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "emp_lines")


def duplicate_rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: does any whole row repeat in it."""
    verdict = dup.file_has_repeated_rows(_rows(spark, tables_dir), "file_id", VALUE_COLUMNS)
    return verdict.withColumn(
        "message", F.when(F.col("duplicate_row"), F.lit(dup.DUPLICATE_ROW_MESSAGE)).otherwise(F.lit(""))
    )


def duplicate_keys_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: does any emp_id (NULL included) occur on two rows."""
    verdict = dup.file_has_repeated_keys(_rows(spark, tables_dir), "file_id", "emp_id")
    return verdict.withColumn(
        "message",
        F.when(F.col("duplicate_key"), F.lit(dup.duplicate_key_message("emp_id"))).otherwise(F.lit("")),
    )


def duplicate_rows_row_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each whole row repeated within its delivery, with its copies."""
    return dup.repeated_rows(_rows(spark, tables_dir), "file_id", VALUE_COLUMNS)


def duplicate_keys_row_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each emp_id on two or more rows of a delivery."""
    return dup.repeated_keys(_rows(spark, tables_dir), "file_id", "emp_id", VALUE_COLUMNS)


def top_emp_ids_by_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ids with most delivered rows (placeholders and hot keys)."""
    return profiling.top_keys(_rows(spark, tables_dir), "emp_id", "file_id", 10)


def shared_email_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail addresses (lower-cased) used by two or more employee ids."""
    return profiling.shared_values(_rows(spark, tables_dir), "email", "emp_id")


def emp_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered with more than one distinct name or birth date."""
    drift = profiling.attribute_drift(_rows(spark, tables_dir), "emp_id", ["emp_name", "dob"], "file_id")
    return drift.select(
        "emp_id", F.col("emp_name").alias("names"), F.col("dob").alias("dobs"), "deliveries"
    )


def emp_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids linked directly or transitively by shared (lower-cased) addresses."""
    rows = _rows(spark, tables_dir).select("emp_id", F.lower("email").alias("email_key"))
    return identity.clusters(rows, "emp_id", "email_key")


def approx_distinct_emp_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids per landing day (exact for small days)."""
    days = read_table(spark, tables_dir, "landed_files").select(
        "file_id", utc_date(F.col("modified_at")).alias("landed_date")
    )
    rows = _rows(spark, tables_dir).select("file_id", "emp_id")
    return profiling.approx_distinct_via_files(rows, days, "emp_id", "landed_date")


def _curated(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return q.curate(q.filter_valid(flagged_rows(spark, tables_dir)), as_of)


def approx_salary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and the 99th percentile of curated salaries."""
    return profiling.approx_quantiles(_curated(spark, tables_dir), "salary", [0.25, 0.5, 0.75, 0.99])


def approx_frequent_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names carried by more than 0.5% of the rows that have a name."""
    return profiling.frequent_values(_rows(spark, tables_dir), "emp_name", 0.005)


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee deliveries landing two or more days after their name's date."""
    landed = read_table(spark, tables_dir, "landed_files")
    digits = F.regexp_extract(file_name(F.col("file_path")), r"^emp-data-(\d{8})", 1)
    name_date = F.when(
        digits != "",
        F.concat_ws("-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)).try_cast("date"),
    )
    dated = landed.select(
        "file_id", name_date.alias("name_date"), utc_date(F.col("modified_at")).alias("landed_date")
    ).where(F.col("name_date").isNotNull())
    return dated.withColumn("days_late", F.datediff("landed_date", "name_date")).where(
        F.col("days_late") >= 2
    )


def redelivered_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names landed under two or more paths."""
    landed = read_table(spark, tables_dir, "landed_files")
    return (
        landed.groupBy(file_name(F.col("file_path")).alias("file_name"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("modified_at").alias("first_landed_at"),
            F.max("modified_at").alias("last_landed_at"),
        )
        .where(F.col("copies") >= 2)
    )


def zero_byte_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed objects whose listed size is zero."""
    return read_table(spark, tables_dir, "landed_files").where(F.col("size_bytes") == 0).select(
        "file_id", "file_path", F.lit("File size is 0 bytes").alias("message")
    )


def path_partition_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sub-folder below the employee root, as partition_0."""
    prefix = "landing/emp/"
    landed = read_table(spark, tables_dir, "landed_files").where(F.col("file_path").startswith(prefix))
    rest = F.substr("file_path", F.lit(len(prefix) + 1))
    return landed.select(
        "file_id", F.when(F.instr(rest, "/") > 0, F.substring_index(rest, "/", 1)).alias("partition_0")
    )


def curated_latest_per_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per employee id from its most recently landed valid
    delivery, merged into a current table kept in the shared folder."""
    valid = q.filter_valid(flagged_rows(spark, tables_dir)).where(F.col("emp_id").isNotNull())
    landed = read_table(spark, tables_dir, "landed_files").select(
        "file_id", F.col("modified_at").alias("source_modified_at")
    )
    updates = valid.join(bounded_broadcast(landed), "file_id").select(
        F.col("emp_id").alias("employee_id"),
        F.col("emp_name").alias("employee_name"),
        iso_date(F.col("dob")).alias("date_of_birth"),
        parse_decimal(F.col("salary")).alias("salary"),
        F.col("file_id").alias("source_file_id"),
        "source_modified_at",
    )
    # The older half of the deliveries makes the current table, into which the
    # newer half is merged, as a run over new deliveries does.
    micros = F.unix_micros("source_modified_at")
    cut = landed.agg(F.percentile_approx(micros, 0.5)).first()[0] or 0
    table = fresh_dir(spark, "current_employees")
    current = merge_latest(spark, f"{table}/1", updates.where(micros <= cut))
    return merge_latest(spark, f"{table}/2", updates.where(micros > cut), current)


# --- reference SQL -------------------------------------------------------------
# DuckDB statements over the landing tables that state what the queries above
# return; the tests compare each query with its statement.

REPEATED_ROW_FILES_SQL = """
SELECT file_id, max(c) > 1 AS duplicate_row,
       CASE WHEN max(c) > 1 THEN 'Duplicate row detected' ELSE '' END AS message
FROM (SELECT file_id, count(*) AS c FROM emp_lines GROUP BY file_id, emp_id, emp_name, dob, email, salary)
GROUP BY file_id
"""

REPEATED_KEY_FILES_SQL = """
SELECT file_id, max(c) > 1 AS duplicate_key,
       CASE WHEN max(c) > 1 THEN 'Duplicate emp_id detected' ELSE '' END AS message
FROM (SELECT file_id, count(*) AS c FROM emp_lines GROUP BY file_id, emp_id)
GROUP BY file_id
"""

REPEATED_ROWS_SQL = """
SELECT file_id, emp_id, emp_name, dob, email, salary, count(*) AS copies
FROM emp_lines GROUP BY file_id, emp_id, emp_name, dob, email, salary HAVING count(*) >= 2
"""

REPEATED_KEYS_SQL = """
SELECT file_id, emp_id, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT file_id, emp_id, count(*) AS c FROM emp_lines GROUP BY file_id, emp_id, emp_name, dob, email, salary)
GROUP BY file_id, emp_id HAVING sum(c) >= 2
"""

TOP_IDS_SQL = """
SELECT emp_id, rows, files, CAST(rank AS INTEGER) AS rank FROM (
  SELECT emp_id, count(*) AS rows, count(DISTINCT file_id) AS files,
         row_number() OVER (ORDER BY count(*) DESC, emp_id ASC) AS rank
  FROM emp_lines WHERE emp_id IS NOT NULL GROUP BY emp_id)
WHERE rank <= 10
"""

SHARED_ADDRESSES_SQL = """
SELECT lower(email) AS email_key, count(DISTINCT emp_id) AS ids, count(*) AS rows
FROM emp_lines WHERE email IS NOT NULL AND emp_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT emp_id) >= 2
"""

ATTRIBUTE_DRIFT_SQL = """
SELECT emp_id, count(DISTINCT emp_name) AS names, count(DISTINCT dob) AS dobs, count(DISTINCT file_id) AS deliveries
FROM emp_lines WHERE emp_id IS NOT NULL GROUP BY emp_id
HAVING count(DISTINCT emp_name) >= 2 OR count(DISTINCT dob) >= 2
"""

LATE_DELIVERIES_SQL = """
WITH named AS (
  SELECT file_id, CAST(timezone('UTC', modified_at) AS DATE) AS landed_date,
         try_strptime(regexp_extract(regexp_extract(file_path, '[^/]*$'), '^emp-data-([0-9]{8})', 1), '%Y%m%d') AS ts
  FROM landed_files)
SELECT file_id, CAST(ts AS DATE) AS name_date, landed_date,
       CAST(date_diff('day', CAST(ts AS DATE), landed_date) AS INTEGER) AS days_late
FROM named WHERE ts IS NOT NULL AND date_diff('day', CAST(ts AS DATE), landed_date) >= 2
"""

REPEATED_NAMES_SQL = """
SELECT regexp_extract(file_path, '[^/]*$') AS file_name, count(*) AS copies,
       min(modified_at) AS first_landed_at, max(modified_at) AS last_landed_at
FROM landed_files GROUP BY 1 HAVING count(*) >= 2
"""

ZERO_BYTE_OBJECTS_SQL = """
SELECT file_id, file_path, 'File size is 0 bytes' AS message FROM landed_files WHERE size_bytes = 0
"""

FIRST_FOLDER_SQL = """
SELECT file_id,
       CASE WHEN strpos(substr(file_path, 13), '/') > 0 THEN split_part(substr(file_path, 13), '/', 1) END
           AS partition_0
FROM landed_files WHERE starts_with(file_path, 'landing/emp/')
"""


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee deliveries whose rows repeat an earlier delivery's rows.

    Each delivery gets an order-independent fingerprint: its row count and
    two sums of per-row hashes (rows rendered as JSON so NULL positions
    count). Deliveries sharing a fingerprint are copies; each later one is
    reported with the earliest landed delivery of its group (ties by file id).
    The fingerprint is a partial aggregate per file, so only one row per
    file is shuffled after the map side.
    """
    rows = _rows(spark, tables_dir)
    row_json = F.to_json(F.struct(*[F.col(c) for c in VALUE_COLUMNS]))
    per_file = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(row_json).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(row_json).cast("decimal(38,0)")).alias("h2"),
    )
    landed = read_table(spark, tables_dir, "landed_files").select("file_id", "file_path", "modified_at")
    files = per_file.join(landed, "file_id")
    originals = files.groupBy("rows", "h1", "h2").agg(
        F.min(F.struct("modified_at", "file_id")).alias("first"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2)
    return (
        files.join(originals, ["rows", "h1", "h2"])
        .where(F.col("file_id") != F.col("first.file_id"))
        .select(
            "file_id",
            "file_path",
            F.col("first.file_id").alias("original_file_id"),
            F.col("rows").cast("bigint"),
        )
    )
