"""Row-level quality flags for employee deliveries, and curation of the rows
that pass them.

A flag is a non-null int column named ``<column>_<check>_check_flag``: 1 when
the value passes, 0 when it fails. All flags of a job are added in one
projection, so they stay inside a single whole-stage-codegen span with the
scan and never shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import iso_date, matches_format
from quayside.functions.text import parse_decimal

# The employee preset: a name is letters A-Z (either case) and spaces only,
# and a birth date is written yyyy-MM-dd.
NAME_PATTERN = r"^[a-zA-Z ]+$"
DOB_FORMAT = "yyyy-MM-dd"

NULL_FLAG = "emp_name_null_check_flag"
CHAR_FLAG = "emp_name_char_check_flag"
DATE_FLAG = "dob_date_check_flag"
EMPLOYEE_FLAGS = (NULL_FLAG, CHAR_FLAG, DATE_FLAG)

EMPLOYEE_COLUMNS = ("emp_id", "emp_name", "dob", "email", "salary")

DEFAULT_AS_OF = dt.date(2025, 5, 26)


def _whole_value(pattern: str) -> str:
    """Java's '$' also matches before a final line break; '\\z' does not."""
    return pattern[:-1] + r"\z" if pattern.endswith("$") and not pattern.endswith(r"\$") else pattern


def null_flag_expr(c: Column) -> Column:
    """0 for NULL or '' (no trimming, so ' ' passes), else 1."""
    return F.when(c.isNull() | (c.cast("string") == F.lit("")), 0).otherwise(1)


def pattern_flag_expr(c: Column, pattern: str) -> Column:
    """0 when a non-null value does not match; NULL passes with 1."""
    return F.when(c.isNotNull() & ~c.cast("string").rlike(_whole_value(pattern)), 0).otherwise(1)


def date_flag_expr(c: Column, fmt: str) -> Column:
    """1 when the text is a real date written exactly in ``fmt``; NULL fails."""
    ok = iso_date(c).isNotNull() if fmt == DOB_FORMAT else matches_format(c, fmt)
    return F.when(F.coalesce(ok, F.lit(False)), 1).otherwise(0)


def flag_null(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(f"{column}_null_check_flag", null_flag_expr(F.col(column)))


def flag_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    return df.withColumn(f"{column}_char_check_flag", pattern_flag_expr(F.col(column), pattern))


def flag_date_format(df: DataFrame, column: str, fmt: str) -> DataFrame:
    return df.withColumn(f"{column}_date_check_flag", date_flag_expr(F.col(column), fmt))


def flag_employees(df: DataFrame) -> DataFrame:
    """Add the three employee flags in one projection; row count unchanged."""
    return df.withColumns(
        {
            NULL_FLAG: null_flag_expr(F.col("emp_name")),
            CHAR_FLAG: pattern_flag_expr(F.col("emp_name"), NAME_PATTERN),
            DATE_FLAG: date_flag_expr(F.col("dob"), DOB_FORMAT),
        }
    )


def all_pass(flags: Sequence[str] = EMPLOYEE_FLAGS) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f) == 1 for f in flags])


def filter_valid(df: DataFrame, flags: Sequence[str] = EMPLOYEE_FLAGS) -> DataFrame:
    """Rows whose flags all equal 1."""
    return df.where(all_pass(flags))


def filter_rejected(df: DataFrame, flags: Sequence[str] = EMPLOYEE_FLAGS) -> DataFrame:
    """Rows with at least one flag 0: exactly the complement of filter_valid."""
    return df.where(~all_pass(flags))


def run_date() -> dt.date:
    """Today in the session's time zone; take it once, when a run starts."""
    return SparkSession.active().sql("SELECT current_date()").first()[0]


def as_of_literal(as_of: dt.date | str | Column | None) -> Column:
    """The processing date, fixed once per run; the day of the run unless
    given. A column gives each row a date of its own."""
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        as_of = run_date()
    return F.lit(str(as_of)).cast("date")


def salary_value(df: DataFrame) -> Column:
    """Salary as a double when the batch has the column, else a typed NULL."""
    if "salary" in df.columns:
        return parse_decimal(F.col("salary"))
    return F.lit(None).cast("double")


def age_years(dob: Column, as_of: Column) -> Column:
    """Days since birth / 365.25, truncated toward zero (not calendar age)."""
    return (F.datediff(as_of, dob) / F.lit(365.25)).cast("int")


CURATED_COLUMNS = (
    "employee_id", "employee_name", "date_of_birth", "salary",
    "processed_date", "age", "year", "month", "day",
)


def curate(df: DataFrame, as_of: dt.date | str | Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Rename and type valid rows for the curated zone; email is dropped.

    Partition values come from the processing date, never from other data.
    ``keep`` names extra columns to carry through (e.g. a run id).
    """
    day = as_of_literal(as_of)
    dob = iso_date(F.col("dob"))
    return df.select(
        *[F.col(c) for c in keep],
        F.col("emp_id").cast("string").alias("employee_id"),
        F.col("emp_name").alias("employee_name"),
        dob.alias("date_of_birth"),
        salary_value(df).alias("salary"),
        day.alias("processed_date"),
        age_years(dob, day).alias("age"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
    )


def quality_counts(flagged: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows, per-flag failures and fully valid rows per key (partial aggregation
    first, so a hot key only sends one partial row per map task)."""
    def fail(flag: str) -> Column:
        return F.sum(F.when(F.col(flag) == 0, 1).otherwise(0)).cast("bigint")

    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        fail(NULL_FLAG).alias("null_failed"),
        fail(CHAR_FLAG).alias("char_failed"),
        fail(DATE_FLAG).alias("date_failed"),
        F.sum(F.when(all_pass(), 1).otherwise(0)).cast("bigint").alias("valid_rows"),
    )
