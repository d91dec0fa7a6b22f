"""Writers with replay-safe layouts, and the matching read-backs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Marks a missing CSV field on read, so that a quoted empty field ("") stays
# an empty string instead of collapsing to NULL.
CSV_NULL_MARKER = "\u0000"

# Upper bound on rows per written file; keeps files even under skew
# without a shuffle by the (single) partition date.
MAX_RECORDS_PER_FILE = 2_000_000


def run_path(root: str, run_id: int | str) -> str:
    return f"{root.rstrip('/')}/run_id={run_id}"


def write_run(df: DataFrame, root: str, run_id: int | str) -> str:
    """Write unpartitioned Parquet under the run's own directory.

    The directory is overwritten, so replaying a run replaces its earlier
    attempt and never adds a second copy; other runs are not touched.
    """
    path = run_path(root, run_id)
    df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)
    return path


def append_partitioned(df: DataFrame, root: str, by: Sequence[str] = ("year", "month", "day")) -> None:
    """Append Parquet under ``year=/month=/day=`` folders; never overwrites."""
    (
        df.write.mode("append")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*by)
        .parquet(root)
    )


def write_run_partitions(df: DataFrame, root: str, by: Sequence[str] = ("year", "month", "day", "run_id")) -> None:
    """Write under ``year=/month=/day=/run_id=`` folders, replacing only the
    (day, run) folders present in ``df``: a replayed run overwrites itself,
    every other run stays."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*by)
        .parquet(root)
    )


def empty_partition(like: DataFrame, root: str, values: dict[str, int]) -> None:
    """Replace one partition by one without rows. ``like`` has its columns."""
    folder = "/".join(f"{column}={value}" for column, value in values.items())
    like.limit(0).coalesce(1).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{folder}")


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "append") -> None:
    """Write CSV keeping empty strings (as "") and surrounding spaces."""
    (
        df.write.mode(mode)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def append_error_log(log: DataFrame, path: str) -> None:
    """Append headerless (file_path, errors) lines; an accepted file logs ''."""
    write_csv(log.select("file_path", "errors"), path, header=False)


def read_error_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The lines of an error log, or None when there is no log yet."""
    try:
        return read_csv(spark, path, "file_path string, errors string", header=False)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str | None = None,
    header: bool = True,
    keep_empty_strings: bool = True,
    recursive: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV as written by :func:`write_csv` (all text unless a schema is given).

    With ``keep_empty_strings`` a quoted empty field reads as '' and only an
    empty unquoted field as NULL; otherwise both read as NULL. Values with line
    breaks need ``multi_line``, which reads each file in one task.
    """
    reader = (
        spark.read.option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
    )
    if keep_empty_strings:
        reader = reader.option("nullValue", CSV_NULL_MARKER)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    if isinstance(paths, str):
        return reader.csv(paths)
    return reader.csv(list(paths))
