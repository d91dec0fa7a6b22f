"""Reading processed run directories (``<root>/run_id=<n>/``) as one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

PROCESSED_COLUMNS = (
    "file_id", "emp_id", "emp_name", "dob", "email", "salary",
    "emp_name_null_check_flag", "emp_name_char_check_flag", "dob_date_check_flag",
)


def read_processed_runs(
    spark: SparkSession, root: str, run_paths: Sequence[str] | None = None
) -> DataFrame:
    """All runs under ``root`` (or only ``run_paths``) as one table.

    ``mergeSchema`` unions the run schemas, so runs written without a salary
    column read with salary NULL instead of dropping the column elsewhere. The
    ``run_id`` partition column is kept for provenance.
    """
    reader = spark.read.option("mergeSchema", True).option("basePath", root)
    df = reader.parquet(*run_paths) if run_paths else reader.parquet(root)
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in PROCESSED_COLUMNS]
    extra = [F.col("run_id")] if "run_id" in df.columns else []
    return df.select(*cols, *extra)


def read_parquet_or_none(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame | None:
    """A Parquet dataset, or None when nothing was written there yet: no such
    folder, or one without any file. Other failures are raised. Folders below
    ``base_path`` that name a column's value give that column."""
    reader = spark.read if base_path is None else spark.read.option("basePath", base_path)
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
