"""Duplicate rows and duplicate keys within one delivery.

Groups always include the delivery id, so deliveries are never compared with
each other. Every check starts from a partial (map-side) aggregate of whole
rows; a hot key or a huge delivery is reduced per map task before it is
shuffled, and the per-file verdict is a second, tiny aggregate. NULLs group
together, as GROUP BY treats them as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DUPLICATE_ROW_MESSAGE = "Duplicate row detected"


def duplicate_key_message(key: str) -> str:
    return f"Duplicate {key} detected"


def whole_row_counts(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """One row per (delivery, distinct whole row) with its number of copies."""
    return df.groupBy(by, *columns).agg(F.count(F.lit(1)).alias("copies"))


def repeated_rows(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Row scope: each whole row that occurs two or more times in its delivery."""
    return whole_row_counts(df, by, columns).where(F.col("copies") >= 2)


def repeated_keys(df: DataFrame, by: str, key: str, columns: Sequence[str]) -> DataFrame:
    """Row scope: each key that occurs on two or more rows of its delivery,
    with its row count and number of distinct whole rows."""
    rows = whole_row_counts(df, by, columns)
    return (
        rows.groupBy(by, key)
        .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )


def file_has_repeated_rows(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """File scope: (by, duplicate_row) for every delivery."""
    return whole_row_counts(df, by, columns).groupBy(by).agg(
        (F.max("copies") > 1).alias("duplicate_row")
    )


def file_has_repeated_keys(df: DataFrame, by: str, key: str) -> DataFrame:
    """File scope: (by, duplicate_key) for every delivery."""
    per_key = df.groupBy(by, key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy(by).agg((F.max("n") > 1).alias("duplicate_key"))
