"""Upsert of delivered rows into one current row per key.

The winning row of a key is the last by the order columns, for employees the
one from the delivery that landed last (ties to the greater file id). The choice is a max over a struct that leads
with the order columns, which is associative and commutative, so
merging batches in any order gives the same table, and the aggregate runs
partially on the map side: a hot id never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = "employee_id"
ORDER = ("source_modified_at", "source_file_id")
PAYLOAD = ("employee_name", "date_of_birth", "salary")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str] = (KEY,), order: Sequence[str] = ORDER, payload: Sequence[str] = PAYLOAD
) -> DataFrame:
    """Reduce rows to one per key: the last by ``order``."""
    best = F.max(F.struct(*order, *payload)).alias("best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.{c}").alias(c) for c in (*payload, *order)])


def merge_latest(
    spark: SparkSession,
    table_path: str,
    updates: DataFrame,
    current: DataFrame | None = None,
    keys: Sequence[str] = (KEY,),
    order: Sequence[str] = ORDER,
    payload: Sequence[str] = PAYLOAD,
) -> DataFrame:
    """Merge ``updates`` into ``current`` by key (replace older rows, insert
    new keys), write the new table version to ``table_path`` and return it."""
    columns = (*keys, *payload, *reversed(order))
    incoming = updates.select(*columns)
    merged = incoming if current is None else current.select(*columns).unionByName(incoming)
    latest_per_key(merged, keys, order, payload).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path).select(*columns)
