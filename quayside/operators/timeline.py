"""Versions and as-of lookups along time, per key.

Both work in two steps: within each day of a key, then over one row per day.
A key that holds a large share of all rows so spreads over as many tasks as
it has days, and no task orders all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import utc_date


def latest_before(events: DataFrame, key: str, time: str, order: tuple[str, ...], value: str) -> DataFrame:
    """``events`` with ``value`` filled from the last row of the key up to
    each row, by time and then ``order``, that has one."""
    dated = events.withColumn("_day", utc_date(F.col(time)))
    so_far = Window.partitionBy(key, "_day").orderBy(time, *order).rowsBetween(Window.unboundedPreceding, 0)
    filled = dated.withColumn("_today", F.last(value, ignorenulls=True).over(so_far))
    days = dated.where(F.col(value).isNotNull()).groupBy(key, "_day").agg(
        F.max_by(value, F.struct(time, *order)).alias("_last")
    )
    # Days without a value need a row too, to look back from.
    days = dated.select(key, "_day").distinct().join(days, [key, "_day"], "left")
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    return (
        filled.join(carried, [key, "_day"])
        .withColumn(value, F.coalesce("_today", "_carried"))
        .drop("_day", "_today", "_carried")
    )


def versions(states: DataFrame, key: str, time: str, order: str, state: str) -> DataFrame:
    """Successive versions of each key's ``state`` (a struct): ``version``
    counts from 1, ``valid_from`` is when it began and ``valid_to`` when the
    next one did, NULL for the latest. Rows that repeat the state before them
    add no version."""
    in_day = Window.partitionBy(key, "_day").orderBy(time, order)
    before = F.lag(state).over(in_day)
    # The first row of each day and every change within it.
    starts = (
        states.select(key, time, order, state, utc_date(F.col(time)).alias("_day"))
        .withColumn("_same", before.isNotNull() & before.eqNullSafe(F.col(state)))
        .where("not _same")
        .withColumn("_place", F.row_number().over(in_day))
        .withColumn("_next", F.lead(time).over(in_day))
    )
    days = starts.groupBy(key, "_day").agg(
        F.min_by(state, "_place").alias("_first"),
        F.max_by(state, "_place").alias("_last"),
        F.count(F.lit(1)).alias("_starts"),
        F.min(time).alias("_opens"),
        F.min(F.when(F.col("_place") == 2, F.col(time))).alias("_second"),
    )
    by_day = Window.partitionBy(key).orderBy("_day")
    last_before = F.lag("_last").over(by_day)
    days = days.withColumn(
        # 1 when the day begins with the state that the day before ended with.
        "_goes_on", (last_before.isNotNull() & last_before.eqNullSafe(F.col("_first"))).cast("int")
    )
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    opening = F.when(F.col("_goes_on") == 0, F.col("_opens")).otherwise(F.col("_second"))
    days = days.select(
        key, "_day", "_goes_on",
        F.coalesce(F.sum(F.col("_starts") - F.col("_goes_on")).over(earlier), F.lit(0)).alias("_versions_before"),
        F.last(opening, ignorenulls=True).over(later).alias("_next_day"),
    )
    return (
        starts.join(days, [key, "_day"])
        .where(F.col("_place") > F.col("_goes_on"))
        .select(
            key,
            (F.col("_versions_before") + F.col("_place") - F.col("_goes_on")).cast("int").alias("version"),
            state,
            F.col(time).alias("valid_from"),
            F.coalesce("_next", "_next_day").alias("valid_to"),
        )
    )
