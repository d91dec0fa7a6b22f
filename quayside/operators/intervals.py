"""Which intervals cover a point, per key, without pairing all of them.

Time is cut into bins of several widths, each a fixed multiple of the one
below. An interval is the union of the widest bins that fit in it: narrow ones
at its ends, wide ones between. A point lies in one bin of each width. So a
point is covered by an interval just when one of its bins is in that union, and
the join is on equal bins. Intervals are summed up per bin first, so a bin that
thousands of them share is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import bounded_broadcast

#: Bins of one width that make the next, and the number of widths. Together
#: they hold all seconds up to the year 9999.
FACTOR = 32
WIDTHS = 8
FOREVER = 253_402_300_799


def interval_bins(first: Column, last: Column) -> Column:
    """(width, bin) of the bins that make up the seconds from ``first`` to
    ``last``, both included; none if ``last`` comes first."""

    def bins(width: int, begin: Column, end: Column) -> Column:
        numbers = F.when(begin < end, F.sequence(begin, end - 1)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(numbers, lambda n: F.struct(F.lit(width).alias("width"), n.alias("bin")))

    # The bins of each width that lie within the interval.
    within = [
        (F.ceil(first / FACTOR**w).cast("bigint"), F.floor((last + 1) / FACTOR**w).cast("bigint")) for w in range(WIDTHS)
    ]
    parts = [bins(WIDTHS - 1, *within[-1])]
    for w in range(WIDTHS - 1):
        (begin, end), (wider_begin, wider_end) = within[w], within[w + 1]
        any_wider = wider_begin < wider_end
        # Those on both sides of the wider bins, or all if there are none.
        parts.append(bins(w, begin, F.when(any_wider, wider_begin * FACTOR).otherwise(end)))
        parts.append(bins(w, F.when(any_wider, wider_end * FACTOR).otherwise(end), end))
    return F.concat(*parts)


def point_bins(at: Column) -> Column:
    """(width, bin) of the bins of each width that hold the second ``at``."""
    return F.array(
        *[F.struct(F.lit(w).alias("width"), F.floor(at / FACTOR**w).cast("bigint").alias("bin")) for w in range(WIDTHS)]
    )


def covered_points(points: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """The points that lie in an interval of their key, with ``covering``, the
    number of these intervals, and ``since``, the earliest beginning of one.

    ``points`` has the key and ``at``, ``intervals`` the key, ``first`` and
    ``last`` (null: no end), all in whole seconds. Repeated intervals count
    each; points must differ in some column. Null keys match nothing.
    """
    last = F.coalesce("last", F.lit(FOREVER))
    bins = (
        intervals.where(F.col(key).isNotNull())
        .select(key, "first", F.explode(interval_bins(F.col("first"), last)).alias("b"))
        .groupBy(key, "b.width", "b.bin")
        .agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("begun"))
    )
    spread = points.select("*", F.explode(point_bins(F.col("at"))).alias("b")).select(*points.columns, "b.*")
    return (
        spread.join(bounded_broadcast(bins), [key, "width", "bin"])
        .groupBy(*points.columns)
        .agg(F.sum("n").alias("covering"), F.min("begun").alias("since"))
    )
