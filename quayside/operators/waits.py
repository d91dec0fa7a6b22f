"""Waits between events of a sender, and the limit that its own rhythm sets.

No task orders all events of a sender: each day is ordered by itself, and
quartiles are found by counting waits in narrow ranges first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import utc_date

MICROS_PER_HOUR = 3_600_000_000
#: Fewer events than this show no rhythm.
LEAST_EVENTS = 10
#: Ranges for each doubling of the wait.
RANGES = 256


def event_waits(events: DataFrame) -> DataFrame:
    """(sender, since, until, wait, n) from ``events`` (sender, at): the
    microseconds between consecutive times. Events at one time wait 0; ``n``
    counts equal rows."""
    times = events.groupBy("sender", "at").agg(F.count(F.lit(1)).alias("n")).withColumn("day", utc_date(F.col("at")))
    days = times.groupBy("sender", "day").agg(F.max("at").alias("last"))
    before = days.select("sender", "day", F.lag("last").over(Window.partitionBy("sender").orderBy("day")).alias("carried"))
    earlier = F.lag("at").over(Window.partitionBy("sender", "day").orderBy("at"))
    linked = times.withColumn("earlier", earlier).join(before, ["sender", "day"]).select(
        "sender", F.coalesce("earlier", "carried").alias("since"), F.col("at").alias("until"), "n"
    )
    one = F.lit(1).cast("bigint")
    steps = F.array(
        F.struct(F.col("since").alias("since"), one.alias("n")),
        F.struct(F.col("until").alias("since"), (F.col("n") - 1).alias("n")),
    )
    return (
        linked.select("sender", "until", F.explode(steps).alias("step"))
        .select("sender", "step.since", "until", (F.unix_micros("until") - F.unix_micros("step.since")).alias("wait"), "step.n")
        .where("since is not null and n > 0")
    )


def quartiles(waits: DataFrame) -> DataFrame:
    """(sender, events, q1, q3) of ``wait``, exact and interpolated linearly
    between the two nearest waits."""
    # Ranges grow with the wait, so even many short waits spread over them.
    counts = waits.withColumn("range", F.floor(F.log2(F.col("wait") + 1) * RANGES)).groupBy("sender", "range", "wait").agg(
        F.sum("n").alias("n")
    )
    whole = Window.partitionBy("sender")
    so_far = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = counts.groupBy("sender", "range").agg(F.sum("n").alias("held")).select(
        "sender", "range", "held", F.sum("held").over(so_far).alias("upto"), F.sum("held").over(whole).alias("total")
    )

    def place(quarter: int) -> Column:
        return (F.col("total") - 1) * quarter / 4

    places = F.array(*[
        F.struct(F.lit(quarter).alias("quarter"), rank.cast("bigint").alias("rank"), weight.alias("weight"))
        for quarter in (1, 3)
        for rank, weight in (
            (F.floor(place(quarter)), 1 - (place(quarter) - F.floor(place(quarter)))),
            (F.floor(place(quarter)) + 1, place(quarter) - F.floor(place(quarter))),
        )
    ])
    # A place after the last wait has no weight.
    wanted = ranges.select("*", F.explode(places).alias("p")).where(
        "p.weight > 0 and p.rank < upto and p.rank >= upto - held"
    )
    within = Window.partitionBy("sender", "range").orderBy("wait").rowsBetween(Window.unboundedPreceding, 0)
    sought = counts.join(wanted.select("sender", "range").distinct(), ["sender", "range"], "left_semi")
    placed = sought.withColumn("reached", F.sum("n").over(within))
    found = wanted.join(placed, ["sender", "range"]).where(
        (F.col("p.rank") - (F.col("upto") - F.col("held"))).between(F.col("reached") - F.col("n"), F.col("reached") - 1)
    )

    def quartile(quarter: int) -> Column:
        return F.sum(F.when(F.col("p.quarter") == quarter, F.col("wait") * F.col("p.weight")))

    return found.groupBy("sender").agg(
        (F.first("total") + 1).alias("events"), quartile(1).alias("q1"), quartile(3).alias("q3")
    )


def long_silences(events: DataFrame, now: int) -> DataFrame:
    """(sender, silent_since, next_at, waited_hours, allowed_hours) of each wait
    beyond the third quartile by more than three times the quartiles' distance.

    The silence from a sender's last event to ``now`` (in microseconds) is
    judged too, with no ``next_at``. Senders with few events give no rows.
    """
    waits = event_waits(events)
    allowed = (F.col("q3") + 3 * (F.col("q3") - F.col("q1"))).alias("allowed")
    limits = quartiles(waits).where(F.col("events") >= LEAST_EVENTS).select("sender", allowed)
    open_waits = events.groupBy("sender").agg(F.max("at").alias("since")).select(
        "sender", "since", F.lit(None).cast("timestamp").alias("until"), (F.lit(now) - F.unix_micros("since")).alias("wait")
    )
    return waits.drop("n").unionByName(open_waits).join(limits, "sender").where("wait > allowed").select(
        "sender",
        F.col("since").alias("silent_since"),
        F.col("until").alias("next_at"),
        (F.col("wait") / MICROS_PER_HOUR).alias("waited_hours"),
        (F.col("allowed") / MICROS_PER_HOUR).alias("allowed_hours"),
    )
