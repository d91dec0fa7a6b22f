"""Profiles of delivered employee data: hot ids, shared mail addresses,
attribute drift, and approximate counts that stay cheap at any scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import bounded_broadcast


def top_keys(df: DataFrame, key: str, by: str, k: int = 10) -> DataFrame:
    """The k keys with most rows (ties by key, binary order), with the number
    of distinct ``by`` values each. The top-k is the feature here.

    Counting is a partial aggregate, so a placeholder key holding a large
    share of all rows costs one partial row per map task; the limit is a
    TakeOrderedAndProject over the per-key counts, not a global sort.
    """
    per_key = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(by).alias("files"))
    )
    top = per_key.orderBy(F.col("rows").desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(key).asc()))
    return top.withColumn("rank", rank.cast("int"))


def shared_values(df: DataFrame, value: str, key: str) -> DataFrame:
    """Lower-cased values used by two or more distinct keys."""
    keyed = df.where(F.col(value).isNotNull() & F.col(key).isNotNull()).withColumn(
        "email_key", F.lower(F.col(value))
    )
    # Two-level count: distinct (value, key) pairs first, then per value.
    pairs = keyed.groupBy("email_key", key).agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("ids"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("ids") >= 2)
    )


def attribute_drift(df: DataFrame, key: str, attributes: Sequence[str], by: str) -> DataFrame:
    """Keys delivered with more than one distinct value of an attribute."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.count_distinct(a).alias(a) for a in attributes],
        F.count_distinct(by).alias("deliveries"),
    )
    cond = None
    for a in attributes:
        c = F.col(a) >= 2
        cond = c if cond is None else cond | c
    return counts.where(cond)


def approx_distinct_per_group(
    df: DataFrame, group: str, value: str, rsd: float = 0.01, exact_below: int = 100
) -> DataFrame:
    """HyperLogLog++ distinct counts per group, exact for small groups.

    Groups whose estimate is under ``2 * exact_below`` are recounted exactly;
    each of them holds fewer than that many distinct values, so the exact
    pass is bounded per group and the sketch serves everything larger.
    """
    present = df.where(F.col(value).isNotNull())
    est = present.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("est"))
    return _exact_when_small(present, est, group, value, exact_below)


def _exact_when_small(present: DataFrame, est: DataFrame, group: str, value: str, exact_below: int) -> DataFrame:
    small = est.where(F.col("est") < 2 * exact_below).select(group)
    exact = (
        present.join(bounded_broadcast(small), group, "left_semi")
        .groupBy(group, value)
        .agg(F.lit(1).alias("one"))
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(bounded_broadcast(exact), group, "left").select(
        group, F.coalesce(F.col("exact"), F.col("est")).cast("bigint").alias("est_ids")
    )


# log2 of the sketch's bucket count: relative standard error about 0.8%.
SKETCH_LG_K = 14


def approx_distinct_via_files(
    rows: DataFrame, file_groups: DataFrame, value: str, group: str, exact_below: int = 100
) -> DataFrame:
    """Distinct ``value`` per ``group`` where each file belongs to one group.

    Rows are reduced to one mergeable HLL sketch per file (map-side partial
    sketches, so a file holding a large share of the rows is spread over many
    tasks), the per-file sketches are joined to the file listing and unioned
    per group. Raw rows are never joined to the listing. Groups estimated
    under ``2 * exact_below`` are recounted exactly over their own files. A
    group with NULL values only counts 0.
    """
    present = rows.where(F.col(value).isNotNull())
    per_file = rows.groupBy("file_id").agg(F.hll_sketch_agg(value, SKETCH_LG_K).alias("sk"))
    groups_by_file = bounded_broadcast(file_groups.select("file_id", group))
    per_group = per_file.join(groups_by_file, "file_id").groupBy(group).agg(F.hll_union_agg("sk").alias("sk"))
    est = per_group.select(group, F.coalesce(F.hll_sketch_estimate("sk"), F.lit(0)).alias("est"))
    small_groups = bounded_broadcast(est.where(F.col("est") < 2 * exact_below).select(group))
    small_files = groups_by_file.join(small_groups, group, "left_semi")
    exact = (
        present.join(bounded_broadcast(small_files), "file_id")
        .groupBy(group, value)
        .agg(F.lit(1).alias("one"))
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(bounded_broadcast(exact), group, "left").select(
        group, F.coalesce(F.col("exact"), F.col("est")).cast("bigint").alias("est_ids")
    )


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles: each result is an input value whose rank is
    within n/accuracy of q*n."""
    agg = df.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(value, list(qs), accuracy).alias("v")
    )
    return agg.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(x) for x in qs]).alias("q"), F.col("v").alias("x")))
    ).select(F.col("col.q").cast("double").alias("q"), F.col("col.x").cast("double").alias("salary_at_q"))


def frequent_values(df: DataFrame, value: str, share: float) -> DataFrame:
    """Values holding more than ``share`` of the non-null rows, with counts.

    Counts are exact (a partial aggregate per value), which is within any
    stated error. The per-value counts are stored once; the total row count
    (a single number for the threshold) is summed from them, so the rows are
    scanned once.
    """
    counts = (
        df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("est_rows")).checkpoint()
    )
    n = counts.agg(F.sum("est_rows")).first()[0] or 0
    return counts.where(F.col("est_rows") > F.lit(n * share))
