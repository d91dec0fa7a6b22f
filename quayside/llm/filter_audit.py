"""How the filters of a corpus overlap, for every order they could run in.

Each filter gets a table of the rows that fail it. What a prefix of filters
leaves is found by left anti joins with these tables, what the next filter
takes from that by left semi joins. The order within a prefix makes no
difference, so n filters need 2**n prefixes and not n! orders; all prefixes of
one length are one table, each made from those one shorter. Only ids of rows
that fail some filter take part, never texts.

The counts per part and prefix are few. All orders are read off them at the end.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.common import broadcast_within, let, read, shared_folder, stored

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
#: The filter that fails repeats of a text; it needs all rows, not just one.
REPEATED = "E"


def failed_by_text(text: Column) -> Column:
    """The letters of the filters that a text fails by itself: A few words, B
    repeated words, C many capitals, D signs of markup or code."""
    letters = F.length(text)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))

    def failed(words: Column) -> Column:
        return F.concat(
            F.when(F.size(words) < LEAST_WORDS, "A").otherwise(""),
            F.when(100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words), "B").otherwise(""),
            F.when(100 * capitals > MOST_CAPITALS_PERCENT * letters, "C").otherwise(""),
            F.when(text.rlike("[#$%&*|]"), "D").otherwise(""),
        )

    return let(F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), ""), failed)


def judged(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """(row, id, part, print, failed, good, toxic) of every document, stored.

    ``row`` tells rows apart whose id repeats or is null, ``print`` texts. A
    document counts as good or toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    slim = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.sha2(text.cast("binary"), 256).alias("print"),
        failed_by_text(text).alias("failed"),
    )
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    return stored(slim.join(marks, "id", "left"))


def repeats(rows: DataFrame) -> DataFrame:
    """The rows whose text a smaller id has too. A row without an id comes
    after all with one."""
    first = rows.groupBy("print").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(broadcast_within(stored(first), F.lit(100)), "print").where("id > first or (id is null and first is not null)")


def failing_rows(rows: DataFrame) -> dict[str, DataFrame]:
    """One stored table of rows per filter, in the filters' usual order."""
    by_text = rows.select(F.explode(F.split("failed", "")).alias("filter"), "row").where("filter != ''")
    path = shared_folder(rows.sparkSession, "failing")
    by_text.unionByName(repeats(rows).select(F.lit(REPEATED).alias("filter"), "row")).write.partitionBy("filter").parquet(path)
    found = rows.sparkSession.read.schema("row long, filter string").parquet(path)
    return {name: found.where(F.col("filter") == name).select("row") for name in ("A", "B", "C", "D", REPEATED)}


def removals(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """(part, prefix, filter, removed, good_lost, toxic_lost): how many rows
    ``filter`` takes from what the filters in ``prefix`` leave. ``prefix`` has
    its letters in order. Combinations that remove nothing are absent.

    ``rows`` is (row, part, good, toxic), stored, ``failing`` has one table of
    rows per filter, named by one letter each, in alphabetical order.
    """
    names = list(failing)
    any_failing = reduce(DataFrame.unionByName, failing.values()).distinct()
    left = stored(
        rows.select("row", "part", "good", "toxic").join(any_failing, "row", "left_semi").withColumn("prefix", F.lit(""))
    )
    counted = []
    for length in range(len(names)):
        for name, ids in failing.items():
            taken = left.where(~F.contains("prefix", F.lit(name))).join(ids, "row", "left_semi")
            counted.append(
                taken.groupBy("part", "prefix").agg(
                    F.lit(name).alias("filter"),
                    F.count(F.lit(1)).alias("removed"),
                    F.count("good").alias("good_lost"),
                    F.count("toxic").alias("toxic_lost"),
                )
            )
        if length < len(names) - 1:
            # A prefix grows by later letters only, so each set comes up once.
            longer = [
                left.where(F.right("prefix", F.lit(1)) < name)
                .join(ids, "row", "left_anti")
                .withColumn("prefix", F.concat("prefix", F.lit(name)))
                for name, ids in failing.items()
            ]
            left = stored(reduce(DataFrame.unionByName, longer))
    return stored(reduce(DataFrame.unionByName, counted))


def every_order(totals: DataFrame, removed: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step in it, zeros included.

    ``totals`` is (part, documents), ``removed`` the result of :func:`removals`.
    """
    counts = F.struct("removed", "good_lost", "toxic_lost")
    table = removed.groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat("prefix", F.lit(">"), "filter"), counts))).alias("table")
    )
    orders = F.array(*[F.lit("".join(order)) for order in permutations(names)])
    steps = (
        totals.join(table, "part", "left")
        .select("*", F.explode(orders).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step"))
    )

    def count(before: Column, field: str = "removed") -> Column:
        prefix = F.array_join(F.array_sort(F.split(before, "")), "")
        found = F.try_element_at("table", F.concat(prefix, F.lit(">"), F.col("filter")))
        return F.coalesce(found[field], F.lit(0)).cast("long")

    before = F.expr("substring(filter_order, 1, step - 1)")
    others = F.replace(F.lit(names), F.col("filter"), F.lit(""))
    filled = steps.withColumn("filter", F.expr("substring(filter_order, step, 1)")).select(
        "part",
        "documents",
        "filter_order",
        "step",
        "filter",
        count(before).alias("removed"),
        (count(F.lit("")) - count(before)).alias("redundant"),
        count(others).alias("unique_fails"),
        count(before, "good_lost").alias("good_lost"),
        count(before, "toxic_lost").alias("toxic_lost"),
    )
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return filled.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def filter_interactions(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """What each of the five filters removes at each place of each order.

    Per part (null: an empty name), order and step: rows kept after the step
    and removed by it, rows that fail its filter but were gone already
    (``redundant``) or fail no other filter (``unique_fails``), good and toxic
    rows lost, and the filter's removals summed over all orders (``shapley``).
    Null texts count as empty, repeated rows count each. An empty table gives
    an empty result.
    """
    rows = judged(docs, labels, part_col)
    failing = failing_rows(rows)
    totals = rows.groupBy("part").agg(F.count(F.lit(1)).alias("documents"))
    return every_order(totals, removals(rows, failing), "".join(failing))


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interactions of the corpus filters over all documents, by language."""
    return filter_interactions(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
