"""Finding benchmark texts in documents by winnowing, in Spark expressions only.

A document is contaminated where ten words in a row also stand in a benchmark
item. Looking up every ten words would be slow, so texts are winnowed: of the
word grams in each window only the one with the least hash is kept. Windows
that are equal keep the same gram, and neighbouring windows mostly share
theirs, so few grams stand for all windows and no shared window is missed.

The kept grams of the documents are joined to those of the benchmark. Each hit
is then extended to the windows it stands for, and these are compared word by
word. Items of fewer than ten words are one window of that length.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import broadcast_within, let, read, stored

WINDOW_WORDS = 10
#: Everything but digits, lower-case letters and signs beyond ASCII.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
GRAMS = "array<struct<length:int,gram:long,start:int,words:array<string>>>"


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; null has none."""
    plain = F.octet_length(text) == F.length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def winnowed(tokens: Column, length: int) -> Column:
    """The grams kept for the windows of ``length`` words, each with the words
    of the successive windows that it was kept for."""
    gram_words = (length + 1) // 2
    grams_in_window = length - gram_words + 1

    def grams(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - gram_words),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(gram_words)]),
        )

    def least(all_: Column) -> Column:
        if grams_in_window == 1:
            return all_
        return F.transform(
            F.sequence(F.lit(0), F.size(all_) - grams_in_window),
            lambda i: F.least(*[F.get(all_, i + k) for k in range(grams_in_window)]),
        )

    def changes(kept: Column) -> Column:
        return F.filter(
            F.sequence(F.lit(0), F.size(kept) - 1), lambda i: (i == 0) | (F.get(kept, i) != F.get(kept, i - 1))
        )

    def runs(kept: Column, starts: Column) -> Column:
        def run(start: Column, nth: Column) -> Column:
            windows = F.coalesce(F.get(starts, nth + 1), F.size(kept)) - start
            return F.struct(
                F.lit(length).alias("length"),
                F.get(kept, start).alias("gram"),
                start.alias("start"),
                F.slice(tokens, start + 1, windows + length - 1).alias("words"),
            )

        return F.transform(starts, run)

    def found(hashes: Column) -> Column:
        return let(let(grams(hashes), least), lambda kept: let(changes(kept), lambda starts: runs(kept, starts)))

    hashed = let(F.transform(tokens, lambda word: F.xxhash64(word)), found)
    return F.when(F.size(tokens) >= length, hashed).otherwise(F.array().cast(GRAMS))


def windows(run: Column) -> Column:
    """(start, window) of all windows that a kept gram stands for."""
    return F.transform(
        F.sequence(F.lit(0), F.size(run["words"]) - run["length"]),
        lambda k: F.struct(
            (run["start"] + k).alias("start"),
            F.array_join(F.slice(run["words"], k + 1, run["length"]), " ").alias("window"),
        ),
    )


def benchmark_index(items: DataFrame, id_col: str, text_col: str) -> tuple[list[int], DataFrame, DataFrame]:
    """The window lengths that occur (at most ten), the kept grams (length,
    gram), and (window, items) with the ids of all items that hold a window."""
    tokens = words(F.col(text_col))
    split = stored(items.select(F.col(id_col).cast("string").alias("item"), tokens.alias("tokens")).where("size(tokens) > 0"))
    length = F.least(F.size("tokens"), F.lit(WINDOW_WORDS))
    lengths = sorted(r[0] for r in split.select(length).distinct().collect())
    grams = [F.when(length == n, winnowed(F.col("tokens"), n)).otherwise(F.array().cast(GRAMS)) for n in lengths]
    runs = stored(split.select("item", F.explode(F.concat(F.array().cast(GRAMS), *grams)).alias("run")))
    held = (
        runs.select("item", F.explode(windows(F.col("run"))).alias("at"))
        .groupBy("at.window")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    return lengths, stored(runs.select("run.length", "run.gram").distinct()), stored(held)


def shared_spans(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(id, n_words, spans, items) of every row of ``docs``, repeated ones and
    those without an id included.

    ``spans`` holds start and length in words of each window that also stands
    in an item, by start, ``items`` the ids of these items as strings, sorted.
    Both are empty for clean documents. Null texts have no words, and items
    without words match nothing.
    """
    lengths, grams, held = benchmark_index(items, item_id_col, item_text_col)

    def kept(tokens: Column) -> Column:
        # A first entry keeps each row alive through the joins: it has no words,
        # and its start is the number of words. Its hash spreads these entries.
        row = F.struct(
            F.lit(None).cast("int").alias("length"),
            F.xxhash64("row").alias("gram"),
            F.size(tokens).alias("start"),
            F.lit(None).cast("array<string>").alias("words"),
        )
        return F.concat(F.array(row), *[winnowed(tokens, n) for n in lengths])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = rows.select("row", "id", F.explode(let(words(F.col("text")), kept)).alias("run")).select(
        "row", "id", "run", "run.length", "run.gram"
    )
    whole = F.col("run.words").isNull()
    hits = runs.join(
        broadcast_within(grams, F.lit(16)).withColumn("known", F.lit(True)), ["length", "gram"], "left"
    ).where(F.col("known") | whole)

    alone = F.array(F.struct(F.col("run.start").alias("start"), F.concat(F.lit(" "), "row").alias("window")))
    at = F.explode(F.when(whole, alone).otherwise(windows(F.col("run")))).alias("at")
    size = F.octet_length("window") + F.size("items") * 16 + 64
    matched = hits.select("row", "id", "length", at).select("row", "id", "length", "at.start", "at.window")
    found = F.col("items").isNotNull()
    return (
        matched.join(broadcast_within(held, size), "window", "left")
        .where(found | F.col("length").isNull())
        .groupBy("row", "id")
        .agg(
            F.max(F.when(F.col("length").isNull(), F.col("start"))).alias("n_words"),
            F.array_sort(F.collect_set(F.when(found, F.struct("start", "length")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "spans", "items")
    )


def covered_words(spans: Column) -> Column:
    """The number of words within any of the spans, which are sorted by start."""

    def add(so_far: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        fresh = F.greatest(end - F.greatest(so_far["end"], span["start"]), F.lit(0))
        return F.struct((so_far["words"] + fresh).alias("words"), F.greatest(so_far["end"], end).alias("end"))

    none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(spans, none, add, lambda all_: all_["words"])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = shared_spans(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    n_hit = covered_words(F.col("spans")).cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
