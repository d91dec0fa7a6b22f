"""Removing boilerplate lines by their frequency within a site.

For each host, the share of its pages that contain a line tells template text
from content. Exact and near copies of a page count once, so an article that
was crawled or reprinted often does not look like a template.

Near copies are found by the least hashes of word shingles: these are dealt
into bands, and pages with the same least hashes in any band belong together. Several hashes must agree, so pages with a template in common
but a content of their own mostly stay apart. Where most pages of a host belong
together all the same, it is a template that makes them alike, and each of them
counts.

All steps are Spark expressions. A host's boilerplate lines are few whatever
its size: with m distinct lines on a page on average, at most m / ratio lines
can be on more than that ratio of its pages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import broadcast_within, let, read, stored

#: Share of a host's pages from which a line counts as boilerplate, and how
#: sure it must be that the line's true share is above that.
RATIO = 0.02
CONFIDENCE = 0.99

#: Share of a host's pages above which near copies are pages of one template.
TEMPLATE_SHARE = 0.5

SHINGLE_WORDS = 5
BANDS = 8
HASHES_PER_BAND = 4


def line_key(line: Column) -> Column:
    """Lines are equal if they differ only in outer white space."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def bands(text: Column) -> Column:
    """One hash per band, made of the least hashes in it. Bands with too few
    would link short pages by a common line; a text with no full band has one
    hash of all its shingles."""

    def shingles(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]),
        )

    def banded(least: Column) -> Column:
        def band(h: Column) -> Column:
            return h.bitwiseAND(F.lit(BANDS - 1))

        groups = F.transform(
            F.sequence(F.lit(0), F.lit(BANDS - 1)),
            lambda b: F.slice(F.filter(least, lambda h: band(h) == b), 1, HASHES_PER_BAND),
        )
        return let(
            F.filter(groups, lambda g: F.size(g) == HASHES_PER_BAND),
            lambda full: F.when(F.size(full) == 0, F.array(F.xxhash64(least))).otherwise(
                F.transform(full, lambda g: F.xxhash64(g))
            ),
        )

    words = F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")
    hashed = let(F.transform(words, lambda w: F.xxhash64(w)), shingles)
    # Twice as many as needed, as the bands do not fill evenly.
    return let(F.slice(F.sort_array(hashed), 1, 2 * BANDS * HASHES_PER_BAND), banded)


def near_copies(pages: DataFrame) -> DataFrame:
    """(page, original) of the pages that share a band with others: the least
    page among all those. ``pages`` is (page, bands), stored."""
    banded = pages.select("page", F.explode("bands").alias("band"))
    shared = (
        banded.groupBy("band")
        .agg(F.min("page").alias("original"), F.max("page").alias("last"))
        .where("original != last")
        .select("band", "original")
    )
    return (
        banded.join(broadcast_within(stored(shared), F.lit(16)), "band")
        .groupBy("page")
        .agg(F.min("original").alias("original"))
    )


def surely_above(ratio: float, on: Column, pages: Column, confidence: float) -> Column:
    """Whether the lower confidence bound (Chernoff) of a line's share is above
    ``ratio``. It holds for any number of pages. The page that brings a line up
    proves nothing about the others, so only these count."""
    others = pages - 1
    share = F.try_divide(on - 1, others)
    rest = F.when(share < 1, (1 - share) * F.ln((1 - share) / (1 - ratio))).otherwise(0.0)
    evidence = others * (share * F.ln(share / ratio) + rest)
    return F.when(share > ratio, evidence > -math.log(1 - confidence)).otherwise(False)


def boilerplate_lines(
    df: DataFrame,
    ratio: float = RATIO,
    confidence: float = CONFIDENCE,
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """(host, boilerplate): the keys of each host's boilerplate lines. Hosts
    without any, and rows without a host, are absent."""
    text = F.col(text_col)
    pages = df.where(F.col(host_col).isNotNull() & text.isNotNull()).select(
        F.col(host_col).alias("host"), F.xxhash64(text).alias("page"), text.alias("text")
    )
    sketches = stored(pages.select("host", "page", bands(F.col("text")).alias("bands")))
    copies = broadcast_within(stored(near_copies(sketches)), F.lit(16))
    all_pages = sketches.select("host", "page").distinct()
    held = all_pages.groupBy("host").agg(F.count(F.lit(1)).alias("held"))
    # At most one row per host.
    templates = stored(
        all_pages.join(copies, "page")
        .groupBy("host", "original")
        .agg(F.count(F.lit(1)).alias("alike"))
        .join(held, "host")
        .where(F.col("alike") > TEMPLATE_SHARE * F.col("held"))
        .select("host", "original", F.lit(True).alias("template"))
    )
    templates = broadcast_within(templates, F.octet_length("host") + 32)

    def counted_once(rows: DataFrame) -> DataFrame:
        page = F.when(F.col("template"), F.col("page")).otherwise(F.coalesce("original", "page"))
        found = rows.join(copies, "page", "left").join(templates, ["host", "original"], "left")
        return found.withColumn("page", page).drop("original", "template")

    totals = counted_once(sketches.select("host", "page")).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    line = pages.select("host", "page", F.explode(F.split("text", "\n", -1)).alias("line")).where(
        F.btrim("line", F.lit(" \t\r")) != ""
    )
    frequent = (
        counted_once(line.select("host", "page", line_key(F.col("line")).alias("line")))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("on"))
        .where("on > 1")
    )
    return (
        frequent.join(totals, "host")
        .where(surely_above(ratio, F.col("on"), F.col("pages"), confidence))
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(
    df: DataFrame,
    ratio: float = RATIO,
    confidence: float = CONFIDENCE,
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """All rows and columns of ``df``, the text without its host's boilerplate
    lines.

    A text made of such lines only stays as it is: there is no content that
    they frame. So do texts without a host, and null texts.
    """
    found = stored(boilerplate_lines(df, ratio, confidence, host_col, text_col))
    size = F.size("boilerplate") * 8 + F.octet_length("host") + 64
    rows = df.select(F.struct("*").alias("row"), F.col(host_col).alias("host"))
    joined = rows.join(broadcast_within(found, size), "host", "left")
    text = F.col("row").getField(text_col)
    kept = F.filter(
        F.split(text, "\n", -1), lambda line: ~F.array_contains(F.col("boilerplate"), line_key(line))
    )
    content = F.array_join(kept, "\n")
    changed = F.when(F.btrim(content, F.lit(" \t\r\n")) != "", content).otherwise(text)
    cleaned = F.when(F.col("boilerplate").isNull(), text).otherwise(changed)
    return joined.select(
        *[(cleaned if c == text_col else F.col("row").getField(c)).alias(c) for c in df.columns]
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the boilerplate lines of its source, and
    how many characters went."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "source", "text", F.length("text").alias("n_chars"))
    return drop_boilerplate(documents).select(
        "doc_id", "source", "text", F.coalesce(F.col("n_chars") - F.length("text"), F.lit(0)).cast("long").alias("dropped_chars")
    )
