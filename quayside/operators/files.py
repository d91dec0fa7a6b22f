"""File-level checks of deliveries, over a manifest of many files at once.

A manifest has one row per landed object (path, size, stored codec, and the
first line of its text). Every check is a column; the gate takes the first
failing check in a fixed order. Routing looks names up in a constant list of
rules, so it is a projection with no join or shuffle.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import file_name, py_list_repr
from quayside.operators.joins import bounded_broadcast

VENDOR_ZONE = "landing/vendor/"
BOM = "\ufeff"  # byte-order mark some writers put before the header


def anchored(pattern: str) -> str:
    """A rule pattern matches at the start of the name only."""
    return f"^(?:{pattern})"


def route_priority(name: Column, rules: list[dict]) -> Column:
    """Priority of the first rule (by priority) whose pattern matches a
    prefix of ``name``; NULL when none does.

    The rules are one constant list, so the expression stays as small with
    thousands of rules as with a few.
    """
    ordered = sorted(rules, key=lambda r: r["priority"])
    listed = [{"priority": r["priority"], "pattern": anchored(r["file_name_pattern"])} for r in ordered]
    constant = F.from_json(F.lit(json.dumps(listed)), "array<struct<priority:int,pattern:string>>")
    matching = F.filter(constant, lambda r: F.rlike(name, r["pattern"]))
    return F.get(matching, F.lit(0))["priority"]


def with_rule(df: DataFrame, rules_df: DataFrame, rules: list[dict], name: Column) -> DataFrame:
    """Route each row by ``name`` and attach the rule's attributes, by
    broadcast while the rules are within its bound."""
    routed = df.withColumn("priority", route_priority(name, rules))
    return routed.join(bounded_broadcast(rules_df, known_max_rows=len(rules)), "priority", "left")


def header_lines(lines: DataFrame) -> DataFrame:
    """First line of each file (line_no 1); its presence means the file
    yields at least one line."""
    fields = [F.col("fields").alias("header_fields")] if "fields" in lines.columns else []
    return lines.where(F.col("line_no") == 1).select("file_id", F.col("line").alias("header_line"), *fields)


def manifest(landed: DataFrame, lines: DataFrame, max_files: int | None = None) -> DataFrame:
    """One row per landed object with what the file checks need."""
    return file_facts(landed.join(bounded_broadcast(header_lines(lines), known_max_rows=max_files), "file_id", "left"))


def file_facts(listing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """What the file checks need, from a listing with each file's
    ``header_line``. ``keep`` names more columns to carry through.

    read_as_gzip: the name says gzip. unreadable: a gzip read of bytes that
    are not a whole gzip stream, or a read that yields no line at all;
    plain-text reads of gzip bytes are readable but give no usable header.
    names: header names, which are ``header_fields`` if the listing has them,
    else line 1 split on ',' without its byte-order mark.
    """
    name = file_name(F.col("file_path"))
    gz_name = name.endswith(".gz")
    codec = F.col("stored_codec")
    stored_gzip = codec.startswith("gzip")
    has_lines = F.col("header_line").isNotNull()
    plain_read_of_gzip = ~gz_name & stored_gzip
    unreadable_reason = (
        F.when(F.col("size_bytes") <= 0, F.lit(None))
        .when(gz_name & (codec == "none"), F.lit("not in gzip format"))
        .when(gz_name & (codec == "gzip_corrupt"), F.lit("unexpected end of gzip stream"))
        .when(gz_name & (codec != "gzip"), F.lit("not in gzip format"))
        .when(~has_lines & ~plain_read_of_gzip, F.lit("no lines"))
    )
    header = F.split(F.regexp_replace(F.col("header_line"), f"^{BOM}", ""), ",", -1)
    names = F.when(
        has_lines & ~plain_read_of_gzip, F.col("header_fields") if "header_fields" in listing.columns else header
    ).otherwise(F.array().cast("array<string>"))
    return listing.select(
        "file_id", "file_path", "size_bytes", "modified_at", "stored_codec", *keep,
        name.alias("name"),
        gz_name.alias("read_as_gzip"),
        has_lines.alias("has_lines"),
        unreadable_reason.alias("unreadable_reason"),
        (F.col("size_bytes") > 0).alias("non_empty"),
        ((codec == "gzip") == gz_name).alias("bytes_match_name"),
        names.alias("names"),
    )


def missing_headers(names: Column, expected: Column) -> Column:
    """Expected names absent from the header, in expected order (case-sensitive)."""
    return F.filter(expected, lambda h: ~F.array_contains(names, h))


def unexpected_columns(names: Column, expected: Column) -> Column:
    """Header names the rule does not expect, in file order."""
    return F.filter(names, lambda h: ~F.array_contains(expected, h))


def found_compression(name: Column) -> Column:
    return F.when(name.endswith(".gz"), F.lit("gzip")).otherwise(F.lit("none"))


def compression_message(expected: Column, found: Column) -> Column:
    return F.concat(F.lit("Compression mismatch. Expected: "), expected, F.lit(", Found: "), found)


def gate_error(path: Column, name: Column) -> Column:
    """The first failing file check, or '' when all pass.

    Expects the columns of :func:`with_rule` joined with :func:`manifest`
    (``file_id`` NULL when the path is not in the listing).
    """
    missing = missing_headers(F.col("names"), F.col("expected_headers"))
    unexpected = unexpected_columns(F.col("names"), F.col("expected_headers"))
    found = found_compression(name)
    return F.coalesce(
        F.when(F.col("priority").isNull(), F.concat(F.lit("No matching vendor config for file: "), name)),
        F.when(F.col("file_id").isNull(), F.concat(F.lit("File does not exist: "), path)),
        F.when(F.col("size_bytes") == 0, F.lit("File size is 0 bytes")),
        F.when(
            F.col("unreadable_reason").isNotNull(),
            F.concat(F.lit("Failed to read file: "), F.col("unreadable_reason")),
        ),
        F.when(F.size(missing) > 0, F.concat(F.lit("Missing headers: "), py_list_repr(missing))),
        F.when(F.size(unexpected) > 0, F.concat(F.lit("Unexpected columns: "), py_list_repr(unexpected))),
        F.when(F.col("compression") != found, compression_message(F.col("compression"), found)),
        F.lit(""),
    )


def without_reason(errors: Column) -> Column:
    """Errors of unreadable files cut to their fixed part."""
    unreadable = "Failed to read file"
    return F.when(errors.startswith(unreadable), F.lit(unreadable)).otherwise(errors)


def gate(
    paths: DataFrame,
    path_col: str,
    files: DataFrame,
    rules_df: DataFrame,
    rules: list[dict],
    max_files: int | None = None,
) -> DataFrame:
    """Route and check requested paths against the manifest.

    Adds ``errors`` (first failure or '') and keeps the manifest and rule
    columns for later stages. Paths are compared as exact text. The manifest
    (one row per landed object, at most ``max_files`` when known) is
    broadcast behind a size check.
    """
    name = file_name(F.col(path_col))
    routed = with_rule(paths.withColumn("_req_name", name), rules_df, rules, F.col("_req_name"))
    listing = bounded_broadcast(files.drop("name").withColumnRenamed("file_path", "_listed_path"), known_max_rows=max_files)
    joined = routed.join(listing, routed[path_col] == listing["_listed_path"], "left").drop("_listed_path")
    return joined.withColumn("errors", gate_error(F.col(path_col), F.col("_req_name"))).drop("_req_name")
