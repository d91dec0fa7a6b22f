"""Row rules for accepted vendor deliveries.

Data lines (line 2 onward) are split into fields and bound to the file's header
names by position; an empty field is NULL. Each line gets an ``exception``
string: it starts empty and every message is appended after '; ', in this
order: date columns (rule order), duplicate row, duplicate key, mandatory
fields (rule order). The duplicate messages are file-wide verdicts.

The two duplicate verdicts come from one whole-row aggregate per file: the
(file, row) counts are reduced on the map side, then folded per key and per
file. A hot file or key is never gathered in a single task, and the verdict
table (one row per file) is joined back to the lines by a size-checked
broadcast, as is the accepted-file table the lines are bound with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import castable_datetime, matches_format
from quayside.operators.duplicates import DUPLICATE_ROW_MESSAGE
from quayside.operators.joins import bounded_broadcast


def line_fields(lines: DataFrame) -> Column:
    """The fields of each line: as the reader of quoted files gives them, else
    what stands between its commas."""
    return F.col("fields") if "fields" in lines.columns else F.split("line", ",", -1)


def bind_lines(lines: DataFrame, accepted: DataFrame, max_files: int | None = None) -> DataFrame:
    """Data lines of accepted files with ``vals``: one value per header
    position (NULL for an empty or missing field). ``accepted`` holds one row
    per file with ``names`` and the rule columns; ``max_files`` is an upper
    bound on its rows when one is known (the zone's file count)."""
    data = lines.where(F.col("line_no") >= 2).select("file_id", "line_no", line_fields(lines).alias("fields"))
    joined = data.join(bounded_broadcast(accepted, known_max_rows=max_files), "file_id")
    raw = F.col("fields")
    vals = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("names"), F.lit(1))),
        lambda i: F.when(i <= F.size("names"), F.nullif(F.try_element_at(raw, i), F.lit(""))),
    )
    return joined.withColumn("vals", F.slice(vals, 1, F.size("names"))).drop("fields")


def field(name: Column) -> Column:
    """Value bound to header ``name`` (first occurrence), NULL if absent."""
    pos = F.array_position(F.col("names"), name)
    return F.when(pos > 0, F.try_element_at(F.col("vals"), pos.cast("int")))


def key_values() -> Column:
    """The values of a line's primary key, one per key column."""
    return F.transform("key_columns", field)


def file_duplicate_verdicts(bound: DataFrame) -> DataFrame:
    """(file_id, dup_row, dup_key) from one whole-row aggregate per file."""
    # The key is a function of the row within a file, so grouping by it too
    # leaves the groups unchanged and keeps a pure count buffer (hash
    # aggregation rather than a sort-based fallback).
    key = key_values()
    rows = bound.groupBy("file_id", "vals", key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
    per_key = rows.groupBy("file_id", "key").agg(
        F.sum("n").alias("key_rows"), F.max("n").alias("max_row_copies")
    )
    return per_key.groupBy("file_id").agg(
        (F.max("max_row_copies") > 1).alias("dup_row"), (F.max("key_rows") > 1).alias("dup_key")
    )


def date_messages() -> Column:
    """Per date_columns entry: its message, or NULL when the value passes."""
    def one(dc: Column) -> Column:
        value = field(dc["column"])
        present = F.array_contains(F.col("names"), dc["column"])
        invalid = F.when(
            value.isNotNull() & ~castable_datetime(value),
            F.concat(dc["column"], F.lit(": Invalid date format. Expected "), dc["format"]),
        )
        absent = F.concat(dc["column"], F.lit(": Failed to parse date"))
        return F.when(present, invalid).otherwise(absent)

    return F.transform(F.col("date_columns"), one)


def mandatory_messages() -> Column:
    return F.transform(
        F.col("mandatory_fields"),
        lambda f: F.when(field(f).isNull(), F.concat(f, F.lit(": Mandatory field is null"))),
    )


def exception_text(messages: Column) -> Column:
    """'' when no message, else '; m1; m2...' (each message after '; ')."""
    present = F.filter(messages, lambda m: m.isNotNull())
    return F.array_join(F.transform(present, lambda m: F.concat(F.lit("; "), m)), "")


def row_duplicate_marks(bound: DataFrame) -> DataFrame:
    """Row scope: (file_id, vals, dup_row, dup_key) per distinct line, true
    only where that line or its key repeats within the file."""
    key = key_values()
    rows = bound.groupBy("file_id", "vals", key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
    keys = rows.groupBy("file_id", "key").agg(F.sum("n").alias("key_rows"))
    return rows.join(keys, ["file_id", "key"], "left").select(
        "file_id", "vals", (F.col("n") > 1).alias("dup_row"), (F.col("key_rows") > 1).alias("dup_key")
    )


def annotate(bound: DataFrame, max_files: int | None = None, scope: str = "file") -> DataFrame:
    """Add ``exception`` to every bound line; no line is dropped.

    ``scope='file'`` (default) marks every line of a file that has a
    repeated line or key; ``scope='row'`` marks only the repeated lines.
    """
    if scope == "row":
        with_verdicts = bound.join(row_duplicate_marks(bound), ["file_id", "vals"], "left")
    elif scope == "file":
        verdicts = bounded_broadcast(file_duplicate_verdicts(bound), known_max_rows=max_files)
        with_verdicts = bound.join(verdicts, "file_id", "left")
    else:
        raise ValueError(f"scope must be 'file' or 'row', not {scope!r}")
    dup_row = F.when(F.col("dup_row"), F.lit(DUPLICATE_ROW_MESSAGE))
    dup_key = F.when(F.col("dup_key"), F.concat(F.lit("Duplicate "), F.col("primary_key"), F.lit(" detected")))
    messages = F.concat(date_messages(), F.array(dup_row, dup_key), mandatory_messages())
    return with_verdicts.withColumn("exception", exception_text(messages))


def date_cells(bound: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (line, date_columns entry) with the bound value."""
    cells = bound.select(
        *keep, "file_id", "line_no", "names", "vals", F.posexplode("date_columns").alias("date_pos", "dc")
    )
    return cells.select(
        *keep,
        "file_id",
        "line_no",
        "date_pos",
        F.col("dc.column").alias("column_name"),
        F.col("dc.format").alias("format"),
        F.array_contains(F.col("names"), F.col("dc.column")).alias("present"),
        field(F.col("dc.column")).alias("value"),
    )


def strict_format_ok(value: Column, fmt: Column, formats: list[str]) -> Column:
    """True when value matches its stated format exactly (see matches_format).

    ``formats`` are the distinct formats of the rule set (bounded
    configuration); each becomes one branch with a literal pattern.
    """
    expr = F.lit(None).cast("boolean")
    for f in sorted(set(formats)):
        expr = F.when(fmt == F.lit(f), matches_format(value, f)).otherwise(expr)
    return expr


def field_cells(bound: DataFrame) -> DataFrame:
    """One row per (data line, header position): name and value."""
    return bound.select(
        "file_id", "line_no", F.posexplode(F.arrays_zip(F.col("names").alias("n"), F.col("vals").alias("v")))
    )
