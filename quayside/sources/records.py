"""Reading delivered CSV files as numbered records, quoted fields included.

A quoted field may hold commas, quotes and line breaks, so a record can take
several lines, and a large file may be split for reading within one. Each
split is read by itself: for every line it notes both what holds if the split
began inside a quoted field and what holds if it did not. The splits of a file,
one short row each, then tell in order which of the two is true. Only records
of several lines are put together by a shuffle.

Single quotes within a field (``5" pipe``) are text. A file whose last quoted
field never ends is not quoted CSV: all its lines are read as plain ones, so a
stray quote cannot swallow the rest of a delivery.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.joins import bounded_broadcast
from quayside.sources.csv_tree import BOM, list_files

# The rest of a quoted field after its opening quote, with what stands between
# the closing quote and the next comma; and a field of any kind.
QUOTED_REST = '[^"]*+(?:""[^"]*+)*+"[^,]*+'
FIELD = f'(?:"{QUOTED_REST}|[^",][^,]*+|)'
#: Lines after which no quoted field is open, if none or one was before.
ENDS_CLOSED = f"^{BOM}?{FIELD}(?:,{FIELD})*+\\z"
ENDS_CLOSED_IF_OPEN = f"^{QUOTED_REST}(?:,{FIELD})*+\\z"


def record_fields(record: Column) -> Column:
    """The fields of a record, without the quotes around them."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1))

    def bare(field: Column) -> Column:
        inner = F.regexp_replace(field, '^"([^"]*+(?:""[^"]*+)*+)"', "$1")
        return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.when(F.contains(record, F.lit('"')), F.transform(found, bare)).otherwise(F.split(record, ",", -1))


def open_before(began_open: bool, opens: np.ndarray, stays_open: np.ndarray) -> tuple[np.ndarray, bool]:
    """For each line whether a quoted field is open before it, and whether one
    is after the last."""
    changing = np.flatnonzero(opens | ~stays_open)
    states = [began_open]
    for k in changing.tolist():
        states.append(bool(stays_open[k] if states[-1] else opens[k]))
    lengths = np.diff(np.concatenate(([0], changing + 1, [len(opens)])))
    return np.repeat(states, lengths), states[-1]


def both_readings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds, for a split that began outside (0) and inside (1) a quoted field,
    whether one is open before the line, and the records begun up to it."""
    held, states, begun = None, [False, True], [0, 0]
    for batch in batches:
        if not batch.num_rows:
            continue
        splits = batch.select(["uri", "block"]).to_pandas()
        changes = (splits != splits.shift()).any(axis=1).to_numpy()
        changes[0] = (splits["uri"][0], splits["block"][0]) != held
        cuts = sorted({0, *np.flatnonzero(changes).tolist(), batch.num_rows})
        opens, stays = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("opens", "stays_open"))
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for start, end in zip(cuts, cuts[1:]):
            if changes[start]:
                states, begun = [False, True], [0, 0]
            for k in (0, 1):
                before, states[k] = open_before(states[k], opens[start:end], stays[start:end])
                numbers = begun[k] + np.cumsum(~before)
                begun[k] = int(numbers[-1])
                columns[2 * k].append(before)
                columns[2 * k + 1].append(numbers)
        held = (splits["uri"].iloc[-1], splits["block"].iloc[-1])
        added = [pa.array(np.concatenate(c)) for c in columns]
        names = [*batch.schema.names, "open_0", "nth_0", "open_1", "nth_1"]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=names)


def split_starts(lines: DataFrame) -> DataFrame:
    """(uri, block, first_rid, inside, records, lines_before, plain): how each
    split begins, and whether its file is to be read line by line."""
    last = F.struct(
        *[F.when(F.col(f"open_{k}"), F.col("stays_open")).otherwise(F.col("opens")).alias(f"ends_{k}") for k in (0, 1)],
        "nth_0",
        "nth_1",
    )
    splits = lines.groupBy("uri", "block").agg(
        F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n"), F.max_by(last, "rid").alias("last")
    )

    def follow(so_far: Column, split: Column) -> Column:
        inside, end = so_far["inside"], split["last"]
        start = F.struct(
            split["block"].alias("block"),
            split["first_rid"].alias("first_rid"),
            inside.alias("inside"),
            so_far["records"].alias("records"),
            so_far["lines"].alias("lines_before"),
        )
        return F.struct(
            F.when(inside, end["ends_1"]).otherwise(end["ends_0"]).alias("inside"),
            (so_far["records"] + F.when(inside, end["nth_1"]).otherwise(end["nth_0"])).alias("records"),
            (so_far["lines"] + split["n"]).alias("lines"),
            F.concat(so_far["starts"], F.array(start)).alias("starts"),
        )

    none = F.array().cast("array<struct<block:bigint,first_rid:bigint,inside:boolean,records:bigint,lines_before:bigint>>")
    zero = F.lit(0).cast("bigint")
    begin = F.struct(F.lit(False).alias("inside"), zero.alias("records"), zero.alias("lines"), none.alias("starts"))
    ordered = F.array_sort(F.collect_list(F.struct("block", "first_rid", "n", "last")))
    return (
        splits.groupBy("uri")
        .agg(F.aggregate(ordered, begin, follow).alias("file"))
        .select("uri", F.col("file.inside").alias("plain"), F.inline("file.starts"))
    )


def read_delivery_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(path, line_no, line, fields) for every record of the given files.

    ``line_no`` numbers the records from 1, the header; ``line`` is the
    record's text, with line breaks where a quoted field has them. Lines end in
    a line feed, with or without a carriage return. Blank lines outside quotes
    are records. Files must be readable under their name's codec.
    """
    line, quoted = F.col("value"), F.contains("value", F.lit('"'))
    scanned = spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        line.alias("line"),
        F.when(quoted, ~line.rlike(ENDS_CLOSED)).otherwise(False).alias("opens"),
        F.when(quoted, ~line.rlike(ENDS_CLOSED_IF_OPEN)).otherwise(True).alias("stays_open"),
    )
    schema = ", ".join(f"{name} {kind}" for name, kind in scanned.dtypes)
    # Row ids depend on how a scan is split, so all later steps read the same ones.
    lines = scanned.mapInArrow(
        both_readings, f"{schema}, open_0 boolean, nth_0 bigint, open_1 boolean, nth_1 bigint"
    ).checkpoint()
    # Spark encodes the names of files in URIs; the listing has them as they are.
    starts = split_starts(lines).join(list_files(spark, paths).select("uri", "path"), "uri")

    inside = F.col("inside")
    before = F.when(inside, F.col("open_1")).otherwise(F.col("open_0"))
    after = F.when(before, F.col("stays_open")).otherwise(F.col("opens"))
    number = F.col("records") + F.when(inside, F.col("nth_1")).otherwise(F.col("nth_0"))
    placed = lines.join(bounded_broadcast(starts), ["uri", "block"]).select(
        "path",
        "plain",
        F.when(F.col("plain"), F.col("lines_before") + F.col("rid") - F.col("first_rid") + 1).otherwise(number).alias("line_no"),
        (F.col("plain") | ~(before | after)).alias("whole"),
        F.struct("block", "rid", "line").alias("part"),
    )
    parts = F.array_sort(F.collect_list("part"))
    put_together = (
        placed.where(~F.col("whole"))
        .groupBy("path", "plain", "line_no")
        .agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("line"))
    )
    records = placed.where("whole").select("path", "plain", "line_no", "part.line").unionByName(put_together)
    text = F.regexp_replace("line", "\\r\\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, f"^{BOM}", "")).otherwise(text)
    return records.withColumn("line", text).select(
        "path",
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        F.when(F.col("plain"), F.split("line", ",", -1)).otherwise(record_fields(F.col("line"))).alias("fields"),
    )
