"""Reading a tree of headered CSV files whose headers differ by file.

A plain directory read takes one header and binds every file by position,
which silently swaps or loses columns when deliveries drift. Here the first
non-blank line of every file is read from its head, all files are read in one
positional scan in which Spark leaves out each file's own header, and every
row is bound to the names in its file's header. Files are matched by the URI
that Spark gives them, so names may hold spaces, ``%`` or ``#``.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import file_name
from quayside.operators.joins import bounded_broadcast
from quayside.sinks.files import read_csv

BOM = "\ufeff"  # byte-order mark some writers put before the header


def list_files(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """(path, modificationTime, length, uri) of files; contents are not read.

    ``source`` is a root folder, whose files count at any depth unless their
    name starts with '_' or '.', or a list of files.
    """
    whole_tree = isinstance(source, str)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", whole_tree)
        .load(source if whole_tree else list(source))
        .select("path", "modificationTime", "length", F.col("_metadata.file_path").alias("uri"))
    )
    if not whole_tree:
        return listing
    name = file_name(F.col("path"))
    return listing.where(~name.startswith("_") & ~name.startswith("."))


def first_lines_by_scan(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """(uri, header) for every file with a non-blank line, by text scan.

    Only the first split of each file (block start 0) is considered, and
    within it the line with the least row id, which is the first line. This
    reads whole splits; :func:`file_heads` reads only file heads.
    """
    whole_tree = isinstance(source, str)
    text = spark.read.option("recursiveFileLookup", whole_tree).text(source if whole_tree else list(source)).select(
        "value",
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
    )
    firsts = text.where((F.col("block") == 0) & (F.trim(F.col("value")) != ""))
    return firsts.groupBy("uri").agg(F.min_by("value", "rid").alias("header"))


def _head_reader(sample_bytes: int):
    """Per-partition function for mapInPandas: adds the first non-blank line of
    each file, reading only the head of the file. Self-contained, so it
    pickles by value and needs nothing but pandas and pyarrow on executors."""

    def heads(batches):
        import re

        import pandas as pd
        import pyarrow.fs as pafs

        def open_stream(path):
            # A '.gz' name is decompressed, as Spark's readers do.
            codec = "gzip" if path.endswith(".gz") else None
            if path.startswith("file:"):
                return pafs.LocalFileSystem().open_input_stream(re.sub(r"^file:(//)?", "", path), compression=codec)
            uri = re.sub(r"^s3[an]://", "s3://", path)
            fs, inner = pafs.FileSystem.from_uri(uri)
            return fs.open_input_stream(inner, compression=codec)

        def first_line(path):
            with open_stream(path) as stream:
                data, size = b"", sample_bytes
                while True:
                    chunk = stream.read(size)
                    if not chunk:
                        break
                    data += chunk
                    lines = re.split(rb"\r\n|\r|\n", data)
                    for line in lines[:-1]:
                        if line.strip(b" \t"):
                            return line.decode("utf-8", "replace")
                    # Long heads take few reads.
                    size *= 2
                tail = re.split(rb"\r\n|\r|\n", data)[-1] if data else b""
                return tail.decode("utf-8", "replace") if tail.strip(b" \t") else None

        for batch in batches:
            headers, errors = [], []
            for path in batch["path"]:
                try:
                    header, error = first_line(path), None
                except Exception as e:
                    header, error = None, f"{type(e).__name__}: {e}"
                headers.append(header)
                errors.append(error)
            yield batch.assign(header=pd.Series(headers, batch.index, object), error=pd.Series(errors, batch.index, object))

    return heads


HEADS_SCHEMA = "path string, uri string, header string, error string"


def file_heads(
    spark: SparkSession, files: DataFrame, source: str | Sequence[str], sample_bytes: int = 65_536
) -> DataFrame:
    """(path, uri, header) for every listed file of ``source`` with a
    non-blank line.

    Files are spread over tasks and each task reads only the head of its
    files, so finding headers costs a few kilobytes per file, not a second
    pass over the data. In a store that the head reader cannot open, Spark
    scans the files for their first lines instead.
    """
    heads = files.select("path", "uri").mapInPandas(_head_reader(sample_bytes), HEADS_SCHEMA).checkpoint()
    failed = heads.where(F.col("error").isNotNull()).select("path", "uri")
    found = heads.where(F.col("header").isNotNull()).select("path", "uri", "header")
    if not failed.isEmpty():
        found = found.unionByName(failed.join(first_lines_by_scan(spark, source), "uri"))
    return found


def first_lines(spark: SparkSession, paths: Sequence[str], sample_bytes: int = 65_536) -> DataFrame:
    """:func:`file_heads` for a list of paths."""
    return file_heads(spark, list_files(spark, paths), paths, sample_bytes)


def split_header(header: str) -> list[str]:
    """Header names; a quoted name may hold commas."""
    return next(csv.reader([header.lstrip(BOM).rstrip("\r")]), [])


def read_csv_tree(
    spark: SparkSession,
    source: str | Sequence[str],
    columns: Sequence[str] | None = None,
    keep_empty_strings: bool = True,
) -> DataFrame:
    """Read CSV files binding each by its own header; returns the union of
    their columns (or ``columns``) plus ``source_path``.

    ``source`` is a root folder (read recursively; names starting '_' or '.'
    are skipped) or a list of files. All files are read in one scan with
    positional columns, and every row is bound to its file's own header names
    through a per-file table broadcast behind a size check. Only the distinct
    header texts reach the driver. Files without a non-blank line give no
    rows. With ``keep_empty_strings`` a quoted empty field stays '' and only
    an empty field is NULL.
    """
    empty = spark.createDataFrame(
        [], ", ".join([f"`{c}` string" for c in (columns or [])] + ["source_path string"])
    )
    if not isinstance(source, str) and not list(source):
        return empty
    heads = file_heads(spark, list_files(spark, source), source)
    headers = {r["header"]: split_header(r["header"]) for r in heads.select("header").distinct().collect()}
    if not headers:
        return empty
    wanted = list(columns) if columns is not None else _all_names(headers)
    places = _places(headers, wanted)
    known = spark.createDataFrame(list(places.items()), "header string, _places array<int>")
    files = heads.join(known, "header").select(F.col("uri").alias("_uri"), F.col("path").alias("source_path"), "_places")
    return _bound_rows(spark, source, headers, places, bounded_broadcast(files), wanted, keep_empty_strings)


def batch_headers(files: DataFrame, sample_bytes: int = 65_536) -> dict[tuple[str, str], str]:
    """The header by (path, uri) of a bounded number of listed files, such as
    those of a micro-batch, fetched in one job; files without a non-blank line
    are left out."""
    heads = files.select("path", "uri").mapInPandas(_head_reader(sample_bytes), HEADS_SCHEMA).collect()
    found = {(r["path"], r["uri"]): r["header"] for r in heads if r["header"] is not None}
    failed = {r["uri"]: r["path"] for r in heads if r["error"] is not None}
    if failed:
        scanned = first_lines_by_scan(files.sparkSession, list(failed.values())).collect()
        found |= {(failed[r["uri"]], r["uri"]): r["header"] for r in scanned}
    return found


def read_csv_batch(
    spark: SparkSession, found: dict[tuple[str, str], str], columns: Sequence[str], keep_empty_strings: bool = True
) -> DataFrame:
    """:func:`read_csv_tree` for the files of :func:`batch_headers`, of which there
    must be some. Batches come often, so nothing runs before the rows are read."""
    headers = {h: split_header(h) for h in set(found.values())}
    places = _places(headers, columns)
    # An Arrow table stays with the plan, while Python rows would take Python tasks.
    files = spark.createDataFrame(
        pa.table(
            {
                "_uri": pa.array([uri for _, uri in found], pa.string()),
                "source_path": pa.array([path for path, _ in found], pa.string()),
                "_places": pa.array([places[h] for h in found.values()], pa.list_(pa.int32())),
            }
        )
    )
    return _bound_rows(
        spark, [path for path, _ in found], headers, places, F.broadcast(files), columns, keep_empty_strings
    )


def _all_names(headers: dict[str, list[str]]) -> list[str]:
    return list(dict.fromkeys(n for h in sorted(headers) for n in headers[h]))


def _places(headers: dict[str, list[str]], wanted: Sequence[str]) -> dict[str, list[int | None]]:
    """Where each header has the wanted columns; None where it lacks one."""
    return {h: [names.index(c) if c in names else None for c in wanted] for h, names in headers.items()}


def _bound_rows(
    spark: SparkSession,
    source: str | Sequence[str],
    headers: dict[str, list[str]],
    places: dict[str, list[int | None]],
    files: DataFrame,
    wanted: Sequence[str],
    keep_empty_strings: bool,
) -> DataFrame:
    """All rows of ``source``, bound to the columns that ``files`` (_uri,
    source_path, _places) has for their file."""
    positional = [f"_c{i}" for i in range(max(map(len, headers.values())))]
    rows = read_csv(
        spark,
        source if isinstance(source, str) else list(source),
        schema=", ".join(f"{c} string" for c in positional),
        header=True,
        keep_empty_strings=keep_empty_strings,
        recursive=isinstance(source, str),
    ).select(*positional, F.col("_metadata.file_path").alias("_uri"))

    def bind(i: int):
        found = {p[i] for p in places.values()}
        if len(found) == 1 and None not in found:
            return F.col(positional[found.pop()])
        value = F.lit(None).cast("string")
        for place in sorted(found - {None}):
            value = F.when(F.col("_places")[i] == place, F.col(positional[place])).otherwise(value)
        return value

    return rows.join(files, "_uri").select(*[bind(i).alias(c) for i, c in enumerate(wanted)], "source_path")


def local_path(path: str) -> str:
    """A path without the scheme of local files, however many slashes it has."""
    return re.sub(r"^file:(//)?", "", path)


def relative_path(path_col, base: str):
    """Strip the URI scheme and ``base`` from a file path column."""
    cleaned = F.regexp_replace(path_col, r"^file:(//)?", "")
    base = local_path(base).rstrip("/") + "/"
    return F.when(cleaned.startswith(base), F.substr(cleaned, F.lit(len(base) + 1))).otherwise(cleaned)


def with_path_partition(rows: DataFrame, root: str, column: str = "partition_0") -> DataFrame:
    """Add the first sub-folder below ``root`` of each row's source file as
    ``partition_0`` (NULL for files directly under the root)."""
    rel = relative_path(F.col("source_path"), root)
    return rows.withColumn(column, F.when(F.instr(rel, "/") > 0, F.substring_index(rel, "/", 1)))
