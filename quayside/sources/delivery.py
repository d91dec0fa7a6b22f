"""Reading delivered text files as numbered lines.

A plain file is read in several splits; a gzip file (``.gz`` suffix) in one.
Line numbers are assigned without gathering a file in one task: rows of one
split are consecutive within their scan partition and carry increasing row
ids, so each split's lines are counted, per-split offsets are summed over the
file's earlier splits (a small table, one row per split), and a line's
number is its split's offset plus its position in the split. The result has
the shape of the ``vendor_lines`` table, which the intake jobs take.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.joins import bounded_broadcast
from quayside.sources.csv_tree import list_files
from quayside.sources.records import read_delivery_records


def read_delivery_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(path, line_no, line) for every line of the given files, from 1.

    Files must be readable under their name's codec (run the file gate
    first); blank lines keep their numbers.
    """
    text = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        F.col("value").alias("line"),
    ).checkpoint()  # row ids depend on how a scan is split, so both uses read the same ones
    splits = text.groupBy("uri", "block").agg(
        F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n")
    )
    earlier = Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "uri", "block", "first_rid", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    # Spark encodes the names of files in URIs; the listing has them as they are.
    named = offsets.join(list_files(spark, paths).select("uri", "path"), "uri")
    return text.join(bounded_broadcast(named), ["uri", "block"]).select(
        "path",
        (F.col("offset") + (F.col("rid") - F.col("first_rid")) + 1).cast("int").alias("line_no"),
        "line",
    )


def _probe_reader(chunk_bytes: int):
    """Per-partition function for mapInPandas: what each file's bytes are.
    'gzip' for a gzip stream that decompresses to its end, 'gzip_corrupt'
    for one that does not, 'none' for anything else. Self-contained so that
    it pickles by value."""

    def probe(batches):
        import re
        import zlib

        import pandas as pd
        import pyarrow.fs as pafs

        def open_stream(path):
            # Raw bytes: no decompression by file extension.
            if path.startswith("file:"):
                return pafs.LocalFileSystem().open_input_stream(re.sub(r"^file:(//)?", "", path), compression=None)
            fs, inner = pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))
            return fs.open_input_stream(inner, compression=None)

        def codec(path):
            with open_stream(path) as raw:
                head = raw.read(chunk_bytes)
                if not head.startswith(b"\x1f\x8b"):
                    return "none"
                inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
                data = head
                try:
                    while data:
                        inflater.decompress(data)
                        while inflater.eof and inflater.unused_data:
                            rest = inflater.unused_data
                            inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
                            inflater.decompress(rest)
                        data = raw.read(chunk_bytes)
                except zlib.error:
                    return "gzip_corrupt"
                return "gzip" if inflater.eof else "gzip_corrupt"

        for batch in batches:
            yield pd.DataFrame(
                {"file_id": batch["file_id"], "stored_codec": [codec(p) for p in batch["path"]]}
            )

    return probe


def probe_deliveries(files: DataFrame, chunk_bytes: int = 1 << 20) -> DataFrame:
    """(file_id, stored_codec) for files given as (file_id, path).

    Files are spread over tasks; plain files cost one small read, gzip files
    are inflated to their end (output discarded) so that a cut stream shows.
    Empty files are 'none'.
    """
    return files.select("file_id", "path").mapInPandas(
        _probe_reader(chunk_bytes), "file_id bigint, stored_codec string"
    )


def lines_from_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Numbered records (file_id, line_no, line, fields) of files given as
    (file_id, path), in the shape of the delivered-lines table but with quoted
    fields read whole. Give only files that read cleanly under their name's
    codec."""
    listed = files.select("file_id", "path").collect()
    if not listed:
        return spark.createDataFrame([], "file_id bigint, line_no int, line string, fields array<string>")
    ids = spark.createDataFrame([(r["file_id"], r["path"]) for r in listed], "file_id bigint, want string")
    lines = read_delivery_records(spark, [r["path"] for r in listed]).withColumn(
        "want", F.regexp_replace("path", r"^file:(//)?", "")
    )
    ids = ids.withColumn("want", F.regexp_replace("want", r"^file:(//)?", ""))
    return lines.join(bounded_broadcast(ids), "want").select("file_id", "line_no", "line", "fields")
