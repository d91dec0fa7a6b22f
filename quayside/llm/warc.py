"""Deduplicated web archives: identical payloads are stored once.

Only short headers (id, digest, size) are grouped by payload digest to find
the original of each repeated payload. Pages are joined to these originals and
written as WARC records: an original with its payload, every other page as a
revisit record that names the original and holds headers only.

Spark's own text writer makes the files: a WARC record ends with two line
breaks, which serve as the line separator. So archives can lie in any store
that Spark reaches. Compressed files are read by one task each, in order,
which puts records together again by their stated lengths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import Rows, emit, read, shared_folder

#: Smaller payloads cost less than a reference to them.
LEAST_REVISIT_BYTES = 100
BREAK = "\r\n"
RECORD_END = BREAK * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"


def originals(headers: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """(payload_digest, original): the least page id of each payload that two
    or more pages share. ``headers`` is (page_id, payload_digest, payload_bytes)."""
    return (
        headers.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("payload_digest", "original")
    )


def header(name: str, value: Column) -> Column:
    """A header line; none for null values. Line breaks in values become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(BREAK)), F.lit(""))


def utc_now() -> Column:
    """The time of the run in UTC, whatever the session's time zone."""
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp())
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def records(pages: DataFrame) -> Column:
    """WARC record text without its end, from the columns page_id, url,
    payload, payload_bytes, payload_digest and original (null: not a revisit)."""
    revisit = F.col("original").isNotNull()
    answer = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(RECORD_END),
    )
    body = F.concat(answer, F.when(revisit, "").otherwise(F.col("payload")))
    return F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit(f"<{ID_PREFIX}"), F.col("page_id").cast("string"), F.lit(">"))),
        header("WARC-Date", utc_now()),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        header("WARC-Refers-To", F.concat(F.lit(f"<{ID_PREFIX}"), F.col("original").cast("string"), F.lit(">"))),
        header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(body).cast("string")),
        F.lit(BREAK),
        body,
    )


def write_archives(
    pages: DataFrame,
    path: str,
    least_bytes: int = LEAST_REVISIT_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Writes one record per row of ``pages`` under ``path``, a new folder.

    Null payloads count as empty. Equal payloads of at least ``least_bytes``
    are stored with the least page id only. Repeated rows of that page are all
    responses. A page without an id gets a record without one, to which no
    other refers.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload.cast("binary"), 256).alias("payload_digest"),
    )
    repeated = originals(rows.select("page_id", "payload_digest", "payload_bytes"), least_bytes)
    joined = rows.join(repeated, "payload_digest", "left").withColumn(
        "original", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    )
    joined.select(records(joined).alias("value")).write.option("lineSep", RECORD_END).option(
        "compression", "gzip"
    ).text(path)


def parsed(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record, from the text between double line
    breaks. A block may hold such breaks itself, or end in a part of one: its
    length says where it ends, and what is beyond belongs to the next record."""
    end, beyond = RECORD_END.encode(), b""
    while (chunk := beyond or next(chunks, None)) is not None:
        lines = chunk.decode().split(BREAK)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not the start of a WARC record: {lines[0][:80]!r}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        length, parts, held = int(fields["Content-Length"]), [], 0
        while held < length + len(end):
            parts.append(next(chunks))
            held += len(parts[-1]) + len(end)
        text = end.join([*parts, b""])
        if not text.startswith(end, length):
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is longer than its stated length")
        beyond = text[length + len(end) :].removesuffix(end)
        yield fields, text[:length]


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records under ``path``: (page_id, url, payload_bytes,
    payload_digest, record_type, refers_to[, payload]).

    ``payload_bytes`` and ``payload_digest`` describe the full payload for
    revisits too, whose own payload is null. A response whose payload does not
    have its digest fails the read.
    """
    fields = [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.string()),
    ]
    schema = pa.schema(fields if payloads else fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def page(urn: str | None) -> int | None:
            return int(urn.strip("<>").removeprefix(ID_PREFIX)) if urn else None

        def produced() -> Iterator[tuple[tuple, int]]:
            chunks = (v.as_py() for b in batches for v in b.column(0))
            for found, block in parsed(chunks):
                answer, _, payload = block.partition(RECORD_END.encode())
                stated = dict(line.split(": ", 1) for line in answer.decode().split(BREAK)[1:])
                digest = found["WARC-Payload-Digest"].removeprefix("sha256:")
                kind = found["WARC-Type"]
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"record {found.get('WARC-Record-ID')} does not have its digest")
                row = (
                    page(found.get("WARC-Record-ID")),
                    found.get("WARC-Target-URI"),
                    int(stated["Content-Length"]),
                    digest,
                    kind,
                    page(found.get("WARC-Refers-To")),
                )
                text = (payload.decode() if kind == "response" else None,) if payloads else ()
                yield (*row, *text), len(payload) if payloads else 0

        yield from emit(Rows(schema), produced())

    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    lines = spark.read.option("lineSep", RECORD_END).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(run, columns + ", payload string" * payloads)


def resolve_revisits(archived: DataFrame) -> DataFrame:
    """``archived`` (read with payloads) with each revisit's payload taken
    from the response it refers to."""
    responses = archived.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload").alias("original_payload")
    )
    return (
        archived.join(responses.dropDuplicates(["refers_to"]), "refers_to", "left")
        .withColumn("payload", F.coalesce("payload", "original_payload"))
        .select(archived.columns)
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to deduplicated archives and lists what these hold."""
    path = shared_folder(spark, "archives")
    write_archives(read(spark, tables_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
