"""Scanning texts for secrets, with structural confirmation.

Three patterns find what looks like a secret by its writing: an assignment to
a telling name, a cloud access key id, a long hexadecimal run. Beyond them,
long base64 and hexadecimal runs are decoded and reported only if the bytes
prove to be a key or a signed token: a private key must be a sequence of
nested, exactly fitting lengths in one of the known layouts, and a token must
have a header that names its signing algorithm. A key's own lengths say where
it ends, so its text may be broken into lines of any width, indented, or
written with escaped line breaks as in JSON.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import SLICE_CHARS, Rows, emit, read, texts

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGNED_LENGTH = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
# Where a base64 text may begin that holds a sequence or an OpenSSH key. The
# letter of an escape such as \\n is not part of it.
KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?=M[A-Za-z0-9+/]{15}|b3BlbnNzaC1rZXkt)")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/]+")
LINE_BREAK = re.compile(r"[\x20\t]*(?:(?:\\+r)?\\+n|\r?\n)(?:[\x20\t]|\\+t)*")
PADDING = re.compile("={0,2}")
ANY_HEX_RUN = re.compile(r"(?:[0-9a-fA-F]{2}){32,}")
# A JSON object's first letter makes its base64 text begin with ew, ex, ey or ez.
SIGNED_TOKEN = re.compile(r"(?<![\w-])(e[w-z][A-Za-z0-9_-]{6,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]{16,})")

#: Order of kinds at equal starts: patterns first, then what structure adds.
KINDS = ("assign", "access", "hex", "key", "signed")
BASE_KINDS = KINDS[:3]

OPENSSH = b"openssh-key-v1\0"
#: Object ids of encryption by password begin so (PKCS #5 and PKCS #12).
BY_PASSWORD = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

Span = tuple[str, int, int]


def element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """(tag, content start, content end) of the DER element at ``at``, if its
    length is well formed and fits before ``end``."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size & 0x80:
        octets = size & 0x7F
        if not 1 <= octets <= 4 or at + octets > end:
            return None
        size, at = int.from_bytes(data[at : at + octets], "big"), at + octets
    return (tag, at, at + size) if at + size <= end else None


def openssh_end(data: bytes) -> int | None:
    """Where an OpenSSH private key ends by its lengths: cipher, key derivation
    and its options, the number of keys, each public key, the private part."""

    def number(at: int) -> int:
        return int.from_bytes(data[at : at + 4], "big")

    if not data.startswith(OPENSSH):
        return None
    at = len(OPENSSH)
    for _ in range(3):
        at += 4 + number(at)
    keys, at = number(at), at + 4
    while keys and at < len(data):
        keys, at = keys - 1, at + 4 + number(at)
    return at + 4 + number(at) if at + 4 <= len(data) and number(at) else None


def is_private_key(data: bytes) -> bool:
    """Whether bytes are an OpenSSH or a DER private key. The latter is one
    sequence that fills them, made of elements that fill it: first a version of
    at most 3, then either big numbers (RSA, DSA), an algorithm with a key
    (PKCS #8) or a key's octets (EC); or encryption by password and the
    encrypted octets (PKCS #8)."""
    if data.startswith(OPENSSH):
        return openssh_end(data) == len(data)
    outer = element(data, 0, len(data))
    if not outer or outer[0] != 0x30 or outer[2] != len(data):
        return False
    inner, at = [], outer[1]
    while at < outer[2]:
        found = element(data, at, outer[2])
        if not found:
            return False
        inner.append(found)
        at = found[2]
    tags = [tag for tag, _, _ in inner]
    if tags == [0x30, 4]:
        method = element(data, inner[0][1], inner[0][2])
        return bool(method) and method[0] == 6 and data[method[1] : method[2]].startswith(BY_PASSWORD)
    if tags[:1] != [2] or inner[0][2] - inner[0][1] != 1 or data[inner[0][1]] > 3:
        return False
    numbers = len(tags) >= 6 and set(tags[:6]) == {2}
    return numbers or tags[1:3] == [0x30, 4] or tags[1:2] == [4]


def decoded(run: str) -> bytes:
    run = "".join(run.split()).rstrip("=")
    try:
        return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def base64_lines(text: str, at: int) -> Iterator[re.Match]:
    """The lines of a base64 text that begins at ``at``."""
    while line := BASE64_LINE.match(text, at):
        yield line
        if not (after := LINE_BREAK.match(text, line.end())):
            return
        at = after.end()


def key_span(text: str, start: int) -> Span | None:
    """The span of an encoded private key that begins at ``start``."""
    head = decoded(text[start : start + 16])
    if OPENSSH.startswith(head):
        whole = "".join(line[0] for line in base64_lines(text, start))
        size = openssh_end(decoded(whole[: len(whole) // 4 * 4]))
    else:
        outer = element(head, 0, sys.maxsize)
        # A version number or an encryption method comes first.
        size = outer[2] if outer and head[outer[1]] in (2, 0x30) else None
    if not size:
        return None
    missing, parts = -(-size * 4 // 3), []
    for line in base64_lines(text, start):
        parts.append(line[0])
        missing -= len(line[0])
        if missing <= 0:
            fits = missing == 0 and is_private_key(decoded("".join(parts)))
            return ("key", start, PADDING.match(text, line.end()).end()) if fits else None
    return None


def is_signed_token(header: str) -> bool:
    """Whether a token's first part is a JSON object that names an algorithm."""
    try:
        read_header = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (binascii.Error, ValueError, RecursionError):
        return False
    return isinstance(read_header, dict) and isinstance(read_header.get("alg"), str)


def secrets_in(text: str) -> list[Span]:
    """All spans (kind, start, end) in characters, by start, then kind."""
    spans: list[Span] = []
    if "=" in text or ":" in text:
        for m in ASSIGNMENT.finditer(text):
            if m.end(2) - m.start(2) >= ASSIGNED_LENGTH:
                spans.append(("assign", *m.span()))
    spans.extend(("access", *m.span()) for m in ACCESS_KEY.finditer(text))
    spans.extend(("hex", *m.span()) for m in HEX_RUN.finditer(text))
    spans.extend(span for m in KEY_START.finditer(text) if (span := key_span(text, m.start())))
    spans.extend(("key", *m.span()) for m in ANY_HEX_RUN.finditer(text) if is_private_key(bytes.fromhex(m[0])))
    if "." in text:
        spans.extend(("signed", *m.span()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[1]))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


SPANS = "array<struct<kind:string,start:long,end:long>>"


def find_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every whole text: kind, start and end in characters.

    One row per input row, repeated rows included; null and empty texts have
    an empty list.
    """
    source = texts(df, id_col, text_col)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), ("spans", pa.list_(span))])
            rows = zip(batch.column(0).to_pylist(), batch.column(1))

            def produced() -> Iterator[tuple[tuple, int]]:
                for key, text in rows:
                    found = [dict(zip(("kind", "start", "end"), s)) for s in secrets_in(text.as_py())]
                    yield (key, found), 40 * len(found)

            yield from emit(Rows(schema), produced())

    return source.mapInArrow(run, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, spans {SPANS}")


def mask_secrets(df: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """All rows and columns of ``df`` with each secret in the text replaced by
    ``mark``; overlapping spans by one. Null texts stay null."""

    def masked(text: str) -> str:
        kept, at = [], 0
        for _, start, end in secrets_in(text):
            if start >= at:
                kept += [text[at:start], mark]
            at = max(at, end)
        return "".join([*kept, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            # Few rows at a time, so that a batch's texts are not held thrice.
            step = max(1, batch.num_rows * SLICE_CHARS // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                found = [None if t is None else masked(t) for t in part.column(at).to_pylist()]
                yield part.set_column(at, part.schema.field(at), pa.array(found, part.schema.field(at).type))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, df.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(read(spark, tables_dir, "documents"))

    def written(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
            ",",
        )

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
