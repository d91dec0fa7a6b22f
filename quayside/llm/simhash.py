"""Near-duplicate documents by SimHash and covering bit masks.

A text's fingerprint takes the majority of each bit over the hashes of its
word shingles. Fingerprints that differ in at most ``radius`` bits are linked,
and documents linked directly or through others form a component.

Candidates come from covering locality-sensitive hashing (Pagh): every bit
position gets a non-zero vector of radius + 1 bits, and every non-zero vector
v gives one table, keyed by the bits whose vector has an odd product with v.
For any ``radius`` positions some v is orthogonal to all their vectors, so two
fingerprints that differ only there agree in the whole key of that table: no
pair within the radius is missed, by construction and not by chance.

Only distinct fingerprints are compared, so exact copies cost nothing. A table
entry gives links from its fingerprints to the least of their group, never all
pairs. An entry with more fingerprints than a task should hold is left to a
second exact way: two fingerprints within the radius are both within half of
it of some common value, so each is listed under all values that near.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import Rows, emit, read, stored, texts
from quayside.operators.identity import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
BITS = 64
ENTRY_LIMIT = 4096
HASHES_AT_ONCE = 1 << 16


def signed(value: int) -> int:
    """The same 64 bits as a signed integer."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one avoids any ``radius`` positions."""
    vectors = (1 << (radius + 1)) - 1
    position = [1 + i % vectors for i in range(BITS)]
    return [
        sum(1 << i for i in range(BITS) if (position[i] & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash: a bit is set if over half of the shingle
    hashes have it. Shorter texts are one shingle; no words give zero."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-width] + 1).tolist()]
    shingles = (joined[a:b] for a, b in zip(starts, ends[width - 1 :].tolist()))
    total = len(starts)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, total)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, total, HASHES_AT_ONCE):
        octets = hashes[k : k + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, width: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every whole text; null texts count as empty."""
    source = texts(df, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), ("fingerprint", pa.int64())])
            keys, values = batch.column(0).to_pylist(), batch.column(1)
            made = (((k, signed(fingerprint(t.as_py(), width))), 0) for k, t in zip(keys, values))
            yield from emit(Rows(schema), made)

    return source.mapInArrow(run, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, fingerprint long")


def linked_groups(values: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Positions of values linked within the radius, in groups of two or more."""
    values, rest = values.view(np.uint64), np.arange(len(values))
    while len(rest) > 1:
        group, rest = [rest[0]], rest[1:]
        for member in group:
            near = np.bitwise_count(values[rest] ^ values[member]) <= radius
            group.extend(rest[near])
            rest = rest[~near]
        if len(group) > 1:
            yield np.array(group)


def table_links(distinct: DataFrame, radius: int, entry_limit: int) -> DataFrame:
    """(fingerprint, via) links of table entries; via is null for fingerprints
    of entries beyond the limit."""
    masks = F.array(*[F.struct(F.lit(k).alias("mask"), F.lit(signed(m)).alias("bits")) for k, m in enumerate(covering_masks(radius))])
    entries = (
        distinct.select("fingerprint", F.explode(masks).alias("m"))
        .select("m.mask", F.col("fingerprint").bitwiseAND(F.col("m.bits")).alias("key"), "fingerprint")
        .repartition("mask", "key")
        .sortWithinPartitions("mask", "key")
    )
    schema = pa.schema([("fingerprint", pa.int64()), ("via", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def produced() -> Iterator[tuple[tuple, int]]:
            # The last entry of a batch may go on in the next one.
            held = (np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64))
            crowded = None
            for batch in batches:
                new = [batch.column(k).to_numpy() for k in range(3)]
                mask, key, value = (np.concatenate(x) for x in zip(held, new))
                if not len(mask):
                    continue
                cuts = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
                starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(mask)]))
                last = starts[-1]
                several = (ends - starts)[:-1] > 1
                several[:1] |= crowded == (mask[0], key[0])
                for k in np.flatnonzero(several):
                    over = k == 0 and crowded == (mask[0], key[0])
                    yield from entry(value[starts[k] : ends[k]], over)
                if len(mask) - last > entry_limit or crowded == (mask[last], key[last]):
                    crowded = (mask[last], key[last])
                    yield from entry(value[last:], True)
                    last = len(mask)
                held = (mask[last:], key[last:], value[last:])
            if len(held[0]) > 1:
                yield from entry(held[2], False)

        def entry(value: np.ndarray, over: bool) -> Iterator[tuple[tuple, int]]:
            if over or len(value) > entry_limit:
                yield from (((v, None), 0) for v in value.tolist())
                return
            for group in linked_groups(value, radius):
                members = value[group].tolist()
                yield from (((v, min(members)), 0) for v in members)

        yield from emit(Rows(schema), produced())

    return entries.mapInArrow(run, "fingerprint long, via long")


def neighbour_links(crowded: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, via) links between fingerprints within the radius, found
    through the values within half the radius of each."""
    near, far = radius // 2, (radius + 1) // 2
    flips = [signed(sum(1 << i for i in at)) for n in range(far + 1) for at in combinations(range(BITS), n)]
    listed = crowded.select("fingerprint", F.explode(F.lit(flips).cast("array<long>")).alias("flip")).select(
        "fingerprint",
        F.bit_count("flip").alias("distance"),
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"),
    )
    hubs = (
        listed.groupBy("value")
        .agg(F.min("fingerprint").alias("via"), F.min("distance").alias("least"), F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) & (F.col("least") <= near))
    )
    return listed.join(hubs, "value").select("fingerprint", "via").distinct()


def components(
    prints: DataFrame, radius: int = RADIUS, id_col: str = "doc_id", entry_limit: int = ENTRY_LIMIT
) -> DataFrame:
    """(id, fingerprint, component_id): the least id among the documents that
    can be reached through linked fingerprints.

    ``prints`` is read several times: store it first. Rows with a null id get
    a component like others; a component of null ids only has a null id.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("node")))
    links = stored(table_links(distinct, radius, entry_limit).distinct())
    crowded = links.where("via is null").select("fingerprint").distinct()
    links = links.where("via is not null")
    if not crowded.isEmpty():
        links = links.unionByName(neighbour_links(crowded, radius))
    labels = connected_components(links, "fingerprint", "via")
    grouped = distinct.join(labels, "fingerprint", "left").select(
        "fingerprint", "node", F.coalesce("label", "fingerprint").alias("label")
    )
    least = grouped.groupBy("label").agg(F.min("node").alias("component_id"))
    return prints.join(grouped.join(least, "label").select("fingerprint", "component_id"), "fingerprint").select(
        id_col, "fingerprint", "component_id"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    prints = stored(fingerprints(read(spark, tables_dir, "documents")))
    return components(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
