"""Packing documents into training sequences of a fixed length.

Only the number of pieces of each length matters for how many sequences are
needed, and there are at most as many lengths as tokens in a sequence, however
large the corpus. So the plan is made from that histogram: a few thousand rows
at most. Tokenizing, ranking the pieces and placing them stays on executors.

The plan first applies dominance reduction (Martello and Toth): for the
longest piece left it looks for one companion, or none, that is provably at
least as good as every other way of filling that sequence, fixes it for good
and for as many pieces as there are, and so shrinks the instance. What remains
is packed best fit, longest pieces first, into the fullest open sequence that
still has room.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.bpe import encoder, vocabulary
from quayside.llm.common import Rows, emit, read, stored, texts

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

#: One rule of a plan: ``count`` pieces of ``length`` whose rank within that
#: length starts at ``rank`` go to consecutive sequences from ``sequence`` on,
#: ``each`` of them to one sequence, the first at ``offset``.
Placement = tuple[int, int, int, int, int, int]


def dominating(lengths: list[int], counts: dict[int, int], capacity: int) -> int | None:
    """For the longest piece, the companion length that dominates every other
    filling; 0 if nothing else fits, None if no dominance is proven.

    With L the longest piece and r the room it leaves:
    - if not even the shortest other piece fits, L stands alone;
    - if a piece of exactly r exists, any other filling can be swapped for it;
    - if the longest fitting piece leaves less room than any pair needs, or no
      fitting pair is longer than it and no three fit, then whatever else went
      with L fits where that piece stood.
    ``lengths`` ascends and holds the lengths with pieces left.
    """
    longest = lengths[-1]
    room = capacity - longest

    def left(n: int) -> int:
        return counts[n] - (n == longest)

    shortest = []
    for n in lengths:
        if n > room or len(shortest) == 3:
            break
        shortest += [n] * min(left(n), 3 - len(shortest))
    if not shortest:
        return 0
    at = bisect.bisect_right(lengths, room) - 1
    while not left(lengths[at]):
        at -= 1
    companion = lengths[at]
    if companion == room or len(shortest) < 2 or shortest[0] + shortest[1] > room:
        return companion
    if len(shortest) == 3 and sum(shortest) <= room:
        return None
    low, high = 0, at
    while low <= high:
        a, b = lengths[low], lengths[high]
        if a + b > room or not left(b) or (low == high and left(a) < 2):
            high -= 1
        elif a + b > companion:
            return None
        else:
            low += 1
    return companion


def plan(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Placement]:
    """Where the pieces of each length go, every one exactly once.

    The number of rules depends on the number of distinct lengths, not on the
    number of pieces.
    """
    counts = {n: c for n, c in histogram.items() if c > 0}
    lengths = sorted(counts)
    # Groups of sequences filled alike: (number of sequences, filling), where
    # a filling links to the one before it: (previous, length, pieces of it).
    closed: list[tuple[int, tuple]] = []

    def take(n: int, k: int) -> None:
        counts[n] -= k
        if not counts[n]:
            lengths.pop(bisect.bisect_left(lengths, n))

    while lengths:
        longest = lengths[-1]
        companion = dominating(lengths, counts, capacity)
        if companion is None:
            break
        if companion == longest:
            k = counts[longest] // 2
            closed.append((k, (None, longest, 2)))
            take(longest, 2 * k)
        elif companion:
            k = min(counts[longest], counts[companion])
            closed.append((k, ((None, longest, 1), companion, 1)))
            take(longest, k)
            take(companion, k)
        else:
            closed.append((counts[longest], (None, longest, 1)))
            take(longest, counts[longest])

    rooms: list[int] = []
    open_groups: dict[int, list[tuple[int, tuple | None]]] = defaultdict(list)

    def reopen(room: int, number: int, filling: tuple) -> None:
        if room not in open_groups:
            bisect.insort(rooms, room)
        open_groups[room].append((number, filling))

    for n in reversed(lengths):
        left = counts[n]
        while left:
            at = bisect.bisect_left(rooms, n)
            if at < len(rooms):
                room = rooms[at]
                number, filling = open_groups[room].pop()
                if not open_groups[room]:
                    del open_groups[room]
                    rooms.pop(at)
            else:
                room, filling = capacity, None
                number = -(-left // (room // n))
            each = min(room // n, left)
            used = min(number, left // each)
            if used < number and filling is not None:
                reopen(room, number - used, filling)
            left -= used * each
            reopen(room - n * each, used, (filling, n, each))
    closed += [group for groups in open_groups.values() for group in groups]

    placements: list[Placement] = []
    ranks: dict[int, int] = defaultdict(int)
    sequence = 0
    for number, filling in closed:
        parts = []
        while filling is not None:
            filling, n, each = filling
            parts.append((n, each))
        offset = 0
        for n, each in reversed(parts):
            placements.append((n, ranks[n], number * each, sequence, each, offset))
            ranks[n] += number * each
            offset += n * each
        sequence += number
    return placements


def pieces(
    df: DataFrame,
    spec: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token pieces of all documents: (id, piece, start, length, ids, part, nth).

    A document's ids end with ``end_id``. One longer than a sequence is cut
    into full pieces and a rest. ``part`` is the task that made the row and
    ``nth`` counts the pieces of equal length in it before this one; store the
    result before using them, so that they stay as they are.
    """
    source = texts(df, id_col, text_col)
    sent = df.sparkSession.sparkContext.broadcast(spec)
    id_type = source.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder, part = encoder(sent.value), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            schema = pa.schema(
                [
                    batch.schema.field(0),
                    ("piece", pa.int32()),
                    ("start", pa.int64()),
                    ("length", pa.int32()),
                    ("ids", pa.binary()),
                    ("part", pa.int32()),
                    ("nth", pa.int64()),
                ]
            )
            keys, values = batch.column(0).to_pylist(), batch.column(1).to_pylist()

            def produced() -> Iterator[tuple[tuple, int]]:
                for key, ids in zip(keys, coder.encode(values)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for k, start in enumerate(range(0, len(ids), capacity)):
                        cut = ids[start : start + capacity]
                        n = len(cut)
                        yield (key, k, start, n, cut.tobytes(), part, seen[n]), 4 * n
                        seen[n] += 1

            yield from emit(Rows(schema), produced())

    return source.mapInArrow(
        run, f"`{id_col}` {id_type}, piece int, start long, length int, ids binary, part int, nth long"
    )


def pack(cut: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``cut`` (stored pieces) with the sequence_id and offset of each piece.

    A piece's rank within its length is the number of such pieces in earlier
    parts plus its own count in its part, so no length is gathered anywhere,
    however common it is. Sequence ids count from 0. An empty table gives an
    empty result.
    """
    held = cut.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = held.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    # At most one row per token of a sequence.
    histogram = cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()
    rules = sorted(plan({r["length"]: r["n"] for r in histogram}, capacity))
    table = np.array(rules, np.int64).reshape(-1, 6)
    sent = cut.sparkSession.sparkContext.broadcast(table)
    ranked = cut.join(earlier, ["length", "part"]).withColumn("rank", F.col("earlier") + F.col("nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, first, _, sequence, each, offset = sent.value.T
        keys = n << 48 | first
        for batch in batches:
            length = batch.column("length").to_numpy().astype(np.int64)
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, length << 48 | rank, side="right") - 1
            k = rank - first[at]
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence[at] + k // each[at]), pa.array(offset[at] + k % each[at] * length)],
                names=[*names, "sequence_id", "offset"],
            )

    names = [c for c in cut.columns if c not in ("part", "nth")]
    schema = ", ".join(f"`{c}` {t}" for c, t in cut.select(names).dtypes)
    return ranked.select(*names, "rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    cut = pieces(read(spark, tables_dir, "documents"), vocabulary())
    placed = pack(stored(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))
    return placed.select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        "ids_crc32",
        "sequence_id",
        "offset",
    )
