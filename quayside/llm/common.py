"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text handed back by one Arrow batch; longer results are split over batches.
BATCH_BYTES = 16 << 20
# Characters of texts that are worked on together.
SLICE_CHARS = 2 << 20


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text) with null texts as empty ones."""
    return df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias(text_col))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path in the checkpoint folder, which all executors share."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Cuts the lineage as checkpoint() does, but columnar and compressed, so
    later steps read only the columns they use and a lost executor costs no
    recomputation of what came before.
    """
    path = shared_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_within(table: DataFrame, size: Column, limit: int = 32 << 20) -> DataFrame:
    """A stored table, marked for broadcast if the sum of ``size`` (bytes of a
    row) is within the limit; beyond it Spark shuffles and splits hot keys."""
    held = table.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(table) if held <= limit else table


def slices(values: list[str], limit: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of bounded length; a longer one is alone."""
    part, held = [], 0
    for text in values:
        if part and held + len(text) > limit:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part


class Rows:
    """Collects output rows and gives them out as Arrow batches of bounded size."""

    def __init__(self, schema: pa.Schema):
        self.schema = schema
        self.columns: list[list] = [[] for _ in schema]
        self.bytes = 0

    def add(self, row: tuple, size: int = 0) -> None:
        for column, value in zip(self.columns, row):
            column.append(value)
        self.bytes += size + 64

    def full(self) -> bool:
        return self.bytes >= BATCH_BYTES

    def take(self) -> pa.RecordBatch:
        arrays = [pa.array(c, f.type) for c, f in zip(self.columns, self.schema)]
        self.columns, self.bytes = [[] for _ in self.schema], 0
        return pa.RecordBatch.from_arrays(arrays, schema=self.schema)


def emit(rows: Rows, produced: Iterator[tuple[tuple, int]]) -> Iterator[pa.RecordBatch]:
    """Batches of the produced (row, size in bytes) pairs."""
    for row, size in produced:
        rows.add(row, size)
        if rows.full():
            yield rows.take()
    yield rows.take()
    # The worker lives on between tasks; what it freed goes back to the system.
    pa.default_memory_pool().release_unused()
