"""From raw documents to packed training sequences.

Each stage takes the rows that the one before kept, and all but the last give
back the columns of the documents table. Between stages the rows are written
as Parquet in the shared checkpoint folder, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import line_dedup, packing, quality, secret_scan, simhash
from quayside.llm.bpe import vocabulary
from quayside.llm.common import read, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality.train(docs, read(spark, sf_dir, "labels"))
    scored = quality.with_quality(docs.select(F.struct("*").alias("row"), "text", "source", "lang"), model)
    return scored.where(F.col("quality_score") >= quality.LEAST_QUALITY).select("row.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that many pages of a source share; keeps every document."""
    return recounted(docs, line_dedup.drop_boilerplate(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate component, that with the least id.
    Ids may repeat or be null; rows with an id go before those without."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("at"))
    rows = stored(docs.select(F.struct("*").alias("doc"), key.alias("key")))
    prints = stored(simhash.fingerprints(rows.select("key", "doc.text"), id_col="key"))
    copies = simhash.components(prints, id_col="key").where("key.at != component_id.at").select("key.at")
    return rows.withColumn("at", F.col("key.at")).join(copies, "at", "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces each secret in a text by a mark; keeps every document."""
    return recounted(docs, secret_scan.mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packing.pack(stored(packing.pieces(docs, vocabulary())))


def recounted(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with n_chars, where there is one, true for the new text."""
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
