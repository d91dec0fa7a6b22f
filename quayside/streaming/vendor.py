"""Vendor deliveries gated and annotated as their listing rows arrive.

The stream source is a folder of landing-listing records (one row per
landed object, as a landing notifier writes them). Each micro-batch gates
its vendor-zone files against the rules, annotates the rows of accepted
files and stores both under its batch id; the checkpoint makes a restart
resume after the last completed batch, so no file gets two verdicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import files as fc
from quayside.operators import vendor_rows as vr
from quayside.operators.joins import bounded_broadcast
from quayside.sinks.files import run_path, write_csv
from quayside.sources.runs import read_parquet_or_none

# Listing files per micro-batch, so that a backlog is taken in parts.
DEFAULT_FILES_PER_TRIGGER = 100

LISTING_SCHEMA = "file_id bigint, file_path string, size_bytes bigint, modified_at timestamp, stored_codec string"


class VendorIntakeStream:
    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        lines: DataFrame,
        rules_df: DataFrame,
        rules: list[dict],
        out_root: str,
        checkpoint: str,
    ):
        self.spark = spark
        self.inbox = inbox
        self.lines = lines
        self.rules_df = rules_df
        self.rules = rules
        self.out_root = out_root.rstrip("/")
        self.checkpoint = checkpoint

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        zone = batch.where(F.col("file_path").startswith(fc.VENDOR_ZONE))
        n_files = zone.count()
        if not n_files:
            return
        ids = bounded_broadcast(zone.select("file_id").distinct(), known_max_rows=n_files)
        lines = self.lines.join(ids, "file_id", "left_semi")
        files = fc.manifest(zone, lines)
        gated = fc.gate(zone.select(F.col("file_path").alias("path")), "path", files, self.rules_df, self.rules)
        verdict_path = run_path(f"{self.out_root}/verdicts", batch_id)
        gated.withColumnRenamed("path", "file_path").write.mode("overwrite").parquet(verdict_path)
        verdicts = batch.sparkSession.read.parquet(verdict_path)
        write_csv(verdicts.select("file_path", "errors"), run_path(f"{self.out_root}/error_log", batch_id), header=False, mode="overwrite")
        accepted = verdicts.where(F.col("errors") == "").drop("file_path", "errors", "modified_at", "vendor")
        annotated = vr.annotate(vr.bind_lines(lines, accepted, n_files), n_files)
        annotated.select("file_id", "line_no", "priority", "exception").write.mode("overwrite").parquet(
            run_path(f"{self.out_root}/rows", batch_id)
        )

    def run(self, max_files_per_trigger: int | None = None) -> None:
        limit = max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER
        reader = self.spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", limit)
        query = (
            reader.parquet(self.inbox)
            .writeStream.foreachBatch(self._batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))

    def verdicts(self) -> DataFrame | None:
        """One row per file: vendor, errors, data_rows and flagged_rows
        (the counts only for accepted files)."""
        v = read_parquet_or_none(self.spark, f"{self.out_root}/verdicts")
        if v is None:
            return None
        rows = read_parquet_or_none(self.spark, f"{self.out_root}/rows")
        accepted = F.col("errors") == ""
        if rows is None:
            counts = self.spark.createDataFrame([], "file_id bigint, data_rows bigint, flagged_rows bigint")
        else:
            counts = rows.groupBy("file_id").agg(
                F.count(F.lit(1)).alias("data_rows"),
                F.sum(F.when(F.col("exception") != "", 1).otherwise(0)).cast("bigint").alias("flagged_rows"),
            )
        return v.join(counts, "file_id", "left").select(
            "file_id",
            "vendor",
            "errors",
            F.when(accepted, F.coalesce("data_rows", F.lit(0))).cast("bigint").alias("data_rows"),
            F.when(accepted, F.coalesce("flagged_rows", F.lit(0))).cast("bigint").alias("flagged_rows"),
        )
