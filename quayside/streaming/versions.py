"""The current verdict of every delivery path while deliveries are replaced.

The stream reads each write to a path and each removal. Its keyed state holds
one entry per path, the latest version seen, so versions may arrive in any
order. After each batch the paths that it touched get their verdict anew in the
table of current verdicts, in place of the older one.

The table lies in two folders in turn: a batch reads the one that the last
batch wrote and replaces the other. So a batch that broke off can be repeated,
and readers always find a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.vendor_reviews import version_verdicts
from quayside.session import fresh_dir
from quayside.sources.rules import collect_rules, read_rules_table
from quayside.sources.runs import read_parquet_or_none

VERSION_SCHEMA = (
    "version_id bigint, file_path string, written_at timestamp, size_bytes bigint, stored_codec string, header string"
)
# Files of version records per micro-batch, so that a backlog is taken in parts.
DEFAULT_FILES_PER_TRIGGER = 100


class ReplacedDeliveriesStream:
    """Follows the version records under ``source``. Equal times are ordered
    by version_id."""

    def __init__(self, spark: SparkSession, source: str, rules_df: DataFrame, table: str, checkpoint: str):
        self.spark = spark
        self.source = source
        self.rules_df = rules_df
        self.rules = collect_rules(rules_df)
        self.table = table.rstrip("/")
        self.checkpoint = checkpoint

    def _written(self, spark: SparkSession) -> list[tuple[int, int, DataFrame]]:
        """(batch, folder, table) of the folders that hold one, latest first."""
        found = []
        for folder in (0, 1):
            table = read_parquet_or_none(spark, f"{self.table}/{folder}")
            first = table.select("batch_id").first() if table is not None else None
            if first is not None:
                found.append((first["batch_id"], folder, table))
        return sorted(found, key=lambda f: f[0], reverse=True)

    def _batch(self, latest: DataFrame, batch_id: int) -> None:
        spark = latest.sparkSession
        judged = version_verdicts(
            latest.select("file_path", "latest.*"), self.rules_df, self.rules, ("version_id", "written_at")
        ).checkpoint()
        if judged.isEmpty():
            return
        before = [f for f in self._written(spark) if f[0] < batch_id]
        table = judged
        if before:
            table = before[0][2].drop("batch_id").join(judged, "file_path", "left_anti").unionByName(judged)
        folder = 1 - before[0][1] if before else 0
        table.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{self.table}/{folder}")

    def run(self, max_files_per_trigger: int | None = None) -> None:
        versions = (
            self.spark.readStream.schema(VERSION_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER)
            .parquet(self.source)
        )
        version = F.struct("written_at", "version_id", "size_bytes", "stored_codec", "header")
        query = (
            versions.groupBy("file_path")
            .agg(F.max(version).alias("latest"))
            .writeStream.outputMode("update")
            .foreachBatch(self._batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))

    def verdicts(self) -> DataFrame:
        """(file_path, version_id, written_at, errors) of every path's latest version."""
        written = self._written(self.spark)
        if not written:
            return self.spark.createDataFrame([], "file_path string, version_id bigint, written_at timestamp, errors string")
        return written[0][2].select("file_path", "version_id", "written_at", "errors")


def replaced_deliveries_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the latest version of every vendor path."""
    tables, state = tables_dir.rstrip("/"), fresh_dir(spark, "replaced_deliveries")
    rules = read_rules_table(spark, f"{tables}/vendor_rules.parquet")
    # A stream takes a table that is a single file only through a pattern.
    source = f"{tables}/path_versions.parque[t]"
    stream = ReplacedDeliveriesStream(spark, source, rules, f"{state}/verdicts", f"{state}/checkpoint")
    stream.run()
    return stream.verdicts()
