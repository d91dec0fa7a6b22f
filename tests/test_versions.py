"""Verdicts of replaced deliveries under any arrival order, with restarts."""

import random

from quayside.plans import vendor_reviews
from quayside.sources.rules import collect_rules, read_rules_table
from quayside.streaming.versions import ReplacedDeliveriesStream, replaced_deliveries_stream


def latest(spark, folder):
    """The verdict on each path's last version, from all versions at once."""
    versions = spark.read.parquet(f"{folder}/path_versions.parquet")
    rows = versions.collect()
    last = {}
    for r in sorted(rows, key=lambda r: (r["written_at"], r["version_id"])):
        last[r["file_path"]] = r
    rules = read_rules_table(spark, f"{folder}/vendor_rules.parquet")
    kept = spark.createDataFrame(list(last.values()), versions.schema)
    judged = vendor_reviews.version_verdicts(kept, rules, collect_rules(rules), ("version_id", "written_at"))
    return {r["file_path"]: (r["version_id"], r["written_at"], r["errors"]) for r in judged.collect()}


def by_path(df):
    rows = df.collect()
    found = {r["file_path"]: (r["version_id"], r["written_at"], r["errors"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_all_versions(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = by_path(replaced_deliveries_stream(spark, folder))
    assert found == latest(spark, folder)
    assert len({errors[:12] for _, _, errors in found.values()}) > 3


def test_any_order_any_batches_any_restarts(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    versions = spark.read.parquet(f"{folder}/path_versions.parquet")
    rows = versions.collect()
    random.seed(2)
    random.shuffle(rows)
    rules = read_rules_table(spark, f"{folder}/vendor_rules.parquet")
    cut = len(rows) // 3 + 1
    for start in (0, cut, 2 * cut):
        for part in (rows[start : start + cut // 2], rows[start + cut // 2 : start + cut]):
            spark.createDataFrame(part, versions.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = ReplacedDeliveriesStream(spark, f"{scratch}/in", rules, f"{scratch}/table", f"{scratch}/checkpoint")
        stream.run(max_files_per_trigger=1)
    assert by_path(stream.verdicts()) == latest(spark, folder)
    # A batch that is repeated after it was written gives the same table.
    batch, _, table = stream._written(spark)[0]
    paths = versions.groupBy("file_path").agg({"version_id": "count"}).select("file_path").limit(3)
    again = table.join(paths, "file_path").select("file_path", "version_id", "written_at").join(
        versions.drop("file_path", "written_at"), "version_id"
    )
    parts = ["written_at", "version_id", "size_bytes", "stored_codec", "header"]
    stream._batch(again.selectExpr("file_path", f"struct({', '.join(parts)}) AS latest"), batch)
    assert by_path(stream.verdicts()) == latest(spark, folder)
