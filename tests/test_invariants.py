"""Invariants: results do not depend on partitioning; incremental runs add
up to one batch run."""

import os

import pytest
from pyspark.sql import functions as F

from quayside.operators import quality as q
from quayside.operators.incremental import BookmarkStore
from quayside.plans import employee, profiles, vendor
from quayside.plans.incremental import IncrementalFlagJob


@pytest.mark.parametrize(
    "query",
    [employee.dq_summary_by_day, profiles.duplicate_keys_row_scope, profiles.emp_attribute_changes,
     vendor.vendor_row_exceptions, vendor.file_gate_verdict],
    ids=lambda f: f.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, data_dir, query):
    path = os.path.join(data_dir, "odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted((tuple(r) for r in query(spark, path).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def test_incremental_runs_add_up_to_one_batch(spark, data_dir, scratch):
    path = os.path.join(data_dir, "sf0.001")
    landed = spark.read.parquet(f"{path}/landed_files.parquet")
    rows = spark.read.parquet(f"{path}/emp_lines.parquet")
    store = BookmarkStore(spark, f"{scratch}/bookmarks")
    job = IncrementalFlagJob(spark, store, f"{scratch}/processed")
    # First run sees only the files landed before the median landing time.
    cut = landed.agg(F.percentile_approx(F.unix_micros("modified_at"), 0.5)).first()[0]
    early = landed.where(F.unix_micros("modified_at") <= cut)
    job.run(early, rows)
    job.run(landed, rows)
    assert job.run(landed, rows).output_path is None
    written = spark.read.parquet(f"{scratch}/processed").drop("run_id")
    batch = q.flag_employees(rows).select(*written.columns)
    assert sorted((tuple(r) for r in written.collect()), key=repr) == sorted((tuple(r) for r in batch.collect()), key=repr)
