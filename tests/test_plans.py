"""Plan shape: no Python on the row path, broadcast rules, bounded joins."""

import os

from quayside.operators import joins
from quayside.operators import vendor_rows as vr
from quayside.plans import employee, profiles, vendor
from tests.vendor_cases import EXPECTED_EXCEPTIONS, write_tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_paths_have_no_python(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    for df in (
        employee.flagged_rows(spark, path),
        employee.dq_summary_by_file(spark, path),
        profiles.duplicate_rows_per_file(spark, path),
        vendor.vendor_row_exceptions(spark, path),
        vendor.file_gate_verdict(spark, path),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_routing_broadcasts_rules_and_never_shuffles_files(spark, data_dir):
    plan = _plan(vendor.route_file_to_vendor(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = employee.optional_salary(spark, os.path.join(data_dir, "sf0.001"))
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line][0]
    assert "emp_name" not in scan and "dob" not in scan


def test_shuffle_path_beyond_the_broadcast_bound_gives_same_rows(spark, scratch, monkeypatch):
    tables = write_tables(spark, scratch)
    monkeypatch.setattr(vr, "bounded_broadcast", lambda df, known_max_rows=None: joins.bounded_broadcast(df, 0, known_max_rows))
    v = vendor.VendorInputs(spark, tables)
    bound = vr.bind_lines(v.lines, v.accepted_zone_files())
    got = {(r.file_id, r.line_no): r.exception for r in vr.annotate(bound).collect()}
    for key, expected in EXPECTED_EXCEPTIONS.items():
        assert got[key] == expected


def test_curation_never_shuffles(spark, data_dir):
    from quayside.operators import quality as q

    path = os.path.join(data_dir, "sf0.001")
    plan = _plan(q.curate(q.filter_valid(employee.flagged_rows(spark, path)), "2025-05-26"))
    assert "Exchange" not in plan


def test_vendor_rows_join_per_file_tables_by_broadcast(spark, data_dir):
    plan = _plan(vendor.vendor_row_exceptions(spark, os.path.join(data_dir, "sf0.001")))
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "BroadcastHashJoin" in plan
