"""The same results whichever ANSI setting the session has."""

import pytest

from quayside.operators import quality as q
from quayside.plans import vendor
from tests.test_employee import ROWS, SCHEMA
from tests.vendor_cases import EXPECTED_ERRORS, EXPECTED_EXCEPTIONS, FILES, write_tables


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_flags_and_curation_do_not_depend_on_ansi(spark, ansi):
    flagged = q.flag_employees(spark.createDataFrame(ROWS, SCHEMA))
    curated = {r.employee_id: (r.age, r.salary) for r in q.curate(q.filter_valid(flagged), "2025-05-26").collect()}
    assert curated == {"4": (22, None), "6": (9, None), "7": (35, 1000.0), "8": (33, 2000.0),
                       "10": (14, 120000.0), "": (-4, -5.0)}


def test_vendor_rules_do_not_depend_on_ansi(spark, ansi, scratch):
    tables = write_tables(spark, scratch)
    paths = {fid: p for fid, p, *_ in FILES}
    gate = {r.file_path: r.errors for r in vendor.file_gate_verdict(spark, tables).collect()}
    assert all(gate[paths[fid]] == e for fid, e in EXPECTED_ERRORS.items())
    got = {(r.file_id, r.line_no): r.exception for r in vendor.vendor_row_exceptions(spark, tables).collect()}
    assert all(got[k] == e for k, e in EXPECTED_EXCEPTIONS.items())
