"""Each query against its reference DuckDB statement, on two table sets."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from quayside.plans import employee, history, incremental, profiles, vendor

TABLES = ("landed_files", "emp_lines", "vendor_lines", "vendor_rules", "intake_requests", "run_files")

PAIRS = [
    (employee.flag_null_emp_name, employee.NULL_NAME_FLAG_SQL),
    (employee.flag_pattern_emp_name, employee.NAME_PATTERN_FLAG_SQL),
    (employee.flag_date_dob, employee.DOB_FORMAT_FLAG_SQL),
    (employee.flag_delivered_rows, employee.EMPLOYEE_FLAGS_SQL),
    (employee.write_processed_run, employee.EMPLOYEE_FLAGS_SQL),
    (employee.filter_valid_emp, employee.VALID_EMPLOYEE_ROWS_SQL),
    (employee.rejected_emp_rows, employee.REJECTED_EMPLOYEE_ROWS_SQL),
    (employee.project_curated_columns, employee.CURATED_NAMES_SQL),
    (employee.optional_salary, employee.SALARY_VALUE_SQL),
    (employee.parse_dob, employee.BIRTH_DATE_SQL),
    (employee.stamp_processed_date, employee.PROCESSED_DATE_SQL),
    (employee.derive_age, employee.AGE_ON_PROCESSING_DATE_SQL),
    (employee.derive_partition_columns, employee.ROWS_PER_PARTITION_SQL),
    (employee.emp_curate_job, employee.CURATED_ROWS_SQL),
    (employee.write_curated_partitions, employee.ROWS_PER_APPENDED_PARTITION_SQL),
    (employee.dq_summary_by_file, employee.QUALITY_BY_FILE_SQL),
    (employee.dq_summary_by_day, employee.QUALITY_BY_LANDING_DAY_SQL),
    (employee.age_band_counts, employee.AGE_BANDS_SQL),
    (history.emp_history_job, history.EMPLOYEE_VERSIONS_SQL),
    (history.emp_backfill_job, history.BACKFILLED_ROWS_SQL),
    (history.emp_recover_dates_job, history.RECOVERED_ROWS_SQL),
    (incremental.new_files_since_bookmark, incremental.PENDING_FILES_SQL),
    (incremental.restart_pending_files, incremental.RESTART_PENDING_SQL),
    (incremental.empty_batch_guard, incremental.PENDING_BATCH_SIZE_SQL),
    (incremental.emp_flag_incremental, incremental.PENDING_FLAGGED_ROWS_SQL),
    (incremental.emp_curate_incremental, incremental.PENDING_CURATED_ROWS_SQL),
    (incremental.emp_freshness_daily, incremental.DAILY_FRESHNESS_SQL),
    (profiles.duplicate_rows_per_file, profiles.REPEATED_ROW_FILES_SQL),
    (profiles.duplicate_keys_per_file, profiles.REPEATED_KEY_FILES_SQL),
    (profiles.duplicate_rows_row_scope, profiles.REPEATED_ROWS_SQL),
    (profiles.duplicate_keys_row_scope, profiles.REPEATED_KEYS_SQL),
    (profiles.top_emp_ids_by_rows, profiles.TOP_IDS_SQL),
    (profiles.shared_email_ids, profiles.SHARED_ADDRESSES_SQL),
    (profiles.emp_attribute_changes, profiles.ATTRIBUTE_DRIFT_SQL),
    (profiles.late_deliveries, profiles.LATE_DELIVERIES_SQL),
    (profiles.redelivered_file_names, profiles.REPEATED_NAMES_SQL),
    (profiles.zero_byte_files, profiles.ZERO_BYTE_OBJECTS_SQL),
    (profiles.path_partition_value, profiles.FIRST_FOLDER_SQL),
    (vendor.load_vendor_rules, vendor.RULE_SET_SQL),
    (vendor.route_file_to_vendor, vendor.ROUTED_OBJECTS_SQL),
    (vendor.missing_expected_files, vendor.ABSENT_REQUESTED_PATHS_SQL),
    (vendor.unreadable_files, vendor.UNREADABLE_DELIVERIES_SQL),
    (vendor.missing_headers, vendor.ABSENT_HEADERS_SQL),
    (vendor.unexpected_columns, vendor.EXTRA_HEADERS_SQL),
    (vendor.compression_mismatch, vendor.CODEC_MISMATCH_SQL),
    (vendor.file_gate_verdict, vendor.PATH_VERDICTS_SQL),
    (vendor.vendor_intake_error_log, vendor.REQUEST_LOG_SQL),
    (vendor.file_name_pattern_check, vendor.FOLDER_NAME_CHECK_SQL),
    (vendor.intake_request_lag, vendor.REQUEST_LAG_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_reference_sql(spark, tables, query, sql):
    path, con = tables
    df = query(spark, path)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    cur = con.execute(sql)
    assert list(df.columns) == [c[0] for c in cur.description]
    want = Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())
    assert got == want
