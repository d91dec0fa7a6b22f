import json

import pytest

from quayside.plans import vendor
from quayside.sources.rules import RuleLoadError, read_rules_json
from tests.vendor_cases import ABSENT, EXPECTED_ERRORS, EXPECTED_EXCEPTIONS, FILES, write_tables

PATHS = {fid: p for fid, p, *_ in FILES}


@pytest.fixture(scope="module")
def tables(spark):
    import tempfile

    return write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_gate_verdicts(spark, tables):
    got = {r.file_path: r.errors for r in vendor.file_gate_verdict(spark, tables).collect()}
    for fid, expected in EXPECTED_ERRORS.items():
        assert got[PATHS[fid]] == expected, fid
    assert got[ABSENT] == f"File does not exist: {ABSENT}"


def test_error_log_has_one_line_per_request(spark, tables):
    rows = vendor.vendor_intake_error_log(spark, tables).collect()
    assert len(rows) == len(FILES) + 2
    assert {r.errors for r in rows if r.request_id == 201} == {""}


def test_earlier_rule_wins(spark, tables):
    routes = {r.file_id: r.priority for r in vendor.route_file_to_vendor(spark, tables).collect()}
    assert routes[10] == 1 and routes[4] is None


def test_row_exceptions(spark, tables):
    got = {(r.file_id, r.line_no): r.exception for r in vendor.vendor_row_exceptions(spark, tables).collect()}
    for key, expected in EXPECTED_EXCEPTIONS.items():
        assert got[key] == expected, key
    assert not any(fid == 14 for fid, _ in got), "header-only files have no data lines"


def test_intake_job_fans_out_per_request(spark, tables):
    rows = vendor.vendor_intake_job(spark, tables).collect()
    per_request = {}
    for r in rows:
        per_request.setdefault(r.request_id, {})[r.line_no] = r.exception
    assert per_request[101] == per_request[201]
    assert set(per_request) == {101, 102, 103, 110, 201}


def test_manifest_job_counts(spark, tables):
    got = {r.file_id: r for r in vendor.vendor_intake_manifest_job(spark, tables).collect()}
    assert got[1].data_rows == 6 and got[1].flagged_rows == 2
    assert got[3].flagged_rows == 3
    assert got[14].errors == "" and got[14].data_rows == 0
    assert got[5].data_rows is None and got[5].errors == "File size is 0 bytes"


def test_csv_round_trip_keeps_empty_and_spaces(spark, tables):
    got = {(r.file_id, r.line_no): r.exception for r in vendor.write_vendor_output_csv(spark, tables).collect()}
    direct = {(r.file_id, r.line_no): r.exception for r in vendor.vendor_row_exceptions(spark, tables).collect()}
    assert got == direct and got[(1, 2)] == ""


def test_date_and_mandatory_reports(spark, tables):
    castable = {(r.file_id, r.line_no) for r in vendor.vendor_date_castable(spark, tables).collect()}
    assert castable == {(1, 4)}
    nulls = {(r.file_id, r.line_no, r.field) for r in vendor.vendor_mandatory_nulls(spark, tables).collect()}
    assert nulls == {(1, 6, "name")}
    strict = {(r.file_id, r.line_no) for r in vendor.vendor_strict_date_format(spark, tables).collect()}
    assert strict == {(1, 4), (1, 5), (1, 7)}


def test_read_vendor_delivery_binds_by_header(spark, tables):
    cells = {(r.file_id, r.line_no, r.field_name): r.field_value for r in vendor.read_vendor_delivery(spark, tables).collect()}
    assert cells[(1, 2, "id")] == "1" and cells[(1, 2, "name")] == "Ann"
    assert cells[(1, 3, "born")] is None
    assert cells[(10, 2, "id")] == "1", "byte-order mark is dropped from the header"
    assert not any(k[0] == 11 for k in cells), "bytes must match the name's codec"
    assert cells[(9, 2, "name")] == "A"


def test_rules_json_fails_whole_load(spark, scratch):
    path = f"{scratch}/rules.json"
    with open(path, "w") as fh:
        fh.write('[{"vendor": "x", "file_name_pattern": "x_\\\\d+"}, {broken')
    with pytest.raises(RuleLoadError):
        read_rules_json(spark, path)


def test_rules_json_positions_become_priorities(spark, scratch):
    path = f"{scratch}/rules.json"
    with open(path, "w") as fh:
        fh.write('[{"vendor": "a", "file_name_pattern": "a_.*", "expected_headers": ["id"], "primary_key": "id",'
                 ' "mandatory_fields": []}, {"vendor": "b", "file_name_pattern": "b_.*", "expected_headers": ["id"],'
                 ' "primary_key": "id", "mandatory_fields": [], "compression": "gzip"}]')
    rows = read_rules_json(spark, path).orderBy("priority").collect()
    assert [(r.priority, r.vendor, r.compression, r.date_column_names) for r in rows] == [
        (1, "a", "none", []), (2, "b", "gzip", [])]


def test_exception_counts_by_day(spark, tables):
    rows = vendor.vendor_exception_counts_by_day(spark, tables).collect()
    assert sum(r.files for r in rows) == 5
    assert sum(r.data_rows for r in rows) == 6 + 3 + 3 + 2
    assert sum(r.invalid_date_rows for r in rows) == 1
    assert sum(r.duplicate_row_rows for r in rows) == 3
    assert sum(r.duplicate_key_rows for r in rows) == 6
    assert sum(r.mandatory_null_rows for r in rows) == 1
    assert sum(r.flagged_rows for r in rows) == 2 + 3 + 3


def test_row_scope_marks_only_repeated_lines(spark, tables):
    from quayside.operators import vendor_rows as vr

    v = vendor.VendorInputs(spark, tables)
    got = {(r.file_id, r.line_no): r.exception for r in vr.annotate(v.bound_accepted(), scope="row").collect()}
    assert got[(3, 2)] == got[(3, 3)] == "; Duplicate row detected; Duplicate id detected"
    assert got[(3, 4)] == ""
    assert got[(2, 2)] == got[(2, 3)] == "; Duplicate id detected" and got[(2, 4)] == ""
    assert got[(1, 4)] == "; born: Invalid date format. Expected yyyy-MM-dd"


def test_fail_fast_stops_before_rows(spark, tables):
    with pytest.raises(vendor.FileValidationFailed, match="^File validation failed: "):
        vendor.vendor_intake_job(spark, tables, fail_fast=True)


def test_header_drift(spark, tables):
    got = {r.header: (r.files, r.conforms) for r in vendor.vendor_header_drift(spark, tables).collect()}
    assert got["id,name,born"][1] is True
    assert got["name,born,id"] == (1, True)
    assert got["id,name,extra"] == (1, False)
    assert got["id,name,born,extra"] == (1, False)


def test_rule_table_that_cannot_be_read_fails_the_load(spark, scratch):
    from quayside.sources.rules import read_rules_table

    with pytest.raises(RuleLoadError, match="^Failed to load config from "):
        read_rules_table(spark, f"{scratch}/no_such_rules.parquet")


def test_rule_with_a_bad_pattern_fails_the_load(spark, scratch):
    path = f"{scratch}/rules.json"
    with open(path, "w") as fh:
        fh.write('[{"vendor": "a", "file_name_pattern": "a_(\\\\d+", "expected_headers": ["id"], "primary_key": "id",'
                 ' "mandatory_fields": []}]')
    with pytest.raises(RuleLoadError):
        read_rules_json(spark, path)


def test_keys_of_several_columns(spark, tables):
    keys = {r["vendor"]: ["name", "born"] for r in spark.read.parquet(f"{tables}/vendor_rules.parquet").collect()}
    got = {r.file_id: tuple(r)[1:] for r in vendor.vendor_list_key_check(spark, tables, keys).collect()}
    accepted = {fid for fid, e in EXPECTED_ERRORS.items() if not e}
    repeated = (1, 2, "Duplicate ['name', 'born'] detected")
    assert got == {fid: repeated if fid == 3 else (0, 0, "") for fid in accepted}


def test_unknown_employees_equal_a_plain_search(spark, data_dir):
    folder = f"{data_dir}/odd"
    v = vendor.VendorInputs(spark, folder)
    files = {r.file_id: r for r in v.accepted_zone_files().collect() if "emp_id" in r.names}
    landed = {r.file_id: r.modified_at for r in v.landed.collect()}
    known = {r.emp_id for r in spark.read.parquet(f"{folder}/emp_lines.parquet").select("emp_id").distinct().collect()}
    want = {}
    for r in v.lines.where("line_no > 1").collect():
        if r.file_id in files:
            fields = dict(zip(reversed(files[r.file_id].names), reversed((r.line.split(",") + [""] * 99)[: len(files[r.file_id].names)])))
            if fields["emp_id"] and fields["emp_id"] not in known:
                want.setdefault((files[r.file_id].vendor, fields["emp_id"]), []).append(r.file_id)
    got = {(r.vendor, r.emp_id): tuple(r)[2:] for r in vendor.vendor_unknown_employees(spark, folder).collect()}
    assert got == {k: (len(f), len(set(f)), min(landed[i] for i in f)) for k, f in want.items()}


def test_intake_of_files_with_own_paths(spark, scratch):
    import json
    import os

    from quayside.sinks.files import read_csv

    # Made-up deliveries: one sound, one without a column.
    folder = f"{scratch}/in/landing/vendor/staff"
    os.makedirs(folder)
    for name, text in {"staff 1.csv": "id,born\n1,2001-01-01\n1,x\n", "staff_2.csv": "id\n1\n"}.items():
        with open(f"{folder}/{name}", "w") as fh:
            fh.write(text)
    rule = {"vendor": "staff", "file_name_pattern": "staff.*", "expected_headers": ["id", "born"], "primary_key": "id",
            "mandatory_fields": ["id"], "date_columns": [{"column": "born", "format": "yyyy-MM-dd"}]}
    with open(f"{scratch}/rules.json", "w") as fh:
        json.dump([rule], fh)
    first = {"staff 1.csv": ("", 2, 2), "staff_2.csv": ("Missing headers: ['born']", None, None)}
    # The second run takes only the file that landed after the first.
    for run, want in enumerate((first, {"staff_3.csv": ("", 1, 0)}, {})):
        if run == 1:
            with open(f"{folder}/staff_3.csv", "w") as fh:
                fh.write("id,born\n7,2001-01-01\n")
        rows = vendor.intake_delivered_files(
            spark, f"{scratch}/in", f"{scratch}/rules.json", f"{scratch}/out", f"{scratch}/log"
        ).collect()
        got = {r.file_path.rsplit("/", 1)[-1]: (r.errors, r.data_rows, r.flagged_rows) for r in rows}
        assert got == want
        log = read_csv(spark, f"{scratch}/log", schema="file_path string, errors string", header=False)
        assert log.count() == log.distinct().count() == (2 if run == 0 else 3)
    written = read_csv(spark, f"{scratch}/out/run=*/rows/vendor=*/priority=*")
    assert sorted((r.id, r.file_path.rsplit("/", 1)[-1]) for r in written.collect()) == [
        ("1", "staff 1.csv"), ("1", "staff 1.csv"), ("7", "staff_3.csv")
    ]


def test_a_primary_key_of_several_columns(spark, scratch):
    from quayside.operators import vendor_rows as vr
    from quayside.sources.rules import read_rules_json

    rule = {"vendor": "t", "file_name_pattern": "t.*", "expected_headers": ["id", "day", "n"], "mandatory_fields": []}
    path = f"{scratch}/rules.json"
    with open(path, "w") as fh:
        json.dump([{**rule, "primary_key": ["id", "day"]}, {**rule, "primary_key": "id"}], fh)
    rules = read_rules_json(spark, path)
    assert [r.primary_key for r in rules.orderBy("priority").collect()] == ["['id', 'day']", "id"]
    files = {1: ["1,a,1", "1,b,2"], 2: ["1,a,1", "1,a,2"], 3: [",,1", ",,2"], 4: ["1,a,1", "2,a,1"]}
    lines = [(f, n, text) for f, rows in files.items() for n, text in enumerate(["id,day,n", *rows], 1)]
    names = spark.createDataFrame([(f, ["id", "day", "n"]) for f in files], "file_id long, names array<string>")
    found = {}
    for r in rules.collect():
        accepted = names.crossJoin(rules.where(f"priority = {r.priority}"))
        bound = vr.bind_lines(spark.createDataFrame(lines, "file_id long, line_no int, line string"), accepted)
        found[r.primary_key] = {row.file_id: row.exception for row in vr.annotate(bound).collect()}
    repeated = "; Duplicate ['id', 'day'] detected"
    assert found["['id', 'day']"] == {1: "", 2: repeated, 3: repeated, 4: ""}
    assert found["id"] == {f: "" if f == 4 else "; Duplicate id detected" for f in files}
