"""Reviews across vendor deliveries against plain loops over small tables."""

import datetime as dt
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quayside.operators.files import without_reason
from quayside.operators.keys import minimal_keys
from quayside.plans import vendor_reviews as reviews
from quayside.plans.history import emp_history_job
from quayside.plans.vendor import VendorInputs

STRPTIME = {
    "yyyy-MM-dd": "%Y-%m-%d", "yyyy/MM/dd": "%Y/%m/%d", "yyyy.MM.dd": "%Y.%m.%d", "dd-MM-yyyy": "%d-%m-%Y",
    "dd/MM/yyyy": "%d/%m/%Y", "dd-MMM-yy": "%d-%b-%y", "MMM dd yyyy": "%b %d %Y",
    "yyyy-MM-dd HH:mm:ss": "%Y-%m-%d %H:%M:%S", "yyyy-MM-dd'T'HH:mm:ss": "%Y-%m-%dT%H:%M:%S",
}


def _known_format(text):
    for fmt, pattern in STRPTIME.items():
        try:
            read = dt.datetime.strptime(text, pattern)
        except ValueError:
            continue
        if read.strftime(pattern).lower() == text.lower():
            return fmt
    return None


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def delivered(request, spark, data_dir):
    """Folder, and (file, line number, values by header name) of each data line."""
    folder = f"{data_dir}/{request.param}"
    v = VendorInputs(spark, folder)
    files = {r.file_id: r for r in v.accepted_zone_files().collect()}
    lines = []
    for r in v.lines.where("line_no > 1").collect():
        if r.file_id in files:
            names, parts = files[r.file_id].names, r.line.split(",")
            lines.append((files[r.file_id], r.line_no, {n: p or None for n, p in reversed(list(zip(names, parts)))}))
    return folder, lines


def test_current_records(spark, delivered):
    folder, lines = delivered
    want = {}
    for f, line_no, values in sorted(lines, key=lambda x: (x[0].modified_at, x[0].file_id, x[1])):
        if values.get(f.primary_key):
            want[f.vendor, values[f.primary_key]] = (f.file_id, line_no, [values.get(h) for h in f.expected_headers])
    got = reviews.vendor_current_records(spark, folder).collect()
    assert {(r.vendor, r.record_key): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_date_format_profile(spark, delivered):
    folder, lines = delivered
    want = Counter(
        (f.vendor, d.column, _known_format(values[d.column]))
        for f, _, values in lines for d in f.date_columns if values.get(d.column)
    )
    got = reviews.vendor_date_format_profile(spark, folder).collect()
    assert {tuple(r)[:3]: r.value_count for r in got} == want


def test_rules_dry_run_equals_two_gates(spark, delivered):
    folder, _ = delivered
    v = VendorInputs(spark, folder)

    def verdicts(inputs):
        found = inputs.gate_zone().select("file_id", "priority", without_reason(F.col("errors")))
        return {r.file_id: tuple(r)[1:] for r in found.collect()}

    whole = v.rules_df.withColumn("file_name_pattern", F.concat(F.lit("("), "file_name_pattern", F.lit(r")\z")))
    old, new = verdicts(v), verdicts(VendorInputs.from_frames(spark, v.landed, v.lines, whole))
    got = {r.file_id: tuple(r)[1:] for r in reviews.vendor_rules_dry_run(spark, folder).collect()}
    assert got == {i: (old[i][0], new[i][0], old[i][1], new[i][1]) for i in old if old[i] != new[i]}
    assert reviews.changed_verdicts(v, v.rules_df).isEmpty()


def test_rerun_changes(spark, delivered):
    folder, _ = delivered
    rules = sorted(VendorInputs(spark, folder).rules, key=lambda r: r["priority"])
    versions = spark.read.parquet(f"{folder}/path_versions.parquet").collect()

    def verdict(path, at):
        name = path.rsplit("/", 1)[-1]
        rule = next((r for r in rules if re.match(r["file_name_pattern"], name)), None)
        if rule is None:
            return f"No matching vendor config for file: {name}"
        held = [x for x in versions if x.file_path == path and x.written_at <= at]
        held = max(held, key=lambda x: (x.written_at, x.version_id), default=None)
        if held is None or held.size_bytes is None:
            return f"File does not exist: {path}"
        if held.size_bytes == 0:
            return "File size is 0 bytes"
        gz, unusable = name.endswith(".gz"), not name.endswith(".gz") and held.stored_codec.startswith("gzip")
        if (gz and held.stored_codec != "gzip") or (held.header is None and not unusable):
            return "Failed to read file"
        names = [] if unusable else held.header.removeprefix("﻿").split(",")
        expected = rule["expected_headers"]
        if missing := [h for h in expected if h not in names]:
            return f"Missing headers: {missing}"
        if extra := [h for h in names if h not in expected]:
            return f"Unexpected columns: {extra}"
        found = "gzip" if gz else "none"
        return "" if rule["compression"] == found else f"Compression mismatch. Expected: {rule['compression']}, Found: {found}"

    runs = {}
    for r in sorted(spark.read.parquet(f"{folder}/intake_requests.parquet").collect(), key=lambda r: (r.requested_at, r.request_id)):
        runs.setdefault(r.input_path, []).append((r.requested_at, verdict(r.input_path, r.requested_at)))
    want = {
        path: (len(v), len({e for _, e in v}), v[0][1], v[-1][1], next(at for at, e in v if e != v[0][1]))
        for path, v in runs.items() if len({e for _, e in v}) > 1
    }
    got = {r.input_path: tuple(r)[1:] for r in reviews.rerun_verdict_changes(spark, folder).collect()}
    assert got == want


def _smallest_keys(files):
    """All sets of columns tried on every delivery: {file: (names, lines)}."""
    shared = sorted(set.intersection(*(set(names) for names, _ in files.values())))
    keys = []
    for size in range(1, len(shared) + 1):
        for names in combinations(shared, size):
            if any(set(key) <= set(names) for key in keys):
                continue
            if all(
                len({tuple(line.get(n) for n in names) for line in lines}) == len({tuple(line.items()) for line in lines})
                for _, lines in files.values()
            ):
                keys.append(names)
    return keys


def test_key_candidates(spark, delivered):
    folder, lines = delivered
    vendors = {}
    for f in VendorInputs(spark, folder).accepted_zone_files().collect():
        vendors.setdefault(f.vendor, {})[f.file_id] = (f.names, [])
    for f, _, values in lines:
        vendors[f.vendor][f.file_id][1].append(values)
    want = {(vendor, key) for vendor, files in vendors.items() for key in _smallest_keys(files)}
    got = reviews.vendor_key_candidates(spark, folder).collect()
    assert {(r.vendor, tuple(r.key_columns)) for r in got} == want and len(got) == len(want)


def test_minimal_keys_of_several_columns(spark):
    rows = [
        ("v", 1, ["a", "b", "c"], ["1", None, "x"]), ("v", 1, ["a", "b", "c"], ["1", "2", "x"]),
        ("v", 1, ["a", "b", "c"], ["2", None, "x"]), ("v", 1, ["a", "b", "c"], ["2", None, "x"]),
        ("v", 2, ["c", "a", "b"], ["x", "1", None]), ("w", 3, ["a"], ["1"]), ("w", 3, ["a"], [None]),
    ]
    bound = spark.createDataFrame(rows, "vendor string, file_id int, names array<string>, vals array<string>")
    columns = {"v": ["a", "b", "c"], "w": ["a"], "header only": ["p", "q"]}
    assert set(minimal_keys(bound, columns)) == {
        ("v", ("a", "b")), ("w", ("a",)), ("header only", ("p",)), ("header only", ("q",))
    }


def test_employees_as_of_delivery(spark, delivered):
    folder, lines = delivered
    history = {}
    for r in emp_history_job(spark, folder).collect():
        history.setdefault(r.employee_id, []).append(r)
    want = {}
    for f, line_no, values in lines:
        if "emp_id" in f.names:
            held = [
                r for r in history.get(values.get("emp_id"), ())
                if r.valid_from <= f.modified_at and (r.valid_to is None or r.valid_to > f.modified_at)
            ]
            record = (held[0].version, held[0].employee_name, held[0].date_of_birth, held[0].salary) if held else (None,) * 4
            want[f.file_id, line_no] = (values.get("emp_id"), *record)
    got = reviews.vendor_employee_asof_job(spark, folder).collect()
    assert {(r.file_id, r.line_no): tuple(r)[2:] for r in got} == want and len(got) == len(want)
