import os

import pytest
from pyspark.sql import functions as F

from quayside.operators import quality as q
from quayside.plans.refresh import RefreshFailed, RefreshLayout, refresh_employees
from quayside.sources import catalog
from quayside.sources.csv_tree import batch_headers, list_files, read_csv_batch, read_csv_tree, relative_path

ZONE = "landing/emp/"

# Made-up deliveries whose headers drift: no salary, salary added, columns
# reordered; '' is written quoted and NULL as an empty field.
FILES = {
    "2024/01/01/emp-data-20240101-1.csv": ("emp_id,emp_name,dob,email\n1,Ann,2000-01-01,a@x\n2,\"\",2000-01-02,\n", 1),
    "2024/01/02/emp-data-20240102-2.csv": ("emp_id,emp_name,dob,email,salary\n3,Bob,1999-12-31,b@x,100\n4,,x,,\n", 2),
    "resend/emp-data-20240101-3.csv": ("salary,email,dob,emp_name,emp_id\n 5,c@x,2001-02-03,Cy ,5\n", 3),
    "2024/01/02/_SUCCESS": ("", 4),
    "files": ("\n", 5),
    "2024/01/03/emp-data-20240103-6.csv": ("", 6),
}


def _write(root, names, base_time=1_700_000_000):
    for i, name in enumerate(names):
        text, fid = FILES[name]
        path = os.path.join(root, ZONE, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(text)
        os.utime(path, (base_time + fid * 3600, base_time + fid * 3600))


def _listing(spark):
    rows = [(ZONE + name, fid) for name, (_, fid) in FILES.items()]
    return spark.createDataFrame(rows, "file_path string, file_id bigint").withColumn(
        "modified_at", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("file_id") * 3600)
    )


def test_csv_tree_binds_each_file_by_its_header(spark, scratch):
    _write(scratch, FILES)
    paths = [r.path for r in list_files(spark, f"{scratch}/{ZONE}").collect()]
    assert not any(p.endswith("_SUCCESS") for p in paths)
    rows = read_csv_tree(spark, paths, columns=q.EMPLOYEE_COLUMNS, keep_empty_strings=True)
    got = {r.emp_id: r for r in rows.collect()}
    assert set(got) == {"1", "2", "3", "4", "5"}
    assert got["5"].salary == " 5" and got["5"].emp_name == "Cy " and got["5"].email == "c@x"
    assert got["1"].salary is None
    assert got["2"].emp_name == "" and got["2"].email is None
    assert got["4"].emp_name is None
    merged = read_csv_tree(spark, paths, columns=q.EMPLOYEE_COLUMNS, keep_empty_strings=False)
    assert {r.emp_id: r.emp_name for r in merged.collect()}["2"] is None
    rel = rows.select(relative_path(F.col("source_path"), scratch).alias("p")).distinct().collect()
    assert {r.p for r in rel} == {ZONE + n for n in FILES if n.endswith(".csv") and FILES[n][0]}


def test_discover_and_register_zone(spark, scratch):
    _write(scratch, FILES)
    zone = f"{scratch}/{ZONE}"
    cols = catalog.discover_csv_zone(spark, zone).orderBy("position").collect()
    assert [(c.column_name, c.is_partition) for c in cols] == [
        ("emp_id", False), ("emp_name", False), ("dob", False), ("email", False), ("salary", False), ("partition_0", True)]
    catalog.register_csv_zone(spark, "test_raw_zone", zone, catalog.discover_csv_zone(spark, zone))
    parts = {r.partition for r in spark.sql("SHOW PARTITIONS test_raw_zone").collect()}
    assert parts == {"partition_0=2024", "partition_0=resend"}
    location, provider = catalog.resolve_location(spark, "test_raw_zone")
    assert provider == "csv" and location.rstrip("/").endswith(ZONE.rstrip("/"))


def _expected_flags(spark, scratch):
    paths = [r.path for r in list_files(spark, f"{scratch}/{ZONE}").collect()]
    rows = read_csv_tree(spark, paths, columns=q.EMPLOYEE_COLUMNS)
    flagged = q.flag_employees(rows.drop("source_path")).select(*q.EMPLOYEE_COLUMNS, *q.EMPLOYEE_FLAGS)
    return sorted((tuple(r) for r in flagged.collect()), key=repr)


def test_columns_are_bound_where_headers_order_or_lack_them(spark, scratch):
    # Made-up deliveries whose columns drift.
    texts = {"a.csv": "emp_id,emp_name\n1,Ann\n", "b.csv": "emp_name,x,emp_id\nBo,y,2\n", "c.csv": "emp_name\nCy\n"}
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(text)
    files = list_files(spark, scratch)
    columns = ("emp_id", "emp_name", "salary")
    want = [("1", "Ann", None), ("2", "Bo", None), (None, "Cy", None)]
    for rows in (read_csv_tree(spark, scratch, columns), read_csv_batch(spark, batch_headers(files), columns)):
        assert sorted((tuple(r) for r in rows.select(*columns).collect()), key=lambda r: r[1]) == want


def test_refresh_stops_at_first_failed_stage(spark, scratch):
    layout = RefreshLayout(scratch, "landing/missing/", f"{scratch}/p", f"{scratch}/c", f"{scratch}/s")
    with pytest.raises(RefreshFailed) as err:
        refresh_employees(spark, layout, _listing(spark))
    assert err.value.stage == "discover raw zone"
    assert not os.path.exists(f"{scratch}/c")


def test_refresh_curates_and_registers(spark, scratch):
    _write(scratch, FILES)
    layout = RefreshLayout(scratch, ZONE, f"{scratch}/p", f"{scratch}/c", f"{scratch}/s",
                           raw_table="t_raw_refresh", curated_table="t_curated_refresh")
    first = refresh_employees(spark, layout, _listing(spark))
    assert sorted(r.employee_id for r in first.collect()) == ["1", "3", "5"]
    again = refresh_employees(spark, layout, _listing(spark))
    assert again.count() == 3, "a rerun with no new file curates nothing new"


def test_long_first_line(spark, scratch):
    from quayside.sources.csv_tree import first_lines

    path = os.path.join(scratch, "wide.csv")
    header = ",".join(f"c{i}" for i in range(2000))
    with open(path, "w") as fh:
        fh.write("\n\n" + header + "\n1,2\n")
    got = {r.path.rsplit("/", 1)[-1]: r.header for r in first_lines(spark, [path], sample_bytes=64).collect()}
    assert got == {"wide.csv": header}


def test_head_reader_reads_gzip_heads_without_falling_back(spark, scratch):
    import gzip

    from quayside.sources.csv_tree import _head_reader

    path = os.path.join(scratch, "emp.csv.gz")
    with open(path, "wb") as fh:
        fh.write(gzip.compress(b"\nemp_id,emp_name\n1,A\n"))
    df = spark.createDataFrame([(path,)], "path string")
    row = df.mapInPandas(_head_reader(64), "path string, header string, error string").first()
    assert row.error is None and row.header == "emp_id,emp_name"


def test_path_partition_from_source_files(spark, scratch):
    from quayside.sources.csv_tree import with_path_partition

    _write(scratch, FILES)
    zone = f"{scratch}/{ZONE}"
    paths = [r.path for r in list_files(spark, zone).collect()]
    rows = with_path_partition(read_csv_tree(spark, paths, columns=q.EMPLOYEE_COLUMNS), zone)
    got = {r.emp_id: r.partition_0 for r in rows.collect()}
    assert got == {"1": "2024", "2": "2024", "3": "2024", "4": "2024", "5": "resend"}


def test_tree_read_by_root_equals_read_by_paths(spark, scratch):
    _write(scratch, FILES)
    zone = f"{scratch}/{ZONE}"
    paths = [r.path for r in list_files(spark, zone).collect()]
    by_root = sorted((tuple(r) for r in read_csv_tree(spark, zone, columns=q.EMPLOYEE_COLUMNS).collect()), key=repr)
    by_paths = sorted((tuple(r) for r in read_csv_tree(spark, paths, columns=q.EMPLOYEE_COLUMNS).collect()), key=repr)
    assert by_root == by_paths and len(by_root) == 5


def test_split_files_drop_only_their_header(spark, scratch):
    # A made-up delivery large enough to be read in many splits, whose data
    # rows include one that repeats the header text.
    path = os.path.join(scratch, "big.csv")
    rows = [f"{i},name{i},2000-01-01,e{i}@x" for i in range(4000)] + ["emp_id,emp_name,dob,email"]
    with open(path, "w") as fh:
        fh.write("emp_id,emp_name,dob,email\n" + "\n".join(rows) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_csv_tree(spark, [path], columns=q.EMPLOYEE_COLUMNS).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 4001
    assert sum(1 for r in got if r.emp_id == "emp_id") == 1


def test_odd_file_names_and_quoted_headers_lose_nothing(spark, scratch):
    names = ["a b.csv", "c%20d.csv", "e#f.csv", "g+h.csv", "plain.csv"]
    for k, name in enumerate(names):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(f'emp_id,"last, first",dob\n{k},"Doe, J",2000-01-01\n')
    for root in (scratch, f"file://{scratch}"):
        frame = read_csv_tree(spark, root)
        # Another split of the same files between planning and running.
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            rows = frame.select("*", relative_path(F.col("source_path"), root).alias("name")).collect()
        finally:
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert sorted((r["emp_id"], r["last, first"], r["name"]) for r in rows) == [
            (str(k), "Doe, J", name) for k, name in enumerate(names)
        ]


def test_thousands_of_rules_route(spark):
    from quayside.operators.files import with_rule

    rules = [{"priority": k, "file_name_pattern": rf"v{k}_\d+\.csv"} for k in range(1, 10_002)]
    table = spark.createDataFrame([(r["priority"], f"vendor {r['priority']}") for r in rules], "priority int, vendor string")
    files = spark.createDataFrame([("v10000_1.csv",), ("v10001_7.csv.bak",), ("x_v1_1.csv",)], "name string")
    got = {r["name"]: r["vendor"] for r in with_rule(files, table, rules, F.col("name")).collect()}
    assert got == {"v10000_1.csv": "vendor 10000", "v10001_7.csv.bak": "vendor 10001", "x_v1_1.csv": None}


def test_faulty_rule_files_fail_the_load(spark, scratch):
    import json

    import pytest

    from quayside.sources.rules import RuleLoadError, read_rules_json

    rule = {
        "vendor": "v",
        "file_name_pattern": "v.*",
        "expected_headers": ["a"],
        "primary_key": "a",
        "mandatory_fields": [],
        "date_columns": [{"column": "a", "format": "dd-MMM-yyyy"}],
    }
    faulty = [[{k: v for k, v in rule.items() if k != gone}] for gone in rule if gone != "date_columns"]
    for k, content in enumerate([[rule], [], [{**rule, "primary_key": ["a", "b"]}], *faulty]):
        path = os.path.join(scratch, f"rules{k}.json")
        with open(path, "w") as fh:
            json.dump(content, fh)
        if k == 0:
            assert read_rules_json(spark, path).count() == 1
        else:
            with pytest.raises(RuleLoadError):
                read_rules_json(spark, path)
