import datetime as dt
import os
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from quayside.operators import identity, profiling
from quayside.operators.merge import latest_per_key
from quayside.plans import profiles


def _union_find_clusters(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for node, key in pairs:
        find(node)
        by_key[key].append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for node in parent:
        groups[find(node)].add(node)
    return {n: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for n in g}


def test_clusters_match_union_find_on_made_rows(spark):
    # A chain a-b-c through two addresses, a separate pair, a loner, and
    # NULL ids and addresses that must not link anything.
    rows = [("a", "x@m"), ("b", "X@M"), ("b", "y@m"), ("c", "y@m"), ("d", "z@m"), ("e", "z@m"),
            ("f", "solo@m"), (None, "x@m"), ("g", None), ("h", None)]
    df = spark.createDataFrame(rows, "emp_id string, email string").select("emp_id", F.lower("email").alias("email_key"))
    got = {r.emp_id: (r.cluster_id, r.cluster_size) for r in identity.clusters(df, "emp_id", "email_key").collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2)}


def test_clusters_match_union_find_on_tables(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    got = {r.emp_id: (r.cluster_id, r.cluster_size) for r in profiles.emp_identity_clusters(spark, path).collect()}
    pdf = pd.read_parquet(f"{path}/emp_lines.parquet", columns=["emp_id", "email"]).dropna()
    want = _union_find_clusters(zip(pdf["emp_id"], pdf["email"].str.lower()))
    assert got == want


def test_approx_distinct_within_bounds(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    got = {r.landed_date: r.est_ids for r in profiles.approx_distinct_emp_per_day(spark, path).collect()}
    rows = pd.read_parquet(f"{path}/emp_lines.parquet", columns=["file_id", "emp_id"])
    landed = pd.read_parquet(f"{path}/landed_files.parquet", columns=["file_id", "modified_at"])
    m = rows.merge(landed, on="file_id")
    m["day"] = pd.to_datetime(m["modified_at"], utc=True).dt.date
    exact = m.dropna(subset=["emp_id"]).groupby("day")["emp_id"].nunique().to_dict()
    assert set(got) == set(m["day"])
    for day, n in exact.items():
        assert (got[day] == n) if n < 100 else abs(got[day] - n) <= 0.05 * n


def test_small_groups_are_exact(spark):
    rows = [(1, str(i)) for i in range(99)] + [(2, "a"), (2, "a"), (2, None)]
    df = spark.createDataFrame(rows, "g int, v string")
    got = {r.g: r.est_ids for r in profiling.approx_distinct_per_group(df, "g", "v").collect()}
    assert got == {1: 99, 2: 1}


def test_quantiles_are_values_with_close_ranks(spark):
    values = [float(v) for v in range(1, 1001)] + [5.0] * 300
    df = spark.createDataFrame([(v,) for v in values], "salary double")
    srt = sorted(values)
    n = len(srt)
    for r in profiling.approx_quantiles(df, "salary", [0.25, 0.5, 0.75, 0.99]).collect():
        ranks = [i + 1 for i, v in enumerate(srt) if v == r.salary_at_q]
        assert ranks, r
        assert min(abs(k - r.q * n) for k in ranks) <= 0.01 * n


def test_frequent_values_threshold(spark):
    rows = [("Ann",)] * 60 + [("Bob",)] * 5 + [(str(i),) for i in range(935)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "emp_name string")
    got = {r.emp_name: r.est_rows for r in profiling.frequent_values(df, "emp_name", 0.005).collect()}
    assert got == {"Ann": 60}


def test_latest_merge_is_order_independent(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [("1", "Old", None, 1.0, 10, t1), ("1", "New", None, 2.0, 11, t2), ("2", "Solo", None, None, 10, t1),
            ("1", "Tie", None, 3.0, 12, t2)]
    schema = "employee_id string, employee_name string, date_of_birth date, salary double, source_file_id bigint, source_modified_at timestamp"
    a = spark.createDataFrame(rows[:2], schema)
    b = spark.createDataFrame(rows[2:], schema)
    one = latest_per_key(latest_per_key(a).unionByName(b)).collect()
    two = latest_per_key(latest_per_key(b).unionByName(a)).collect()
    assert sorted(one) == sorted(two)
    winners = {r.employee_id: (r.employee_name, r.source_file_id) for r in one}
    assert winners == {"1": ("Tie", 12), "2": ("Solo", 10)}


def test_top_ids_ranks_hot_key_first(spark, data_dir):
    rows = profiles.top_emp_ids_by_rows(spark, os.path.join(data_dir, "sf0.01")).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 11))
    assert rows[0].emp_id == "1"


def test_duplicate_deliveries_finds_copies_in_any_order(spark, scratch):
    # Made-up deliveries: file 3 re-sends file 1's rows in another order,
    # file 2 differs only by where a NULL sits, file 4 is a one-row subset.
    rows = [(1, "1", "A", None, "x", None), (1, "2", "B", "d", None, "5"),
            (2, "1", None, "A", "x", None), (2, "2", "B", "d", None, "5"),
            (3, "2", "B", "d", None, "5"), (3, "1", "A", None, "x", None),
            (4, "1", "A", None, "x", None)]
    spark.createDataFrame(rows, "file_id bigint, emp_id string, emp_name string, dob string, email string, salary string") \
        .write.parquet(f"{scratch}/emp_lines.parquet")
    t = dt.datetime(2025, 1, 1)
    landed = [(i, f"landing/emp/f{i}.csv", 10, t + dt.timedelta(days=i), "none") for i in (1, 2, 3, 4)]
    spark.createDataFrame(landed, "file_id bigint, file_path string, size_bytes bigint, modified_at timestamp, stored_codec string") \
        .write.parquet(f"{scratch}/landed_files.parquet")
    got = [(r.file_id, r.original_file_id, r.rows) for r in profiles.duplicate_deliveries(spark, scratch).collect()]
    assert got == [(3, 1, 2)]


def test_groups_with_null_ids_only_count_zero(spark):
    from quayside.operators.profiling import approx_distinct_via_files

    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, None)], "file_id long, emp_id string")
    files = spark.createDataFrame([(1, "x"), (2, "y")], "file_id long, day string")
    got = {r["day"]: r["est_ids"] for r in approx_distinct_via_files(rows, files, "emp_id", "day").collect()}
    assert got == {"x": 2, "y": 0}


def test_latest_rows_equal_a_plain_search(spark, data_dir):
    from quayside.operators import quality as q
    from quayside.plans import profiles

    folder = f"{data_dir}/odd"
    landed = {r.file_id: r.modified_at for r in spark.read.parquet(f"{folder}/landed_files.parquet").collect()}
    latest = {}
    for r in q.filter_valid(q.flag_employees(spark.read.parquet(f"{folder}/emp_lines.parquet"))).collect():
        if r.emp_id is not None and r.file_id in landed:
            latest[r.emp_id] = max(latest.get(r.emp_id, (landed[r.file_id], r.file_id)), (landed[r.file_id], r.file_id))
    got = {r.employee_id: (r.source_modified_at, r.source_file_id) for r in profiles.curated_latest_per_employee(spark, folder).collect()}
    assert got == latest
