import random

from quayside.llm import topk


def expected(rows, queries, k):
    out = []
    for q, a in queries:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_equals_a_search_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES_PER_BLOCK", 40)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 7)
    random.seed(5)
    # Small whole numbers, so that many scores tie; lengths differ, some rows are zero.
    rows = [(i, [random.randint(-2, 2) * (i % 9 > 0) for _ in range(6 + i % 3)]) for i in range(200)]
    rows += [(200 + i, rows[3][1]) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    queries = [r for r in rows if r[0] % 10 == 0]
    made = topk.top_k(df.where("id % 10 = 0"), df, 5)
    assert sorted(tuple(r) for r in made.collect()) == expected(rows, queries, 5)


def test_fewer_rows_than_asked_and_none(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [3])], "id long, vector array<long>")
    assert sorted(map(tuple, topk.top_k(df, df).collect())) == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert topk.top_k(df.limit(0), df.limit(0)).count() == 0


def test_vectors_with_missing_parts(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [0.5, -0.001]), (2, None), (3, [None, 1.0]), (4, [nan]), (5, [inf]), (6, [-inf]), (7, [])]
    df = spark.createDataFrame(rows, "id long, v array<float>")
    kept = df.where(topk.finite(df["v"])).select("id", topk.whole_numbers(df["v"]).alias("v")).collect()
    assert {r["id"]: r["v"] for r in kept} == {1: [128, -1], 7: []}
