"""Linking of records on people made up for the test."""

import datetime as dt
import random

from quayside.operators import record_links as links

SCHEMA = "employee_id string, employee_name string, date_of_birth date, email string"


def _people(n):
    rng = random.Random(7)

    def name():
        return "".join(rng.choice("bdfklmnprstvz") + rng.choice("aeiou") for _ in range(rng.randint(3, 6)))

    return [(f"p{i:04}", name().title(), dt.date(1950, 1, 1) + dt.timedelta(rng.randrange(18000)), f"{name()}{i}@example.org")
            for i in range(n)]


def test_finds_changed_copies_and_leaves_others_alone(spark):
    people = _people(600)
    copies = [
        (f"q{i[1:]}", name[:-1], born if k % 2 else born + dt.timedelta(1), None if k % 2 else email)
        for k, (i, name, born, email) in enumerate(people[:300])
    ]
    got = links.probable_links(spark.createDataFrame(people + copies, SCHEMA)).collect()
    want = {(f"p{i:04}", f"q{i:04}") for i in range(300)}
    found = {(r.left_id, r.right_id) for r in got}
    assert len(found) == len(got) and all(0.5 < r.match_probability <= 1 for r in got)
    assert len(found & want) >= 0.95 * len(want) and len(found & want) >= 0.95 * len(found)


def test_candidates_equal_all_pairs_however_blocks_are_cut(spark):
    born = dt.date(1980, 5, 5)
    rows = [(f"{i}", "Ann Lee" if i % 3 else " ", born, "desk@example.org" if i % 2 else None) for i in range(40)]
    rows += [("x", None, None, None), (None, "Ann Lee", born, None), ("y", "Bo", born, "bo@example.org")]

    def facts(row):
        name = (row[1] or "").strip().lower() or None
        return {"start": name and name[:3], "born": row[2], "email": row[3]}

    known = {r[0]: facts(r) for r in rows if r[0] is not None}
    want = sorted(
        (a, b) for a in known for b in known
        if a < b and sum(known[a][f] is not None and known[a][f] == known[b][f] for f in known[a]) >= 2
    )
    people = links._prepared(spark.createDataFrame(rows, SCHEMA))
    for size in (3, 1000):
        assert sorted((r.left_id, r.right_id) for r in links.candidate_pairs(people, size).collect()) == want


def test_pairs_compare_birth_dates_written_once_for_each_record(spark):
    people = links._prepared(spark.createDataFrame([("a", "Ann", dt.date(1980, 5, 5), "ann@example.org"),
                                                    ("b", "Ann", dt.date(1980, 8, 5), "ann@example.org")], SCHEMA))
    pairs = links.candidate_pairs(people)
    assert "born as string" not in pairs._jdf.queryExecution().optimizedPlan().toString()
    assert [r.pattern for r in pairs.collect()] == [links.EQUAL * 16 + links.CLOSE * 4 + links.EQUAL]


def test_no_records(spark):
    assert links.probable_links(spark.createDataFrame([], SCHEMA)).collect() == []
