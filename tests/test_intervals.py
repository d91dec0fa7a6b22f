import datetime as dt
import random

import pytest

from quayside.operators import joins
from quayside.operators.intervals import FOREVER, covered_points
from quayside.plans.vendor_reviews import badge_swipes_on_leave


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_every_covering_interval_counts(spark, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(joins.bounded_broadcast, "__defaults__", (broadcast_bytes, None))
    random.seed(4)
    keys = ["a", "b", "hot"]
    now = 1_700_000_000
    intervals = [
        (random.choice(keys), begin := now + random.randint(-3000, 3000), begin + random.choice([-5, 0, 1, 31, 32, 900, 90_000]))
        for _ in range(150)
    ]
    intervals += [("b", now + 2900, None), ("b", now + 2900, None), ("late", -40, 70), (None, 0, None), ("a", FOREVER, None)]
    points = [(k, random.choice(keys), now + random.randint(-4000, 9000)) for k in range(300)]
    points += [(1000 + k, "hot", now + k) for k in range(400)] + [(2000 + k, "late", k - 50) for k in range(130)]
    points += [(3000, None, now), (3001, "b", FOREVER), (3002, "unknown", now)]
    found = covered_points(
        spark.createDataFrame(points, "id long, k string, at long"),
        spark.createDataFrame(intervals, "k string, first long, last long"),
        "k",
    )
    wanted = []
    for i, key, at in points:
        covering = [a for k, a, b in intervals if k == key and k is not None and a <= at <= (FOREVER if b is None else b)]
        if covering:
            wanted.append((i, key, at, len(covering), min(covering)))
    assert sorted((r["id"], r["k"], r["at"], r["covering"], r["since"]) for r in found.collect()) == wanted


def test_swipes_on_leave_equal_all_pairs(spark, data_dir):
    from quayside.operators import vendor_rows as vr
    from quayside.plans.vendor import VendorInputs

    folder = f"{data_dir}/sf0.1"
    v = VendorInputs(spark, folder)
    bound = v.bound_accepted().where("vendor in ('leave', 'badge')")
    fields = [vr.field(vr.F.lit(c)).alias(c) for c in ("emp_id", "starts_at", "ends_at", "swiped_at")]
    rows = bound.select("vendor", "file_id", "line_no", *fields).collect()

    def read(text, fmt):
        try:
            at = dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)
            return at if at.strftime(fmt) == text else None
        except ValueError:
            return None

    leaves = {}
    for r in rows:
        if r["vendor"] == "leave" and r["emp_id"] and r["starts_at"]:
            begin, end = (read(x, "%Y-%m-%d %H:%M:%S") if x else None for x in (r["starts_at"], r["ends_at"]))
            if begin and (end or r["ends_at"] is None):
                leaves.setdefault(r["emp_id"], []).append((begin, end))
    wanted = {}
    for r in rows:
        at = read(r["swiped_at"], "%Y-%m-%dT%H:%M:%S") if r["vendor"] == "badge" and r["swiped_at"] else None
        covering = [a for a, b in leaves.get(r["emp_id"], []) if at and a <= at and (b is None or at <= b)]
        if covering:
            wanted[r["file_id"], r["line_no"]] = (r["emp_id"], at.timestamp(), len(covering), min(covering).timestamp())
    found = badge_swipes_on_leave(spark, folder).selectExpr(
        "*", "unix_seconds(swiped_at) AS at", "unix_seconds(leave_since) AS since"
    )
    got = {(r["file_id"], r["line_no"]): (r["emp_id"], r["at"], r["leave_lines"], r["since"]) for r in found.collect()}
    assert got == wanted and wanted
