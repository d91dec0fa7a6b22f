"""Versions and as-of lookups against plain loops over made-up events."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quayside.operators.timeline import latest_before, versions

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _events(seed, states):
    rnd = random.Random(seed)
    # Few hours and many events, so that times tie and days hold several.
    return [
        (rnd.choice("ab"), START + dt.timedelta(hours=6 * rnd.randrange(40)), i, rnd.choice(states)) for i in range(150)
    ]


def test_versions_equal_a_loop(spark):
    events = _events(1, ["x", "y", None])
    frame = spark.createDataFrame(events, "k string, at timestamp, id int, v string")
    got = versions(frame.withColumn("s", F.struct("v")), "k", "at", "id", "s").collect()
    want = []
    for key in "ab":
        found = []
        for _, at, i, v in sorted((e for e in events if e[0] == key), key=lambda e: (e[1], e[2])):
            if not found or found[-1][0] != v:
                found.append((v, at))
        ends = [at for _, at in found[1:]] + [None]
        want += [(key, n + 1, v, at, end) for n, ((v, at), end) in enumerate(zip(found, ends))]

    def utc(t):
        return t and t.astimezone(dt.timezone.utc)

    assert sorted((r.k, r.version, r.s.v, utc(r.valid_from), utc(r.valid_to)) for r in got) == sorted(want)


def test_latest_before_equals_a_loop(spark):
    events = _events(2, ["x", "y", "z", None, None, None, None, None, None])
    frame = spark.createDataFrame(events, "k string, at timestamp, id int, v string")
    got = {r.id: r.v for r in latest_before(frame, "k", "at", ("id",), "v").collect()}
    last, want = {}, {}
    for key, _, i, v in sorted(events, key=lambda e: (e[1], e[2])):
        last[key] = v or last.get(key)
        want[i] = last[key]
    assert got == want
