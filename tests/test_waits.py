"""Long silences of senders against a plain loop."""

import datetime as dt
import random

import numpy as np
import pytest

from quayside.operators.waits import long_silences
from quayside.plans.incremental import overdue_deliveries


def _silences(events, now):
    want = {}
    for sender, times in events.items():
        times = sorted(times)
        waits = [(b - a) / dt.timedelta(hours=1) for a, b in zip(times, times[1:])]
        if len(times) < 10:
            continue
        q1, q3 = np.quantile(waits, [0.25, 0.75])
        allowed = q3 + 3 * (q3 - q1)
        for since, until, hours in [*zip(times, times[1:], waits), (times[-1], None, (now - times[-1]) / dt.timedelta(hours=1))]:
            if hours > allowed:
                want[sender, since] = (until, pytest.approx(hours), pytest.approx(allowed))
    return want


def _found(df):
    rows = df.collect()
    found = {(r.sender, r.silent_since): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_planted_gaps(spark):
    rng, start = random.Random(3), dt.datetime(2025, 1, 1)
    daily = [start + dt.timedelta(days=d, minutes=rng.randrange(90)) for d in range(60) if d not in (20, 21, 22)]
    events = {
        "daily": daily + daily[:5],  # some files come in pairs
        "few": [start + dt.timedelta(days=d * d) for d in range(9)],
        "ended": [start + dt.timedelta(hours=h) for h in range(12)],
        "irregular": [start + dt.timedelta(days=rng.uniform(0, 60)) for _ in range(30)] + [start + dt.timedelta(days=60)],
    }
    now = start + dt.timedelta(days=61)
    rows = [(s, t) for s, times in events.items() for t in times]
    micros = int(now.astimezone().timestamp() * 1_000_000)
    got = _found(long_silences(spark.createDataFrame(rows, "sender string, at timestamp"), micros))
    assert got == _silences(events, now)
    assert ("daily", daily[19]) in got and ("ended", max(events["ended"])) in got and not any(s == "few" for s, _ in got)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_overdue_deliveries(spark, data_dir, folder):
    events, landed = {}, spark.read.parquet(f"{data_dir}/{folder}/landed_files.parquet").collect()
    for r in landed:
        parts = r.file_path.split("/")
        if r.file_path.startswith("landing/emp/") and parts[-1][:1] not in ("_", "."):
            events.setdefault("landing/emp", []).append(r.modified_at)
        if r.file_path.startswith("landing/vendor/") and len(parts) > 3:
            events.setdefault("/".join(parts[:3]), []).append(r.modified_at)
    now = max(r.modified_at for r in landed)
    assert _found(overdue_deliveries(spark, f"{data_dir}/{folder}")) == _silences(events, now)
