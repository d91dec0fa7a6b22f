"""Histories, backfills and date recovery over made-up employee rows."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.functions.dates import date_in_format, format_of
from quayside.operators import quality as q
from quayside.plans import history

COLUMNS = "file_id long, emp_id string, emp_name string, dob string, email string, salary string, modified_at timestamp"


def _rows(spark, days=6):
    at = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = [
        (d, "7", "Ann" if d % 3 else "Anna", "1990-01-01", None, "-0" if d % 2 else "0", at + dt.timedelta(days=d))
        for d in range(days)
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_loads_in_any_order_give_one_history(spark, scratch):
    states = history.delivered_states(_rows(spark))
    whole = history.load_history(spark, f"{scratch}/whole", states, 1).collect()
    for n, part in enumerate([states.where("file_id in (1, 4)"), states.where("file_id in (0, 2, 5)"),
                              states.where("file_id = 3"), states.where("file_id = 3")]):
        parts = history.load_history(spark, f"{scratch}/parts", part, n)
    assert sorted(parts.collect()) == sorted(whole)
    assert [r.employee_name for r in sorted(whole, key=lambda r: r.version)] == ["Anna", "Ann", "Anna", "Ann"]


def test_repeated_backfill_replaces_only_its_days(spark, scratch):
    rows = _rows(spark)
    history.backfill(rows, scratch)
    history.backfill(rows.where("file_id < 2").unionAll(rows.where("file_id = 1")), scratch)
    days = {r.day: r["count"] for r in spark.read.parquet(scratch).groupBy("day").count().collect()}
    assert days == {1: 1, 2: 2, 3: 1, 4: 1, 5: 1, 6: 1}


def test_repeated_backfill_empties_a_day_without_valid_rows(spark, scratch):
    rows = _rows(spark)
    landed = rows.select("file_id", "modified_at")
    history.backfill(rows, scratch, landed)
    history.backfill(rows.where("file_id = 1"), scratch, landed.where("file_id < 3 or file_id = 9"))
    days = {r.day: r["count"] for r in spark.read.parquet(scratch).groupBy("day").count().collect()}
    assert days == {2: 1, 4: 1, 5: 1, 6: 1}


def test_recovery_keeps_curated_rows_and_quarantines_the_rest(spark, scratch):
    dobs = ["1990-01-02", "04-05-2008", "2008/05/04", "04-mAy-2008", "04-Mai-2008", "31-02-2008", " 04-05-2008", "", None]
    rows = [(1, str(k), "Ann", dob, None, None, None) for k, dob in enumerate(dobs)] + [(1, "x", "?", "04-05-2008", None, None, None)]
    flagged = q.flag_employees(spark.createDataFrame(rows, COLUMNS).drop("modified_at"))
    curated = q.curate(q.filter_valid(flagged), "2025-05-26").withColumn("run_id", F.lit(1))
    curated.write.partitionBy("year", "month", "day", "run_id").parquet(f"{scratch}/curated")
    for _ in range(2):
        history.recover_dates(flagged, f"{scratch}/curated", f"{scratch}/quarantine", 2)
    zone = spark.read.option("mergeSchema", True).parquet(f"{scratch}/curated").collect()
    assert {r.employee_id: (str(r.date_of_birth), r.source_format) for r in zone} == {
        "0": ("1990-01-02", None),
        "1": ("2008-05-04", "dd-MM-yyyy"),
        "2": ("2008-05-04", "yyyy/MM/dd"),
        "3": ("2008-05-04", "dd-MMM-yyyy"),
    } and len(zone) == 4
    assert sorted(r.emp_id for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == ["4", "5", "6", "7", "8", "x"]


def test_month_names_and_short_years(spark):
    texts = spark.createDataFrame([("29-FEB-24",), ("29-Feb-23",), ("Jan 05 2024",), ("Jna 05 2024",)], "t string")
    formats = ("dd-MMM-yy", "MMM dd yyyy")
    got = texts.select(format_of(F.col("t"), formats), date_in_format(F.col("t"), "dd-MMM-yy").cast("string")).collect()
    assert [tuple(r) for r in got] == [("dd-MMM-yy", "2024-02-29"), (None, None), ("MMM dd yyyy", None), (None, None)]
