import datetime as dt

from pyspark.sql import functions as F

from quayside.functions.dates import castable_datetime, format_to_regex, iso_date, matches_format, utc_date
from quayside.functions.text import file_name, parse_decimal, py_list_repr


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_iso_date_accepts_only_real_yyyy_mm_dd(spark):
    values = ["1990-05-12", "2024-02-29", "2025-02-29", "1990-04-31", "1990-13-01", "1990-5-3",
              "12-05-1990", "1990/05/12", "1990-05-12 ", "1990-05-12 00:00:00", "", None, "2999-01-01"]
    got = _one(spark, values, iso_date)
    assert got == [dt.date(1990, 5, 12), dt.date(2024, 2, 29), None, None, None, None,
                   None, None, None, None, None, None, dt.date(2999, 1, 1)]


def test_castable_datetime_follows_cast_shapes(spark):
    ok = ["2001", "2025-1-2", "2025-01-02", " 2025-01-02 ", "2025-01-02 10:00", "2025-01-02T10:00:00",
          "2025-01-02 10:00:00.123", "2025-01-02T10:00:00Z", "2025-01-02 10:00:00+01:00"]
    bad = ["15/03/2026", "2025-02-30", "03-02-2001", "10:00:00", "20250", "2025-01-02T", "Dec 31 2024",
           "yesterday", "2025-01-02 10", "2025-01-02 9h30", "2025-01-02 25:00"]
    assert _one(spark, ok, castable_datetime) == [True] * len(ok)
    assert _one(spark, bad, castable_datetime) == [False] * len(bad)


def test_parse_decimal(spark):
    values = [" 4000", "-500", "1.2E5", "71020.45", "n/a", "", "$5000", None, "Infinity", "NaN", "1e3 ", "+.5"]
    assert _one(spark, values, parse_decimal) == [4000.0, -500.0, 120000.0, 71020.45, None, None, None, None,
                                                 None, None, 1000.0, 0.5]


def test_py_list_repr_matches_python(spark):
    lists = [["a", "b"], ["EMP_ID", " emp_id"], ["it's"], ["tab\there"], ["back\\slash"]]
    df = spark.createDataFrame([(x,) for x in lists], "v array<string>")
    got = [r[0] for r in df.select(py_list_repr(F.col("v"))).collect()]
    assert got == [repr(x) for x in lists]


def test_file_name(spark):
    assert _one(spark, ["a/b/c.csv", "c.csv", "a/b/"], file_name) == ["c.csv", "c.csv", ""]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date(F.col("ts"))).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_format_to_regex_and_strict_match(spark):
    regex, groups = format_to_regex("yyyy-MM-dd'T'HH:mm:ss")
    assert regex.startswith("^") and set(groups) == {"y", "M", "d", "H", "m", "s"}
    cases = [("15/03/2026", "dd/MM/yyyy", True), ("2026-03-15", "dd/MM/yyyy", False),
             ("31/02/2026", "dd/MM/yyyy", False), ("2025-01-02T10:00:00", "yyyy-MM-dd'T'HH:mm:ss", True),
             ("2025-01-02 10:00:00", "yyyy-MM-dd'T'HH:mm:ss", False), ("2025-01-02 24:00:00", "yyyy-MM-dd HH:mm:ss", False),
             ("2025-1-02", "yyyy-MM-dd", False), (" 2025-01-02", "yyyy-MM-dd", False)]
    for value, fmt, expected in cases:
        df = spark.createDataFrame([(value,)], "v string")
        assert df.select(matches_format(F.col("v"), fmt)).first()[0] is expected, (value, fmt)


def test_scale_settings_bound_partitions():
    from quayside.session import scale_settings

    small = scale_settings(10 * 1024 * 1024, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    huge = scale_settings(100 * 1024 ** 4, 8000)
    assert huge["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // (256 * 1024**2))
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"
