import datetime as dt

from pyspark.sql import functions as F

from quayside.operators import quality as q

SCHEMA = "file_id bigint, emp_id string, emp_name string, dob string, email string, salary string"

# Made-up employee rows for the tests, shaped like real deliveries: good
# rows, empty and blank names, names with digits, '@', accents and tabs,
# year-last, impossible and padded dates, and salaries in odd notations.
ROWS = [
    (1, "1", "John Smith", "12-05-1990", "a@x.com", None),
    (1, "2", None, "10-09-1985", "b@x.com", None),
    (1, "3", "Al@n", "1992-13-01", "bad-mail", None),
    (1, "4", "Ann Lee", "2002-10-05", "s@x.com", None),
    (1, "5", "Bob2", "15-07-1993", "c@x.com", None),
    (1, "6", "Eve", "2015-10-05", "s@x.com", None),
    (2, "7", "Ida", "1990-05-11", "d@x.com", "1000"),
    (2, "8", "Max", "1992-05-13", "e@x.com", " 2000"),
    (2, "9", "", "2012-08-02", "f@x.com", "n/a"),
    (2, "10", " ", "2010-08-02", "g@x.com", "1.2E5"),
    (2, "11", "Zoë", "2001-01-01", None, "$5000"),
    (2, "12", "Tab\tName", "2001-01-01 ", None, ""),
    (2, "", "Kim", "2030-01-01", None, "-5"),
]


def _flags(spark):
    return q.flag_employees(spark.createDataFrame(ROWS, SCHEMA))


def test_flags_follow_the_rules(spark):
    got = {r.emp_id: (r.emp_name_null_check_flag, r.emp_name_char_check_flag, r.dob_date_check_flag)
           for r in _flags(spark).collect()}
    assert got == {
        "1": (1, 1, 0), "2": (0, 1, 0), "3": (1, 0, 0), "4": (1, 1, 1), "5": (1, 0, 0), "6": (1, 1, 1),
        "7": (1, 1, 1), "8": (1, 1, 1), "9": (0, 0, 1), "10": (1, 1, 1), "11": (1, 0, 1), "12": (1, 0, 0),
        "": (1, 1, 1),
    }


def test_flags_keep_row_count_and_never_null(spark):
    flagged = _flags(spark)
    assert flagged.count() == len(ROWS)
    for f in q.EMPLOYEE_FLAGS:
        assert flagged.where(F.col(f).isNull()).count() == 0


def test_valid_and_rejected_partition_the_rows(spark):
    flagged = _flags(spark)
    valid = {r.emp_id for r in q.filter_valid(flagged).collect()}
    rejected = {r.emp_id for r in q.filter_rejected(flagged).collect()}
    assert valid == {"4", "6", "7", "8", "10", ""}
    assert valid.isdisjoint(rejected) and len(valid) + len(rejected) == len(ROWS)


def test_curate_types_and_ages(spark):
    curated = {r.employee_id: r for r in q.curate(q.filter_valid(_flags(spark)), dt.date(2025, 5, 26)).collect()}
    assert curated["4"].age == 22 and curated["4"].salary is None
    assert curated["6"].age == 9
    assert curated["7"].age == 35 and curated["7"].salary == 1000.0
    assert curated["8"].age == 33 and curated["8"].salary == 2000.0
    assert curated["10"].salary == 120000.0 and curated["10"].employee_name == " "
    assert curated[""].age == -4 and curated[""].salary == -5.0
    r = curated["4"]
    assert (r.processed_date, r.year, r.month, r.day) == (dt.date(2025, 5, 26), 2025, 5, 26)
    assert r.date_of_birth == dt.date(2002, 10, 5)


def test_curate_without_salary_column(spark):
    df = spark.createDataFrame([("1", "Ann", "2000-01-01")], "emp_id string, emp_name string, dob string")
    row = q.curate(df, "2025-05-26").first()
    assert row.salary is None and row.age == 25


def test_age_is_not_calendar_age(spark):
    df = spark.createDataFrame([("1", "A", "2024-05-26"), ("2", "B", "2024-05-27")], "emp_id string, emp_name string, dob string")
    ages = {r.employee_id: r.age for r in q.curate(df, "2025-05-26").collect()}
    assert ages == {"1": 0, "2": 0}


def test_flag_plan_has_no_shuffle_or_python(spark):
    plan = _flags(spark)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_name_pattern_covers_the_whole_value(spark):
    # A final line break must not slip past the end anchor.
    df = spark.createDataFrame([("1", "Ann\n", "2000-01-01"), ("2", "Ann", "2000-01-01")], "emp_id string, emp_name string, dob string")
    flags = {r.emp_id: r.emp_name_char_check_flag for r in q.flag_pattern(df, "emp_name", q.NAME_PATTERN).collect()}
    assert flags == {"1": 0, "2": 1}


def test_undated_curation_uses_the_day_of_the_run(spark, data_dir):
    from quayside.plans import employee

    folder = f"{data_dir}/sf0.001"
    before = spark.sql("SELECT current_date()").first()[0]
    rows = employee.emp_curate_undated(spark, folder).collect()
    after = spark.sql("SELECT current_date()").first()[0]
    assert len(rows) == 1 and before <= rows[0].processed_date <= after
    assert rows[0].row_count == employee.emp_curate_job(spark, folder).count()
