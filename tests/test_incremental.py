import datetime as dt

import pytest

from quayside.operators.incremental import BookmarkStore
from quayside.plans.incremental import IncrementalFlagJob
from quayside.sinks.files import write_run

T = dt.datetime(2025, 1, 1)
# Made-up listing, rows and run history for the tests.
LANDED = [
    (1, "landing/emp/2025/01/01/emp-data-20250101-1.csv", 10, T, "none"),
    (2, "landing/emp/2025/01/02/emp-data-20250102-2.csv", 10, T, "none"),
    (3, "landing/emp/2025/01/03/emp-data-20250103-3.csv", 10, T, "none"),
    (4, "landing/emp/2025/01/03/_SUCCESS", 0, T, "none"),
    (5, "landing/emp/2025/01/04/emp-data-20250104-5.csv", 0, T, "none"),
]
ROWS = [(1, "1", "Ann", "2000-01-01", None, None), (2, "2", "Bob", "2000-01-01", None, "1"),
        (2, "2", "Bob", "2000-01-01", None, "1"), (3, "3", "", "x", None, None)]
# File 1 done; file 2 taken by a stopped run only; file 3 never taken.
HISTORY = [(10, "emp_flag", 1, "SUCCEEDED", T), (11, "emp_flag", 2, "STOPPED", None)]


def _frames(spark):
    landed = spark.createDataFrame(LANDED, "file_id bigint, file_path string, size_bytes bigint, modified_at timestamp, stored_codec string")
    rows = spark.createDataFrame(ROWS, "file_id bigint, emp_id string, emp_name string, dob string, email string, salary string")
    history = spark.createDataFrame(HISTORY, "run_id bigint, job_name string, file_id bigint, run_state string, ended_at timestamp")
    return landed, rows, history


def _job(spark, scratch):
    landed, rows, history = _frames(spark)
    store = BookmarkStore(spark, f"{scratch}/bookmarks")
    store.seed(history)
    return IncrementalFlagJob(spark, store, f"{scratch}/processed"), landed, rows


def test_run_takes_pending_files_then_idles(spark, scratch):
    job, landed, rows = _job(spark, scratch)
    first = job.run(landed, rows)
    out = spark.read.parquet(first.output_path)
    assert sorted(r.file_id for r in out.collect()) == [2, 2, 3]
    assert first.run_id == 12
    second = job.run(landed, rows)
    assert second.output_path is None
    assert job.pending(landed).count() == 0


def test_crash_between_write_and_commit_does_not_duplicate(spark, scratch, monkeypatch):
    job, landed, rows = _job(spark, scratch)
    real_commit = job.bookmarks.commit

    def crash(*args, **kwargs):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(job.bookmarks, "commit", crash)
    with pytest.raises(RuntimeError):
        job.run(landed, rows)
    monkeypatch.setattr(job.bookmarks, "commit", real_commit)
    again = job.run(landed, rows)
    assert spark.read.parquet(f"{scratch}/processed").count() == 3
    assert again.run_id == 12


def test_replayed_run_overwrites_its_directory(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    write_run(df, scratch, 5)
    write_run(df, scratch, 5)
    write_run(df.limit(1), scratch, 6)
    assert spark.read.parquet(scratch).count() == 3


def test_curating_a_run_twice_replaces_it(spark, scratch):
    from quayside.plans.employee import run_curate_job

    flagged = spark.createDataFrame(
        [(1, "1", "Ann", "2000-01-01", None, None, 1, 1, 1), (1, "2", "Bob", "x", None, None, 1, 1, 0)],
        "file_id bigint, emp_id string, emp_name string, dob string, email string, salary string, "
        "emp_name_null_check_flag int, emp_name_char_check_flag int, dob_date_check_flag int",
    )
    write_run(flagged, f"{scratch}/processed", 1)
    write_run(flagged, f"{scratch}/processed", 2)
    run_curate_job(spark, f"{scratch}/processed", f"{scratch}/curated")
    run_curate_job(spark, f"{scratch}/processed", f"{scratch}/curated", run_paths=[f"{scratch}/processed/run_id=2"])
    back = spark.read.parquet(f"{scratch}/curated")
    assert sorted((r.run_id, r.employee_id) for r in back.collect()) == [(1, "1"), (2, "1")]


def test_restart_on_another_day_leaves_one_copy(spark, scratch):
    import datetime as dt

    from quayside.operators.incremental import BookmarkStore
    from quayside.plans.incremental import IncrementalFlagJob

    landed = spark.createDataFrame(
        [(1, "landing/emp/2025/01/01/a.csv", 10, dt.datetime(2025, 1, 1), "none")],
        "file_id long, file_path string, size_bytes long, modified_at timestamp, stored_codec string",
    )
    rows = spark.createDataFrame(
        [(1, "7", "Ann Lee", "1990-01-01", "a@x", "10")],
        "file_id long, emp_id string, emp_name string, dob string, email string, salary string",
    )
    job = IncrementalFlagJob(spark, BookmarkStore(spark, f"{scratch}/bookmarks"), f"{scratch}/processed")
    commit = job.bookmarks.commit

    def crash(*_):
        raise RuntimeError("stopped before the commit")

    job.bookmarks.commit = crash
    try:
        job.run(landed, rows, f"{scratch}/curated", dt.date(2025, 3, 1))
    except RuntimeError:
        pass
    job.bookmarks.commit = commit
    job.run(landed, rows, f"{scratch}/curated", dt.date(2025, 3, 2))
    assert spark.read.parquet(f"{scratch}/curated").count() == 1
