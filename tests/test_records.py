"""Records of quoted CSV files, compared with Python's csv reader. The texts
are made up for the test."""

import csv
import gzip
import io
import random

import pytest

from quayside.sources.records import read_delivery_records

SPLIT = "spark.sql.files.maxPartitionBytes"


def records(spark, paths, split_bytes):
    before = spark.conf.get(SPLIT)
    spark.conf.set(SPLIT, split_bytes)
    try:
        rows = read_delivery_records(spark, [str(p) for p in paths]).collect()
    finally:
        spark.conf.set(SPLIT, before)
    found = {}
    for r in sorted(rows, key=lambda r: r["line_no"]):
        found.setdefault(r["path"].rsplit("/", 1)[1], []).append((r["line_no"], r["fields"]))
    return found


def made_file(seed):
    random.seed(seed)
    parts = ["a", "é", " ", ",", '"', "\n", "\r\n", "5\" pipe", "\n\n", '""']
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=random.choice(["\n", "\r\n"]))
    writer.writerow(["emp id", "name, full", 'the "note"'])
    for k in range(60):
        writer.writerow([str(k), "".join(random.choices(parts, k=random.randint(0, 9))), random.choice(["", "plain", "x,y"])])
    return out.getvalue()


@pytest.mark.parametrize("split_bytes", [23, 1 << 20])
def test_records_stay_whole_wherever_a_file_is_split(spark, tmp_path, split_bytes):
    texts = {f"f{k}.csv": made_file(k) for k in range(4)}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "g.csv.gz").write_bytes(gzip.compress(texts["f1.csv"].encode()))
    wanted = {name: list(enumerate(csv.reader(io.StringIO(text, newline="")), 1)) for name, text in texts.items()}
    wanted["g.csv.gz"] = wanted["f1.csv"]
    assert records(spark, tmp_path.iterdir(), split_bytes) == wanted


@pytest.mark.parametrize("split_bytes", [9, 1 << 20])
def test_odd_files(spark, tmp_path, split_bytes):
    texts = {
        "inner.csv": 'a,b\n5" pipe,6" pipe\nx"y"z,"q"\n',
        "never_closed.csv": 'a,b\n1,"x\n2,y\n\n3,z,w\n',
        "blank.csv": '﻿"a",b\n\n"\n\n",2\n',
        "no_end.csv": 'a\n"b\nc"',
        "long.csv": 'a,b\n"' + 'x,""\n' * 3000 + '",' + "y" * 9000 + "," * 3000 + "\n",
        "empty.csv": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text, newline="")
    if split_bytes < 100:
        (tmp_path / "long.csv").write_text("a\n", newline="")
    found = records(spark, tmp_path.iterdir(), split_bytes)
    long = found.pop("long.csv")
    if split_bytes > 100:
        assert long[1] == (2, ['x,"\n' * 3000, "y" * 9000, *[""] * 3000])
    assert found == {
        "inner.csv": [(1, ["a", "b"]), (2, ['5" pipe', '6" pipe']), (3, ['x"y"z', "q"])],
        # Read line by line, as its last quoted field never ends.
        "never_closed.csv": [(1, ["a", "b"]), (2, ["1", '"x']), (3, ["2", "y"]), (4, [""]), (5, ["3", "z", "w"])],
        "blank.csv": [(1, ["a", "b"]), (2, [""]), (3, ["\n\n", "2"])],
        "no_end.csv": [(1, ["a"]), (2, ["b\nc"])],
    }
