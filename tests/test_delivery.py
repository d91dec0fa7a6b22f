import gzip
import os

from quayside.sources.delivery import read_delivery_lines


def _write(path, lines, gz=False):
    data = "".join(line + "\n" for line in lines).encode("utf-8")
    if gz:
        data = gzip.compress(data)
    with open(path, "wb") as fh:
        fh.write(data)


def test_lines_are_numbered_in_file_order_across_splits(spark, scratch):
    # Made-up deliveries: a plain file large enough for several splits,
    # a gzip file, and blank lines that keep their numbers.
    big = ["id,name,born"] + [f"{i},name{i},2001-01-{1 + i % 28:02d}" for i in range(5000)] + ["", "9,last,"]
    small = ["id,name,born", "", "1,A,2001-01-01"]
    _write(os.path.join(scratch, "staff_20250101.csv"), big)
    _write(os.path.join(scratch, "staff_20250102.csv.gz"), small, gz=True)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        paths = [os.path.join(scratch, n) for n in ("staff_20250101.csv", "staff_20250102.csv.gz")]
        rows = read_delivery_lines(spark, paths).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in rows:
        by_file.setdefault(r.path.rsplit("/", 1)[-1], {})[r.line_no] = r.line
    assert by_file["staff_20250101.csv"] == {i + 1: line for i, line in enumerate(big)}
    assert by_file["staff_20250102.csv.gz"] == {i + 1: line for i, line in enumerate(small)}


def test_probe_tells_codecs_from_bytes(spark, scratch):
    from quayside.sources.delivery import lines_from_files, probe_deliveries

    # Made-up delivery bytes: plain text, a whole gzip stream, two gzip
    # members back to back, an empty gzip, a gzip stream cut in half, and
    # plain text under a .gz name.
    body = b"".join(b"%d,name%d\n" % (i, i) for i in range(3000))
    cases = {
        1: ("a.csv", body),
        2: ("b.csv.gz", gzip.compress(body)),
        3: ("c.csv.gz", gzip.compress(body[:100]) + gzip.compress(body[100:])),
        4: ("d.csv.gz", gzip.compress(b"")),
        5: ("e.csv.gz", gzip.compress(body)[: len(gzip.compress(body)) // 2]),
        6: ("f.csv.gz", body),
    }
    rows = []
    for fid, (name, data) in cases.items():
        path = os.path.join(scratch, name)
        with open(path, "wb") as fh:
            fh.write(data)
        rows.append((fid, path))
    files = spark.createDataFrame(rows, "file_id bigint, path string")
    got = {r.file_id: r.stored_codec for r in probe_deliveries(files, chunk_bytes=1024).collect()}
    assert got == {1: "none", 2: "gzip", 3: "gzip", 4: "gzip", 5: "gzip_corrupt", 6: "none"}
    lines = lines_from_files(spark, files.where("file_id IN (1, 3)"))
    counts = {r.file_id: r.n for r in lines.groupBy("file_id").agg({"line_no": "max"}).withColumnRenamed("max(line_no)", "n").collect()}
    assert counts == {1: 3000, 3: 3000}
