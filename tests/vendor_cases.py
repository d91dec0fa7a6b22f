"""Made-up vendor landing tables for the tests: one delivery per file-level
case, and row-level cases inside accepted deliveries."""

import datetime as dt

T0 = dt.datetime(2025, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
Z = "landing/vendor/staff/b1/"

# (file_id, path, size, codec, lines)
FILES = [
    (1, Z + "staff_20250101.csv", 100, "none",
     ["name,born,id", "Ann,2001-01-02,1", "Bob,,2", "Cy,03-02-2001,3", "Di,2001,4", ",2001-01-01,5", " Ed ,2001-01-01 ,6"]),
    (2, Z + "staff_20250102.csv", 100, "none", ["id,name,born", "1,A,2001-01-01", "1,B,2001-01-01", "2,C,2001-01-01"]),
    (3, Z + "staff_20250103.csv", 100, "none", ["id,name,born", "1,A,2001-01-01", "1,A,2001-01-01", "2,B,2001-01-01"]),
    (4, Z + "other.csv", 50, "none", ["id,name,born", "1,A,2001-01-01"]),
    (5, Z + "staff_20250104.csv", 0, "none", []),
    (6, Z + "staff_20250105.csv.gz", 40, "none", ["id,name,born", "1,A,2001-01-01"]),
    (7, Z + "staff_20250106.csv", 40, "none", ["id,name,extra", "1,A,x"]),
    (8, Z + "staff_20250107.csv", 40, "none", ["id,name,born,extra", "1,A,2001-01-01,x"]),
    (9, Z + "staff_20250108.csv.gz", 40, "gzip", ["id,name,born", "1,A,2001-01-01"]),
    (10, Z + "staff_20250109.csv", 40, "none", ["﻿id,name,born", "1,A,2001-01-01", "2,B,"]),
    (11, Z + "staff_20250110.csv", 40, "gzip", ["id,name,born", "1,A,2001-01-01"]),
    (12, Z + "staff_20250111.csv.gz", 40, "gzip_corrupt", ["id,name,born"]),
    (13, Z + "staff_20250112.csv.gz", 20, "gzip", []),
    (14, Z + "staff_20250113.csv", 40, "none", ["id,name,born"]),
]

ABSENT = Z + "staff_20250199.csv"

EXPECTED_ERRORS = {
    1: "", 2: "", 3: "", 4: "No matching vendor config for file: other.csv",
    5: "File size is 0 bytes", 6: "Failed to read file: not in gzip format",
    7: "Missing headers: ['born']", 8: "Unexpected columns: ['extra']",
    9: "Compression mismatch. Expected: none, Found: gzip", 10: "",
    11: "Missing headers: ['id', 'name', 'born']", 12: "Failed to read file: unexpected end of gzip stream",
    13: "Failed to read file: no lines", 14: "",
}

EXPECTED_EXCEPTIONS = {
    (1, 2): "", (1, 3): "", (1, 4): "; born: Invalid date format. Expected yyyy-MM-dd", (1, 5): "",
    (1, 6): "; name: Mandatory field is null", (1, 7): "",
    (2, 2): "; Duplicate id detected", (2, 3): "; Duplicate id detected", (2, 4): "; Duplicate id detected",
    (3, 2): "; Duplicate row detected; Duplicate id detected",
    (3, 3): "; Duplicate row detected; Duplicate id detected",
    (3, 4): "; Duplicate row detected; Duplicate id detected",
    (10, 2): "", (10, 3): "",
}

RULES = [
    (1, "staff", r"staff_\d{8}\.csv", ["id", "name", "born"], "id", ["name"],
     [{"column": "born", "format": "yyyy-MM-dd"}], None),
    (2, "staff", r"staff_.*", ["id", "name", "born"], "id", ["name"],
     [{"column": "born", "format": "yyyy-MM-dd"}], "gzip"),
    (3, "leave", r"leave_\d{8}\.csv", ["leave_id", "starts_at"], "leave_id", ["leave_id"],
     [{"column": "starts_at", "format": "yyyy-MM-dd HH:mm:ss"}, {"column": "approved_on", "format": "yyyy-MM-dd"}], "none"),
]


def write_tables(spark, root):
    landed = [(fid, p, size, T0 + dt.timedelta(hours=fid), codec) for fid, p, size, codec, _ in FILES]
    spark.createDataFrame(
        landed, "file_id bigint, file_path string, size_bytes bigint, modified_at timestamp, stored_codec string"
    ).write.parquet(f"{root}/landed_files.parquet")
    lines = [(fid, i + 1, text) for fid, _, _, _, ls in FILES for i, text in enumerate(ls)]
    spark.createDataFrame(lines, "file_id bigint, line_no int, line string").write.parquet(f"{root}/vendor_lines.parquet")
    spark.createDataFrame(
        RULES,
        "priority int, vendor string, file_name_pattern string, expected_headers array<string>, primary_key string, "
        "mandatory_fields array<string>, date_columns array<struct<column:string,format:string>>, compression string",
    ).write.parquet(f"{root}/vendor_rules.parquet")
    requests = [(100 + fid, p, T0) for fid, p, *_ in FILES] + [(200, ABSENT, T0), (201, FILES[0][1], T0)]
    spark.createDataFrame(requests, "request_id bigint, input_path string, requested_at timestamp").write.parquet(
        f"{root}/intake_requests.parquet"
    )
    return root
