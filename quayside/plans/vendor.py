"""Vendor intake jobs: rule loading, file gate, row annotation and reports.

The landing listing (``landed_files``) and the text lines of every delivery
(``vendor_lines``, line 1 being the header) are the inputs. File checks run
over a manifest of all files in one job, row rules only over accepted files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quayside.functions.dates import castable_datetime, utc_date
from quayside.functions.text import file_name
from quayside.operators import files as fc
from quayside.operators import vendor_rows as vr
from quayside.operators.header_match import matched_headers
from quayside.operators.joins import bounded_broadcast
from quayside.session import fresh_dir
from quayside.sinks.files import append_error_log, read_csv, read_error_log, write_csv
from quayside.sources.csv_tree import list_files, relative_path
from quayside.sources.delivery import lines_from_files, probe_deliveries
from quayside.sources.rules import collect_rules, read_rules_json, read_rules_table
from quayside.sources.runs import read_parquet_or_none
from quayside.sources.tables import read_table


class VendorInputs:
    """The tables one vendor run reads, with the rule set loaded once."""

    def __init__(self, spark: SparkSession, tables_dir: str | None = None):
        self.spark = spark
        self._listed_files: int | None = None
        if tables_dir is not None:
            self.landed = read_table(spark, tables_dir, "landed_files")
            self.lines = read_table(spark, tables_dir, "vendor_lines")
            self.rules_df = read_rules_table(spark, f"{tables_dir.rstrip('/')}/vendor_rules.parquet")
            self.rules = collect_rules(self.rules_df)

    @classmethod
    def from_frames(cls, spark: SparkSession, landed: DataFrame, lines: DataFrame, rules_df: DataFrame) -> "VendorInputs":
        """Inputs from frames: a listing with ``stored_codec``, delivered lines
        and a normalised rule table (e.g. from :func:`from_landing_files`)."""
        v = cls(spark)
        v.landed, v.lines, v.rules_df = landed, lines, rules_df
        v.rules = collect_rules(rules_df)
        return v

    @classmethod
    def from_landing_files(
        cls, spark: SparkSession, landing_root: str, listing: DataFrame, rules_df: DataFrame
    ) -> "VendorInputs":
        """Inputs from delivered files below ``landing_root``: ``listing``
        has (file_id, file_path, size_bytes, modified_at) with paths relative
        to the root. Each file's codec is probed from its bytes, and lines
        are read for the files whose bytes match their name's codec."""
        root = landing_root.rstrip("/")
        files = listing.withColumn("path", F.concat(F.lit(root + "/"), F.col("file_path")))
        vendor_files = files.where(F.col("file_path").startswith(fc.VENDOR_ZONE) & (F.col("size_bytes") > 0))
        codecs = probe_deliveries(vendor_files).checkpoint()
        landed = listing.join(codecs, "file_id", "left").withColumn(
            "stored_codec", F.coalesce("stored_codec", F.lit("none"))
        )
        matching = vendor_files.join(codecs, "file_id").where(
            (F.col("stored_codec") == "gzip") == F.col("file_path").endswith(".gz")
        ).where(F.col("stored_codec") != "gzip_corrupt")
        return cls.from_frames(spark, landed, lines_from_files(spark, matching), rules_df)

    @property
    def max_files(self) -> int:
        """Objects in the landing listing: an upper bound on any table with
        one row per delivered file (counted once, from the listing only)."""
        if self._listed_files is None:
            self._listed_files = self.landed.count()
        return self._listed_files

    def annotate(self, bound: DataFrame) -> DataFrame:
        return vr.annotate(bound, self.max_files)

    def bind(self, files: DataFrame) -> DataFrame:
        return vr.bind_lines(self.lines, files, self.max_files)

    def manifest(self) -> DataFrame:
        return fc.manifest(self.landed, self.lines, self.max_files)

    def gate(self, paths: DataFrame, path_col: str) -> DataFrame:
        return fc.gate(paths, path_col, self.manifest(), self.rules_df, self.rules, self.max_files)

    def zone_files(self) -> DataFrame:
        """Vendor-zone listing rows."""
        return self.landed.where(F.col("file_path").startswith(fc.VENDOR_ZONE))

    def gate_zone(self) -> DataFrame:
        """Gate every vendor-zone file by its own path."""
        paths = self.zone_files().select(F.col("file_path").alias("path"))
        return self.gate(paths, "path")

    def accepted_zone_files(self) -> DataFrame:
        """One row per accepted vendor-zone file with header names and rule."""
        return self.gate_zone().where(F.col("errors") == "").drop("path", "errors")

    def bound_accepted(self) -> DataFrame:
        return self.bind(self.accepted_zone_files())

    def data_line_counts(self) -> DataFrame:
        return self.lines.where(F.col("line_no") >= 2).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))


# --- rules and routing -------------------------------------------------------

def load_vendor_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered rule set with defaults filled (priority = list position)."""
    rules = VendorInputs(spark, tables_dir).rules_df
    return rules.select(
        "priority", "vendor", "file_name_pattern", "expected_headers", "primary_key",
        "mandatory_fields", "date_column_names", "compression",
    )


def route_file_to_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First rule (by priority) whose pattern matches the start of each name."""
    v = VendorInputs(spark, tables_dir)
    routed = fc.with_rule(v.landed, v.rules_df.select("priority", "vendor"), v.rules, file_name(F.col("file_path")))
    return routed.select("file_id", "priority", "vendor")


def file_name_pattern_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor-folder names checked against their folder vendor's first rule."""
    v = VendorInputs(spark, tables_dir)
    first_rule: dict[str, dict] = {}
    for r in v.rules:
        first_rule.setdefault(r["vendor"], r)
    folder = F.regexp_extract(F.col("file_path"), r"^landing/vendor/([^/]+)/", 1)
    name = file_name(F.col("file_path"))
    error = F.lit(None).cast("string")
    for vendor, r in first_rule.items():
        msg = F.when(name.rlike(fc.anchored(r["file_name_pattern"])), F.lit("")).otherwise(
            F.lit(f"Invalid file name. Expected pattern: {r['file_name_pattern']}")
        )
        error = F.when(folder == F.lit(vendor), msg).otherwise(error)
    return v.landed.select("file_id", folder.alias("vendor"), error.alias("error")).where(
        F.col("error").isNotNull()
    )


# --- file checks -------------------------------------------------------------

def missing_expected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested paths absent from the landing listing (exact text)."""
    requests = read_table(spark, tables_dir, "intake_requests")
    listed = read_table(spark, tables_dir, "landed_files").select(F.col("file_path").alias("input_path"))
    absent = requests.join(listed, "input_path", "left_anti")
    return absent.groupBy("input_path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_requested_at"),
    ).withColumn("message", F.concat(F.lit("File does not exist: "), F.col("input_path")))


def _zone_manifest(v: VendorInputs) -> DataFrame:
    return v.manifest().where(F.col("file_path").startswith(fc.VENDOR_ZONE))


def unreadable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty vendor deliveries that cannot be read under their name's codec."""
    m = _zone_manifest(VendorInputs(spark, tables_dir))
    return m.where(F.col("non_empty") & F.col("unreadable_reason").isNotNull()).select("file_id", "file_path")


def _readable_routed(v: VendorInputs) -> DataFrame:
    m = _zone_manifest(v).where(F.col("non_empty") & F.col("unreadable_reason").isNull())
    return fc.with_rule(m, v.rules_df, v.rules, F.col("name")).where(F.col("priority").isNotNull())


def missing_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected header names a readable routed file lacks."""
    r = _readable_routed(VendorInputs(spark, tables_dir))
    out = r.select("file_id", "priority", fc.missing_headers(F.col("names"), F.col("expected_headers")).alias("missing"))
    return out.where(F.size("missing") > 0)


def unexpected_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names of a readable routed file that its rule does not expect."""
    r = _readable_routed(VendorInputs(spark, tables_dir))
    out = r.select(
        "file_id", "priority", fc.unexpected_columns(F.col("names"), F.col("expected_headers")).alias("unexpected")
    )
    return out.where(F.size("unexpected") > 0)


def header_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For files that lack headers and have unexpected ones: which of these is
    probably which, so that the sender can be told."""
    r = _readable_routed(VendorInputs(spark, tables_dir))
    names, expected = F.col("names"), F.col("expected_headers")
    return matched_headers(r.select(
        "file_id",
        fc.missing_headers(names, expected).alias("missing"),
        fc.unexpected_columns(names, expected).alias("unexpected"),
    ))


def compression_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed vendor files whose name suffix disagrees with the rule's codec."""
    v = VendorInputs(spark, tables_dir)
    zone = v.zone_files().withColumn("name", file_name(F.col("file_path")))
    routed = fc.with_rule(zone, v.rules_df, v.rules, F.col("name")).where(F.col("priority").isNotNull())
    found = fc.found_compression(F.col("name"))
    return routed.select(
        "file_id", F.col("compression").alias("expected"), found.alias("found")
    ).where(F.col("expected") != F.col("found")).withColumn(
        "message", fc.compression_message(F.col("expected"), F.col("found"))
    )


def file_gate_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First file-level error per distinct requested path ('' = accepted)."""
    v = VendorInputs(spark, tables_dir)
    paths = read_table(spark, tables_dir, "intake_requests").select("input_path").distinct()
    gated = v.gate(paths, "input_path")
    return gated.select(F.col("input_path").alias("file_path"), "errors")


# --- row rules over accepted files ---------------------------------------------

def _annotated_zone(v: VendorInputs) -> DataFrame:
    return v.annotate(v.bound_accepted())


def vendor_row_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of an accepted delivery with its exception text."""
    return _annotated_zone(VendorInputs(spark, tables_dir)).select("file_id", "line_no", "exception")


def vendor_date_castable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null date values that do not read as a date or timestamp."""
    cells = vr.date_cells(VendorInputs(spark, tables_dir).bound_accepted())
    bad = cells.where(F.col("present") & F.col("value").isNotNull() & ~castable_datetime(F.col("value")))
    return bad.select(
        "file_id", "line_no", "column_name", "value",
        F.concat(F.col("column_name"), F.lit(": Invalid date format. Expected "), F.col("format")).alias("message"),
    )


def vendor_date_column_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule date columns an accepted file does not have, with its data lines."""
    v = VendorInputs(spark, tables_dir)
    entries = v.accepted_zone_files().select("file_id", "names", F.explode("date_column_names").alias("column_name"))
    absent = entries.where(~F.array_contains(F.col("names"), F.col("column_name")))
    return absent.join(v.data_line_counts(), "file_id", "left").select(
        "file_id", "column_name",
        F.concat(F.col("column_name"), F.lit(": Failed to parse date")).alias("message"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def vendor_mandatory_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mandatory fields that are NULL (empty) on a data line."""
    bound = VendorInputs(spark, tables_dir).bound_accepted()
    cells = bound.select("file_id", "line_no", "names", "vals", F.explode("mandatory_fields").alias("field"))
    return cells.where(vr.field(F.col("field")).isNull()).select(
        "file_id", "line_no", "field", F.concat(F.col("field"), F.lit(": Mandatory field is null")).alias("message")
    )


def vendor_strict_date_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opt-in: date values not written exactly in their rule's stated format."""
    v = VendorInputs(spark, tables_dir)
    formats = [d["format"] for r in v.rules for d in (r.get("date_columns") or [])]
    cells = vr.date_cells(v.bound_accepted())
    ok = vr.strict_format_ok(F.col("value"), F.col("format"), formats)
    return cells.where(F.col("present") & F.col("value").isNotNull() & ~F.coalesce(ok, F.lit(False))).select(
        "file_id", "line_no", "column_name", "value", "format"
    )


def read_vendor_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of readable deliveries whose bytes match their name's codec,
    one row per (data line, header position)."""
    v = VendorInputs(spark, tables_dir)
    files = _zone_manifest(v).where(
        F.col("non_empty") & F.col("unreadable_reason").isNull() & F.col("bytes_match_name")
    ).select("file_id", "names")
    cells = vr.field_cells(v.bind(files))
    return cells.select(
        "file_id", "line_no", F.col("col.n").alias("field_name"), F.col("col.v").alias("field_value")
    )


# --- jobs ----------------------------------------------------------------------

STAGING = "_staging"


def _write_annotated(annotated: DataFrame, rules: list[dict], root: str, keys: tuple[str, ...]) -> list[str]:
    """Write annotated lines as headered CSV, one folder per rule, with the
    rule's expected columns (bound by name) plus exception.

    The lines are staged once as Parquet partitioned by rule priority, so
    each rule's CSV write reads only its own partition: one pass over the
    annotated lines in total, whatever the number of rules (the loop is over
    the bounded rule set).
    """
    spark = annotated.sparkSession
    staging = f"{root}/{STAGING}"
    annotated.select(*keys, "names", "vals", "priority", "exception").write.mode("overwrite").partitionBy(
        "priority"
    ).parquet(staging)
    staged = read_parquet_or_none(spark, staging)
    present = set() if staged is None else {r.priority for r in staged.select("priority").distinct().collect()}
    written = []
    for r in rules:
        if r["priority"] not in present:
            continue
        part = spark.read.parquet(f"{staging}/priority={r['priority']}")
        cols = [vr.field(F.lit(h)).alias(h) for h in r["expected_headers"]]
        path = f"{root}/vendor={r['vendor']}/priority={r['priority']}"
        write_csv(part.select(*keys, *cols, "exception"), path, mode="overwrite")
        written.append(path)
    return written


def _read_annotated(spark: SparkSession, paths: list[str], keys: tuple[str, str], key_types: tuple[str, str]) -> DataFrame:
    """Read each rule's CSV folder on its own (headers differ between rules)
    and keep the keys and exception."""
    parts = [
        read_csv(spark, p).select(
            F.col(keys[0]).cast(key_types[0]), F.col(keys[1]).cast(key_types[1]), F.col("exception")
        )
        for p in paths
    ]
    if not parts:
        return spark.createDataFrame([], f"{keys[0]} {key_types[0]}, {keys[1]} {key_types[1]}, exception string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vendor_intake_error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One log line per intake request: path as requested and its gate error."""
    v = VendorInputs(spark, tables_dir)
    requests = read_table(spark, tables_dir, "intake_requests")
    gated = v.gate(requests, "input_path").select(
        "request_id", F.col("input_path").alias("file_path"), "errors"
    )
    stored = gated.checkpoint()
    append_error_log(stored, f"{fresh_dir(spark, 'intake')}/error_log")
    return stored


class FileValidationFailed(RuntimeError):
    """A delivery failed the file gate and the run was asked to stop."""


def vendor_intake_job(spark: SparkSession, tables_dir: str, fail_fast: bool = False) -> DataFrame:
    """Gate each request's delivery, annotate the rows of accepted ones.

    Reruns of a path are separate runs but share one annotation of the file:
    rows are annotated per accepted file, then fanned out to its requests.
    With ``fail_fast`` the run stops after logging, before any row is
    written, when a delivery failed its gate.
    """
    v = VendorInputs(spark, tables_dir)
    root = fresh_dir(spark, "intake")
    requests = read_table(spark, tables_dir, "intake_requests")
    gated = v.gate(requests, "input_path").checkpoint()
    append_error_log(gated.select(F.col("input_path").alias("file_path"), "errors"), f"{root}/error_log")
    if fail_fast:
        failed = gated.where(F.col("errors") != "").select("errors").first()
        if failed is not None:
            raise FileValidationFailed(f"File validation failed: {failed['errors']}")
    accepted = gated.where(F.col("errors") == "")
    files = accepted.drop("request_id", "input_path", "requested_at", "errors").dropDuplicates(["file_id"])
    annotated = v.annotate(v.bind(files))
    per_request = annotated.select("file_id", "line_no", "names", "vals", "priority", "exception").join(
        bounded_broadcast(accepted.select("request_id", "file_id")), "file_id"
    )
    written = _write_annotated(per_request, v.rules, f"{root}/rows", ("request_id", "line_no"))
    return _read_annotated(spark, written, ("request_id", "line_no"), ("bigint", "int"))


def _zone_verdicts(v: VendorInputs) -> DataFrame:
    g = v.gate_zone()
    return g.select(F.col("path").alias("file_path"), "file_id", "vendor", "errors", "modified_at", "names",
                    "priority", "primary_key", "key_columns", "mandatory_fields", "date_columns", "expected_headers")


def vendor_intake_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate every vendor-zone file in one run; count accepted and flagged rows.

    One bad file never stops the others: verdicts are rows, not exceptions.
    Row data is read only for accepted files.
    """
    return run_manifest_job(VendorInputs(spark, tables_dir), fresh_dir(spark, "intake_manifest"))


def intake_delivered_files(
    spark: SparkSession, landing_root: str, rules_path: str, output_root: str, log_path: str
) -> DataFrame:
    """Intake of the new vendor files below a landing root, with the caller's
    own rule file (JSON), output and log.

    New are the files that the log at ``log_path`` does not name yet. Their
    annotated rows go to a ``run=<n>`` folder below ``output_root``, n being
    the number of files logged before, and then one line per file is added to
    the log. A run that broke off before that is repeated into its own folder.
    Returns each new file's path with its verdict and counts.
    """
    rules = read_rules_json(spark, rules_path)
    found = list_files(spark, landing_root)
    listing = found.select(
        F.xxhash64("path").alias("file_id"),
        relative_path(F.col("path"), landing_root).alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    log = read_error_log(spark, log_path)
    logged = 0
    if log is not None:
        logged = log.count()
        listing = listing.join(log.select("file_path"), "file_path", "left_anti")
    listing = listing.checkpoint()
    v = VendorInputs.from_landing_files(spark, landing_root, listing, rules)
    counted = run_manifest_job(v, f"{output_root.rstrip('/')}/run={logged}", log_path)
    return counted.join(listing.select("file_id", "file_path"), "file_id").drop("file_id")


def run_manifest_job(v: VendorInputs, root: str, log_path: str | None = None) -> DataFrame:
    """The manifest job over any vendor inputs (tables or delivered files),
    writing its annotated rows below ``root`` and then its log, there too
    unless it has a path of its own."""
    verdicts = _zone_verdicts(v).checkpoint()
    accepted = verdicts.where(F.col("errors") == "").drop("errors", "modified_at", "vendor")
    annotated = v.annotate(v.bind(accepted))
    _write_annotated(annotated, v.rules, f"{root}/rows", ("file_id", "file_path", "line_no"))
    append_error_log(verdicts, log_path or f"{root}/error_log")
    # Counted from the lines as staged, so that they are annotated once.
    staged = read_parquet_or_none(v.spark, f"{root}/rows/{STAGING}")
    lines = annotated.limit(0) if staged is None else staged
    counts = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.sum(F.when(F.col("exception") != "", 1).otherwise(0)).cast("bigint").alias("flagged_rows"),
    )
    accepted_flag = F.col("errors") == ""
    return verdicts.join(counts, "file_id", "left").select(
        "file_id",
        "vendor",
        "errors",
        F.when(accepted_flag, F.coalesce(F.col("data_rows"), F.lit(0))).cast("bigint").alias("data_rows"),
        F.when(accepted_flag, F.coalesce(F.col("flagged_rows"), F.lit(0))).cast("bigint").alias("flagged_rows"),
    )


def annotate_records(v: VendorInputs, root: str) -> DataFrame:
    """Annotates every record of the accepted files, writes them as headered
    CSV below ``root`` and returns what these files hold: (file_id, line_no,
    field_values, exception), values in the order of the delivered file.

    Values may hold commas, quotes and line breaks.
    """
    accepted = v.accepted_zone_files().checkpoint()
    _write_annotated(v.annotate(v.bind(accepted)), v.rules, root, ("file_id", "line_no"))
    held = v.spark.createDataFrame([], "file_id bigint, line_no int, held map<string,string>, exception string")
    for rule in v.rules:
        try:
            rows = read_csv(v.spark, f"{root}/vendor={rule['vendor']}/priority={rule['priority']}", multi_line=True)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        pairs = [x for h in rule["expected_headers"] for x in (F.lit(h), F.col(f"`{h}`"))]
        held = held.unionByName(
            rows.select(
                F.col("file_id").cast("bigint"), F.col("line_no").cast("int"), F.create_map(*pairs).alias("held"), "exception"
            )
        )
    names = bounded_broadcast(accepted.select("file_id", "names"), known_max_rows=v.max_files)
    return held.join(names, "file_id").select(
        "file_id",
        "line_no",
        F.transform("names", lambda name: F.try_element_at("held", name)).alias("field_values"),
        "exception",
    )


def vendor_file_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected vendor deliveries per landing day and vendor."""
    verdicts = _zone_verdicts(VendorInputs(spark, tables_dir))
    return verdicts.groupBy(utc_date(F.col("modified_at")).alias("landed_date"), "vendor").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(F.col("errors") == "", 1).otherwise(0)).cast("bigint").alias("accepted"),
    ).withColumn("rejected", F.col("files") - F.col("accepted"))


def write_vendor_output_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write annotated rows of accepted files as headered CSV and read the
    exceptions back: '' stays '', surrounding spaces stay."""
    v = VendorInputs(spark, tables_dir)
    root = fresh_dir(spark, "vendor_output")
    annotated = v.annotate(v.bound_accepted())
    written = _write_annotated(annotated, v.rules, root, ("file_id", "line_no"))
    return _read_annotated(spark, written, ("file_id", "line_no"), ("bigint", "int"))


def intake_request_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from landing to each intake request of a landed path: seconds
    between the file's modified_at and requested_at (negative when the
    request came first). Requests of paths that never landed are left out;
    missing_expected_files reports those."""
    requests = read_table(spark, tables_dir, "intake_requests")
    landed = read_table(spark, tables_dir, "landed_files").select(
        F.col("file_path").alias("input_path"), "file_id", F.col("modified_at").alias("landed_at")
    )
    lag = (F.unix_micros("requested_at") - F.unix_micros("landed_at")) / F.lit(1_000_000.0)
    return requests.join(landed, "input_path").select(
        "request_id", "file_id", "landed_at", "requested_at",
        lag.alias("lag_seconds"), (lag < 0).alias("requested_before_landing"),
    )


# --- reference SQL -------------------------------------------------------------
# DuckDB statements over the landing tables that state what the queries above
# return; the tests compare each query with its statement.

RULE_SET_SQL = """
SELECT priority, vendor, file_name_pattern, expected_headers, primary_key, mandatory_fields,
       list_transform(date_columns, lambda d: d['column']) AS date_column_names,
       coalesce(compression, 'none') AS compression
FROM vendor_rules
"""

ROUTED_OBJECTS_SQL = """
SELECT l.file_id, min(r.priority) AS priority, arg_min(r.vendor, r.priority) AS vendor
FROM landed_files l
LEFT JOIN vendor_rules r
  ON regexp_matches(regexp_extract(l.file_path, '[^/]*$'), '^(?:' || r.file_name_pattern || ')')
GROUP BY l.file_id
"""

ABSENT_REQUESTED_PATHS_SQL = """
SELECT input_path, count(*) AS requests, min(requested_at) AS first_requested_at,
       'File does not exist: ' || input_path AS message
FROM intake_requests WHERE input_path NOT IN (SELECT file_path FROM landed_files)
GROUP BY input_path
"""

# Per landed object: name, whether the name says gzip, the header line, why
# it cannot be read (NULL when readable) and its header names.
FILE_FACTS_SQL = """
WITH facts AS (
  SELECT l.file_id, l.file_path, l.size_bytes, l.stored_codec, l.modified_at,
         regexp_extract(l.file_path, '[^/]*$') AS name,
         ends_with(regexp_extract(l.file_path, '[^/]*$'), '.gz') AS gz,
         h.line AS header_line
  FROM landed_files l LEFT JOIN (SELECT file_id, line FROM vendor_lines WHERE line_no = 1) h USING (file_id))
SELECT *,
  CASE WHEN size_bytes <= 0 THEN NULL
       WHEN gz AND stored_codec = 'none' THEN 'not in gzip format'
       WHEN gz AND stored_codec = 'gzip_corrupt' THEN 'unexpected end of gzip stream'
       WHEN gz AND stored_codec <> 'gzip' THEN 'not in gzip format'
       WHEN header_line IS NULL AND NOT (NOT gz AND starts_with(stored_codec, 'gzip')) THEN 'no lines'
  END AS unreadable_reason,
  CASE WHEN header_line IS NOT NULL AND NOT (NOT gz AND starts_with(stored_codec, 'gzip'))
       THEN string_split(CASE WHEN starts_with(header_line, chr(65279)) THEN substr(header_line, 2)
                              ELSE header_line END, ',')
       ELSE CAST([] AS VARCHAR[]) END AS names
FROM facts
"""

UNREADABLE_DELIVERIES_SQL = f"""
SELECT file_id, file_path FROM ({FILE_FACTS_SQL})
WHERE starts_with(file_path, 'landing/vendor/') AND size_bytes > 0 AND unreadable_reason IS NOT NULL
"""

_READABLE_ROUTED = f"""
SELECT f.*, r.priority, r.expected_headers,
       list_filter(r.expected_headers, lambda h: NOT list_contains(f.names, h)) AS missing,
       list_filter(f.names, lambda h: NOT list_contains(r.expected_headers, h)) AS unexpected
FROM ({FILE_FACTS_SQL}) f JOIN ({ROUTED_OBJECTS_SQL}) ro USING (file_id) JOIN vendor_rules r ON r.priority = ro.priority
WHERE starts_with(f.file_path, 'landing/vendor/') AND f.size_bytes > 0 AND f.unreadable_reason IS NULL
"""

ABSENT_HEADERS_SQL = f"SELECT file_id, priority, missing FROM ({_READABLE_ROUTED}) WHERE len(missing) > 0"

EXTRA_HEADERS_SQL = f"SELECT file_id, priority, unexpected FROM ({_READABLE_ROUTED}) WHERE len(unexpected) > 0"

CODEC_MISMATCH_SQL = f"""
SELECT file_id, expected, found, 'Compression mismatch. Expected: ' || expected || ', Found: ' || found AS message
FROM (
  SELECT l.file_id, coalesce(r.compression, 'none') AS expected,
         CASE WHEN ends_with(l.file_path, '.gz') THEN 'gzip' ELSE 'none' END AS found
  FROM landed_files l JOIN ({ROUTED_OBJECTS_SQL}) ro USING (file_id) JOIN vendor_rules r ON r.priority = ro.priority
  WHERE starts_with(l.file_path, 'landing/vendor/'))
WHERE expected <> found
"""


def _py_list(col: str) -> str:
    return f"'[' || array_to_string(list_transform({col}, lambda x: '''' || x || ''''), ', ') || ']'"


def gate_sql(paths_sql: str, path_col: str, keep: str = "") -> str:
    """First file-level error per requested path (path compared exactly)."""
    return f"""
WITH paths AS ({paths_sql}),
routed AS (
  SELECT p.*, regexp_extract(p.{path_col}, '[^/]*$') AS req_name, r.priority AS rule_priority
  FROM paths p LEFT JOIN (
    SELECT p2.{path_col} AS rp, min(r2.priority) AS priority FROM (SELECT DISTINCT {path_col} FROM paths) p2
    LEFT JOIN vendor_rules r2
      ON regexp_matches(regexp_extract(p2.{path_col}, '[^/]*$'), '^(?:' || r2.file_name_pattern || ')')
    GROUP BY p2.{path_col}) r ON r.rp = p.{path_col}),
joined AS (
  SELECT routed.*, r.expected_headers, coalesce(r.compression, 'none') AS compression,
         f.file_id AS listed_id, f.size_bytes, f.unreadable_reason, f.names,
         list_filter(r.expected_headers, lambda h: NOT list_contains(f.names, h)) AS missing,
         list_filter(f.names, lambda h: NOT list_contains(r.expected_headers, h)) AS unexpected
  FROM routed LEFT JOIN vendor_rules r ON r.priority = routed.rule_priority
  LEFT JOIN ({FILE_FACTS_SQL}) f ON f.file_path = routed.{path_col})
SELECT {keep} {path_col} AS file_path,
  CASE WHEN rule_priority IS NULL THEN 'No matching vendor config for file: ' || req_name
       WHEN listed_id IS NULL THEN 'File does not exist: ' || {path_col}
       WHEN size_bytes = 0 THEN 'File size is 0 bytes'
       WHEN unreadable_reason IS NOT NULL THEN 'Failed to read file: ' || unreadable_reason
       WHEN len(missing) > 0 THEN 'Missing headers: ' || {_py_list('missing')}
       WHEN len(unexpected) > 0 THEN 'Unexpected columns: ' || {_py_list('unexpected')}
       WHEN compression <> CASE WHEN ends_with(req_name, '.gz') THEN 'gzip' ELSE 'none' END
         THEN 'Compression mismatch. Expected: ' || compression || ', Found: '
              || CASE WHEN ends_with(req_name, '.gz') THEN 'gzip' ELSE 'none' END
       ELSE '' END AS errors
FROM joined
"""


PATH_VERDICTS_SQL = gate_sql("SELECT DISTINCT input_path FROM intake_requests", "input_path")

REQUEST_LOG_SQL = gate_sql("SELECT request_id, input_path FROM intake_requests", "input_path", "request_id,")

FOLDER_NAME_CHECK_SQL = """
WITH first_rule AS (
  SELECT vendor, arg_min(file_name_pattern, priority) AS pattern FROM vendor_rules GROUP BY vendor),
files AS (
  SELECT file_id, regexp_extract(file_path, '^landing/vendor/([^/]+)/', 1) AS vendor,
         regexp_extract(file_path, '[^/]*$') AS name FROM landed_files)
SELECT f.file_id, f.vendor,
       CASE WHEN regexp_matches(f.name, '^(?:' || r.pattern || ')') THEN ''
            ELSE 'Invalid file name. Expected pattern: ' || r.pattern END AS error
FROM files f JOIN first_rule r USING (vendor)
"""


def vendor_exception_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level quality of accepted vendor deliveries per landing day and
    vendor: data lines, lines with any exception, and lines carrying each
    kind of message. Lines are reduced per file first, so only one partial
    row per file meets the file listing."""
    v = VendorInputs(spark, tables_dir)
    annotated = v.annotate(v.bound_accepted())
    exc = F.col("exception")

    def lines_with(pattern: str):
        return F.sum(F.when(exc.rlike(pattern), 1).otherwise(0)).cast("bigint")

    per_file = annotated.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.sum(F.when(exc != "", 1).otherwise(0)).cast("bigint").alias("flagged_rows"),
        lines_with(": Invalid date format\\. Expected ").alias("invalid_date_rows"),
        lines_with(": Failed to parse date").alias("absent_date_rows"),
        lines_with("; Duplicate row detected").alias("duplicate_row_rows"),
        lines_with("; Duplicate (?!row detected)[^;]* detected").alias("duplicate_key_rows"),
        lines_with(": Mandatory field is null").alias("mandatory_null_rows"),
    )
    files = v.accepted_zone_files().select(
        "file_id", "vendor", utc_date(F.col("modified_at")).alias("landed_date")
    )
    counts = ["data_rows", "flagged_rows", "invalid_date_rows", "absent_date_rows",
              "duplicate_row_rows", "duplicate_key_rows", "mandatory_null_rows"]
    return files.join(per_file, "file_id", "left").groupBy("landed_date", "vendor").agg(
        F.count(F.lit(1)).alias("files"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def vendor_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header variants each vendor has delivered: per routed vendor and
    distinct header (line 1, byte-order mark dropped, exact text), the files
    carrying it, first and last landing, and whether it equals the rule's
    expected header set (any order). Plain-text reads of gzip bytes carry
    no usable header and are left out."""
    v = VendorInputs(spark, tables_dir)
    m = _zone_manifest(v).where(F.col("non_empty") & F.col("unreadable_reason").isNull() & (F.size("names") > 0))
    routed = fc.with_rule(m, v.rules_df, v.rules, F.col("name")).where(F.col("priority").isNotNull())
    conforms = (F.size(fc.missing_headers(F.col("names"), F.col("expected_headers"))) == 0) & (
        F.size(fc.unexpected_columns(F.col("names"), F.col("expected_headers"))) == 0
    )
    return routed.groupBy("vendor", F.array_join("names", ",").alias("header")).agg(
        F.count(F.lit(1)).alias("files"),
        F.min("modified_at").alias("first_landed_at"),
        F.max("modified_at").alias("last_landed_at"),
        F.bool_and(conforms).alias("conforms"),
    )

REQUEST_LAG_SQL = """
SELECT r.request_id, l.file_id, l.modified_at AS landed_at, r.requested_at,
       (epoch_us(r.requested_at) - epoch_us(l.modified_at)) / 1000000.0 AS lag_seconds,
       epoch_us(r.requested_at) < epoch_us(l.modified_at) AS requested_before_landing
FROM intake_requests r JOIN landed_files l ON l.file_path = r.input_path
"""


# --- checks across deliveries ---------------------------------------------------

#: Columns that together identify a line of each vendor's deliveries.
LINE_KEYS = {
    "payroll": ["emp_id", "period_end"],
    "timesheet": ["emp_id", "work_date"],
    "staff": ["name", "born"],
    "benefits": ["emp_id", "plan_code"],
    "leave": ["emp_id", "starts_at"],
    "badge": ["emp_id", "swiped_at"],
}


def vendor_unknown_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids that vendors name but no employee delivery ever brought,
    with how often and since when."""
    v = VendorInputs(spark, tables_dir)
    named = v.bound_accepted().select("vendor", "file_id", vr.field(F.lit("emp_id")).alias("emp_id"))
    per_file = named.where("emp_id is not null").groupBy("vendor", "emp_id", "file_id").agg(F.count(F.lit(1)).alias("n"))
    known = read_table(spark, tables_dir, "emp_lines").select("emp_id").distinct()
    return (
        per_file.join(known, "emp_id", "left_anti")
        .join(v.landed.select("file_id", "modified_at"), "file_id")
        .groupBy("vendor", "emp_id")
        .agg(
            F.sum("n").alias("line_count"),
            F.count(F.lit(1)).alias("file_count"),
            F.min("modified_at").alias("first_landed_at"),
        )
    )


def vendor_list_key_check(
    spark: SparkSession, tables_dir: str, keys: dict[str, list[str]] = LINE_KEYS
) -> DataFrame:
    """Repeats of a key of several columns within each accepted delivery that
    has them all, such as one employee entered twice for a day."""
    v = VendorInputs(spark, tables_dir)
    listed = [(vendor, columns, "['" + "', '".join(columns) + "']") for vendor, columns in keys.items()]
    table = spark.createDataFrame(listed, "vendor string, key_columns array<string>, written string")
    files = v.accepted_zone_files().drop("key_columns").join(F.broadcast(table), "vendor")
    files = files.where(F.size(F.array_intersect("key_columns", "names")) == F.size(F.array_distinct("key_columns")))
    key = F.transform("key_columns", lambda c: vr.field(c))
    repeated = (
        v.bind(files)
        .groupBy("file_id", key.alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("repeated_keys"), F.sum("n").alias("repeated_lines"))
    )
    found = F.concat(F.lit("Duplicate "), F.col("written"), F.lit(" detected"))
    return files.select("file_id", "written").join(repeated, "file_id", "left").select(
        "file_id",
        F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
        F.coalesce("repeated_lines", F.lit(0)).cast("bigint").alias("repeated_lines"),
        F.when(F.col("repeated_keys") > 0, found).otherwise("").alias("message"),
    )
