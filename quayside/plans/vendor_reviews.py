"""Reviews across vendor deliveries: current records, the date formats that
senders use, how verdicts change with new rules or between reruns, which columns
make a key, and the employee records that held when a delivery landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.functions.dates import format_of, time_in_format
from quayside.operators import files as fc
from quayside.operators import vendor_rows as vr
from quayside.operators.intervals import covered_points
from quayside.operators.keys import minimal_keys
from quayside.operators.merge import merge_latest
from quayside.operators.timeline import latest_before
from quayside.plans.history import emp_history_job
from quayside.plans.vendor import VendorInputs
from quayside.session import fresh_dir
from quayside.sources.rules import collect_rules
from quayside.sources.tables import read_table

#: Date formats that vendors are known to use; no text matches two of them.
SENT_FORMATS = (
    "yyyy-MM-dd", "yyyy/MM/dd", "yyyy.MM.dd", "dd-MM-yyyy", "dd/MM/yyyy", "dd-MMM-yy", "MMM dd yyyy",
    "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss",
)


def vendor_date_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many values of each date column come in which format (NULL: in
    none of the known ones), so that rules can state the right one."""
    cells = vr.date_cells(VendorInputs(spark, tables_dir).bound_accepted(), keep=("vendor",))
    values = cells.where(F.col("present") & F.col("value").isNotNull())
    return values.groupBy("vendor", "column_name", format_of(F.col("value"), SENT_FORMATS).alias("format")).agg(
        F.count(F.lit(1)).alias("value_count")
    )


# --- current records -------------------------------------------------------------

def keyed_records(bound: DataFrame) -> DataFrame:
    """Data lines under their vendor and primary key, with their values in
    the order of the rule's headers; lines without a key are left out. A key of
    several columns is written as a JSON list."""
    key = vr.key_values()
    several = F.when(F.exists(key, lambda value: value.isNotNull()), F.to_json(key, {"ignoreNullFields": "false"}))
    return bound.select(
        "vendor",
        F.when(F.size("key_columns") == 1, F.get(key, F.lit(0))).otherwise(several).alias("record_key"),
        "modified_at",
        "file_id",
        "line_no",
        F.transform("expected_headers", lambda h: vr.field(h)).alias("field_values"),
    ).where("record_key is not null")


def merge_records(spark: SparkSession, table_path: str, records: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge records into the current table: the line delivered last stays."""
    return merge_latest(
        spark, table_path, records, current,
        keys=("vendor", "record_key"), order=("modified_at", "file_id", "line_no"), payload=("field_values",),
    )


def vendor_current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per vendor and primary key. The older half of the
    accepted deliveries makes the table, into which the newer half is merged."""
    v = VendorInputs(spark, tables_dir)
    files = v.accepted_zone_files().checkpoint()
    landed_at = F.unix_micros("modified_at")
    cut = files.agg(F.percentile_approx(landed_at, 0.5)).first()[0] or 0
    table = fresh_dir(spark, "current_records")
    older = merge_records(spark, f"{table}/1", keyed_records(v.bind(files.where(landed_at <= cut))))
    merged = merge_records(spark, f"{table}/2", keyed_records(v.bind(files.where(landed_at > cut))), older)
    return merged.select("vendor", "record_key", "file_id", "line_no", "field_values")


# --- changed verdicts ------------------------------------------------------------

def changed_verdicts(v: VendorInputs, candidate: DataFrame) -> DataFrame:
    """Vendor files that a candidate rule table would route or judge
    otherwise. Files are read once; no rule in force and no log is touched."""
    judged = v.manifest().where(F.col("file_path").startswith(fc.VENDOR_ZONE))
    facts = judged.columns
    verdicts: list[str] = []
    for age, table in (("old", v.rules_df), ("new", candidate)):
        routed = fc.with_rule(judged, table, collect_rules(table), F.col("name"))
        errors = fc.without_reason(fc.gate_error(F.col("file_path"), F.col("name")))
        judged = routed.select(
            *facts, *verdicts, F.col("priority").alias(f"{age}_priority"), errors.alias(f"{age}_errors")
        )
        verdicts += [f"{age}_priority", f"{age}_errors"]
    alike = F.col("old_priority").eqNullSafe(F.col("new_priority")) & (F.col("old_errors") == F.col("new_errors"))
    return judged.where(~alike).select("file_id", "old_priority", "new_priority", "old_errors", "new_errors")


def vendor_rules_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What would change if patterns had to match whole file names."""
    v = VendorInputs(spark, tables_dir)
    whole_name = F.concat(F.lit("(?:"), F.col("file_name_pattern"), F.lit(r")\z"))
    return changed_verdicts(v, v.rules_df.withColumn("file_name_pattern", whole_name))


def version_verdicts(
    versions: DataFrame, rules_df: DataFrame, rules: list[dict], keep: tuple[str, ...] = ()
) -> DataFrame:
    """(file_path, errors) and the columns to ``keep``: the gate's verdict on
    each given version of a path (version_id, size_bytes, stored_codec, header).
    A removed delivery has no size and does not exist."""
    listing = versions.select(
        F.when(F.col("size_bytes").isNotNull(), F.col("version_id")).alias("file_id"),
        "file_path",
        "size_bytes",
        F.lit(None).cast("timestamp").alias("modified_at"),
        "stored_codec",
        F.col("header").alias("header_line"),
        *[F.col(c).alias(f"kept_{c}") for c in keep],
    )
    facts = fc.file_facts(listing, keep=tuple(f"kept_{c}" for c in keep))
    routed = fc.with_rule(facts, rules_df, rules, F.col("name"))
    errors = fc.without_reason(fc.gate_error(F.col("file_path"), F.col("name")))
    return routed.select("file_path", errors.alias("errors"), *[F.col(f"kept_{c}").alias(c) for c in keep])


def request_verdicts(requests: DataFrame, versions: DataFrame, rules_df: DataFrame) -> DataFrame:
    """The gate's verdict on each request, judged by what its path held when
    the request was made."""
    held = versions.select(
        F.col("file_path").alias("input_path"),
        F.col("written_at").alias("at"),
        F.lit(0).alias("is_request"),
        F.col("version_id").alias("id"),
        F.struct("version_id", "size_bytes", "stored_codec", "header").alias("version"),
    )
    asked = requests.select("input_path", F.col("requested_at").alias("at"), F.lit(1).alias("is_request"),
                            F.col("request_id").alias("id"))
    events = held.unionByName(asked, allowMissingColumns=True)
    found = latest_before(events, "input_path", "at", ("is_request", "id"), "version").where("is_request = 1")
    asked = found.select(
        F.col("input_path").alias("file_path"), "version.*", F.col("at").alias("requested_at"), F.col("id").alias("request_id")
    )
    return version_verdicts(asked, rules_df, collect_rules(rules_df), ("request_id", "requested_at")).withColumnRenamed(
        "file_path", "input_path"
    )


def rerun_verdict_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested paths whose verdict changed between reruns."""
    judged = request_verdicts(
        read_table(spark, tables_dir, "intake_requests"),
        read_table(spark, tables_dir, "path_versions"),
        VendorInputs(spark, tables_dir).rules_df,
    )
    asked = F.struct("requested_at", "request_id")
    per_verdict = judged.groupBy("input_path", "errors").agg(
        F.count(F.lit(1)).alias("n"), F.min(asked).alias("first"), F.max(asked).alias("last")
    )
    # The first change is where the second verdict appears.
    place = F.row_number().over(Window.partitionBy("input_path").orderBy("first"))
    return (
        per_verdict.withColumn("place", place)
        .groupBy("input_path")
        .agg(
            F.sum("n").alias("requests"),
            F.count(F.lit(1)).alias("verdicts"),
            F.min_by("errors", "first").alias("first_errors"),
            F.max_by("errors", "last").alias("last_errors"),
            F.min(F.when(F.col("place") == 2, F.col("first.requested_at"))).alias("changed_at"),
        )
        .where("verdicts > 1")
    )


# --- swipes on leave -------------------------------------------------------------

def badge_swipes_on_leave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Badge swipes made while the same employee was on leave: a sign of wrong
    leave records or of lent badges. Lines whose times are not written in the
    usual format don't count; a leave without an end goes on."""
    bound = VendorInputs(spark, tables_dir).bound_accepted()

    def seconds(column: str, fmt: str) -> Column:
        return F.unix_seconds(time_in_format(vr.field(F.lit(column)), fmt))

    emp_id, ends_at = vr.field(F.lit("emp_id")).alias("emp_id"), vr.field(F.lit("ends_at"))
    leaves = bound.where("vendor = 'leave'").select(
        emp_id,
        seconds("starts_at", "yyyy-MM-dd HH:mm:ss").alias("first"),
        seconds("ends_at", "yyyy-MM-dd HH:mm:ss").alias("last"),
        ends_at.isNull().alias("open"),
    )
    swipes = bound.where("vendor = 'badge'").select(
        "file_id", "line_no", emp_id, seconds("swiped_at", "yyyy-MM-dd'T'HH:mm:ss").alias("at")
    )
    found = covered_points(
        swipes.where("emp_id is not null and at is not null"),
        leaves.where("first is not null and (open or last is not null)"),
        "emp_id",
    )
    return found.select(
        "file_id",
        "line_no",
        "emp_id",
        F.timestamp_seconds("at").alias("swiped_at"),
        F.col("covering").alias("leave_lines"),
        F.timestamp_seconds("since").alias("leave_since"),
    )


# --- keys of deliveries ------------------------------------------------------------

def vendor_key_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest sets of columns that identify a line in every accepted
    delivery of a vendor, so that its rules can name the right key. Columns
    that some delivery lacks are left out."""
    v = VendorInputs(spark, tables_dir)
    files = v.accepted_zone_files().select("vendor", "file_id", "names").checkpoint()
    held = files.select("vendor", "file_id", F.explode(F.array_distinct("names")).alias("name"))
    shared = held.groupBy("vendor", "name").count().join(files.groupBy("vendor").count(), ["vendor", "count"])
    # Accepted deliveries have only columns that the rules name.
    columns = {r.vendor: sorted(r.names) for r in shared.groupBy("vendor").agg(F.collect_set("name").alias("names")).collect()}
    keys = minimal_keys(v.bind(files).checkpoint(), columns)
    return spark.createDataFrame([(vendor, list(names)) for vendor, names in keys], "vendor string, key_columns array<string>")


# --- employees as of a delivery ------------------------------------------------------

def with_employee_as_of(lines: DataFrame, history: DataFrame) -> DataFrame:
    """``lines`` (emp_id, at) with the version, name, birth date and salary of
    the employee that held at the time ``at``, NULL where none did.

    Each id is looked up once per time, whatever its number of lines, and no
    line is paired with all versions of its id.
    """
    record = F.struct("version", "employee_name", "date_of_birth", "salary")
    begun = history.select(
        F.col("employee_id").alias("emp_id"), F.col("valid_from").alias("at"),
        F.lit(0).alias("is_line"), F.col("version").alias("place"), record.alias("record"),
    )
    asked = lines.where("emp_id is not null").select("emp_id", "at").distinct().withColumn("is_line", F.lit(1))
    events = begun.unionByName(asked, allowMissingColumns=True)
    held = latest_before(events, "emp_id", "at", ("is_line", "place"), "record").where("is_line = 1")
    return lines.join(held.select("emp_id", "at", "record"), ["emp_id", "at"], "left").select(*lines.columns, "record.*")


def vendor_employee_asof_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted vendor line of an employee with the record that held when
    the delivery landed. Employee files that land later change nothing."""
    v = VendorInputs(spark, tables_dir)
    bound = v.bind(v.accepted_zone_files().where(F.array_contains("names", "emp_id")))
    lines = bound.select("file_id", "line_no", vr.field(F.lit("emp_id")).alias("emp_id"), F.col("modified_at").alias("at"))
    return with_employee_as_of(lines, emp_history_job(spark, tables_dir)).drop("at")
