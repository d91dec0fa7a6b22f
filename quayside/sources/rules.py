"""Loading the ordered vendor rule set.

A rule set is an ordered list of rule objects; list position is the rule's
priority (1 first). Rules are configuration written by people; they are read
to the driver and routing holds them in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quayside.functions.text import py_list_repr

REQUIRED_FIELDS = ("vendor", "file_name_pattern", "expected_headers", "primary_key", "mandatory_fields")

RULE_ELEMENT = (
    "struct<vendor:string,file_name_pattern:string,expected_headers:array<string>,"
    "primary_key:string,mandatory_fields:array<string>,"
    "date_columns:array<struct<column:string,format:string>>,compression:string>"
)

class RuleLoadError(RuntimeError):
    """The rule set could not be read, parsed or validated."""


def normalise_rules(rules: DataFrame) -> DataFrame:
    """Fill defaults: no date columns, compression 'none'; keep list order.

    A primary key is one column or a list of them, as an array or as JSON text.
    ``key_columns`` holds its columns; ``primary_key`` is how messages name it.
    """
    key = F.col("primary_key")
    if isinstance(rules.schema["primary_key"].dataType, ArrayType):
        listed, several = key, F.lit(True)
    else:
        several = key.startswith("[")
        listed = F.when(several, F.from_json(key, "array<string>")).otherwise(F.array(key))
    return rules.select(
        F.col("priority").cast("int").alias("priority"),
        F.col("vendor"),
        F.col("file_name_pattern"),
        F.col("expected_headers"),
        F.when(several, py_list_repr(listed)).otherwise(key.cast("string")).alias("primary_key"),
        listed.alias("key_columns"),
        F.col("mandatory_fields"),
        F.coalesce(F.col("date_columns"), F.array().cast("array<struct<column:string,format:string>>")).alias(
            "date_columns"
        ),
        F.transform(
            F.coalesce(F.col("date_columns"), F.array().cast("array<struct<column:string,format:string>>")),
            lambda d: d["column"],
        ).alias("date_column_names"),
        F.coalesce(F.col("compression"), F.lit("none")).alias("compression"),
    )


def collect_rules(rules: DataFrame) -> list[dict]:
    """The rules as plain dicts, in priority order, validated.

    Raises RuleLoadError on an empty set, a repeated or missing priority, a
    missing required field or a Python-only group in a pattern (patterns are
    compiled by :func:`check_patterns`). Date formats may be any text; the
    strict format check reads them when it is used.
    """
    rows = rules.orderBy("priority").collect()
    if not rows:
        raise RuleLoadError("the rule set is empty")
    out = [r.asDict(recursive=True) for r in rows]
    seen = set()
    for r in out:
        p = r["priority"]
        if p is None or p in seen:
            raise RuleLoadError(f"rule priority missing or repeated: {p}")
        seen.add(p)
        for field in REQUIRED_FIELDS:
            if r.get(field) is None or r[field] == "":
                raise RuleLoadError(f"rule {p} has no {field}")
        absent = [c for c in r["key_columns"] if c not in r["expected_headers"]]
        if absent or not r["key_columns"]:
            raise RuleLoadError(f"rule {p} has a primary key {r['primary_key']} with columns it does not expect")
        if "(?P" in r["file_name_pattern"]:
            raise RuleLoadError(f"rule {p} uses a Python-only group in {r['file_name_pattern']!r}")
    return out


def check_patterns(rules: DataFrame) -> None:
    """Compile every file-name pattern with Java's regex engine (the one
    routing uses), so a bad pattern fails the load, not a later job."""
    rules.select(F.expr("'' rlike concat('^(?:', file_name_pattern, ')')")).collect()


def read_rules_table(spark: SparkSession, path: str) -> DataFrame:
    """A rule table stored as Parquet, normalised; fails the whole load on error."""
    try:
        rules = normalise_rules(spark.read.parquet(path))
        collect_rules(rules)
        check_patterns(rules)
        return rules
    except RuleLoadError:
        raise
    except Exception as e:
        raise RuleLoadError(f"Failed to load config from {path}: {e}") from e


def read_rules_json(spark: SparkSession, path: str) -> DataFrame:
    """A JSON list of rule objects; position in the list becomes priority.

    Parsing uses FAILFAST, so malformed JSON fails the load instead of
    silently yielding no rules.
    """
    try:
        text = spark.read.text(path, wholetext=True)
        parsed = text.select(
            F.from_json("value", f"array<{RULE_ELEMENT}>", {"mode": "FAILFAST"}).alias("rules")
        )
        exploded = parsed.select(F.posexplode("rules").alias("pos", "rule")).select(
            (F.col("pos") + 1).alias("priority"), "rule.*"
        )
        rules = normalise_rules(exploded)
        collect_rules(rules)
        check_patterns(rules)
        return rules
    except RuleLoadError:
        raise
    except Exception as e:
        raise RuleLoadError(f"Failed to load config from {path}: {e}") from e
