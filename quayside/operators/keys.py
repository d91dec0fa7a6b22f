"""Which columns identify a row: a search over sets of columns, by size.

All sets of one column are tried first, in one job. A set that holds equal
values on two different lines of a file is no key. The sets tried next have
one column more and contain no key, so supersets of keys are never looked at.
The driver sees column names only.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.vendor_rows import field

#: An owner of files and a set of their columns, in binary order.
ColumnSet = tuple[str, tuple[str, ...]]


def minimal_keys(bound: DataFrame, columns: dict[str, list[str]]) -> list[ColumnSet]:
    """The smallest sets of ``columns`` that identify a line in every file of
    their vendor. Lines equal in all fields count as one, nulls are equal.

    ``bound`` holds the lines of all files (vendor, file_id, names, vals). It
    is read once for each size of set.
    """
    keys: list[ColumnSet] = []
    level = [(vendor, (name,)) for vendor, names in columns.items() for name in names]
    while level:
        repeated = repeated_sets(bound, level)
        keys += [s for s in level if s not in repeated]
        level = grown(repeated)
    return keys


def repeated_sets(bound: DataFrame, sets: list[ColumnSet]) -> set[ColumnSet]:
    """Those of ``sets`` that are equal on two different lines of a file."""
    rows = [(i, vendor, list(names)) for i, (vendor, names) in enumerate(sets)]
    wanted = bound.sparkSession.createDataFrame(rows, "set_id int, vendor string, key_columns array<string>")
    # A group with two different lines has two different hashes of lines, so
    # a count of distinct lines, and the shuffle for it, isn't needed.
    line = F.xxhash64(F.to_json("vals"))
    groups = (
        bound.select("vendor", "file_id", "names", "vals", line.alias("line"))
        .join(F.broadcast(wanted), "vendor")
        .groupBy("set_id", "file_id", F.sha2(F.to_json(F.transform("key_columns", field)), 256).alias("key"))
        .agg(F.min("line").alias("least"), F.max("line").alias("greatest"))
    )
    return {sets[r.set_id] for r in groups.where("least < greatest").select("set_id").distinct().collect()}


def grown(repeated: set[ColumnSet]) -> list[ColumnSet]:
    """The sets with one column more whose every part is in ``repeated``."""
    by_start: dict[ColumnSet, list[str]] = {}
    for vendor, names in repeated:
        by_start.setdefault((vendor, names[:-1]), []).append(names[-1])
    wider = [
        (vendor, (*start, *pair)) for (vendor, start), ends in by_start.items() for pair in combinations(sorted(ends), 2)
    ]
    return [(v, names) for v, names in wider if all((v, part) in repeated for part in combinations(names, len(names) - 1))]
