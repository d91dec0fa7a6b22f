"""Session-catalog helpers: register zones as external tables, discover a raw
zone's columns and partitions, and resolve a table name to its location.

Registration never moves or copies data; tables point at their zone's
location. Only file-level metadata (headers, first-level folders) is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.csv_tree import (
    file_heads,
    list_files,
    read_csv_tree,
    relative_path,
    split_header,
    with_path_partition,
)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_external(spark: SparkSession, table: str) -> None:
    """Forget an external table. A managed one holds its data, so it is refused."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is not an external table and is left as it is")
        spark.sql(f"DROP TABLE {table}")


def register_parquet_zone(spark: SparkSession, table: str, location: str, partition_columns: Sequence[str] = ()) -> None:
    """(Re)register a Parquet zone and pick up its partition folders."""
    drop_external(spark, table)
    schema = spark.read.parquet(location).schema
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_columns)})" if partition_columns else ""
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet{parts} LOCATION {_literal(location)}")
    # A zone written by the streaming file sink is registered from its commit
    # log (readers then see committed files only) and has no catalog
    # partitions to recover.
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)


def resolve_location(spark: SparkSession, table: str) -> tuple[str, str]:
    """(location, provider) of a catalog table."""
    info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if "Location" not in info:
        raise ValueError(f"table {table} has no storage location")
    return info["Location"], (info.get("Provider") or "parquet").lower()


def scan_location(spark: SparkSession, table: str) -> DataFrame:
    """Resolve a table to its location and scan that location directly.

    A CSV zone is read at any depth, each file bound by its own header, as
    all files that lie there now, with the table's columns; an empty field is
    NULL, quoted or not. A name that the catalog does not know fails.
    """
    location, provider = resolve_location(spark, table)
    if provider == "csv":
        columns = [c.name for c in spark.catalog.listColumns(table)]
        fields = [c for c in columns if c != "partition_0"]
        rows = read_csv_tree(spark, location, columns=fields, keep_empty_strings=False)
        return with_path_partition(rows, location).select(*columns)
    return spark.read.format(provider).load(location)


def discover_csv_zone(spark: SparkSession, root: str) -> DataFrame:
    """Columns of a raw CSV zone and its first-level partition column.

    Returns (column_name, data_type, is_partition, position): the union of
    header names over files with a header, in order of first appearance in
    the earliest file (by modification time, then path), all typed string;
    then ``partition_0``, the first sub-folder below the root.
    """
    files = list_files(spark, root)
    heads = file_heads(spark, files, root).join(files.select("path", "modificationTime"), "path")
    # One row per distinct header with its earliest file: only header texts
    # reach the driver, never the file list.
    ordered = (
        heads.groupBy("header")
        .agg(F.min(F.struct("modificationTime", "path")).alias("first"))
        .orderBy("first")
        .select("header")
        .collect()
    )
    names: list[str] = []
    for row in ordered:
        for n in split_header(row["header"]):
            if n not in names:
                names.append(n)
    rows = [(n, "string", False, i + 1) for i, n in enumerate(names)]
    rows.append(("partition_0", "string", True, len(names) + 1))
    return spark.createDataFrame(rows, "column_name string, data_type string, is_partition boolean, position int")


def first_level_folders(spark: SparkSession, root: str) -> list[str]:
    """Distinct first sub-folders of the files below ``root``."""
    rel = relative_path(F.col("path"), root)
    folders = (
        list_files(spark, root)
        .select(F.when(F.instr(rel, "/") > 0, F.substring_index(rel, "/", 1)).alias("p"))
        .where(F.col("p").isNotNull())
        .distinct()
    )
    return sorted(r["p"] for r in folders.collect())


def register_csv_zone(spark: SparkSession, table: str, root: str, columns: DataFrame) -> None:
    """Register a raw CSV zone as an external table with its discovered
    columns, partitioned by ``partition_0`` with one partition per
    first-level folder."""
    drop_external(spark, table)
    cols = [(r["column_name"], r["data_type"]) for r in columns.orderBy("position").collect()]
    ddl = ", ".join(f"{_quote(n)} {t}" for n, t in cols)
    spark.sql(
        f"CREATE TABLE {table} ({ddl}) USING csv OPTIONS (header 'true') "
        f"PARTITIONED BY (partition_0) LOCATION {_literal(root)}"
    )
    for folder in first_level_folders(spark, root):
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (partition_0={_literal(folder)}) "
            f"LOCATION {_literal(root.rstrip('/') + '/' + folder)}"
        )
