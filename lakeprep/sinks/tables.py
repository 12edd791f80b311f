"""Serving-table definition and loads.

The serving table is a catalog table ``USING parquet``. Loads match columns by
position and cast to the table's types. A replace or merge writes the final rows
to a new version folder beside the table's data and then points the table to it, so
bad input or a write that fails half-way leaves the old rows in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeprep.operators.fields import quote, top
from lakeprep.operators.serving import upsert_rows
from lakeprep.session import remove_work_folder, work_path
from lakeprep.trips import SERVING_SCHEMA

VERSION_MARK = "__version-"


def _version_path(base: str) -> str:
    return f"{base}{VERSION_MARK}{uuid.uuid4().hex[:12]}"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType = SERVING_SCHEMA,
    location: str | None = None,
) -> None:
    """Create the namespace and the table if missing (an existing one is kept).

    Without a ``location`` the table starts in a version folder of its own, so it can be
    created again, empty, after it was dropped. Dropping it leaves its files."""
    database, _, name = table.rpartition(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(table):
        return
    if not location:
        home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
        location = _version_path(f"{home.rstrip('/')}/{name.strip('`')}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def create_serving_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """The serving table: text keys and a double total."""
    create_table(spark, table, SERVING_SCHEMA, location)


def conform(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Match ``df`` to ``table`` by position: the column count must agree, then
    each column is cast to the table column's type and takes its name."""
    target = spark.table(table).schema
    if len(df.columns) != len(target.fields):
        raise ValueError(
            f"{table} has {len(target.fields)} columns but the input has {len(df.columns)}"
        )
    return df.select(
        *[
            top(src).cast(f.dataType).alias(f.name)
            for src, f in zip(df.columns, target.fields)
        ]
    )


def table_load_append(spark: SparkSession, path: str, table: str) -> None:
    """Bulk-load a Parquet folder into an existing table, keeping old rows."""
    rows = conform(spark, spark.read.parquet(path), table)
    rows.write.insertInto(table, overwrite=False)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds the table's files."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"].rstrip("/")


# Version folders that this process wrote, by table, oldest first.
_versions: dict[str, list[str]] = {}


def _replace_from(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Write ``rows`` to a new folder beside the table's and, once it is complete, point
    the table to it. The version before stays for readers that still use it; of older
    ones, those that this process wrote are removed."""
    base = table_location(spark, table).split(VERSION_MARK)[0]
    version = _version_path(base)
    rows.write.parquet(version)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
    spark.catalog.refreshTable(table)
    written = _versions.setdefault(base, [])
    written.append(version)
    while len(written) > 2:
        remove_work_folder(spark, written.pop(0))


def table_load_replace(spark: SparkSession, path: str, table: str) -> None:
    """Replace all rows of ``table`` with a Parquet folder's rows, keeping the table
    definition. A load that fails, at whatever point, leaves the old rows in place."""
    rows = conform(spark, spark.read.parquet(path), table)
    _replace_from(spark, rows, table)


def table_replace(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Replace all rows of ``table`` with ``rows``, creating the table with their columns
    if missing. A write that fails leaves the old rows in place."""
    create_table(spark, table, rows.schema)
    _replace_from(spark, conform(spark, rows, table), table)


def table_upsert(spark: SparkSession, table: str, updates: DataFrame, keys: Sequence[str]) -> None:
    """Merge ``updates`` into ``table`` by ``keys`` (NULL matches NULL): rows of a
    key present in ``updates`` are replaced by the update row, other rows are kept,
    new keys are inserted.

    The updates are staged first (so a streaming micro-batch is computed once),
    then the merged rows become the table's new version.
    """
    updates = conform(spark, updates, table)
    staged_updates = work_path(spark, "upsert-updates")
    updates.write.mode("overwrite").parquet(staged_updates)
    fresh = spark.read.schema(updates.schema).parquet(staged_updates)
    if not fresh.isEmpty():
        merged = upsert_rows(spark.table(table), fresh, keys)
        _replace_from(spark, merged, table)
    remove_work_folder(spark, staged_updates)
