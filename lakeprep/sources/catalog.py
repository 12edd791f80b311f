"""Catalog sources: reading tables by name and registering inferred schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeprep.sources.files import CSV_READ_OPTIONS


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a table by name (what ``SELECT * FROM table`` returns)."""
    return spark.sql(f"SELECT * FROM {table}")


def _normalise(dtype: T.DataType) -> T.DataType:
    """Crawler types: integers widen to BIGINT, fractional numbers are DOUBLE and
    everything else (dates, timestamps, booleans, text) stays STRING, so datetimes
    are kept exactly as written."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return T.DoubleType()
    return T.StringType()


def catalog_name(prefix: str, folder: str) -> str:
    """``prefix`` + folder name, lower case, hyphens turned into underscores."""
    return (prefix + folder).lower().replace("-", "_")


def infer_schema(
    spark: SparkSession,
    path: str,
    glob: str | None = "*.csv",
    delimiter: str = ",",
) -> T.StructType:
    """Infer a CSV folder's schema the way a crawler reports it (see ``_normalise``).

    Inference is one distributed pass over all files; only the resulting schema
    reaches the driver.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("sep", delimiter)
    reader = reader.option("inferSchema", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    inferred = reader.csv(path).schema
    return T.StructType(
        [T.StructField(f.name.lower(), _normalise(f.dataType), True) for f in inferred.fields]
    )


def infer_and_register(
    spark: SparkSession,
    path: str,
    database: str,
    prefix: str = "",
    glob: str | None = "*.csv",
    delimiter: str = ",",
) -> str:
    """Infer the schema of a folder of CSV files and register it as an external
    table ``database.<prefix><folder>`` over the folder. Re-running replaces the
    table definition (never the files). Reading the table fails if a file's header
    differs in names or order. Returns the qualified table name."""
    schema = infer_schema(spark, path, glob, delimiter)
    database = database.replace("-", "_")
    name = f"{database}.{catalog_name(prefix, posixpath.basename(path.rstrip('/')))}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    options = dict(CSV_READ_OPTIONS, sep=delimiter, enforceSchema="false")
    if glob:
        options["pathGlobFilter"] = glob
    spark.catalog.createTable(name, path=path, source="csv", schema=schema, **options)
    return name


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """One row per column of a table: ordinal (from 1), name and lower-case type."""
    fields = spark.table(table).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")
