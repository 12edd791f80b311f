"""Loads that fail keep the old rows; mismatched headers fail; small edge cases of the reports."""

import pytest
from pyspark.sql import functions as F

from lakeprep.functions.parse import parse_timestamp
from lakeprep.session import unique_name, work_path
from lakeprep.sinks.tables import _replace_from, create_serving_table, table_load_replace, table_upsert
from lakeprep.sources.catalog import infer_and_register

KEYS = ["pulocationid", "trip_type", "payment_type"]
COLUMNS = "pulocationid string, trip_type string, payment_type string, total_fare_amount double"


@pytest.fixture
def serving(spark):
    database = unique_name("safety")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work_path(spark, database)}'")
    create_serving_table(spark, f"{database}.fares")
    spark.createDataFrame([("74", "1", "1", 5.0), (None, None, None, 2.0)], COLUMNS).write.insertInto(f"{database}.fares")
    return f"{database}.fares"


def totals(spark, table):
    return {r[0]: r[3] for r in spark.table(table).collect()}


def test_final_write_that_fails_keeps_the_old_rows(spark, serving):
    broken = spark.range(100).select(
        *(F.col("id").cast("string").alias(k) for k in KEYS),
        F.when(F.col("id") == 99, F.raise_error(F.lit("disk full")).cast("double")).otherwise(1.0).alias("total_fare_amount"),
    )
    with pytest.raises(Exception, match="disk full"):
        _replace_from(spark, broken, serving)
    assert totals(spark, serving) == {"74": 5.0, None: 2.0}


def test_replace_and_merge_after_each_other(spark, serving):
    folder = work_path(spark, "safety-load")
    spark.createDataFrame([("1", "1", "1", 1.0), ("2", "1", "1", 2.0)], COLUMNS).write.parquet(folder)
    table_load_replace(spark, folder, serving)
    assert totals(spark, serving) == {"1": 1.0, "2": 2.0}
    for total in (3.0, 4.0, 5.0):
        table_upsert(spark, serving, spark.createDataFrame([("2", "1", "1", total)], COLUMNS), KEYS)
    assert totals(spark, serving) == {"1": 1.0, "2": 5.0}


def test_registered_table_rejects_another_header_order(spark):
    folder = work_path(spark, "headers")
    spark.createDataFrame([(1, 2)], "x int, y int").coalesce(1).write.option("header", True).csv(folder)
    spark.createDataFrame([(4, 3)], "y int, x int").coalesce(1).write.mode("append").option("header", True).csv(folder)
    table = infer_and_register(spark, folder, unique_name("headers"))
    with pytest.raises(Exception, match="(?i)header"):
        spark.table(table).collect()


def test_datetime_with_a_line_break_is_unreadable(spark):
    rows = spark.createDataFrame([("2031-01-01 00:00:00\n",), ("2031-01-01 00:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp("t")).collect()] == [True, False]


def test_dropped_table_can_be_created_again(spark, serving):
    folder = work_path(spark, "again-load")
    spark.createDataFrame([("1", "1", "1", 1.0)], COLUMNS).write.parquet(folder)
    table_load_replace(spark, folder, serving)
    spark.sql(f"DROP TABLE {serving}")
    create_serving_table(spark, serving)
    assert totals(spark, serving) == {}
    table_load_replace(spark, folder, serving)
    assert totals(spark, serving) == {"1": 1.0}
