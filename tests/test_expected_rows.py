"""Reports and loads over a few built lines (made-up trips) with literal expected rows."""

import datetime
import gzip
import os
import urllib.parse

import pytest
from pyspark.sql import functions as F
from lakeprep.plans.refresh import LakeLayout, refresh_plain, refresh_typed
from lakeprep.plans.staging import stage_plain_without_resends
from lakeprep.session import unique_name, work_path
from lakeprep.sinks import tables
from lakeprep.sources.files import csv_layouts, mixed_csv_scan
from lakeprep.streaming import hourly_fares_watermarked, incremental_gold
from lakeprep.trips import  TRIP_COLUMNS

PICKUP = "2031-01-01 10:00:00"


def trips(spark, rows):
    """Lines from (file, zone, pickup, dropoff, fare); the other columns are '1'."""
    given = ["source_file", "pulocationid", "lpep_pickup_datetime", "lpep_dropoff_datetime", "fare_amount"]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in given))
    return table.select(*(F.col(c) if c in given else F.lit("1").alias(c) for c in TRIP_COLUMNS), "source_file")


@pytest.fixture(scope="module")
def lines(spark):
    return trips(spark, [
        ("a", "74", PICKUP, "2031-01-01 10:30:00", "5"),
        ("a", "74", PICKUP, "2031-01-01 10:30:00", "5"),
        ("a", "074", "2031-02-01 00:00:00", "2031-02-01 00:10:00", "7.5"),
        ("b", "74", PICKUP, "2031-01-01 09:00:00", "junk"),
        ("b", None, "soon", None, "1"),
        ("b", "x", PICKUP, "2031-01-01 11:00:00", None),
    ])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_first_landed_copy_is_staged(spark):
    """Three equal files, two of them landed at the same time, and one of its own."""
    content = {"late": "5", "tie-b": "5", "tie-a": "5", "own": "6"}
    table = trips(spark, [(f, "74", PICKUP, PICKUP, fare) for f, fare in content.items()])
    landed = [("late", 3), ("tie-b", 1), ("tie-a", 1), ("tie-a", 9), ("own", 5)]
    arrivals = spark.createDataFrame([(f, datetime.datetime(2031, 1, day)) for f, day in landed], "file_name string, landed_at timestamp")
    staged, skipped = work_path(spark, "t-staged"), work_path(spark, "t-skipped")
    stage_plain_without_resends(table, arrivals, staged, skipped)
    assert sorted(r[0] for r in spark.read.parquet(staged).select("source_file").collect()) == ["own", "tie-a"]
    assert rows(spark.read.parquet(skipped)) == [("late", "tie-a"), ("tie-b", "tie-a")]


def test_files_are_read_by_their_own_header(spark):
    folder = work_path(spark, "t-mixed").removeprefix("file:")
    os.makedirs(folder)
    files = {
        "a.csv": 'x,y\n1,"2;5"\n"",\n', "b [1].csv": 'Y;X\n2,5;1\n', "c.csv": '"X"|"Z"\n3|4\n', "empty.csv": "", "head.csv": "y,x\n", "note.txt": "x\n9\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    found = mixed_csv_scan(spark, folder, "*.csv").select("x", "y", "z")
    assert rows(found) == sorted([("1", "2;5", None), ("", None, None), ("1", "2,5", None), ("3", None, "4")], key=str)


def test_headers_are_found_without_reading_the_lines(spark):
    folder = work_path(spark, "t-headers").removeprefix("file:")
    os.makedirs(folder)
    files = {"a é+%20.csv": b"X,y\r\n1,2\r\n", "b.csv": b"\xef\xbb\xbfx,y\n3,4\n", "c.csv": b"\nx\n", "d.csv": b"x;y", "e.csv.gz": gzip.compress(b"y;x\n1;2\n" * 9), "f.csv": b""}
    for name, text in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(text)
    spark.sparkContext.setJobGroup("headers", "layouts of landed files")
    found = csv_layouts(spark, folder)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    names = [(layout, [os.path.basename(urllib.parse.unquote(f)) for f in paths]) for layout, paths in found.items()]
    assert names == [((",", ()), ["c.csv"]), ((",", ("x", "y")), ["a é+%20.csv", "b.csv"]), ((";", ("x", "y")), ["d.csv"]), ((";", ("y", "x")), ["e.csv.gz"])]
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("headers")


def land(folder, name, lines, sep=","):
    """Write a CSV file of (zone, pickup, fare)."""
    local = folder.removeprefix("file:")
    os.makedirs(local, exist_ok=True)
    given = ("pulocationid", "lpep_pickup_datetime", "fare_amount")
    body = [sep.join(dict(zip(given, line)).get(c, "1") for c in TRIP_COLUMNS) for line in lines]
    with open(os.path.join(local, name), "w") as f:
        f.write("\n".join([sep.join(TRIP_COLUMNS), *body, ""]))


def test_files_of_one_month_in_separate_runs_are_all_counted(spark):
    landing, out, checkpoint = (work_path(spark, f"t-month-{x}") for x in ("land", "out", "checkpoint"))
    files = {"a.csv": ["2031-01-31 23:10:00", "2031-01-01 10:10:00"], "b.csv": ["2031-01-01 10:50:00", "2031-01-15 08:00:00"], "c.csv": ["2031-04-01 00:00:00"]}
    for name, pickups in files.items():
        land(landing, name, [("74", p, "1") for p in pickups])
        hourly_fares_watermarked(spark, landing, out, checkpoint)
    hourly_fares_watermarked(spark, landing, out, checkpoint)
    hours = {r["hour_start"]: r["lines"] for r in spark.read.parquet(out).collect()}
    assert hours == {datetime.datetime(2031, 1, 1, 10): 2, datetime.datetime(2031, 1, 15, 8): 1, datetime.datetime(2031, 1, 31, 23): 1}


def test_totals_survive_a_failed_batch(spark, monkeypatch):
    landing, checkpoint, database = work_path(spark, "t-gold-land"), work_path(spark, "t-gold-checkpoint"), unique_name("gold")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work_path(spark, database)}'")
    table = f"{database}.fares"
    land(landing, "a.csv", [("74", PICKUP, "1"), ("75", PICKUP, "2")])
    incremental_gold(spark, landing, table, checkpoint)
    land(landing, "b.csv", [("74", PICKUP, "10")])
    replace = tables._replace_from

    def failing(session, merged, name):
        broken = F.when(F.col("pulocationid").isNotNull(), F.raise_error(F.lit("disk full")).cast("double"))
        replace(session, merged.withColumn("total_fare_amount", broken), name)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="disk full"):
        patched.setattr(tables, "_replace_from", failing)
        incremental_gold(spark, landing, table, checkpoint)
    fares = lambda: {r["pulocationid"]: r["total_fare_amount"] for r in spark.table(table).collect()}
    assert fares() == {"74": 1.0, "75": 2.0}
    incremental_gold(spark, landing, table, checkpoint)
    assert fares() == {"74": 11.0, "75": 2.0}


def test_refreshes_read_another_delimiter(spark):
    lake, database = LakeLayout(work_path(spark, "t-lake"), "green"), unique_name("semicolon")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work_path(spark, database)}'")
    land(lake.raw, "a.csv", [("74", PICKUP, "1"), ("74", PICKUP, "2")], sep=";")
    for served in (
        refresh_plain(spark, lake, f"{database}.plain", show=False, delimiter=";"),
        refresh_typed(spark, lake, database, "raw_", f"{database}.typed", show=False, delimiter=";"),
    ):
        assert [(r["pulocationid"], r["total_fare_amount"]) for r in served.collect()] == [("74", 3.0)]
