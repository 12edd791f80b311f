"""Hourly streams over small landing files written here (made-up trips)."""

import datetime
import os

from lakeprep.session import work_path
from lakeprep.streaming import hourly_fares, hourly_fares_watermarked

HEADER = (
    "vendorid,lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,ratecodeid,pulocationid,"
    "dolocationid,passenger_count,trip_distance,fare_amount,extra,mta_tax,tip_amount,tolls_amount,"
    "ehail_fee,improvement_surcharge,total_amount,payment_type,trip_type,congestion_surcharge\n"
)


def _line(pickup: str, fare: str) -> str:
    return f"2,{pickup},{pickup},N,1,74,75,1,1.0,{fare},0,0.5,0,0,,0.3,9,1,1,0\n"


def _write(folder: str, name: str, pickups: list[tuple[str, str]]) -> None:
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    with open(os.path.join(local, name), "w") as f:
        f.write(HEADER + "".join(_line(p, fare) for p, fare in pickups))


FIRST = [("2031-01-01 10:05:00", "1"), ("2031-01-01 10:20:00", "1"), ("2031-01-01 11:10:00", "1"),
         ("2031-01-01 12:30:00", "1"), ("bad time", "5")]
SECOND = [("2031-01-01 10:45:00", "4"), ("2031-01-01 13:40:00", "oops")]


def _hour(h: int) -> datetime.datetime:
    return datetime.datetime(2031, 1, 1, h)


def test_hourly_keeps_late_lines(spark):
    landing, ckpt = work_path(spark, "t-land"), work_path(spark, "t-ckpt")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_hourly LOCATION '{work_path(spark, 't-db')}'")
    table = "t_hourly.fares"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    _write(landing, "a.csv", FIRST)
    hourly_fares(spark, landing, table, ckpt)
    _write(landing, "b.csv", SECOND)
    hourly_fares(spark, landing, table, ckpt)
    got = {r["hour_start"]: (r["lines"], r["total_fare_amount"]) for r in spark.table(table).collect()}
    assert got == {_hour(10): (3, 6.0), _hour(11): (1, 1.0), _hour(12): (1, 1.0), _hour(13): (1, None)}


def test_watermark_closes_hours_and_drops_later_lines(spark):
    landing, out, ckpt = work_path(spark, "t-land"), work_path(spark, "t-out"), work_path(spark, "t-ckpt")
    _write(landing, "a.csv", FIRST)
    hourly_fares_watermarked(spark, landing, out, ckpt, lateness="1 hour")
    _write(landing, "b.csv", SECOND)
    hourly_fares_watermarked(spark, landing, out, ckpt, lateness="1 hour")
    hourly_fares_watermarked(spark, landing, out, ckpt, lateness="1 hour")
    got = {r["hour_start"]: (r["lines"], r["total_fare_amount"]) for r in spark.read.parquet(out).collect()}
    # Hour 10 closed once the watermark passed 11:00, so the 10:45 line of the later
    # file is dropped; hour 12 and 13 stay open (watermark 12:40).
    assert got == {_hour(10): (2, 2.0), _hour(11): (1, 1.0)}
