"""Files, loads, the refresh and the incremental ingest, on small inputs built here."""

import glob as globlib
import os

import pytest
from pyspark.errors import AnalysisException
from lakeprep.plans.refresh import LakeLayout, refresh_plain
from lakeprep.session import work_path
from lakeprep.sinks.files import parquet_append, parquet_overwrite, single_file_write
from lakeprep.sinks.tables import create_serving_table, table_load_append, table_load_replace, table_upsert
from lakeprep.sources.files import csv_scan, scan_manifest
from lakeprep.streaming import incremental_ingest

# Made-up trip file: junk fares, exponent text, a zero-padded key and NULL keys.
DIRTY = """PULocationID,trip_type,payment_type,fare_amount,congestion_surcharge
7,1,1,10.5,0
7,1,1,4.5,2.75
7,1,1,-3,0
7,1,2,oops,0
7,1,2,1e1,0
007,1,1,2,0
41,,,8.25,
41,,,1.75,
42,2,1,,0
"""

GOLD = {
    ("7", "1", "1"): 12.0,
    ("7", "1", "2"): 10.0,
    ("007", "1", "1"): 2.0,
    ("41", None, None): 10.0,
    ("42", "2", "1"): None,
}


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(_local(folder), exist_ok=True)
    with open(os.path.join(_local(folder), name), "w") as f:
        f.write(text)


def _gold_rows(df):
    return {(r["pulocationid"], r["trip_type"], r["payment_type"]): r["total_fare_amount"] for r in df.collect()}


def test_header_order_mismatch_is_rejected(spark):
    landing = work_path(spark, "t-land")
    _write(landing, "a.csv", "x,y\n1,2\n")
    _write(landing, "b.csv", "y,x\n3,4\n")
    with pytest.raises(Exception):
        csv_scan(spark, landing, glob="*.csv").collect()


def test_manifest_skips_other_names_and_empty_files(spark):
    landing = work_path(spark, "t-land")
    _write(landing, "a.csv", DIRTY)
    _write(landing, "empty.csv", DIRTY.splitlines()[0] + "\n")
    _write(landing, "notes.txt", "x\n")
    _write(landing, "B.CSV", DIRTY)
    rows = {r["file_name"]: r["line_count"] for r in scan_manifest(spark, landing, "*.csv").collect()}
    assert rows == {"a.csv": 9}
    assert scan_manifest(spark, work_path(spark, "missing"), "*.csv").count() == 0


def test_quoted_empty_and_whitespace_survive_csv(spark):
    landing = work_path(spark, "t-land")
    _write(landing, "a.csv", 'a,b,c\n"", 74,"q""u,o"\n,x,\n')
    rows = csv_scan(spark, landing).orderBy("b").collect()
    assert (rows[0]["a"], rows[0]["b"], rows[0]["c"]) == ("", " 74", 'q"u,o')
    assert (rows[1]["a"], rows[1]["c"]) == (None, None)


def test_overwrite_append_and_single_file(spark):
    df = spark.createDataFrame([("074", 1.0), (" 74", 2.0), ("", 3.0), (None, 4.0)], "k string, v double")
    over, app, single = work_path(spark, "t-o"), work_path(spark, "t-a"), work_path(spark, "t-s")
    parquet_overwrite(df, over)
    parquet_overwrite(df, over)
    assert spark.read.parquet(over).count() == 4
    parquet_append(df, app, ["k"])
    parquet_append(df, app, ["k"])
    back = spark.read.schema(df.schema).parquet(app)
    assert sorted((r["k"] is None, r["k"] or "") for r in back.collect()) == sorted(
        [(False, "074"), (False, " 74"), (True, ""), (True, "")] * 2
    )
    single_file_write(df, single)
    single_file_write(df, single)
    assert len(globlib.glob(os.path.join(_local(single), "part-*.parquet"))) == 1


def test_loads_check_and_keep_old_rows(spark):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_serving LOCATION '{work_path(spark, 't-db')}'")
    table = "t_serving.fares"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_serving_table(spark, table)
    old = spark.createDataFrame([("1", "1", "1", 5.0), ("1", "1", "1", 6.0), (None, "2", "1", None)], "a string, b string, c string, d double")
    old.write.insertInto(table)
    gold = work_path(spark, "t-gold")
    spark.createDataFrame([(1, 1, 1, 7.0), (9, None, 2, 1.0)], "a bigint, b bigint, c bigint, d double").write.parquet(gold)
    wrong = work_path(spark, "t-wrong")
    spark.createDataFrame([(1, 7.0)], "a bigint, d double").write.parquet(wrong)
    with pytest.raises(ValueError):
        table_load_replace(spark, wrong, table)
    with pytest.raises(AnalysisException):
        table_load_replace(spark, work_path(spark, "t-missing"), table)
    assert spark.table(table).count() == 3
    table_load_append(spark, gold, table)
    assert spark.table(table).count() == 5
    table_load_replace(spark, gold, table)
    table_load_replace(spark, gold, table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("1", "1", "1", 7.0), ("9", None, "2", 1.0)]
    table_upsert(spark, table, spark.createDataFrame([("9", None, "2", 2.0), ("5", "5", "5", 3.0)], "a string, b string, c string, d double"), ["pulocationid", "trip_type", "payment_type"])
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("1", "1", "1", 7.0), ("5", "5", "5", 3.0), ("9", None, "2", 2.0)]


def test_refresh_is_idempotent_and_stops_without_files(spark):
    layout = LakeLayout(work_path(spark, "t-lake"), "green")
    table = "t_refresh.fares"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_refresh LOCATION '{work_path(spark, 't-db')}'")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    history = "t_refresh.history"
    spark.sql(f"DROP TABLE IF EXISTS {history}")
    assert refresh_plain(spark, layout, table, show=False, history_table=history) is None
    _write(layout.raw, "a.csv", DIRTY)
    first = _gold_rows(refresh_plain(spark, layout, table, show=False, history_table=history))
    second = _gold_rows(refresh_plain(spark, layout, table, show=False, history_table=history))
    assert first == second == GOLD
    logged = sorted(
        (tuple(r[1:]) for r in spark.table(history).orderBy("refreshed_at").collect()), key=lambda t: -t[2]
    )
    assert logged == [(0, 5, 5, 0, 0), (5, 5, 0, 0, 0)]


def test_ingest_survives_restarts(spark):
    landing, staging, ckpt = work_path(spark, "t-land"), work_path(spark, "t-inc"), work_path(spark, "t-ckpt")
    header = "vendorid,lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,ratecodeid,pulocationid,dolocationid,passenger_count,trip_distance,fare_amount,extra,mta_tax,tip_amount,tolls_amount,ehail_fee,improvement_surcharge,total_amount,payment_type,trip_type,congestion_surcharge\n"
    line = "2,2031-01-01 10:00:00,2031-01-01 10:10:00,N,1,74,75,1,1.0,{fare},0,0.5,0,0,,0.3,9,1,1,0\n"
    _write(landing, "a.csv", header + line.format(fare=5) + line.format(fare=5))
    incremental_ingest(spark, landing, staging, ckpt)
    _write(landing, "b.csv", header + line.format(fare=7))
    _write(landing, "c.txt", "not data\n")
    incremental_ingest(spark, landing, staging, ckpt)
    _write(landing, "a.csv", header + line.format(fare=99))
    incremental_ingest(spark, landing, staging, ckpt)
    rows = sorted((r["source_file"], r["fare_amount"]) for r in spark.read.parquet(staging).collect())
    assert rows == [("a.csv", "5"), ("a.csv", "5"), ("b.csv", "7")]


def test_typed_and_plain_refresh_agree_on_clean_files(spark):
    import random

    from lakeprep.plans.refresh import refresh_typed
    from lakeprep.trips import TRIP_COLUMNS

    # Made-up clean trips: integer keys without padding, decimal fares, some NULL keys.
    rnd = random.Random(11)
    lines = [",".join(TRIP_COLUMNS)]
    for i in range(300):
        row = {c: "" for c in TRIP_COLUMNS}
        row.update(
            vendorid=str(rnd.randint(1, 2)),
            lpep_pickup_datetime=f"2031-01-{rnd.randint(1, 28):02d} 10:00:00",
            lpep_dropoff_datetime=f"2031-01-{rnd.randint(1, 28):02d} 11:00:00",
            store_and_fwd_flag="N",
            pulocationid=str(rnd.randint(1, 12)),
            payment_type=str(rnd.randint(1, 3)) if i % 17 else "",
            trip_type=str(rnd.randint(1, 2)) if i % 17 else "",
            fare_amount=f"{rnd.randint(-500, 9000) / 100:.2f}",
            trip_distance="1.5",
        )
        lines.append(",".join(row[c] for c in TRIP_COLUMNS))
    plain_lake = LakeLayout(work_path(spark, "t-plain"), "green")
    typed_lake = LakeLayout(work_path(spark, "t-typed"), "nyc")
    for lake in (plain_lake, typed_lake):
        _write(lake.raw, "trips.csv", "\n".join(lines) + "\n")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_agree LOCATION '{work_path(spark, 't-db')}'")
    for t in ("t_agree.plain", "t_agree.typed"):
        spark.sql(f"DROP TABLE IF EXISTS {t}")
    plain = refresh_plain(spark, plain_lake, "t_agree.plain", show=False)
    typed = refresh_typed(spark, typed_lake, "t_agree_raw", "raw_", "t_agree.typed", show=False)

    def rounded(df):
        rows = [(r[0], r[1], r[2], None if r[3] is None else round(r[3], 2)) for r in df.collect()]
        return sorted(rows, key=lambda t: tuple("" if v is None else str(v) for v in t))

    assert rounded(plain) == rounded(typed)
    assert len(rounded(plain)) > 20


def test_loads_leave_no_staging_folders(spark):
    from lakeprep.session import work_root

    root = work_root(spark) + "/lakeprep"
    local = root[len("file:"):] if root.startswith("file:") else root

    def staged():
        return {n for n in os.listdir(local) if n.startswith(("table-stage-", "upsert-updates-"))}

    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_clean LOCATION '{work_path(spark, 't-db')}'")
    spark.sql("DROP TABLE IF EXISTS t_clean.fares")
    create_serving_table(spark, "t_clean.fares")
    gold = work_path(spark, "t-gold")
    spark.createDataFrame([("1", "1", "1", 7.0)], "a string, b string, c string, d double").write.parquet(gold)
    before = staged()
    table_load_replace(spark, gold, "t_clean.fares")
    table_upsert(spark, "t_clean.fares", spark.read.parquet(gold), ["pulocationid", "trip_type", "payment_type"])
    assert staged() == before
    assert spark.table("t_clean.fares").count() == 1
