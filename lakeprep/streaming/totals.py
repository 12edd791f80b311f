"""Running totals over a stream of landed files.

The streaming aggregates keep their per-key running totals in the query's
checkpoint (state store), so a restart continues from the last committed batch.
Each micro-batch emits only the keys it changed (``update`` mode) and merges them
into a table by key; replaying a batch after a failure writes the same totals
again, so the merge is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeprep.functions.parse import parse_double, parse_timestamp
from lakeprep.operators.aggregate import grouped_sum
from lakeprep.operators.fields import top
from lakeprep.sinks.tables import create_serving_table, create_table, table_upsert
from lakeprep.streaming.files import csv_file_stream
from lakeprep.trips import FARE, GOLD_KEYS, PICKUP, TOTAL_FARE

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType(), True),
        T.StructField("lines", T.LongType(), True),
        T.StructField(TOTAL_FARE, T.DoubleType(), True),
    ]
)


def _merge_into(spark: SparkSession, table: str, keys: Sequence[str]):
    def merge(batch: DataFrame, _epoch: int) -> None:
        table_upsert(batch.sparkSession, table, batch, keys)
        # batches have a session of their own; the caller's would go on reading the old version
        spark.catalog.refreshTable(table)

    return merge


def _run(query_writer, wait: bool) -> StreamingQuery:
    query = query_writer.trigger(availableNow=True).start()
    if wait:
        query.awaitTermination()
    return query


def incremental_gold(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    glob: str = "*.csv",
    keys: Sequence[str] = GOLD_KEYS,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    delimiter: str = ",",
) -> StreamingQuery:
    """Keep the serving table's fare totals by key current as files land.

    Totals are running sums in the checkpoint; each batch upserts the changed
    key triples (NULL keys match NULL) into ``table``, created if missing.
    """
    create_serving_table(spark, table)
    stream = csv_file_stream(spark, landing, glob=glob, delimiter=delimiter, max_files_per_trigger=max_files_per_trigger)
    totals = grouped_sum(stream, keys, FARE, TOTAL_FARE)
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_into(spark, table, keys))
    )
    return _run(writer, wait)


def hourly_fares(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    glob: str = "*.csv",
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    delimiter: str = ",",
) -> StreamingQuery:
    """Lines and total fare per pickup hour, keeping every late line.

    One-hour tumbling windows over the pickup time (lines with unreadable
    pickups are left out). Without a watermark no window is ever closed, so a
    line that lands months late still updates its hour. Changed hours are merged
    into ``table`` by ``hour_start``.
    """
    create_table(spark, table, HOURLY_SCHEMA)
    stream = csv_file_stream(spark, landing, glob=glob, delimiter=delimiter, max_files_per_trigger=max_files_per_trigger)
    hours = stream.select(parse_timestamp(top(PICKUP)).alias("_pickup"), parse_double(top(FARE)).alias("_fare"))
    totals = (
        hours.where(F.col("_pickup").isNotNull())
        .groupBy(F.window("_pickup", "1 hour"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("_fare").alias(TOTAL_FARE))
        .select(F.col("window.start").alias("hour_start"), "lines", TOTAL_FARE)
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_into(spark, table, ["hour_start"]))
    )
    return _run(writer, wait)


def _epoch_ntz():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def hourly_fares_watermarked(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    lateness: str = "35 days",
    glob: str = "*.csv",
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    delimiter: str = ",",
) -> StreamingQuery:
    """Hourly fare totals that are final: an hour is written once the watermark
    (latest pickup seen minus ``lateness``) has passed its end, and lines for an
    hour that is already closed are dropped. The default lateness covers a monthly
    file, so files of one month may land in separate runs. Appends closed hours to the
    Parquet folder ``output``; state for closed hours is purged, so the state
    stays bounded however long the stream runs.

    Pickup texts carry no zone; they are read as UTC instants so the watermark
    (which needs zoned timestamps) does not depend on the session time zone,
    and ``hour_start`` is written back as TIMESTAMP_NTZ.
    """
    stream = csv_file_stream(spark, landing, glob=glob, delimiter=delimiter, max_files_per_trigger=max_files_per_trigger)
    seconds = F.timestamp_diff("SECOND", _epoch_ntz(), parse_timestamp(top(PICKUP)))
    events = stream.select(F.timestamp_seconds(seconds).alias("event_time"), parse_double(top(FARE)).alias("_fare"))
    totals = (
        events.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("_fare").alias(TOTAL_FARE))
        .select(
            F.timestamp_add("SECOND", F.unix_seconds(F.col("window.start")), _epoch_ntz()).alias("hour_start"),
            "lines",
            TOTAL_FARE,
        )
    )
    writer = (
        totals.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    return _run(writer, wait)
