"""Incremental staging: each newly landed file is staged exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeprep.operators.fields import drop_columns
from lakeprep.streaming.files import csv_file_stream
from lakeprep.trips import DROPPED_ON_PLAIN_PATH, TRIP_STRING_SCHEMA


def incremental_ingest(
    spark: SparkSession,
    landing: str,
    staging: str,
    checkpoint: str,
    schema: T.StructType = TRIP_STRING_SCHEMA,
    glob: str = "*.csv",
    drop: Sequence[str] = (DROPPED_ON_PLAIN_PATH,),
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    delimiter: str = ",",
) -> StreamingQuery:
    """Stage every file that landed since the last run, then stop.

    Runs with an ``availableNow`` trigger, so a scheduler can call it as a batch
    job: the checkpoint remembers which files were staged, and the Parquet sink's
    commit log makes each batch's output visible exactly once, so stopping and
    restarting never duplicates or loses lines. Write to a staging folder of its
    own (not the full-refresh staging folder): readers must go through the
    sink's commit log.
    """
    lines = csv_file_stream(spark, landing, schema, glob, delimiter, max_files_per_trigger)
    stream = drop_columns(lines, *drop)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(staging)
    )
    if wait:
        query.awaitTermination()
    return query
