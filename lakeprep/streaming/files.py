"""Landing folders as streams of files.

Structured Streaming's file source keeps a log of the files it has read in the
query's checkpoint: each new file is read exactly once, a restart resumes where
the last committed batch ended, and a path that is written again later is not
read a second time. Files are taken oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.sources.files import CSV_READ_OPTIONS
from lakeprep.trips import SOURCE_FILE, TRIP_STRING_SCHEMA


def csv_file_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType = TRIP_STRING_SCHEMA,
    glob: str = "*.csv",
    delimiter: str = ",",
    max_files_per_trigger: int | None = None,
    remember_files_for: str = "36500d",
) -> DataFrame:
    """A stream of the header CSV files landing in ``landing`` (only ``glob``
    names), with an explicit schema and a ``source_file`` column. Headers are
    checked against the schema's names and order.

    ``remember_files_for`` is how long a read path stays in the source's memory of
    seen files. Spark's default (7 days) would let a path rewritten weeks later
    be read again; landing paths are meant to be read once, so the default here
    is effectively forever (one entry per file, kept in the checkpoint anyway).
    """
    reader = (
        spark.readStream.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("sep", delimiter)
        .option("enforceSchema", "false")
        .option("pathGlobFilter", glob)
        .option("maxFileAge", remember_files_for)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(landing).select("*", F.col("_metadata.file_name").alias(SOURCE_FILE))
