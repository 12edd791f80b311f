"""Folder writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# CSV written so that ``sources.files.csv_scan`` reads back the same values:
# NULL as an unquoted empty cell, '' as "", quotes doubled, cells never trimmed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def clustered_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows by ``keys`` before a partitioned write. The rebalance hint lets
    adaptive execution split skewed keys over several tasks and coalesce small
    ones; without keys the frame is returned as is."""
    return df.hint("rebalance", *keys) if keys else df


def parquet_overwrite(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Replace the folder's content with ``df`` as Parquet."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def parquet_append(
    df: DataFrame,
    path: str,
    partition_keys: Sequence[str] = (),
    compression: str = "snappy",
) -> None:
    """Add ``df``'s rows to a Parquet folder, one sub-folder per distinct value of
    ``partition_keys`` when given.

    With partition keys the rows are first rebalanced by those keys, so each task
    writes few files per partition folder instead of one per (task, value); a
    hot key is split across several tasks by adaptive execution rather than
    landing in one. Read partition values back with an explicit schema to keep
    them as text (``074`` stays ``074``); NULL and '' both come back as NULL.
    """
    writer_df = clustered_by(df, partition_keys)
    writer = writer_df.write.mode("append").option("compression", compression)
    if partition_keys:
        writer = writer.partitionBy(*partition_keys)
    writer.parquet(path)


def single_file_write(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Replace the folder with exactly one Parquet file.

    ``repartition(1)`` rather than ``coalesce(1)``: the upstream work (typically an
    aggregate) stays parallel and only its result is shuffled into the one
    writing task. Meant for small results such as the gold aggregate.
    """
    parquet_overwrite(df.repartition(1), path, compression)


def csv_write(df: DataFrame, path: str, mode: str = "overwrite", empty_as_null: bool = False) -> None:
    """Write header CSV. With ``empty_as_null`` the empty string is written as an
    unquoted empty cell, so it reads back as NULL like a missing value."""
    writer = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if empty_as_null:
        writer = writer.option("emptyValue", "")
    writer.csv(path)
