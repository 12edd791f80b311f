"""Staging jobs: raw lines or catalog tables to Parquet staging folders."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions.tokens import (
    EXACT_NUMERIC_TOKENS,
    EXACT_STRING_TOKENS,
    NULL_AWARE_NUMERIC_TOKENS,
    NULL_AWARE_STRING_TOKENS,
)
from lakeprep.operators.emptiness import drop_empty_fields
from lakeprep.operators.fields import drop_columns
from lakeprep.operators.mapping import Mapping, apply_mapping
from lakeprep.operators.quality import equal_files, first_bad_column
from lakeprep.sinks.files import clustered_by, parquet_append, parquet_overwrite
from lakeprep.sources.files import csv_scan, mixed_csv_scan
from lakeprep.trips import (
    DROPPED_ON_PLAIN_PATH,
    SOURCE_FILE,
    TARGET_TYPES,
    TRIP_COLUMNS,
    string_mapping,
)


# ---------------------------------------------------------------------------
# Plain path
# ---------------------------------------------------------------------------


def stage_plain(
    lines: DataFrame,
    destination: str,
    drop: Sequence[str] = (DROPPED_ON_PLAIN_PATH, SOURCE_FILE),
) -> None:
    """Write all-text trip lines to staging as Parquet, replacing the folder.

    Every line is kept as often as it occurs, values untouched; only the
    ``drop`` columns go. A single map-only stage: no shuffle.
    """
    parquet_overwrite(drop_columns(lines, *drop), destination)


def stage_plain_folder(
    spark: SparkSession,
    source: str,
    destination: str,
    glob: str = "*.csv",
    delimiter: str | None = ",",
) -> None:
    """The daily plain transform: read every ``glob`` file of the landing folder
    with its header (all text), drop ``congestion_surcharge`` and overwrite staging.

    With a ``delimiter`` all files must share one header; a different one is rejected.
    With None, each file is read by its own header line, which tells its delimiter, column
    order and the case of its names."""
    if delimiter is None:
        lines = mixed_csv_scan(spark, source, glob)
    else:
        lines = csv_scan(spark, source, delimiter=delimiter, glob=glob, with_source_file=False)
    stage_plain(lines, destination, drop=(DROPPED_ON_PLAIN_PATH,))


def copies_to_skip(
    lines: DataFrame,
    arrivals: DataFrame,
    columns: Sequence[str] = TRIP_COLUMNS,
    file_col: str = SOURCE_FILE,
) -> DataFrame:
    """Files whose content equals an earlier-landed file's: (file, copy_of).

    Files with the same distinct lines form a set (see ``operators.quality.equal_files``).
    The one with the smallest earliest ``landed_at`` is kept (files that never landed come
    last, ties by name); every other member is skipped as its copy.
    """
    first = arrivals.groupBy(F.col("file_name").alias(file_col)).agg(F.min("landed_at").alias("_at"))
    members = equal_files(lines, columns, file_col).join(first, file_col, "left")
    order = F.struct(F.col("_at").isNull(), F.col("_at"), F.col(file_col))
    copy_of = F.min_by(file_col, order).over(Window.partitionBy("set"))
    return members.select(file_col, copy_of.alias("copy_of")).where(F.col(file_col) != F.col("copy_of"))


def stage_plain_without_resends(
    lines: DataFrame,
    arrivals: DataFrame,
    destination: str,
    skipped_destination: str,
    columns: Sequence[str] = TRIP_COLUMNS,
    file_col: str = SOURCE_FILE,
) -> None:
    """Plain staging that takes re-delivered content once: among files with
    the same distinct lines only the first to land is staged. The skipped files and the
    file each one copies are written to ``skipped_destination``."""
    skipped = copies_to_skip(lines, arrivals, columns, file_col)
    parquet_overwrite(skipped, skipped_destination)
    skipped_names = lines.sparkSession.read.parquet(skipped_destination).select(file_col)
    kept = lines.join(skipped_names, file_col, "left_anti").select(*lines.columns)
    stage_plain(kept, destination, drop=(DROPPED_ON_PLAIN_PATH,))


# ---------------------------------------------------------------------------
# Typed path
# ---------------------------------------------------------------------------


def stage_typed(
    source: DataFrame,
    mappings: Sequence[Mapping],
    destination: str,
    mode: str = "append",
    string_tokens: Iterable = EXACT_STRING_TOKENS,
    numeric_tokens: Iterable = EXACT_NUMERIC_TOKENS,
    compression: str = "snappy",
    partition_keys: Sequence[str] = (),
) -> None:
    """Typed staging: apply the column mapping, remove fields that hold only null
    tokens (one profiling aggregate), then write Parquet.

    ``mode`` "append" adds files (the catalog job's behaviour); "overwrite"
    replaces the folder (the daily refresh's).
    """
    mapped = apply_mapping(source, mappings)
    pruned = drop_empty_fields(mapped, string_tokens, numeric_tokens)
    if mode == "append":
        parquet_append(pruned, destination, partition_keys, compression)
    elif mode == "overwrite":
        if partition_keys:
            clustered_by(pruned, partition_keys).write.mode("overwrite").option("compression", compression).partitionBy(
                *partition_keys
            ).parquet(destination)
        else:
            parquet_overwrite(pruned, destination, compression)
    else:
        raise ValueError(f"unknown mode {mode!r}")


def stage_typed_null_aware(source: DataFrame, mappings: Sequence[Mapping], destination: str) -> None:
    """Typed staging as the refresh runs it: NULL and blank both count as empty,
    staging is replaced."""
    stage_typed(
        source,
        mappings,
        destination,
        mode="overwrite",
        string_tokens=NULL_AWARE_STRING_TOKENS,
        numeric_tokens=NULL_AWARE_NUMERIC_TOKENS,
    )


def stage_nested(source: DataFrame, destination: str) -> None:
    """Stage a nested feed: profile every leaf in one pass, drop the leaves that
    are NULL or blank throughout (null-aware rule), overwrite Parquet."""
    pruned = drop_empty_fields(source, NULL_AWARE_STRING_TOKENS, NULL_AWARE_NUMERIC_TOKENS)
    parquet_overwrite(pruned, destination)


# ---------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------


def flag_bad_lines(lines: DataFrame, columns: Sequence[str] = TRIP_COLUMNS, targets=TARGET_TYPES) -> DataFrame:
    """``lines`` plus ``bad_column``: the first numeric column (file order) whose
    present value does not parse as its target type, NULL for clean lines."""
    return lines.select("*", first_bad_column(targets, columns).alias("bad_column"))


def quarantine_bad_lines(
    lines: DataFrame,
    staging: str,
    quarantine: str,
    columns: Sequence[str] = TRIP_COLUMNS,
    targets=TARGET_TYPES,
) -> None:
    """Split raw lines: clean lines go to typed staging (the mapping applied),
    lines with an unparsable number go, unchanged and with ``bad_column``, to the
    quarantine folder. Both outputs together hold every input line once.

    Two map-only passes over the input (one per output); no shuffle.
    """
    flagged = flag_bad_lines(lines, columns, targets)
    good = flagged.where(F.col("bad_column").isNull()).drop("bad_column")
    mapping = string_mapping([(c, targets[c]) for c in columns])
    parquet_overwrite(apply_mapping(good, mapping), staging)
    parquet_overwrite(flagged.where(F.col("bad_column").isNotNull()), quarantine)

