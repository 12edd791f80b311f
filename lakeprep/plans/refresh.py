"""The daily refresh: landing folder to serving table, in one Spark application.

Steps run synchronously in one session: check that files have landed, stage
(plain or typed), build gold, create the serving table if missing and replace
its rows. A rerun over the same landing folder gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.operators.serving import totals_diff
from lakeprep.plans.gold import build_gold
from lakeprep.plans.staging import stage_plain_folder, stage_typed_null_aware
from lakeprep.session import remove_work_folder, work_path
from lakeprep.sinks.tables import conform, create_serving_table, create_table, table_load_replace
from lakeprep.sources.catalog import infer_and_register
from lakeprep.sources.files import has_files
from lakeprep.trips import GOLD_KEYS, TOTAL_FARE, TRIP_MAPPING

# One row per successful refresh: when, the serving table's size before and
# after, and how many key triples the replace added, removed or changed.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("refreshed_at", T.TimestampNTZType(), True),
        T.StructField("rows_before", T.LongType(), True),
        T.StructField("rows_after", T.LongType(), True),
        T.StructField("added", T.LongType(), True),
        T.StructField("removed", T.LongType(), True),
        T.StructField("changed", T.LongType(), True),
    ]
)


@dataclass(frozen=True)
class LakeLayout:
    """Zone folders of one dataset under a lake root: ``raw/``, ``staging/``,
    ``gold/``. One object yields every path, so the landing check, the transform
    and the load cannot disagree about locations."""

    root: str
    dataset: str

    def _zone(self, zone: str) -> str:
        return f"{self.root.rstrip('/')}/{zone}/{self.dataset}"

    @property
    def raw(self) -> str:
        return self._zone("raw")

    @property
    def staging(self) -> str:
        return self._zone("staging")

    @property
    def gold(self) -> str:
        return self._zone("gold")


def refresh_summary(spark: SparkSession, table: str, gold_path: str) -> DataFrame:
    """One row describing what replacing ``table`` with the gold folder changes:
    rows before and after, and key triples added, removed or changed (totals
    apart by more than 0.005, or NULL on one side only).

    The old rows, the new rows and the per-key diff are tagged and counted in a
    single aggregate, so no one-row frames are joined.
    """
    old = spark.table(table)
    new = conform(spark, spark.read.parquet(gold_path), table)
    diff = totals_diff(old, new, GOLD_KEYS, TOTAL_FARE)
    tags = (
        diff.select(F.col("status").alias("tag"))
        .unionByName(old.select(F.lit("before").alias("tag")))
        .unionByName(new.select(F.lit("after").alias("tag")))
    )
    counted = tags.agg(
        *[F.count_if(F.col("tag") == t).alias(name) for name, t in (
            ("rows_before", "before"), ("rows_after", "after"),
            ("added", "added"), ("removed", "removed"), ("changed", "changed"),
        )]
    )
    return counted.select(F.localtimestamp().alias("refreshed_at"), *HISTORY_SCHEMA.fieldNames()[1:])


def _replace_with_history(spark: SparkSession, gold: str, table: str, history_table: str | None) -> None:
    """Replace-load gold; with a history table, log the refresh after the load."""
    staged = None
    if history_table:
        create_table(spark, history_table, HISTORY_SCHEMA)
        staged = work_path(spark, "refresh-summary")
        refresh_summary(spark, table, gold).write.parquet(staged)
    table_load_replace(spark, gold, table)
    if staged:
        spark.read.schema(HISTORY_SCHEMA).parquet(staged).write.insertInto(history_table)
        remove_work_folder(spark, staged)


def refresh_plain(
    spark: SparkSession,
    layout: LakeLayout,
    table: str,
    glob: str = "*.csv",
    show: bool = True,
    history_table: str | None = None,
    delimiter: str | None = ",",
) -> DataFrame | None:
    """Plain refresh. Returns the serving table's rows, or None when no file
    matching ``glob`` has landed (then nothing is written and the serving table,
    if any, keeps its rows). With ``history_table``, each successful refresh
    appends one ``refresh_summary`` row to it. With ``delimiter`` None, files of
    different layouts may lie in the folder (see ``stage_plain_folder``)."""
    if not has_files(spark, layout.raw, glob):
        return spark.table(table) if spark.catalog.tableExists(table) else None
    stage_plain_folder(spark, layout.raw, layout.staging, glob, delimiter)
    build_gold(spark, layout.staging, layout.gold, show=show)
    create_serving_table(spark, table)
    _replace_with_history(spark, layout.gold, table, history_table)
    return spark.table(table)


def refresh_typed(
    spark: SparkSession,
    layout: LakeLayout,
    database: str,
    prefix: str,
    table: str,
    glob: str = "*.csv",
    show: bool = True,
    history_table: str | None = None,
    delimiter: str = ",",
) -> DataFrame | None:
    """Typed refresh: register the landing folder's inferred schema in the
    catalog, stage through the column mapping with NULL-and-blank pruning
    (replacing staging), build gold with integer keys, and replace-load it into
    the text-keyed serving table (keys become decimal text, ``74`` not ``074``)."""
    if not has_files(spark, layout.raw, glob):
        return spark.table(table) if spark.catalog.tableExists(table) else None
    raw_table = infer_and_register(spark, layout.raw, database, prefix, glob, delimiter)
    stage_typed_null_aware(spark.table(raw_table), TRIP_MAPPING, layout.staging)
    build_gold(spark, layout.staging, layout.gold, show=show)
    create_serving_table(spark, table)
    _replace_with_history(spark, layout.gold, table, history_table)
    return spark.table(table)
