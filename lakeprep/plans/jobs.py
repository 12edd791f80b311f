"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes a session and ``tables_dir``, the folder holding
``<name>.parquet`` for the landing tables (``trip_lines``, ``typed_trips``,
``landing_files``, ``dispatch_log``, ``taxi_zones``, ``serving_fares``), and
returns a DataFrame. Jobs that stage data write under the session's shared work
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.parse import parse_double
from lakeprep.functions.text import strip_items
from lakeprep.functions.text import strip_whitespace as strip_text
from lakeprep.functions.tokens import (
    EXACT_STRING_TOKENS,
    NULL_AWARE_STRING_TOKENS,
    is_null_token as null_token,
)
from lakeprep.operators import emptiness, fields, flatten, mapping, quality, serving
from lakeprep.operators.aggregate import grouped_sum as sum_by_keys
from lakeprep.operators.aggregate import preview as preview_rows
from lakeprep.plans import reports, staging
from lakeprep.plans.gold import build_gold as write_gold
from lakeprep.plans.gold import gold_totals, refresh_months_daily
from lakeprep.plans.gold import gold_versions as versions_of_gold
from lakeprep.session import read_table, unique_name, work_path
from lakeprep.sinks.tables import table_replace
from lakeprep.sources.files import landing_manifest as manifest_of
from lakeprep.trips import (
    CHARGES,
    FARE,
    GOLD_KEYS,
    PICKUP,
    PICKUP_ZONE,
    SOURCE_FILE,
    TARGET_TYPES,
    TOTAL_CHARGE,
    TOTAL_FARE,
    TRIP_COLUMNS,
    TRIP_MAPPING,
    string_mapping,
)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_lines")


def _dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dispatch_log")


# ---------------------------------------------------------------------------
# Reports over trip lines
# ---------------------------------------------------------------------------


def fare_totals_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total fare and line count per integer pickup zone, with its name and borough."""
    return reports.fare_totals_by_zone(_lines(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"))


def fare_totals_by_pickup_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total fare and line count per pickup month and raw pickup zone."""
    return reports.fare_totals_by_pickup_month(_lines(spark, tables_dir))


def top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten raw pickup zones with the highest total fare."""
    return reports.top_pickup_zones(_lines(spark, tables_dir), 10)


def trip_duration_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip count, mean and longest minutes per raw pickup zone."""
    return reports.trip_duration_by_zone(_lines(spark, tables_dir))


def approx_distinct_dropoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct dropoff zones per raw pickup zone."""
    return reports.approx_distinct_dropoffs(_lines(spark, tables_dir))


def approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile fare per raw pickup zone."""
    return reports.approx_fare_quantiles(_lines(spark, tables_dir))


def fare_totals_typed_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold with integer keys computed straight from the raw lines."""
    return reports.fare_totals_typed_from_lines(_lines(spark, tables_dir))


def lenient_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct fare text with the value it parses to (NULL if none)."""
    texts = _lines(spark, tables_dir).select(F.col(FARE).alias("fare_text")).distinct()
    return texts.select("fare_text", parse_double("fare_text").alias("fare_value"))


def pickup_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pickup zone texts that type to the same zone as another text."""
    return quality.key_variants(_lines(spark, tables_dir), PICKUP_ZONE, "location_id")


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip column: NULL, blank and unparsable cells, and distinct texts."""
    return quality.column_quality_profile(_lines(spark, tables_dir), TRIP_COLUMNS, TARGET_TYPES)


def empty_columns_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, the trip columns that hold nothing in that file."""
    return quality.empty_columns_by_file(_lines(spark, tables_dir), TRIP_COLUMNS, SOURCE_FILE)


def late_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, late lines and unreadable pickups."""
    return quality.late_lines_by_file(_lines(spark, tables_dir), SOURCE_FILE, PICKUP)


def duplicate_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, distinct lines and extra copies."""
    return quality.duplicate_lines_by_file(_lines(spark, tables_dir), TRIP_COLUMNS, SOURCE_FILE)


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of landed files with the same distinct lines."""
    return quality.matching_files(_lines(spark, tables_dir), TRIP_COLUMNS, SOURCE_FILE)


def charge_gaps_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines whose charges don't add up to their total."""
    return quality.charge_gaps_by_file(_lines(spark, tables_dir), CHARGES, TOTAL_CHARGE, SOURCE_FILE)


def taxis_underway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest number of taxis on the road at the same time, for each day."""
    return reports.taxis_underway(read_table(spark, tables_dir, "trip_lines"))


def zone_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and fares from each pickup zone to each dropoff zone, and back."""
    return reports.zone_flows(_lines(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"))


def resend_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per re-delivered file: both line counts and the lines only one delivery holds."""
    return quality.delivery_differences(_lines(spark, tables_dir), TRIP_COLUMNS, SOURCE_FILE)


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trip_lines without congestion_surcharge (named in another case; an
    unknown name is ignored)."""
    return fields.drop_columns(_lines(spark, tables_dir), "CONGESTION_SURCHARGE", "no_such_column")


def apply_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trip_lines through the 20-column typing map (source_file is unlisted)."""
    return mapping.apply_mapping(_lines(spark, tables_dir), string_mapping())


def grouped_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total fare by the three integer keys of the typed trips."""
    typed = read_table(spark, tables_dir, "typed_trips")
    return sum_by_keys(typed, GOLD_KEYS, FARE, TOTAL_FARE)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prints the gold aggregate's schema and first five rows; returns the rows."""
    gold = work_path(spark, "gold")
    gold_totals(_lines(spark, tables_dir)).write.parquet(gold)
    return preview_rows(spark.read.parquet(gold), GOLD_KEYS, 5)


# ---------------------------------------------------------------------------
# Landing bookkeeping
# ---------------------------------------------------------------------------


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed *.csv files holding data, with size and line count."""
    arrivals = read_table(spark, tables_dir, "landing_files")
    return manifest_of(arrivals, _lines(spark, tables_dir).select(SOURCE_FILE), "*.csv")


def rewritten_landing_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing paths that arrived more than once, and whether they changed."""
    arrivals = read_table(spark, tables_dir, "landing_files")
    per_path = arrivals.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        ((F.min("size_bytes") != F.max("size_bytes")) | (F.min("etag") != F.max("etag"))).alias("changed"),
    )
    return per_path.where(F.col("arrivals") >= 2)


# ---------------------------------------------------------------------------
# Serving
# ---------------------------------------------------------------------------


def serving_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key triples a replace-load of fresh gold would add, remove or change."""
    gold = gold_totals(_lines(spark, tables_dir))
    old = read_table(spark, tables_dir, "serving_fares")
    return serving.totals_diff(old, gold, GOLD_KEYS, TOTAL_FARE)


def refresh_touched_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold by pickup month after a refresh each midnight. Each refresh rewrites only the
    months for which new lines have landed, so a late file doesn't force a full rebuild."""
    lines, arrivals = (read_table(spark, tables_dir, name) for name in ("trip_lines", "landing_files"))
    return refresh_months_daily(spark, lines, arrivals, work_path(spark, "monthly-gold"))


def load_dispatch_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the nested dispatch feed into flat catalog tables (``dispatches``, ``stops``, ``fees``
    and ``tags``), replacing their rows; returns the fees."""
    database = unique_name("dispatch")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work_path(spark, database)}'")
    feed = read_table(spark, tables_dir, "dispatch_log")
    for name, rows in flatten.flat_tables(feed, "dispatches", ["dispatch_id"]).items():
        table_replace(spark, rows, f"{database}.{name}")
    return spark.table(f"{database}.fees")


def gold_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of gold under a daily schedule, written as a catalog table."""
    database = unique_name("history")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work_path(spark, database)}'")
    versions = versions_of_gold(_lines(spark, tables_dir), read_table(spark, tables_dir, "landing_files"))
    table_replace(spark, versions, f"{database}.gold_versions")
    return spark.table(f"{database}.gold_versions")


# ---------------------------------------------------------------------------
# Staging jobs
# ---------------------------------------------------------------------------


def build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage trip_lines as text, then write gold as one Parquet file and print
    a preview; returns the gold read back."""
    stage = work_path(spark, "staging-plain")
    gold = work_path(spark, "gold")
    staging.stage_plain(_lines(spark, tables_dir), stage)
    return write_gold(spark, stage, gold, show=True)


def stage_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips through the mapping and the exact empty-field rule, appended
    to a fresh staging folder; returns the staged rows."""
    dest = work_path(spark, "staging-typed")
    staging.stage_typed(read_table(spark, tables_dir, "typed_trips"), TRIP_MAPPING, dest, mode="append")
    return spark.read.parquet(dest)


def stage_typed_null_aware(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging with NULL and blank counted as empty, replacing staging."""
    dest = work_path(spark, "staging-typed")
    staging.stage_typed_null_aware(read_table(spark, tables_dir, "typed_trips"), TRIP_MAPPING, dest)
    return spark.read.parquet(dest)


def stage_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dispatch feed staged with its all-empty leaves removed."""
    dest = work_path(spark, "staging-dispatch")
    staging.stage_nested(_dispatch(spark, tables_dir), dest)
    return spark.read.parquet(dest)


def stage_plain_without_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain staging that takes each re-delivered content only once."""
    dest = work_path(spark, "staging-plain")
    skipped = work_path(spark, "skipped-copies")
    staging.stage_plain_without_resends(
        _lines(spark, tables_dir), read_table(spark, tables_dir, "landing_files"), dest, skipped
    )
    return spark.read.parquet(dest)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with an unparsable number, as quarantined (clean lines are staged)."""
    good = work_path(spark, "staging-typed")
    bad = work_path(spark, "quarantine")
    staging.quarantine_bad_lines(_lines(spark, tables_dir), good, bad)
    return spark.read.parquet(bad)


# ---------------------------------------------------------------------------
# Nested dispatch feed
# ---------------------------------------------------------------------------


def flatten_dispatch_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dispatch stop with its fee count and total."""
    return reports.flatten_dispatch_stops(_dispatch(spark, tables_dir))


def dispatches_by_base_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatches and quoted fare per base and request day."""
    return reports.dispatches_by_base_day(_dispatch(spark, tables_dir))


def dispatch_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dispatch, the next taxi pickup in its zone and the seconds until then."""
    return reports.dispatch_waits(_dispatch(spark, tables_dir), _lines(spark, tables_dir))


def drop_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dispatch feed without four nested fields."""
    paths = [("vehicle", "ehail_ref"), ("meta", "src_system"), ("stops", "memo"), ("stops", "fees", "code")]
    return fields.drop_fields(_dispatch(spark, tables_dir), paths)


def drop_empty_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dispatch feed without its all-blank fields (NULL is a value)."""
    return emptiness.drop_empty_fields(_dispatch(spark, tables_dir))


def drop_empty_fields_null_aware(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dispatch feed without its all-NULL-or-blank fields."""
    return emptiness.drop_empty_fields_null_aware(_dispatch(spark, tables_dir))


def select_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dispatch: the stop location ids and every fee amount, in order."""
    d = _dispatch(spark, tables_dir)
    return d.select(
        "dispatch_id",
        fields.select_path(d, ("stops", "location_id"), "stop_location_ids"),
        fields.select_path(d, ("stops", "fees", "amount"), "fee_amounts"),
    )


def strip_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dispatch: notes, ingest note and tags stripped at both ends."""
    return _dispatch(spark, tables_dir).select(
        "dispatch_id",
        strip_text("notes").alias("notes"),
        strip_text(F.col("meta.ingest_note")).alias("ingest_note"),
        strip_items("tags").alias("tags"),
    )



def flatten_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag item; a NULL list gives one NULL tag."""
    return emptiness.flatten_values(_dispatch(spark, tables_dir), "tags", "tag", keep=["dispatch_id"])


def is_null_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dispatch: notes and legacy_ref tested against both token sets."""
    return _dispatch(spark, tables_dir).select(
        "dispatch_id",
        null_token("notes", EXACT_STRING_TOKENS).alias("notes_exact"),
        null_token("notes", NULL_AWARE_STRING_TOKENS).alias("notes_null_aware"),
        null_token("legacy_ref", EXACT_STRING_TOKENS).alias("legacy_exact"),
        null_token("legacy_ref", NULL_AWARE_STRING_TOKENS).alias("legacy_null_aware"),
    )


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stripped tag values; a NULL list contributes NULL."""
    return emptiness.distinct_values(_dispatch(spark, tables_dir), ("tags",), "value")


def profile_empty_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dispatch leaf: whether it is empty by the exact and null-aware rules."""
    return emptiness.profile_empty_fields(_dispatch(spark, tables_dir))


def profile_empty_fields_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed trip column: whether it is empty by both rules."""
    prof = emptiness.profile_empty_fields(read_table(spark, tables_dir, "typed_trips"))
    return prof.select(F.col("path")[0].alias("column_name"), "data_type", "is_empty", "is_empty_null_aware")
