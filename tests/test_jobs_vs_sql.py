"""Jobs over the landing tables compared with the DuckDB SQL stored beside them."""

import pytest

from compare import data_dir, duckdb_rows
from lakeprep.plans import jobs
from lakeprep.plans import sql

# job name -> name of the SQL statement stating its result
CASES = {
    "fare_totals_by_zone": "fare_totals_by_zone",
    "fare_totals_by_pickup_month": "fare_totals_by_pickup_month",
    "top_pickup_zones": "top_pickup_zones",
    "trip_duration_by_zone": "trip_duration_by_zone",
    "flatten_dispatch_stops": "flatten_dispatch_stops",
    "dispatches_by_base_day": "dispatches_by_base_day",
    "drop_columns": "drop_columns",
    "apply_mapping": "apply_mapping",
    "select_path": "select_path",
    "landing_manifest": "landing_manifest",
    "stage_typed": "typed_trips_rows",
    "build_gold": "gold_fare_totals",
    "lenient_cast": "lenient_cast",
    "strip_whitespace": "strip_whitespace",
    "flatten_values": "flatten_values",
    "is_null_token": "is_null_token",
    "distinct_values": "distinct_values",
    "grouped_sum": "grouped_sum",
    "preview": "preview",
    "quarantine_bad_lines": "quarantine_bad_lines",
    "column_quality_profile": "column_quality_profile",
    "empty_columns_by_file": "empty_columns_by_file",
    "late_lines_by_file": "late_lines_by_file",
    "duplicate_lines_by_file": "duplicate_lines_by_file",
    "resent_files": "resent_files",
    "pickup_key_variants": "pickup_key_variants",
    "fare_totals_typed_from_lines": "fare_totals_typed_from_lines",
    "serving_diff": "serving_diff",
    "stage_plain_without_resends": "stage_plain_without_resends",
    "rewritten_landing_paths": "rewritten_landing_paths",
    "resend_differences": "resend_differences",
    "charge_gaps_by_file": "charge_gaps_by_file",
    "zone_flows": "zone_flows",
    "gold_versions": "gold_versions",
    "refresh_touched_months": "refresh_touched_months",
    "taxis_underway": "taxis_underway",
    "load_dispatch_tables": "load_dispatch_tables",
    "dispatch_waits": "dispatch_waits",
}


def test_approx_distinct_dropoffs_within_bounds(spark):
    tables = data_dir("sf0.01")
    got = {r[0]: r[1] for r in jobs.approx_distinct_dropoffs(spark, tables).collect()}
    _, exact = duckdb_rows(
        "SELECT pulocationid, count(DISTINCT dolocationid) FROM trip_lines GROUP BY pulocationid", tables
    )
    for key, n in exact:
        est = got[key]
        assert abs(est - n) <= max(1, 0.05 * n), (key, est, n)


def test_approx_fare_quantiles_within_rank_bounds(spark):
    tables = data_dir("sf0.01")
    got = {r[0]: r for r in jobs.approx_fare_quantiles(spark, tables).collect()}
    lines = spark.read.parquet(f"{tables}/trip_lines.parquet")
    from lakeprep.functions import parse_double

    fares = lines.select("pulocationid", parse_double("fare_amount").alias("f")).where("f IS NOT NULL").collect()
    by_zone = {}
    for r in fares:
        by_zone.setdefault(r[0], []).append(r[1])
    assert set(by_zone) == set(got)
    for zone, values in by_zone.items():
        values.sort()
        n = len(values)
        assert got[zone]["fares"] == n
        for q, col in ((0.5, "median_fare"), (0.9, "p90_fare")):
            v = got[zone][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (zone, q, v)
