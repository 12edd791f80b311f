"""Plan shape and properties checked against brute-force Python versions."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from compare import data_dir
from lakeprep.functions import WHITESPACE, parse_bigint, parse_double
from lakeprep.operators.fields import drop_columns
from lakeprep.plans import jobs
from lakeprep.plans.staging import stage_plain_folder
from lakeprep.session import work_path
from lakeprep.sinks.files import csv_write
from lakeprep.streaming import incremental_ingest
from lakeprep.trips import SOURCE_FILE, TRIP_COLUMNS

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def python_double(text):
    if text is None:
        return None
    t = text.strip(WHITESPACE)
    return float(t) if DECIMAL.fullmatch(t) else None


def python_bigint(text):
    if text is None:
        return None
    t = text.strip(WHITESPACE)
    if not INTEGER.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


TEXTS = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet="0123456789+-.eE ,$\t x", max_size=12),
        st.from_regex(r"\A[ ]?[+-]?[0-9]{1,25}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[ ]?\Z"),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_parsers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_double("t").alias("d"), parse_bigint("t").alias("i")).collect()
    for r in rows:
        want_d = python_double(r["t"])
        if want_d is None or not math.isfinite(want_d):
            assert r["d"] is None or not math.isfinite(want_d), r
        else:
            assert r["d"] == want_d, r
        assert r["i"] == python_bigint(r["t"]), r


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _explain(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


READ_ONLY_JOBS = [
    "fare_totals_by_zone", "fare_totals_by_pickup_month", "top_pickup_zones", "trip_duration_by_zone",
    "approx_distinct_dropoffs", "approx_fare_quantiles", "flatten_dispatch_stops", "dispatches_by_base_day",
    "drop_columns", "apply_mapping", "drop_fields", "select_path", "landing_manifest", "lenient_cast",
    "strip_whitespace", "flatten_values", "is_null_token", "distinct_values", "profile_empty_fields",
    "profile_empty_fields_trips", "grouped_sum", "column_quality_profile", "empty_columns_by_file",
    "late_lines_by_file", "duplicate_lines_by_file", "resent_files", "pickup_key_variants",
    "fare_totals_typed_from_lines", "serving_diff", "rewritten_landing_paths", "resend_differences",
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_no_python_in_plans(spark, job):
    plan = _plan(getattr(jobs, job)(spark, data_dir("sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, (job, marker)


def test_ingest_over_split_files_equals_batch_staging(spark):
    """Streaming the files in two arrivals stages the same lines as the batch job."""
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/trip_lines.parquet")
    landing = work_path(spark, "t-split")
    names = sorted(r[0] for r in lines.select(SOURCE_FILE).distinct().collect())
    first, second = names[: len(names) // 2], names[len(names) // 2 :]
    staged, ckpt, batch = work_path(spark, "t-inc"), work_path(spark, "t-ckpt"), work_path(spark, "t-batch")
    for part, group in (("a", first), ("b", second)):
        rows = lines.where(lines[SOURCE_FILE].isin(group)).select(*TRIP_COLUMNS)
        csv_write(rows.coalesce(1), f"{landing}/tmp-{part}")
        src = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{landing}/tmp-{part}")
        fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        part_file = [s.getPath() for s in fs.listStatus(src) if s.getPath().getName().endswith(".csv")][0]
        fs.rename(part_file, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{landing}/{part}.csv"))
        incremental_ingest(spark, landing, staged, ckpt)
    stage_plain_folder(spark, landing, batch)
    streamed = spark.read.parquet(staged).drop(SOURCE_FILE)
    staged_batch = spark.read.parquet(batch)
    assert streamed.count() == staged_batch.count() == lines.count()
    assert streamed.exceptAll(staged_batch).count() == 0
    assert staged_batch.exceptAll(streamed).count() == 0
