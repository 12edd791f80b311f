"""Queries without a SQL statement, checked against plain-Python brute force over
the collected rows of the small tables."""

import os

import pytest

from compare import data_dir
from lakeprep.functions import WHITESPACE
from lakeprep.operators.emptiness import profile_empty_fields
from lakeprep.operators.fields import leaves
from lakeprep.plans import jobs

SCALES = ["sf0.01", "odd"]


def _values(obj, dtype, path):
    """Every value of the leaf at ``path`` below ``obj`` (a NULL struct or list
    stands for one NULL value; an empty list gives none)."""
    from pyspark.sql import types as T

    if not path:
        return [obj]
    if obj is None:
        return [None]
    if isinstance(dtype, T.StructType):
        field = next(f for f in dtype.fields if f.name == path[0])
        return _values(obj[field.name], field.dataType, path[1:])
    out = []
    for item in obj:
        out.extend(_values(item, dtype.elementType, path))
    return out


def _is_empty(values, dtype, null_aware):
    from pyspark.sql import types as T

    if isinstance(dtype, T.NullType):
        return True
    if isinstance(dtype, T.StringType):
        return all((v is None and null_aware) or (v is not None and v.strip(WHITESPACE) == "") for v in values)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.DoubleType, T.ShortType, T.ByteType)):
        return all(v is None and null_aware for v in values)
    return False


def _brute_profile(df):
    rows = df.collect()
    out = {}
    for path, dtype in leaves(df.schema):
        top = df.schema[path[0]]
        values = [v for r in rows for v in _values(r[path[0]], top.dataType, path[1:])]
        out[path] = (dtype.simpleString(), _is_empty(values, dtype, False), _is_empty(values, dtype, True))
    return out


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("table", ["dispatch_log", "typed_trips"])
def test_profile_matches_brute_force(spark, scale, table):
    df = spark.read.parquet(os.path.join(data_dir(scale), f"{table}.parquet"))
    got = {
        tuple(r["path"]): (r["data_type"], r["is_empty"], r["is_empty_null_aware"])
        for r in profile_empty_fields(df).collect()
    }
    assert got == _brute_profile(df)


def _paths_of(schema):
    return {p for p, _ in leaves(schema)}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "job,rule",
    [("drop_empty_fields", 1), ("drop_empty_fields_null_aware", 2), ("stage_dispatch", 2)],
)
def test_dispatch_pruning_matches_brute_force(spark, scale, job, rule):
    tables = data_dir(scale)
    source = spark.read.parquet(os.path.join(tables, "dispatch_log.parquet"))
    profile = _brute_profile(source)
    expected = {p for p, flags in profile.items() if not flags[rule]}
    out = getattr(jobs, job)(spark, tables)
    assert _paths_of(out.schema) == expected
    assert out.count() == source.count()
    # Kept values are unchanged (whitespace included), row by row.
    kept = out.collect()
    by_id = {r["dispatch_id"]: r for r in source.collect()}
    for r in kept:
        original = by_id[r["dispatch_id"]]
        assert r["notes"] == original["notes"]
        assert r["tags"] == original["tags"]
        assert r["base_code"] == original["base_code"]


@pytest.mark.parametrize("scale", SCALES)
def test_drop_fields_matches_brute_force(spark, scale):
    tables = data_dir(scale)
    source = {r["dispatch_id"]: r for r in spark.read.parquet(os.path.join(tables, "dispatch_log.parquet")).collect()}
    out = jobs.drop_fields(spark, tables).collect()
    assert len(out) == len(source)
    for r in out:
        s = source[r["dispatch_id"]]
        if s["vehicle"] is None:
            assert r["vehicle"] is None
        else:
            want = s["vehicle"].asDict()
            del want["ehail_ref"]
            assert r["vehicle"].asDict() == want
        assert r["meta"].asDict() == {"ingest_note": s["meta"]["ingest_note"], "schema_rev": s["meta"]["schema_rev"]}
        assert len(r["stops"]) == len(s["stops"])
        for got, stop in zip(r["stops"], s["stops"]):
            if stop is None:
                assert got is None
                continue
            assert (got["seq"], got["location_id"]) == (stop["seq"], stop["location_id"])
            if stop["fees"] is None:
                assert got["fees"] is None
            else:
                assert [None if f is None else f["amount"] for f in got["fees"]] == [
                    None if f is None else f["amount"] for f in stop["fees"]
                ]
        assert (r["app_version"], r["legacy_ref"], r["fare_quote"]) == (s["app_version"], s["legacy_ref"], s["fare_quote"])


@pytest.mark.parametrize("scale", SCALES)
def test_typed_null_aware_staging_matches_brute_force(spark, scale):
    tables = data_dir(scale)
    source = spark.read.parquet(os.path.join(tables, "typed_trips.parquet"))
    profile = _brute_profile(source)
    expected = [f.name for f in source.schema.fields if not profile[(f.name,)][2]]
    out = jobs.stage_typed_null_aware(spark, tables)
    assert out.columns == expected
    assert out.exceptAll(source.select(*expected)).count() == 0
    assert source.select(*expected).exceptAll(out).count() == 0
