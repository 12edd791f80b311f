"""The empty-field rule on small frames built here, one column at a time."""

import pytest
from pyspark.sql import functions as F

from lakeprep.functions.tokens import NULL_AWARE_NUMERIC_TOKENS, NULL_AWARE_STRING_TOKENS
from lakeprep.operators.emptiness import (
    drop_empty_fields,
    drop_empty_fields_null_aware,
    find_empty_fields,
    profile_empty_fields,
)

# (type of c, values as SQL literals, leaf, empty by the exact rule, empty by the null-aware rule)
TRUTH_TABLE = [
    ("string", ["''", "' '", "'\\t'"], ("c",), True, True),
    ("string", ["''", "'x'"], ("c",), False, False),
    ("string", ["''", "NULL"], ("c",), False, True),
    ("string", ["NULL", "NULL"], ("c",), False, True),
    ("string", [], ("c",), True, True),
    ("bigint", ["0", "0"], ("c",), False, False),
    ("double", ["NULL", "NULL"], ("c",), False, True),
    ("bigint", [], ("c",), True, True),
    ("boolean", ["NULL", "NULL"], ("c",), False, False),
    ("float", ["NULL", "NULL"], ("c",), False, False),
    ("array<string>", ["array('')"], ("c",), False, False),
    ("struct<a:string,b:int>", ["named_struct('a', '', 'b', 1)", "named_struct('a', ' ', 'b', 2)"], ("c", "a"), True, True),
    ("struct<a:string,b:int>", ["named_struct('a', '', 'b', 1)", "NULL"], ("c", "a"), False, True),
    ("array<struct<a:string,b:int>>", ["array(named_struct('a', ' ', 'b', 1))", "array()"], ("c", "a"), True, True),
    ("array<struct<a:string,b:int>>", ["array(named_struct('a', '', 'b', 1))", "NULL"], ("c", "a"), False, True),
    ("array<struct<a:string,b:int>>", ["array(named_struct('a', '', 'b', 1), named_struct('a', 'x', 'b', 2))"], ("c", "a"), False, False),
]


def _frame(spark, dtype, values):
    if not values:
        return spark.createDataFrame([], f"c {dtype}")
    union = " UNION ALL ".join(f"SELECT CAST({v} AS {dtype}) AS c" for v in values)
    return spark.sql(union)


@pytest.mark.parametrize("dtype,values,leaf,exact,null_aware", TRUTH_TABLE)
def test_truth_table(spark, dtype, values, leaf, exact, null_aware):
    df = _frame(spark, dtype, values)
    rows = {tuple(r["path"]): r for r in profile_empty_fields(df).collect()}
    assert rows[leaf]["is_empty"] == exact
    assert rows[leaf]["is_empty_null_aware"] == null_aware


def test_void_column_is_always_empty(spark):
    df = spark.sql("SELECT NULL AS c, 1 AS k")
    _, empty = find_empty_fields(df)
    assert ("c",) in empty


def test_custom_numeric_token_drops_zero_column(spark):
    df = spark.sql("SELECT 1 AS k, CAST(0 AS DOUBLE) AS tolls UNION ALL SELECT 2, 0.0")
    assert drop_empty_fields(df, {""}, {0.0}).columns == ["k"]


def test_struct_left_empty_is_removed_and_rows_unchanged(spark):
    df = spark.sql(
        "SELECT 1 AS k, named_struct('a', ' ', 'b', '') AS s, ' keep ' AS t "
        "UNION ALL SELECT 2, named_struct('a', '', 'b', '\t'), 'x'"
    )
    out = drop_empty_fields(df)
    assert out.columns == ["k", "t"]
    assert sorted(r["t"] for r in out.collect()) == [" keep ", "x"]


def test_two_array_levels(spark):
    df = spark.sql(
        "SELECT 1 AS k, array(named_struct('fees', array(named_struct('code', ' ', 'amt', 1.0)), 'seq', 1)) AS stops "
        "UNION ALL SELECT 2, array(named_struct('fees', CAST(NULL AS array<struct<code:string,amt:double>>), 'seq', 2))"
    )
    exact = {tuple(r["path"]): r["is_empty"] for r in profile_empty_fields(df).collect()}
    null_aware = {tuple(r["path"]): r["is_empty_null_aware"] for r in profile_empty_fields(df).collect()}
    # The NULL fees list stands for one NULL value: not blank by the exact rule.
    assert exact[("stops", "fees", "code")] is False
    assert null_aware[("stops", "fees", "code")] is True
    out = drop_empty_fields_null_aware(df)
    assert out.schema["stops"].dataType.simpleString() == "array<struct<fees:array<struct<amt:double>>,seq:int>>"
    assert [r["k"] for r in out.orderBy("k").collect()] == [1, 2]


def test_field_name_with_a_dot(spark):
    df = spark.sql("SELECT 1 AS k, named_struct('a.b', '', 'c', 'x') AS s")
    out = drop_empty_fields(df)
    assert out.schema["s"].dataType.simpleString() == "struct<c:string>"


def test_zero_rows_returned_unchanged(spark):
    df = spark.createDataFrame([], "a string, b bigint")
    assert drop_empty_fields(df).columns == ["a", "b"]


def test_drop_is_idempotent_and_keeps_row_count(spark, sf_small):
    d = spark.read.parquet(f"{sf_small}/dispatch_log.parquet")
    once = drop_empty_fields(d, NULL_AWARE_STRING_TOKENS, NULL_AWARE_NUMERIC_TOKENS)
    twice = drop_empty_fields(once, NULL_AWARE_STRING_TOKENS, NULL_AWARE_NUMERIC_TOKENS)
    assert once.schema == twice.schema
    assert once.count() == d.count()


def test_dispatch_profile(spark, sf_small):
    d = spark.read.parquet(f"{sf_small}/dispatch_log.parquet")
    rows = profile_empty_fields(d).collect()
    assert len(rows) == 21
    exact = sorted(tuple(r["path"]) for r in rows if r["is_empty"])
    aware = sorted(tuple(r["path"]) for r in rows if r["is_empty_null_aware"])
    assert exact == [("meta", "ingest_note"), ("stops", "memo")]
    assert aware == [("legacy_ref",), ("meta", "ingest_note"), ("stops", "memo"), ("vehicle", "ehail_ref")]


def test_profile_is_one_aggregate(spark, sf_small):
    d = spark.read.parquet(f"{sf_small}/dispatch_log.parquet")
    plan = profile_empty_fields(d)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_values_under_null_struct_are_null(spark):
    df = spark.sql("SELECT named_struct('a', '') AS s UNION ALL SELECT CAST(NULL AS struct<a:string>)")
    rows = {tuple(r["path"]): r for r in profile_empty_fields(df).collect()}
    assert rows[("s", "a")]["is_empty"] is False
    assert rows[("s", "a")]["is_empty_null_aware"] is True
    assert F is not None
