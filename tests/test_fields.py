"""Nested field operators on frames built here."""

from lakeprep.operators.fields import drop_columns, drop_fields, leaves, select_path
from lakeprep.operators.emptiness import distinct_values, flatten_values

import pytest

NESTED = (
    "SELECT 1 AS id, named_struct('a', 'x', 'b', 1) AS s, "
    "array(named_struct('loc', 10L, 'fees', array(named_struct('code', 'A', 'amt', 1.5), named_struct('code', 'B', 'amt', CAST(NULL AS DOUBLE))))) AS stops, "
    "array('  t ', 'T') AS tags "
    "UNION ALL SELECT 2, CAST(NULL AS struct<a:string,b:int>), "
    "array(named_struct('loc', 11L, 'fees', CAST(NULL AS array<struct<code:string,amt:double>>)), CAST(NULL AS struct<loc:bigint,fees:array<struct<code:string,amt:double>>>)), "
    "CAST(NULL AS array<string>) "
    "UNION ALL SELECT 3, named_struct('a', 'y', 'b', 2), CAST(array() AS array<struct<loc:bigint,fees:array<struct<code:string,amt:double>>>>), array()"
)


@pytest.fixture()
def nested(spark):
    return spark.sql(NESTED)


def test_leaves(nested):
    assert [p for p, _ in leaves(nested.schema)] == [
        ("id",), ("s", "a"), ("s", "b"), ("stops", "loc"), ("stops", "fees", "code"), ("stops", "fees", "amt"), ("tags",)
    ]


def test_drop_fields_keeps_nulls_and_lengths(nested):
    out = drop_fields(nested, [("s", "b"), ("stops", "fees", "code")]).orderBy("id").collect()
    assert out[0]["s"].asDict() == {"a": "x"}
    assert out[1]["s"] is None
    assert [f.asDict() for f in out[0]["stops"][0]["fees"]] == [{"amt": 1.5}, {"amt": None}]
    assert out[1]["stops"][0]["fees"] is None
    assert out[1]["stops"][1] is None
    assert out[2]["stops"] == []


def test_drop_all_fields_of_a_struct_removes_it(nested):
    assert drop_fields(nested, [("s", "a"), ("s", "b")]).columns == ["id", "stops", "tags"]


def test_drop_every_column_is_an_error(spark):
    with pytest.raises(ValueError):
        drop_fields(spark.sql("SELECT 1 AS a"), [("a",)])


def test_select_path_through_arrays(nested):
    rows = nested.select(
        "id", select_path(nested, ("stops", "loc"), "locs"), select_path(nested, ("stops", "fees", "amt"), "amts")
    ).orderBy("id").collect()
    assert [r["locs"] for r in rows] == [[10], [11, None], []]
    assert [r["amts"] for r in rows] == [[1.5, None], [], []]


def test_flatten_and_distinct_values(nested):
    items = sorted((r["id"], r["tag"]) for r in flatten_values(nested, "tags", "tag", keep=["id"]).collect())
    assert items == [(1, "  t "), (1, "T"), (2, None)]
    values = sorted(distinct_values(nested, ("tags",)).collect(), key=lambda r: (r["value"] is not None, r["value"] or ""))
    assert [r["value"] for r in values] == [None, "T", "t"]


def test_drop_columns_ignores_case_and_unknown(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS Congestion_Surcharge, 3 AS c")
    assert drop_columns(df, "CONGESTION_SURCHARGE", "nope").columns == ["a", "c"]
