"""Nested rows as linked flat tables. The rows are made up."""

import pytest

from lakeprep.operators.flatten import flat_tables

SCHEMA = "id long, car struct<fuel: string, size: struct<seats: int>>, stops array<struct<seq: int, fees: array<struct<code: string, amount: double>>>>, tags array<string>"


def test_every_value_has_its_place(spark):
    nested = [
        (1, ("gas", (4,)), [(9, [("a", 1.0), None, ("a", 1.0)]), None, (7, [])], ["x", None, "x"]),
        (2, None, [], None),
        (3, (None, None), [(1, None), (1, [(" ", None)])], []),
    ]
    tables = flat_tables(spark.createDataFrame(nested, SCHEMA), "cars", ["id"])
    assert {name: table.columns for name, table in tables.items()} == {
        "cars": ["id", "car_fuel", "car_size_seats"],
        "stops": ["id", "stop_no", "seq"],
        "fees": ["id", "stop_no", "fee_no", "code", "amount"],
        "tags": ["id", "tag_no", "item"],
    }
    found = {name: sorted(map(tuple, table.collect()), key=str) for name, table in tables.items()}
    assert found["cars"] == [(1, "gas", 4), (2, None, None), (3, None, None)]
    assert found["stops"] == [(1, 1, 9), (1, 2, None), (1, 3, 7), (3, 1, 1), (3, 2, 1)]
    assert found["fees"] == [(1, 1, 1, "a", 1.0), (1, 1, 2, None, None), (1, 1, 3, "a", 1.0), (3, 2, 1, " ", None)]
    assert found["tags"] == [(1, 1, "x"), (1, 2, None), (1, 3, "x")]


def test_columns_that_would_share_a_name_are_refused(spark):
    table = spark.createDataFrame([(1, (2,), 3)], "id long, a struct<b: int>, A_b int")
    with pytest.raises(ValueError, match="share a name"):
        flat_tables(table, "t", ["id"])
