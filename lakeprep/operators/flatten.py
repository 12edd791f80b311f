"""Nested tables as linked flat ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.operators.fields import top


def flat_tables(df: DataFrame, name: str, keys: Sequence[str]) -> dict[str, DataFrame]:
    """``df`` as flat tables: ``name`` with one row per row, and for each list, at any depth, a
    table with one row per item.

    Struct fields become columns ``struct_field``. Rows from lists carry ``keys`` and, for each
    list they come from, their position in it from 1, such as ``stop_no`` for ``stops``. An item
    that is no struct is the column ``item``. A NULL item is a row with NULLs; a NULL or empty
    list has no rows. Lists of one name in different places get tables named by their path."""
    tables: dict[str, DataFrame] = {}

    def fields_of(schema: T.StructType, at: Column | None, prefix: str):
        """(name, column, type) of each field that is no struct."""
        for field in schema.fields:
            column = top(field.name) if at is None else at.getField(field.name)
            if isinstance(field.dataType, T.StructType):
                yield from fields_of(field.dataType, column, f"{prefix}{field.name}_")
            else:
                yield f"{prefix}{field.name}", column, field.dataType

    def add(rows: DataFrame, table: str, path: str, links: list[str], fields: list) -> None:
        if table in tables:
            table = path
        columns = [*map(top, links), *(c.alias(n) for n, c, t in fields if n not in links and not isinstance(t, T.ArrayType))]
        flat = rows.select(*columns)
        if len({c.lower() for c in flat.columns}) < len(columns):
            raise ValueError(f"columns of {table} share a name: {', '.join(flat.columns)}")
        tables[table] = flat
        for field, column, dtype in fields:
            if isinstance(dtype, T.ArrayType):
                position = f"{field.removesuffix('s')}_no"
                items = rows.select(*map(top, links), F.posexplode(column).alias("_at", "_item"))
                items = items.select(*map(top, links), (F.col("_at") + 1).alias(position), "_item")
                item = dtype.elementType
                inner = list(fields_of(item, F.col("_item"), "")) if isinstance(item, T.StructType) else [("item", F.col("_item"), item)]
                add(items, field, f"{path}_{field}", [*links, position], inner)

    add(df, name, name, list(keys), list(fields_of(df.schema, None, "")))
    return tables
