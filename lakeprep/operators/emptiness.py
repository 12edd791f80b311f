"""Finding and removing fields that hold only empty values.

Rule, per leaf (see ``fields.leaves``):

- a struct is never flagged itself; its fields are visited as ``parent.child``;
- an array of structs is entered under the same path; any other array is never
  flagged;
- a NULL-typed leaf is always flagged;
- a string or integral/double leaf is flagged when every value is a null token
  (strings compared after stripping whitespace); a value under a NULL struct or
  NULL list is NULL, and an empty list contributes no value;
- every other type is never flagged.

With zero rows there are no values, so every string and numeric leaf is flagged;
``drop_empty_fields`` therefore returns an empty input unchanged.

The whole profile is ONE aggregate: per leaf a ``count_if`` of rows holding a
non-token value, computed with partial aggregation on every executor, so the
driver receives a single row of counts no matter how large the table is.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.text import WHITESPACE, strip_whitespace
from lakeprep.functions.tokens import (
    EXACT_NUMERIC_TOKENS,
    EXACT_STRING_TOKENS,
    NULL_AWARE_NUMERIC_TOKENS,
    NULL_AWARE_STRING_TOKENS,
    NUMERIC_TYPES,
)
from lakeprep.operators.fields import Path, _field, as_path, drop_fields, leaves, quote, top

RULES = {
    "exact": (EXACT_STRING_TOKENS, EXACT_NUMERIC_TOKENS),
    "null_aware": (NULL_AWARE_STRING_TOKENS, NULL_AWARE_NUMERIC_TOKENS),
}


def _sql_str(text: str) -> str:
    """A Spark SQL string literal; every character is \\u-escaped so control and
    space characters survive the parser."""
    return "'" + "".join(f"\\u{ord(ch):04x}" for ch in text) + "'"


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return _sql_str(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    return repr(value)


def _token_sql(value: str, dtype: T.DataType, string_tokens, numeric_tokens) -> str | None:
    """SQL that is true when ``value`` is a token; never NULL. None when the type
    is never empty."""
    if isinstance(dtype, T.StringType):
        tokens, probe = list(string_tokens), f"btrim({value}, {_sql_str(WHITESPACE)})"
    elif isinstance(dtype, NUMERIC_TYPES):
        tokens, probe = list(numeric_tokens), value
    else:
        return None
    null_is_token = "true" if any(t is None for t in tokens) else "false"
    values = [t for t in tokens if t is not None]
    hit = f"coalesce({probe} IN ({', '.join(_sql_literal(v) for v in values)}), false)" if values else "false"
    return f"CASE WHEN {value} IS NULL THEN {null_is_token} ELSE {hit} END"


def _all_tokens_sql(value: str, dtype: T.DataType, path: Path, leaf_test, null_is_token: str, depth: int = 0) -> str:
    """SQL, per row: true when every value of the leaf at ``path`` below ``value``
    is a token. Empty lists hold no value (vacuously true); NULL structs, lists
    and items stand for one NULL value."""
    if not path:
        return leaf_test(value)
    if isinstance(dtype, T.StructType):
        f = _field(dtype, path[0])
        return _all_tokens_sql(f"{value}.{quote(f.name)}", f.dataType, path[1:], leaf_test, null_is_token, depth)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        item = f"item{depth}"
        inner = _all_tokens_sql(item, dtype.elementType, path, leaf_test, null_is_token, depth + 1)
        return (
            f"CASE WHEN {value} IS NULL THEN {null_is_token} ELSE "
            f"forall({value}, {item} -> CASE WHEN {item} IS NULL THEN {null_is_token} ELSE {inner} END) END"
        )
    raise ValueError(f"cannot walk {path} into {dtype.simpleString()}")


def _leaf_check_sql(df: DataFrame, path: Path, dtype: T.DataType, string_tokens, numeric_tokens) -> str:
    """SQL aggregate counting rows with a non-token value at ``path``, or a
    constant when the type decides alone (NULL type: always empty; other types:
    never)."""
    if isinstance(dtype, T.NullType):
        return "CAST(0 AS BIGINT)"
    if _token_sql("v", dtype, string_tokens, numeric_tokens) is None:
        return "CAST(1 AS BIGINT)"
    tokens = string_tokens if isinstance(dtype, T.StringType) else numeric_tokens
    null_is_token = "true" if any(t is None for t in tokens) else "false"
    f = _field(df.schema, path[0])
    ok = _all_tokens_sql(
        quote(f.name), f.dataType, path[1:],
        lambda v: _token_sql(v, dtype, string_tokens, numeric_tokens), null_is_token,
    )
    return f"count_if(NOT coalesce({ok}, false))"


def empty_field_counts(
    df: DataFrame,
    rules: dict[str, tuple[Iterable, Iterable]],
) -> tuple[DataFrame, list[tuple[Path, T.DataType]]]:
    """One-row frame: ``rows`` plus, per leaf i and rule r, ``r__i`` = the number of
    rows that hold a non-token value (0 means empty). Lazy.

    The checks are rendered as SQL expressions and handed over in one call, so
    building the plan costs the same for 20 leaves or 2,000.
    """
    found = leaves(df.schema)
    exprs = ["count(1) AS rows"]
    for i, (path, dtype) in enumerate(found):
        for rule, (st, nt) in rules.items():
            exprs.append(f"{_leaf_check_sql(df, path, dtype, list(st), list(nt))} AS {rule}__{i}")
    return df.selectExpr(*exprs), found


def profile_empty_fields(
    df: DataFrame,
    string_tokens: Iterable = EXACT_STRING_TOKENS,
    numeric_tokens: Iterable = EXACT_NUMERIC_TOKENS,
    null_aware: bool = True,
) -> DataFrame:
    """Per leaf: ``path`` (array of names), ``data_type``, ``is_empty`` under the
    given tokens and, when ``null_aware``, ``is_empty_null_aware``. One scan."""
    rules = {"given": (string_tokens, numeric_tokens)}
    if null_aware:
        rules["null_aware"] = RULES["null_aware"]
    counts, found = empty_field_counts(df, rules)
    entries = []
    for i, (path, dtype) in enumerate(found):
        parts = [
            f"'path', array({', '.join(_sql_str(p) for p in path)})",
            f"'data_type', {_sql_str(dtype.simpleString())}",
            f"'is_empty', given__{i} = 0",
        ]
        if null_aware:
            parts.append(f"'is_empty_null_aware', null_aware__{i} = 0")
        entries.append(f"named_struct({', '.join(parts)})")
    return counts.selectExpr(f"inline(array({', '.join(entries)}))")


def find_empty_fields(
    df: DataFrame,
    string_tokens: Iterable = EXACT_STRING_TOKENS,
    numeric_tokens: Iterable = EXACT_NUMERIC_TOKENS,
) -> tuple[int, list[Path]]:
    """Run the profile (one job, one result row) and return (row count, empty paths)."""
    counts, found = empty_field_counts(df, {"r": (string_tokens, numeric_tokens)})
    row = counts.first()
    empty = [path for i, (path, _) in enumerate(found) if row[f"r__{i}"] == 0]
    return row["rows"], empty


def drop_empty_fields(
    df: DataFrame,
    string_tokens: Iterable = EXACT_STRING_TOKENS,
    numeric_tokens: Iterable = EXACT_NUMERIC_TOKENS,
) -> DataFrame:
    """Remove every field that holds only tokens; rows are otherwise unchanged.

    The output schema depends on the data, so this runs the profile eagerly (one
    aggregate) and returns a lazy projection. Kept values keep their whitespace.
    An input with zero rows is returned unchanged.
    """
    rows, empty = find_empty_fields(df, string_tokens, numeric_tokens)
    if rows == 0 or not empty:
        return df
    return drop_fields(df, empty)


def drop_empty_fields_null_aware(df: DataFrame) -> DataFrame:
    """``drop_empty_fields`` with NULL counted as empty for strings and numbers."""
    return drop_empty_fields(df, NULL_AWARE_STRING_TOKENS, NULL_AWARE_NUMERIC_TOKENS)


# ---------------------------------------------------------------------------
# Values of a leaf
# ---------------------------------------------------------------------------


def flatten_values(df: DataFrame, col: str | Column, alias: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per list item. An empty list adds no row; a NULL list adds one row
    whose value is NULL. Items are not altered."""
    c = top(col) if isinstance(col, str) else col
    arr_type = df.select(c).schema.fields[0].dataType
    null_list = F.array(F.lit(None).cast(arr_type.elementType))
    return df.select(*[top(k) for k in keep], F.explode(F.coalesce(c, null_list)).alias(alias))


def distinct_values(df: DataFrame, path: Sequence[str] | str, alias: str = "value") -> DataFrame:
    """The distinct values of a leaf: lists flattened (a NULL list is the value
    NULL, an empty list adds nothing), strings stripped, NULL kept as a value.

    Runs as a distributed ``distinct`` (partial + final aggregate); nothing is
    collected.
    """
    from lakeprep.operators.fields import path_values

    p = as_path(path)
    f = _field(df.schema, p[0])
    values, vtype = path_values(top(f.name), f.dataType, p[1:])
    if isinstance(vtype, T.ArrayType):
        frame = flatten_values(df.select(values.alias("_v")), "_v", alias)
        vtype = vtype.elementType
    else:
        frame = df.select(values.alias(alias))
    if isinstance(vtype, T.StringType):
        frame = frame.select(strip_whitespace(top(alias)).alias(alias))
    return frame.distinct()
