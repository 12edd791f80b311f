"""Grouped totals, previews and top-k.

Grouped sums run as partial (map-side) + final hash aggregates: a hot key such as
a pickup zone holding a tenth of all lines is reduced to one row per task before
the shuffle, so skew does not concentrate rows on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.parse import lenient_cast
from lakeprep.operators.fields import top


def measure_column(df: DataFrame, measure: str | Column) -> Column:
    """A summable column: text is parsed leniently into DOUBLE."""
    if isinstance(measure, Column):
        return measure
    by_lower = {f.name.lower(): f.dataType for f in df.schema.fields}
    dtype = by_lower[measure.lower()]
    if isinstance(dtype, T.StringType):
        return lenient_cast(top(measure), "double")
    return top(measure)


def grouped_sum(
    df: DataFrame,
    keys: Sequence[str],
    measure: str | Column,
    alias: str,
) -> DataFrame:
    """Sum ``measure`` by ``keys``. NULL keys form groups, NULL measures are
    skipped, and a group with no measure gives NULL. No row is filtered."""
    return df.groupBy(*[top(k).alias(k) for k in keys]).agg(F.sum(measure_column(df, measure)).alias(alias))


def sort_keys(keys: Sequence[str], nulls_first: bool = True) -> list[Column]:
    """Ascending orderings by text (code point order) with explicit NULL order."""
    return [top(k).asc_nulls_first() if nulls_first else top(k).asc_nulls_last() for k in keys]


def preview(df: DataFrame, keys: Sequence[str], n: int = 5, show: bool = True) -> DataFrame:
    """The first ``n`` rows by ``keys`` (ascending, NULL first). Prints the schema
    and the rows untruncated when ``show``. Planned as a take-ordered (no full
    sort)."""
    head = df.orderBy(*sort_keys(keys)).limit(n)
    if show:
        head.printSchema()
        head.show(n, truncate=False)
    return head


def top_n(
    df: DataFrame,
    value: str,
    n: int,
    tie_keys: Sequence[str],
    rank_col: str = "rank",
) -> DataFrame:
    """The ``n`` rows with the highest ``value``, ties broken by ``tie_keys``
    ascending (NULL last), numbered 1..n in ``rank_col``.

    ``orderBy().limit()`` plans as a per-partition top-n plus one merge of n rows
    per partition; only those n rows reach the numbering window.
    """
    order = [top(value).desc_nulls_last()] + [top(k).asc_nulls_last() for k in tie_keys]
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias(rank_col), *[top(c) for c in df.columns])
