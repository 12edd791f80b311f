"""Helpers comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "trip_lines",
    "typed_trips",
    "landing_files",
    "dispatch_log",
    "taxi_zones",
    "serving_fares",
]


def data_dir(scale: str) -> str:
    """``$TEST_DATA_DIR/<scale>``; the variable has no default."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_plain(v) for v in r) for r in cur.fetchall()]


def _plain(v):
    """Normalise nested values: Spark Rows and DuckDB dicts become tuples."""
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_plain(v) for v in r) for r in df.collect()]


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "%.4f" % v if math.isfinite(v) else str(v))
        if isinstance(v, (datetime.date, datetime.datetime)):
            return (1, v.isoformat())
        return (1, repr(v))

    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]]) -> None:
    """Same column names, same multiset of rows (doubles compared with tolerance)."""
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} vs {e_cols}"
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} vs {len(e_rows)}"
    a_sorted = sorted(a_rows, key=_sort_key)
    e_sorted = sorted(e_rows, key=_sort_key)
    for x, y in zip(a_sorted, e_sorted):
        assert _close(x, y), f"rows differ:\n  spark : {x}\n  duckdb: {y}"
