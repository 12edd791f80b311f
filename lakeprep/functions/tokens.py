"""Null tokens: values that count as "empty" when deciding whether a field holds data.

A token set is a collection of plain values, optionally including ``None``.
Strings are compared after stripping whitespace at both ends, case-sensitively.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.text import strip_whitespace

# The exact rule: only blank text is empty; NULL is a value like any other and no
# number is empty.
EXACT_STRING_TOKENS: frozenset = frozenset({""})
EXACT_NUMERIC_TOKENS: frozenset = frozenset()

# The null-aware rule: NULL is empty too.
NULL_AWARE_STRING_TOKENS: frozenset = frozenset({"", None})
NULL_AWARE_NUMERIC_TOKENS: frozenset = frozenset({None})

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DoubleType)


def is_null_token(col: Column | str, tokens: Iterable, strip: bool = True) -> Column:
    """True when the value is in ``tokens``; never NULL.

    NULL is a token only when ``None`` is in the set. With ``strip`` the value is
    stripped of whitespace first (use it for strings).
    """
    c = F.col(col) if isinstance(col, str) else col
    tokens = list(tokens)
    null_is_token = any(t is None for t in tokens)
    values = [t for t in tokens if t is not None]
    probe = strip_whitespace(c) if strip else c
    hit = probe.isin(values) if values else F.lit(False)
    return F.when(c.isNull(), F.lit(null_is_token)).otherwise(F.coalesce(hit, F.lit(False)))
