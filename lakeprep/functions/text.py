"""Whitespace handling that matches Python's ``str.strip()``.

``F.trim`` removes only the ASCII space and regex ``\\s`` knows six characters;
landing data carries tabs, no-break and ideographic spaces, so both would leave
"blank" cells looking non-blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (29 of them, U+0009 to U+3000):
# the set str.strip() removes when called without arguments.
WHITESPACE: str = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def strip_whitespace(col: Column | str) -> Column:
    """Strip whitespace from both ends of a string column; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def strip_items(col: Column | str) -> Column:
    """Strip every item of an array of strings; a NULL list or item stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(c, lambda item: strip_whitespace(item))


def is_blank(col: Column | str) -> Column:
    """True when a non-NULL string strips to ''; NULL gives False, never NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(strip_whitespace(c) == F.lit(""), F.lit(False))


def is_missing_text(col: Column | str) -> Column:
    """True when a string is NULL or strips to ''."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | is_blank(c)
