"""Lenient text-to-value parsing.

Landing files deliver every cell as text. These expressions turn text into
numbers and timestamps without ever failing the job: text that does not have
the expected shape becomes NULL. Spark's own cast is more permissive than the
file format (``'1d'`` casts to 1.0, ``'2031-01-02'`` casts to a timestamp), so
every parse also checks the shape by a regular expression.

All of them are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeprep.functions.text import WHITESPACE, strip_whitespace

# Decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Matches -8, 7.5, .5, 5., 1e1, 6.55E-2.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Integer: optional sign and digits. The 64-bit range check is the cast's.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# The file format's datetime text: YYYY-MM-DD HH:MM:SS, nothing more.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _spaced(pattern: str) -> str:
    """``pattern`` with any whitespace around it, up to the very end of the text."""
    return f"^[{WHITESPACE}]*({pattern[1:-1]})[{WHITESPACE}]*\\z"


def _parse_number(c: Column, pattern: str, type_name: str) -> Column:
    """Most cells are plain numbers: one match and the cast. Whitespace is stripped only where
    there is some, and text that is no number never reaches the cast, which is slow to fail."""
    plain = F.when(c.rlike(f"{pattern[:-1]}\\z"), c.try_cast(type_name))
    return plain.when(c.rlike(_spaced(pattern)), strip_whitespace(c).try_cast(type_name))


def parse_double(col: Column | str) -> Column:
    """Text to DOUBLE: a trimmed decimal number (DECIMAL_PATTERN), else NULL,
    never an error."""
    return _parse_number(_c(col), DECIMAL_PATTERN, "double")


def parse_bigint(col: Column | str) -> Column:
    """Text to BIGINT: trimmed sign and digits within 64 bits (INTEGER_PATTERN),
    else NULL. ``074`` and ``' 74'`` give 74; ``1.5`` and
    ``99999999999999999999`` give NULL."""
    return _parse_number(_c(col), INTEGER_PATTERN, "bigint")


def parse_timestamp(col: Column | str) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS`` to TIMESTAMP_NTZ; other text or an invalid
    date or time (Feb 30, 24:00:00) gives NULL. No time zone is applied."""
    c = _c(col)
    return F.when(c.rlike(DATETIME_PATTERN), c.try_cast("timestamp_ntz"))


def clock_seconds(col: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ as written, with its fraction,
    as DECIMAL. No time zone is applied, so differences hold across clock changes."""
    c = _c(col)
    whole = F.unix_date(c.cast("date")).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return whole.cast("decimal(18,0)") + F.extract(F.lit("SECOND"), c)


def parse_as(col: Column | str, target_type: str) -> Column:
    """Parse text into ``target_type`` with the lenient rules above.

    bigint and double use the guarded parsers; other types use ``try_cast``.
    """
    t = target_type.lower()
    if t in ("bigint", "long"):
        return parse_bigint(col)
    if t == "double":
        return parse_double(col)
    if t == "string":
        return _c(col)
    return _c(col).try_cast(t)


def lenient_cast(col: Column | str, target_type: str = "double") -> Column:
    """The cast applied when a text column is summed: junk becomes NULL."""
    return parse_as(col, target_type)


def is_bad_number(col: Column | str, target_type: str) -> Column:
    """True for a cell that is present (not NULL, not blank) yet does not parse."""
    c = _c(col)
    # most cells parse, so blanks are looked for last
    return c.isNotNull() & parse_as(c, target_type).isNull() & (F.coalesce(strip_whitespace(c), F.lit("")) != F.lit(""))
