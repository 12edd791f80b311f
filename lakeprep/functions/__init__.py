"""Column expressions used by the readers, operators and jobs."""

from lakeprep.functions.parse import (
    is_bad_number,
    lenient_cast,
    parse_as,
    parse_bigint,
    parse_double,
    parse_timestamp,
)
from lakeprep.functions.text import (
    WHITESPACE,
    is_blank,
    is_missing_text,
    strip_items,
    strip_whitespace,
)
from lakeprep.functions.tokens import (
    EXACT_NUMERIC_TOKENS,
    EXACT_STRING_TOKENS,
    NULL_AWARE_NUMERIC_TOKENS,
    NULL_AWARE_STRING_TOKENS,
    is_null_token,
)

__all__ = [
    "WHITESPACE",
    "EXACT_NUMERIC_TOKENS",
    "EXACT_STRING_TOKENS",
    "NULL_AWARE_NUMERIC_TOKENS",
    "NULL_AWARE_STRING_TOKENS",
    "is_bad_number",
    "is_blank",
    "is_missing_text",
    "is_null_token",
    "lenient_cast",
    "parse_as",
    "parse_bigint",
    "parse_double",
    "parse_timestamp",
    "strip_items",
    "strip_whitespace",
]
