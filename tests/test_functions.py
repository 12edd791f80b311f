"""Scalar expressions: lenient parsing, whitespace, tokens."""

from pyspark.sql import functions as F

from lakeprep.functions import (
    WHITESPACE,
    is_null_token,
    parse_bigint,
    parse_double,
    parse_timestamp,
    strip_whitespace,
)
from lakeprep.functions.parse import is_bad_number


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_whitespace_is_pythons():
    assert len(WHITESPACE) == 29
    assert WHITESPACE.strip() == ""
    assert "\u3000" in WHITESPACE and "\u200b" not in WHITESPACE


def test_cells_that_are_no_numbers(spark):
    fine = [None, "", " 　", "5", " -5\n", "074"]
    cells = spark.createDataFrame([(c,) for c in [*fine, "5\x01", "\x015", "1d", "0x1p3", "NaN", "5 5", "٥"]], "c string")  # made up for the test
    for kind in ("bigint", "double"):
        assert [r[0] for r in cells.select(is_bad_number("c", kind)).collect()] == [False] * len(fine) + [True] * 7


def test_parse_double(spark):
    cases = {
        "-8": -8.0, "7.5": 7.5, " 7.5 ": 7.5, "1e1": 10.0, "6.55E-2": 0.0655, ".5": 0.5, "5.": 5.0,
        "oops": None, "N/A": None, "12,50": None, "$9.50": None, "--": None, "": None, "1d": None,
        "NaN": None, "Infinity": None, None: None,
    }
    for text, value in cases.items():
        assert _one(spark, parse_double, text) == value, text


def test_parse_bigint(spark):
    cases = {"74": 74, "074": 74, " 74": 74, "+74": 74, "-3": -3, "1.5": None, "99999999999999999999": None,
             "9223372036854775807": 9223372036854775807, "x": None, "": None, None: None}
    for text, value in cases.items():
        assert _one(spark, parse_bigint, text) == value, text


def test_parse_timestamp(spark):
    import datetime

    assert _one(spark, parse_timestamp, "2031-02-03 10:00:00") == datetime.datetime(2031, 2, 3, 10, 0)
    for bad in ["2031-02-30 10:00:00", "2031-02-03 24:00:00", "2031-02-03", "2031-02-03T10:00:00", " 2031-02-03 10:00:00", None]:
        assert _one(spark, parse_timestamp, bad) is None, bad


def test_strip_whitespace(spark):
    # Made-up text with a no-break space, an ideographic space and an inner tab.
    assert _one(spark, strip_whitespace, "\u00a0 a\tb \u3000\n") == "a\tb"
    assert _one(spark, strip_whitespace, None) is None


def test_null_token_is_never_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("x",)], "v string")
    rows = df.select(
        is_null_token("v", {""}).alias("exact"), is_null_token("v", {"", None}).alias("aware")
    ).collect()
    assert [(r["exact"], r["aware"]) for r in rows] == [(False, True), (True, True), (True, True), (False, False)]
