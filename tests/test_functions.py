"""Boundary cases of the column functions, on small rows built here."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import parsing, periods
from ledgerline.functions.text import name_key, standardize_county_name, strip_ws, title_case


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_strip_removes_unicode_whitespace_only_at_ends(spark):
    out = one(spark, strip_ws, ["  a b\t", " x ", None, "\u001cy", "in ner"])
    assert out == ["a b", "x", None, "y", "in ner"]


def test_name_key(spark):
    assert one(spark, name_key, [" Mclennan\t", None]) == ["MCLENNAN", None]


def test_title_case_runs_of_letters(spark):
    assert one(spark, title_case, ["MCLENNAN", "de witt", "o'brien-x2y", None]) == [
        "Mclennan", "De Witt", "O'Brien-X2Y", None,
    ]


def test_standardize_county_name(spark):
    raw = ["  MCDARROW ", "Mcdarrow", "State Total¹", "Matagorda1", "Matagorda¹", "Area 0-1", "Mc"]
    assert one(spark, standardize_county_name, raw) == [
        "McDarrow", "McDarrow", "State Total", "Matagorda", "Matagorda", "Area 0-1", "Mc",
    ]


def test_parse_count(spark):
    raw = ["13,228", "200.0", "ABC", "1.5", "", " -3 ", "N/A", "<10", None]
    out = [(r["value"], r["error"]) for r in one(spark, parsing.parse_count, raw)]
    assert out == [
        (13228, False), (200, False), (None, False), (None, True), (None, False), (-3, False),
        (None, False), (None, False), (None, False),
    ]


def test_parse_money_half_even_and_errors(spark):
    raw = ["2.665", "50", "$1,234.565", "n/a", "", "22368395.01"]
    out = [(r["value"], r["error"]) for r in one(spark, parsing.parse_money, raw)]
    assert out == [
        (Decimal("2.66"), False), (Decimal("50.00"), False), (Decimal("1234.56"), False),
        (None, True), (None, False), (Decimal("22368395.01"), False),
    ]


def test_parse_float_rejects_nan_and_infinity(spark):
    assert one(spark, parsing.parse_float, ["$384.43", "nan", "inf", "1e3", "", "1d"]) == [
        384.43, None, None, 1000.0, None, None,
    ]


def test_parse_percent(spark):
    raw = ["38.47%", "0.3847", "38.47", "#DIV/0!", "", "150%", "n/a", "1", "-0.1"]
    out = [(r["value"], r["error"]) for r in one(spark, parsing.parse_percent, raw)]
    assert out[0][0] == pytest.approx(0.3847) and out[0][1] is None
    assert out[1:] == [
        (0.3847, None), (None, "ambiguous"), (None, "invalid"), (None, None), (1.5, None),
        (None, "invalid"), (1.0, None), (None, "ambiguous"),
    ]


def test_round_count_ties_to_even(spark):
    out = [(r["value"], r["error"]) for r in one(spark, parsing.round_count, ["2.5", "3.5", "1,000", "", "x"])]
    assert out == [(2, False), (4, False), (None, True), (None, True), (None, True)]


def test_lenient_currency(spark):
    assert one(spark, parsing.lenient_currency, ["$1,234.567", "junk", "", "50"]) == [1234.57, None, None, 50.0]


def test_period_from_name(spark):
    names = ["timeliness-snap-sept-2024.xlsx", "summary-jan-2024.xls", "x_Apr_2023.xls", "no-month.xls", "JANUARY 2023.xlsx"]
    assert one(spark, periods.period_from_name, names) == ["2024-09", "2024-03", "2023-04", None, "2023-01"]


def test_period_from_path_prefers_numeric(spark):
    assert one(spark, periods.period_from_path, ["rep_2023_07.xlsx", "rep-jan2024", "x"]) == ["2023-07", "2024-01", None]


def test_month_from_tokens(spark):
    names = ["snap-jan-2024.xls", "snap-sept-2024", "jan_2024", "report-december", "jan.xls"]
    assert one(spark, periods.month_from_tokens, names) == [1, None, None, 12, None]


def test_valid_month_rejects_trailing_newline(spark):
    assert one(spark, periods.is_valid_month, ["2024-02", "2024/02", "2024-13", "2024-02\n", None]) == [
        True, False, False, False, False,
    ]


def test_counts_in_unusual_writing(spark):
    from ledgerline.functions import parsing

    # Made-up cell texts: the value, and whether it is an error.
    cases = {
        "12": (12, False), " 1,234 ": (1234, False), "007": (7, False), "+5": (5, False), "-0": (0, False), "3.0": (3, False), "3.5": (None, True),
        "5\x01": (None, False), "": (None, False), "1e3": (None, False), "9223372036854775807": (2**63 - 1, False), "9223372036854775808": (None, False),
    }
    rows = spark.createDataFrame([(x,) for x in cases], "raw string").select("raw", parsing.parse_count("raw").alias("count")).collect()
    assert {r.raw: tuple(r["count"]) for r in rows} == cases
