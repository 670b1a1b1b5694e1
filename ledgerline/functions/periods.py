"""Reporting-period expressions: months in file names, month keys and calendar attributes.

A reporting period is a ``YYYY-MM`` string throughout.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# A month's first three letters, then non-digits (the rest of its name included), then the year.
FILE_PERIOD_PATTERN = rf"({'|'.join(MONTH_ABBREVIATIONS)})\D+(\d{{4}})"
# The looser form used when back-filling a missing month: the year may follow at once.
LOOSE_PERIOD_PATTERN = rf"({'|'.join(MONTH_ABBREVIATIONS)})\D*(\d{{4}})"
# A numeric year-month in a path.
NUMERIC_PERIOD_PATTERN = r"((?:19|20)\d{2})[-_](0[1-9]|1[0-2])"
# A valid reporting period value.
VALID_MONTH_PATTERN = r"^\d{4}-(0[1-9]|1[0-2])\z"

MONTH_FULL_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs)])


def _abbr_to_mm() -> Column:
    return _literal_map((a, f"{i + 1:02d}") for i, a in enumerate(MONTH_ABBREVIATIONS))


def _token_to_number() -> Column:
    return _literal_map(
        [(a, i + 1) for i, a in enumerate(MONTH_ABBREVIATIONS)]
        + [(n, i + 1) for i, n in enumerate(MONTH_FULL_NAMES) if n != MONTH_ABBREVIATIONS[i]]
    )


def _number_to_label() -> Column:
    return _literal_map((i + 1, lab) for i, lab in enumerate(MONTH_LABELS))


def base_name(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_of(path), "/", -1)


def _period_by(pattern: str, text: Column) -> Column:
    month = F.regexp_extract(text, pattern, 1)
    year = F.regexp_extract(text, pattern, 2)
    return F.when(
        month != "",
        F.concat(year, F.lit("-"), F.try_element_at(_abbr_to_mm(), F.substring(month, 1, 3))),
    )


def period_from_name(name) -> Column:
    """``YYYY-MM`` from a file name (lower-cased first), NULL when nothing matches."""
    return _period_by(FILE_PERIOD_PATTERN, F.lower(col_of(name)))


def period_from_path(name) -> Column:
    """``YYYY-MM`` for back-filling: a numeric year-month first, else the loose name form."""
    text = F.lower(col_of(name))
    numeric = F.regexp_extract(text, NUMERIC_PERIOD_PATTERN, 0)
    return F.coalesce(
        F.when(numeric != "", F.concat(F.substring(numeric, 1, 4), F.lit("-"), F.substring(numeric, 6, 2))),
        _period_by(LOOSE_PERIOD_PATTERN, text),
    )


def month_from_tokens(name) -> Column:
    """Month number of the first '-'-separated token that is exactly a month name or abbreviation."""
    tokens = F.split(F.lower(col_of(name)), "-")
    lookup = _token_to_number()
    hit = F.get(F.filter(tokens, lambda t: F.try_element_at(lookup, t).isNotNull()), 0)
    return F.try_element_at(lookup, hit).cast("int")


def is_valid_month(c) -> Column:
    """True when the value is exactly ``YYYY-MM`` with a month 01..12; NULL is not valid."""
    return F.coalesce(col_of(c).rlike(VALID_MONTH_PATTERN), F.lit(False))


def month_year(c) -> Column:
    return F.substring(col_of(c), 1, 4).cast("int")


def month_number(c) -> Column:
    return F.substring(col_of(c), 6, 2).cast("int")


def month_key(c) -> Column:
    """``YYYYMM`` as an integer for a valid month, else NULL."""
    return F.when(is_valid_month(c), month_year(c) * 100 + month_number(c)).cast("int")


def month_index(c) -> Column:
    """Months since year 0, so calendar gaps stay visible in range frames."""
    return month_year(c) * 12 + month_number(c) - 1


def quarter_label(c) -> Column:
    """'Q1'..'Q4' of a valid month."""
    return F.concat(F.lit("Q"), (F.floor((month_number(c) - 1) / 3) + 1).cast("string"))


def month_label(c) -> Column:
    """Three-letter English month name with a capital initial."""
    return F.try_element_at(_number_to_label(), month_number(c))


def month_start(c) -> Column:
    """First day of a valid month as a date."""
    return F.when(is_valid_month(c), F.make_date(month_year(c), month_number(c), F.lit(1)))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / 86400).cast("int"))


def utc_midnight(d) -> Column:
    """The instant 00:00 UTC of a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(col_of(d)).cast("bigint") * 86400)


def due_instant(period) -> Column:
    """00:00 UTC on the 16th of the month after the period: a report is due by the 15th."""
    return utc_midnight(F.date_add(F.add_months(month_start(period), 1), 15))
