"""Value parsers for report cells, as native column expressions.

Each parser returns a struct ``(value, error)`` or a plain value. Nothing raises
inside the plan: bad values are flagged, so a run can report every bad cell at
once and a gate decides afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, strip_ws

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?\z"
# A decimal number that may also carry an exponent.
FLOAT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

_WIDE_DECIMAL = "decimal(38,18)"


def _is_decimal(c: Column) -> Column:
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def count_text(raw) -> Column:
    """Count text prepared for parsing: stripped, commas removed."""
    return F.translate(strip_ws(raw), ",", "")


def count_from_text(text) -> Column:
    """:func:`parse_count` on text already prepared by :func:`count_text`."""
    text = col_of(text)
    # Nearly all counts are plain whole numbers; only the rest needs the pattern and wide decimals.
    number, wide = text.try_cast("bigint"), text.try_cast(_WIDE_DECIMAL)
    plain = F.coalesce(number.cast("string") == text, F.lit(False))
    whole = F.coalesce(plain | (_is_decimal(text) & (wide == F.floor(wide))), F.lit(False))
    value = F.when(plain, number).when(whole, F.floor(wide).try_cast("bigint"))
    error = F.when(text.isNull(), F.lit(False)).otherwise(~whole & _is_decimal(text))
    return F.struct(value.alias("value"), error.alias("error"))


def parse_count(raw) -> Column:
    """Whole number from count text: commas removed; a non-zero fraction is an error.

    Returns ``struct(value bigint, error boolean)``. Blank and non-numeric text
    ('N/A', '-', '*', '<10') give NULL without an error.
    """
    return count_from_text(count_text(raw))


def count_value(raw) -> Column:
    """Integer count from text with commas removed; anything else is NULL."""
    return parse_count(raw)["value"]


def money_from_text(stripped, cleaned) -> Column:
    """:func:`parse_money` on the stripped text and that text without '$' and ','."""
    stripped, cleaned = col_of(stripped), col_of(cleaned)
    numeric = _is_decimal(cleaned)
    value = F.when(numeric, F.bround(cleaned.try_cast(_WIDE_DECIMAL), 2).try_cast("decimal(18,2)"))
    error = F.coalesce((stripped != "") & ~numeric, F.lit(False))
    return F.struct(value.alias("value"), error.alias("error"))


def parse_money(raw) -> Column:
    """Exact cents from payment text, ties to even; non-numeric, non-blank text is an error.

    Returns ``struct(value decimal(18,2), error boolean)``.
    """
    stripped = strip_ws(raw)
    return money_from_text(stripped, F.translate(stripped, "$,", ""))


def float_text(raw) -> Column:
    """Average-payment text prepared for parsing: '$' and ',' removed, stripped."""
    return strip_ws(F.translate(col_of(raw), "$,", ""))


def float_from_text(text) -> Column:
    text = col_of(text)
    return F.when(F.coalesce(text.rlike(FLOAT_PATTERN), F.lit(False)), text.try_cast("double"))


def parse_float(raw) -> Column:
    """Double from average-payment text; junk, NaN, infinity and blank give NULL."""
    return float_from_text(float_text(raw))


def parse_percent(raw) -> Column:
    """Rate from percent text without guessing.

    'n%' is n/100 with no range limit; a bare number must lie in [0, 1], else the
    error is 'ambiguous'; anything else is 'invalid'; blank gives NULL with no
    error. Returns ``struct(value double, error string)``.
    """
    text = strip_ws(raw)
    has_pct = text.endswith("%")
    body = strip_ws(F.regexp_replace(F.substring(text, F.lit(1), F.length(text) - 1), ",", ""))
    body_ok = _is_decimal(body)
    bare_ok = _is_decimal(text)
    bare = text.try_cast("double")
    in_range = (bare >= 0) & (bare <= 1)
    error = (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("string"))
        .when(has_pct, F.when(body_ok, F.lit(None).cast("string")).otherwise(F.lit("invalid")))
        .when(bare_ok & in_range, F.lit(None).cast("string"))
        .when(bare_ok, F.lit("ambiguous"))
        .otherwise(F.lit("invalid"))
    )
    value = (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("double"))
        .when(has_pct, F.when(body_ok, body.try_cast("double") / 100))
        .when(bare_ok & in_range, bare)
    )
    return F.struct(value.alias("value"), error.alias("error"))


def lenient_currency(raw) -> Column:
    """Double rounded to cents, ties to even; junk and blank give NULL."""
    text = strip_ws(F.translate(col_of(raw), "$,", ""))
    return F.when(_is_decimal(text), F.bround(text.try_cast("double"), 2))


def round_count(raw) -> Column:
    """Integer from numeric text, ties to even; commas, blank or junk are errors.

    Returns ``struct(value bigint, error boolean)``.
    """
    text = strip_ws(raw)
    numeric = _is_decimal(text)
    value = F.when(numeric, F.bround(text.try_cast(_WIDE_DECIMAL), 0).try_cast("bigint"))
    return F.struct(value.alias("value"), (~numeric | value.isNull()).alias("error"))
