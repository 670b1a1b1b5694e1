"""String column expressions: whitespace, name keys and county-name casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() treats as whitespace, as one regex class
# (ASCII controls, the separators U+001C..U+001F, NEL, NBSP and the Unicode spaces).
WS_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as a plain string, for trimming without a regex.
WS_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode whitespace at both ends; inner spaces and NULL stay.

    A set-of-characters trim (``btrim``) rather than a regex: it is code-generated
    and runs on every text cell, so it is the hottest expression of the parsers.
    """
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def collapse_ws(c) -> Column:
    """Collapse whitespace runs to one space and strip the ends."""
    return strip_ws(F.regexp_replace(col_of(c), rf"{WS_CLASS}+", " "))


def name_key(c) -> Column:
    """Match key of a reported name: stripped of Unicode whitespace, upper-cased."""
    return F.upper(strip_ws(c))


def space_trim_key(c) -> Column:
    """Match key used by the star schema: spaces (U+0020 only) trimmed, upper-cased."""
    return F.upper(F.trim(col_of(c)))


def is_blank(c) -> Column:
    """True for NULL or text that is empty once stripped."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == "")


def blank_to_null(c) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def title_case(c) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest."""
    runs = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 20))),
    )
    return F.when(col_of(c).isNotNull(), F.array_join(cased, ""))


def standardize_county_name(c) -> Column:
    """Strip, title-case, drop a footnote mark after a letter, and fix 'Mc' names."""
    titled = title_case(strip_ws(c))
    unmarked = F.regexp_replace(titled, r"(\p{L})[¹1]\z", "$1")
    return F.when(
        unmarked.rlike(r"^Mc\p{L}"),
        F.concat(F.lit("Mc"), F.upper(F.substring(unmarked, 3, 1)), F.substring(unmarked, 4, 1 << 20)),
    ).otherwise(unmarked)
