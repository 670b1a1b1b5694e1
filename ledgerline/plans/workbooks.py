"""Jobs over decoded workbook cell grids: layout, structure repair and value parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parsing
from ..functions.text import standardize_county_name, strip_ws
from ..operators import conform
from ..operators import structure as S
from .common import cell_grid


def _elig(spark, data_dir):
    return cell_grid(spark, data_dir, "eligibility")


def _tml(spark, data_dir):
    return cell_grid(spark, data_dir, "timeliness")


def sheet_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sheet of each eligibility workbook to read."""
    return S.sheet_select(_elig(spark, data_dir))


def sentinel_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each eligibility sheet's data ends (the first 'State Total' row)."""
    return S.sentinel_truncate(_elig(spark, data_dir))


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank data rows per eligibility workbook."""
    return S.drop_empty_rows(_elig(spark, data_dir))


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell positions blank in every data row of each eligibility sheet."""
    return S.drop_empty_columns(_elig(spark, data_dir))


def exclude_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-geographic rows counted and dropped per eligibility sheet."""
    return S.exclude_entities(_elig(spark, data_dir))


def repeated_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early data rows that repeat the header row."""
    return S.repeated_headers(_elig(spark, data_dir))


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility headers normalised and mapped to Silver names."""
    return S.normalize_column_names(_elig(spark, data_dir))


def layout_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectioned-or-flat layout of every workbook of both datasets."""
    return S.layout_detect(_tml(spark, data_dir).unionByName(_elig(spark, data_dir)))


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of every decoded workbook."""
    return S.bronze_profile(_elig(spark, data_dir), "eligibility").unionByName(
        S.bronze_profile(_tml(spark, data_dir), "timeliness")
    )


def period_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-name month against title-row month for every workbook."""
    return S.period_cross_check(_elig(spark, data_dir)).unionByName(S.period_cross_check(_tml(spark, data_dir)))


def section_detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region detail rows of both sections of every timeliness sheet."""
    return S.section_detail_extract(_tml(spark, data_dir))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """TOTAL rows of every timeliness section, as text."""
    return S.control_totals(_tml(spark, data_dir))


def control_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail sums against TOTAL rows per timeliness section."""
    return S.control_total_reconcile(_tml(spark, data_dir))


def structure_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every workbook that cannot be parsed, with its reasons."""
    return S.structure_errors(_tml(spark, data_dir), _elig(spark, data_dir))


def _data_cells(spark, data_dir, positions) -> DataFrame:
    """Distinct raw texts at the given positions of eligibility data rows (sheet 0, row 2 on)."""
    rows = S.data_rows(_elig(spark, data_dir))
    texts = F.filter(F.array(*[S.cell(i) for i in positions]), lambda x: x.isNotNull())
    return rows.select(F.explode(texts).alias("raw")).distinct()


COUNT_POSITIONS = range(1, 8)
MONEY_POSITION = 8
AVERAGE_POSITION = 9


def standardize_county_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported county names trimmed, title-cased and corrected."""
    raw = _data_cells(spark, data_dir, [0]).filter(strip_ws("raw") != "")
    return raw.select("raw", standardize_county_name("raw").alias("standardized"))


def parse_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every count text parsed to a whole number, with fractions flagged."""
    parsed = parsing.parse_count("raw")
    return _data_cells(spark, data_dir, COUNT_POSITIONS).select("raw", parsed["value"].alias("value"), parsed["error"].alias("error"))


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment text parsed to exact cents."""
    parsed = parsing.parse_money("raw")
    return _data_cells(spark, data_dir, [MONEY_POSITION]).select(
        "raw", parsed["value"].alias("value"), parsed["error"].alias("error")
    )


def parse_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every average-payment text parsed to a double."""
    return _data_cells(spark, data_dir, [AVERAGE_POSITION]).select("raw", parsing.parse_float("raw").alias("value"))


def lenient_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment text parsed leniently to a double in cents."""
    return _data_cells(spark, data_dir, [MONEY_POSITION]).select("raw", parsing.lenient_currency("raw").alias("value"))


def round_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every count text rounded to a whole number, ties to even."""
    parsed = parsing.round_count("raw")
    return _data_cells(spark, data_dir, COUNT_POSITIONS).select("raw", parsed["value"].alias("value"), parsed["error"].alias("error"))


def parse_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timeliness percent text parsed to a rate, or flagged ambiguous or invalid."""
    rows = _tml(spark, data_dir).filter(F.size("cells") >= 4)
    raw = rows.select(S.cell(3).alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    parsed = parsing.parse_percent("raw")
    return raw.select("raw", parsed["value"].alias("value"), parsed["error"].alias("error"))


def convert_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze eligibility rows with Silver types (and the columns that failed conversion)."""
    bronze, _ = conform.eligibility_bronze(_elig(spark, data_dir))
    return conform.convert_eligibility(conform.standardize_eligibility(bronze))


def rename_timeliness_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeliness detail rows with Silver names and types."""
    return conform.rename_timeliness(S.section_detail_extract(_tml(spark, data_dir)))


def clean_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook: its layout, rows in, what structure cleaning removes or finds, and rows out."""
    tables, _ = conform.eligibility_bronze(_elig(spark, data_dir))
    sections, _ = conform.timeliness_bronze(_tml(spark, data_dir))
    detail = conform.rename_timeliness(S.section_detail_extract(_tml(spark, data_dir), ["agency_code"]), ["agency_code"])
    return conform.clean_structure_summary(tables).unionByName(conform.section_structure_summary(sections, detail))
