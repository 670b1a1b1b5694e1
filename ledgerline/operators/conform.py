"""Bronze rows from cell grids, and their standardisation and typing into Silver rows.

All per-value helpers are native column expressions applied to whole tables,
so the conversion of every cell is one fused projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parsing
from ..functions import periods as P
from ..functions import presets
from ..functions.text import collapse_ws, standardize_county_name, strip_ws
from ..sources.storage import cut_lineage
from . import structure as S

ELIGIBILITY_TEXT_COLUMNS = presets.ELIGIBILITY_COLUMNS


def workbook_files(cells: DataFrame) -> DataFrame:
    """Distinct workbook files of a cell table (lock files and other file types left out)."""
    return cells.select("agency_code", "source_path").distinct().filter(S.is_workbook("source_path"))


def eligibility_file_plan(cells: DataFrame) -> DataFrame:
    """One row per workbook: chosen sheet, where its data ends, its month, and why it is rejected.

    Built from a single aggregate over the cells (one row per sheet), then a
    per-file aggregate over those few rows; the result is small and is
    materialised once so the row extraction and the reject list both read it.
    """
    rows = cells.filter(S.is_workbook("source_path"))
    sentinel = (F.col("row_idx") >= 2) & F.coalesce(S.cell(0).startswith(presets.SENTINEL_PREFIX), F.lit(False))
    per_sheet = rows.groupBy("source_path", "sheet_idx").agg(
        F.min("agency_code").alias("agency_code"),
        F.min("sheet_name").alias("sheet_name"),
        F.min(F.when(sentinel, F.col("row_idx"))).alias("total_row_idx"),
    )
    norm = F.regexp_replace(F.upper(strip_ws("sheet_name")), " ", "")
    matched = norm == presets.CANONICAL_SHEET
    per_file = per_sheet.groupBy("source_path").agg(
        F.min("agency_code").alias("agency_code"),
        F.count(F.lit(1)).alias("sheet_count"),
        F.min(F.when(matched, F.col("sheet_idx"))).alias("_match"),
        F.min("sheet_idx").alias("_any"),
        F.min_by("total_row_idx", F.when(matched, F.col("sheet_idx"))).alias("_match_total"),
        F.min_by("total_row_idx", "sheet_idx").alias("_any_total"),
    )
    chosen = F.coalesce(F.col("_match"), F.when(F.col("sheet_count") == 1, F.col("_any")))
    total = F.when(F.col("_match").isNotNull(), F.col("_match_total")).when(F.col("sheet_count") == 1, F.col("_any_total"))
    plan = per_file.select(
        "source_path",
        "agency_code",
        chosen.cast("int").alias("sheet_idx"),
        total.alias("total_row_idx"),
        P.period_from_name(P.base_name("source_path")).alias("report_month"),
    ).withColumn(
        "reason",
        F.when(F.col("sheet_idx").isNull(), F.lit("NO_SHEET"))
        .when(F.col("total_row_idx").isNull(), F.lit("NO_STATE_TOTAL"))
        .when(F.col("report_month").isNull(), F.lit("NO_PERIOD")),
    )
    return cut_lineage(plan)


def arrivals(listing: DataFrame) -> DataFrame:
    """When each file of the landing folder arrived (last)."""
    return listing.groupBy(F.col("path").alias("source_path")).agg(F.max("modification_time").alias("modification_time"))


def accepted_versions(plan: DataFrame, listing: DataFrame) -> DataFrame:
    """Readable workbooks with their place among those of the same agency and month, by arrival, and how many there are.

    Workbooks that the listing does not name count as the earliest.
    """
    files = plan.filter(F.col("reason").isNull()).join(arrivals(listing), "source_path", "left")
    month = Window.partitionBy("agency_code", "report_month")
    files = files.withColumn("version", F.row_number().over(month.orderBy("modification_time", "source_path")))
    return files.withColumn("versions", F.count(F.lit(1)).over(month))


def last_timeliness_workbooks(detail: DataFrame, listing: DataFrame) -> DataFrame:
    """Detail rows (``agency_code, source_path, reporting_month``) of the last workbook of each agency and month.

    Only workbooks with detail rows and a readable month count; those that the listing does not name are the earliest.
    """
    keys = ["agency_code", "reporting_month"]
    files = detail.filter(F.col("reporting_month").isNotNull()).select(*keys, "source_path").distinct()
    latest = F.max_by("source_path", F.struct("modification_time", "source_path")).alias("source_path")
    last = files.join(arrivals(listing), "source_path", "left").groupBy(*keys).agg(latest)
    return detail.join(last, [*keys, "source_path"], "left_semi")


def eligibility_bronze(
    cells: DataFrame, listing: DataFrame | None = None, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Bronze eligibility rows and the rejected files with their reason.

    Per workbook: the chosen sheet, row 1 as header (row 0 dropped), data rows from
    row 2 through the first 'State Total' row, month from the file name. Values
    are kept verbatim by position. With a ``listing`` of the landing folder, only the last readable
    workbook of each agency and month is taken. ``keep`` names further columns of the grid to carry along.
    """
    plan = eligibility_file_plan(cells)
    accepted = plan.filter(F.col("reason").isNull())
    if listing is not None:
        accepted = accepted_versions(plan, listing).filter("version = versions")
    accepted = accepted.select("source_path", "sheet_idx", "total_row_idx", "report_month")
    rows = cells.join(accepted, ["source_path", "sheet_idx"]).filter(
        (F.col("row_idx") >= 2) & (F.col("row_idx") <= F.col("total_row_idx"))
    )
    bronze = rows.select(
        *keep,
        "agency_code",
        P.base_name("source_path").alias("source_file"),
        "row_idx",
        "report_month",
        *[S.cell(i).alias(c) for i, c in enumerate(ELIGIBILITY_TEXT_COLUMNS)],
    )
    rejected = plan.filter(F.col("reason").isNotNull()).select("agency_code", "source_path", "reason")
    return bronze, rejected


def timeliness_bronze(cells: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Bronze timeliness rows (sheet 0, positional cells kept) and files rejected for an unreadable month."""
    month = P.period_from_name(P.base_name("source_path"))
    rows = S.first_sheet(cells).filter(S.is_workbook("source_path")).withColumn("report_month", month)
    bronze = rows.filter(F.col("report_month").isNotNull()).select(
        *keep, "agency_code", P.base_name("source_path").alias("source_file"), "row_idx", "report_month", "cells"
    )
    rejected = workbook_files(cells).filter(month.isNull()).select(
        "agency_code", "source_path", F.lit("NO_PERIOD").alias("reason")
    )
    return bronze, rejected


def standardize_eligibility(bronze: DataFrame) -> DataFrame:
    """Trim every text value, standardise county names and strip currency symbols from money columns."""
    out = []
    for c in bronze.columns:
        if c in ELIGIBILITY_TEXT_COLUMNS:
            v = strip_ws(c)
            if c == "county_name":
                v = standardize_county_name(c)
            elif c in ("total_snap_payments", "avg_payment_per_case"):
                v = F.translate(v, "$,", "")
            out.append(v.alias(c))
        else:
            out.append(F.col(c))
    return bronze.select(*out)


def convert_eligibility(rows: DataFrame) -> DataFrame:
    """Silver types: names as text, counts as whole numbers, payments as exact money, averages as doubles.

    Adds ``conversion_errors``: the columns whose text could not be converted
    without guessing (a fractional count, non-numeric money).

    Runs as three projections: prepared texts, parsed structs, final columns.
    Catalyst does not merge a projection into the next when that would repeat a
    costly expression, so each regex runs once per cell.
    """
    counts = presets.COUNT_COLUMNS
    money, average = "total_snap_payments", "avg_payment_per_case"
    others = [c for c in rows.columns if c not in (*counts, money, average)]
    prepared = rows.select(
        *others,
        *[parsing.count_text(c).alias(f"_t_{c}") for c in counts],
        strip_ws(money).alias("_s_money"),
        parsing.float_text(average).alias("_t_avg"),
    ).withColumn("_t_money", F.translate("_s_money", "$,", ""))
    parsed = prepared.select(
        *others,
        *[parsing.count_from_text(f"_t_{c}").alias(f"_p_{c}") for c in counts],
        parsing.money_from_text("_s_money", "_t_money").alias("_p_money"),
        parsing.float_from_text("_t_avg").alias(average),
    )
    errors = F.array_compact(
        F.array(
            *[F.when(F.col(f"_p_{c}.error"), F.lit(c)) for c in counts],
            F.when(F.col("_p_money.error"), F.lit(money)),
        )
    )
    out = []
    for c in rows.columns:
        if c in counts:
            out.append(F.col(f"_p_{c}.value").alias(c))
        elif c == money:
            out.append(F.col("_p_money.value").alias(c))
        else:
            out.append(F.col(c))
    return parsed.select(*out, errors.alias("conversion_errors"))


def is_blank_text(c) -> Column:
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def clean_eligibility(bronze: DataFrame, excluded=presets.EXCLUDED_ENTITIES) -> DataFrame:
    """Drop rows blank in every data column and the non-geographic rows (state totals, offices)."""
    all_blank = F.lit(True)
    for c in ELIGIBILITY_TEXT_COLUMNS:
        all_blank = all_blank & is_blank_text(c)
    non_geo = F.coalesce(F.upper(strip_ws("county_name")).isin(list(excluded)), F.lit(False))
    return bronze.filter(~all_blank & ~non_geo)


def rename_timeliness(detail: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver names and types for timeliness detail rows, with the month from the file name."""
    return detail.select(
        *keep,
        "source_path",
        "row_idx",
        "processing_type",
        "region",
        parsing.count_value("disposed").alias("disposed_count"),
        parsing.count_value("timely").alias("timely_count"),
        parsing.parse_percent("percent")["value"].alias("source_percent"),
        P.period_from_name(P.base_name("source_path")).alias("reporting_month"),
        P.base_name("source_path").alias("source_file"),
    )


def backfill_month(rows: DataFrame, month_col: str = "reporting_month", file_col: str = "source_file") -> DataFrame:
    """Keep a valid month column; else derive the month from the file name; say where it came from."""
    from_file = P.period_from_path(file_col)
    valid = P.is_valid_month(month_col)
    return rows.select(
        "*",
        F.when(valid, F.col(month_col)).otherwise(from_file).alias("month"),
        F.when(valid, F.lit("column")).when(from_file.isNotNull(), F.lit("file")).otherwise(F.lit("none")).alias("source"),
    )


def clean_structure_summary(bronze: DataFrame, excluded=presets.EXCLUDED_ENTITIES) -> DataFrame:
    """What structure cleaning finds in each eligibility workbook: blank and non-geographic rows, blank columns, repeated headers.

    Emptiness is judged on the data columns only (the lineage columns are always filled); all counts come from one
    aggregate over the Bronze rows. Repeated header rows are counted but stay.
    """
    columns = ELIGIBILITY_TEXT_COLUMNS
    all_blank = F.lit(True)
    for c in columns:
        all_blank = all_blank & is_blank_text(c)
    non_geo = ~all_blank & F.coalesce(F.upper(strip_ws("county_name")).isin(list(excluded)), F.lit(False))
    header = F.array(*[collapse_ws(c) for c in columns]) == F.array(*map(F.lit, presets.ELIGIBILITY_HEADERS))
    agg = bronze.groupBy("agency_code", "source_file").agg(
        F.lit("table").alias("layout"),
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(all_blank).alias("empty_removed"),
        F.count_if(non_geo).alias("entities_removed"),
        F.count_if(F.coalesce(header, F.lit(False))).alias("repeated_headers"),
        F.array_compact(F.array(*[F.when(F.count_if(~is_blank_text(c)) == 0, F.lit(c)) for c in columns])).alias("blank_columns"),
    )
    return agg.withColumn("rows_out", F.col("rows_in") - F.col("empty_removed") - F.col("entities_removed"))


def section_structure_summary(bronze: DataFrame, detail: DataFrame) -> DataFrame:
    """The same for timeliness workbooks, whose detail rows are what is left; titles, headers, totals and notes are neither blank nor left."""
    blank = ~F.exists("cells", lambda x: F.coalesce(strip_ws(x), F.lit("")) != "")
    found = bronze.select("agency_code", "source_file", blank.cast("int").alias("blank"), F.lit(0).alias("out"))
    left = detail.filter(F.col("reporting_month").isNotNull()).select("agency_code", "source_file", F.lit(None).cast("int").alias("blank"), F.lit(1).alias("out"))
    zero = F.lit(0).cast("long")
    return found.unionByName(left).groupBy("agency_code", "source_file").agg(
        F.lit("sections").alias("layout"), F.count("blank").alias("rows_in"), F.sum("blank").alias("empty_removed"), zero.alias("entities_removed"),
        zero.alias("repeated_headers"), F.array().cast("array<string>").alias("blank_columns"), F.sum("out").alias("rows_out"),
    )
