"""Structure repair on decoded workbook cell grids.

A cell grid has one row per sheet row: ``source_path, sheet_idx, sheet_name,
row_idx, cells``. Row order inside a file is carried by ``row_idx``, never by
DataFrame order.

Everything a sheet's layout depends on (where the data stops, where each
section starts, where its header and TOTAL rows are) is found with per-file
``min``/``count`` aggregates over the few marker rows, and joined back to the
rows as a one-row-per-file table. There is no window over a whole file, so a
very large workbook is spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import periods as P
from ..functions import presets
from ..functions.text import collapse_ws, strip_ws
from ..functions.parsing import count_value
from ..sources.storage import cut_lineage

KEY = ["source_path", "sheet_idx", "row_idx"]
_BIG = 1 << 62


def dedupe_rows(cells: DataFrame) -> DataFrame:
    """One row per (file, sheet, row): rows sharing that key are copies of one sheet row."""
    return cells.dropDuplicates(KEY)


def is_workbook(path) -> Column:
    """Base name ends in .xls/.xlsx (any case) and is not an editor lock file ('~$')."""
    name = P.base_name(path)
    return F.lower(name).rlike(r"\.xlsx?\z") & ~name.startswith("~$")


def cell(i: int) -> Column:
    """Cell ``i`` (0-based) of the row, NULL when the row is shorter."""
    return F.get(F.col("cells"), i)


def stripped_cell(i: int) -> Column:
    """Cell ``i`` stripped of Unicode whitespace, '' when missing."""
    return F.coalesce(strip_ws(cell(i)), F.lit(""))


def _min_row_where(cond: Column) -> Column:
    return F.min(F.when(cond, F.col("row_idx")))


def first_sheet(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("sheet_idx") == 0)


def data_rows(cells: DataFrame, first_data_row: int = 2) -> DataFrame:
    """Rows of sheet 0 below the title and header rows."""
    return first_sheet(cells).filter(F.col("row_idx") >= first_data_row)


# ---------------------------------------------------------------- eligibility sheets


def sheet_select(cells: DataFrame, canonical: str = presets.CANONICAL_SHEET) -> DataFrame:
    """Per file, the sheet to read: the canonical name (case and spaces ignored), else the only sheet."""
    norm = F.regexp_replace(F.upper(strip_ws("sheet_name")), " ", "")
    sheets = cells.select("source_path", "sheet_idx", "sheet_name").distinct()
    agg = sheets.groupBy("source_path").agg(
        F.count_distinct("sheet_idx").alias("sheet_count"),
        F.min(F.when(norm == canonical, F.col("sheet_idx"))).alias("_match"),
        F.min("sheet_idx").alias("_any"),
    )
    chosen = F.coalesce(F.col("_match"), F.when(F.col("sheet_count") == 1, F.col("_any")))
    status = (
        F.when(F.col("_match").isNotNull(), F.lit("MATCHED"))
        .when(F.col("sheet_count") == 1, F.lit("ONLY_SHEET"))
        .otherwise(F.lit("NO_SHEET"))
    )
    return agg.select("source_path", "sheet_count", chosen.cast("int").alias("chosen_sheet_idx"), status.alias("status"))


def sentinel_rows(rows: DataFrame, prefix: str = presets.SENTINEL_PREFIX, first_data_row: int = 2) -> DataFrame:
    """Per file, the first data row whose county cell starts with the sentinel (case-sensitive, untrimmed)."""
    hit = (F.col("row_idx") >= first_data_row) & F.coalesce(cell(0).startswith(prefix), F.lit(False))
    return rows.groupBy("source_path").agg(_min_row_where(hit).alias("total_row_idx"))


def sentinel_truncate(cells: DataFrame) -> DataFrame:
    """Where each eligibility sheet's data ends, with data and dropped row counts."""
    rows = first_sheet(cells)
    bounds = sentinel_rows(rows)
    joined = rows.join(bounds, "source_path")
    end = F.col("total_row_idx")
    agg = joined.groupBy("source_path", "total_row_idx").agg(
        F.count_if((F.col("row_idx") >= 2) & (F.col("row_idx") <= end)).alias("_data"),
        F.count_if(F.col("row_idx") > end).alias("_dropped"),
    )
    return agg.select(
        "source_path",
        "total_row_idx",
        F.when(end.isNotNull(), F.col("_data")).alias("data_rows"),
        F.coalesce(F.col("_dropped"), F.lit(0)).cast("bigint").alias("dropped_rows"),
    )


def drop_empty_rows(cells: DataFrame) -> DataFrame:
    """Per file, data rows whose cells are all '' (dropped) and the rest (kept)."""
    rows = data_rows(cells)
    empty = ~F.exists("cells", lambda x: x != "")
    return (
        rows.groupBy("source_path")
        .agg(F.count(F.lit(1)).alias("data_rows"), F.count_if(empty).alias("empty_rows"))
        .withColumn("kept_rows", F.col("data_rows") - F.col("empty_rows"))
    )


def drop_empty_columns(cells: DataFrame) -> DataFrame:
    """Cell positions that are '' (or absent) in every data row of sheet 0, with their header text."""
    size = F.size("cells")
    non_blank_positions = F.when(
        size > 0,
        F.filter(F.sequence(F.lit(0), size - 1), lambda i: F.coalesce(F.get(F.col("cells"), i) != "", F.lit(True))),
    )
    # Most rows of a sheet fill the same positions, so few patterns are left to take apart.
    patterns = data_rows(cells).select("source_path", size.alias("size"), non_blank_positions.alias("filled")).distinct()
    width = patterns.groupBy("source_path").agg(F.max("size").alias("width"))
    used = patterns.select("source_path", F.explode_outer("filled").alias("col_idx")).distinct()
    candidates = width.filter(F.col("width") > 0).select(
        "source_path", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("col_idx")
    )
    empty = candidates.join(used, ["source_path", "col_idx"], "left_anti")
    header = first_sheet(cells).filter(F.col("row_idx") == 1).select("source_path", F.col("cells").alias("_header"))
    return empty.join(header, "source_path", "left").select(
        "source_path", F.col("col_idx").cast("int").alias("col_idx"), F.get(F.col("_header"), F.col("col_idx")).alias("header")
    )


def eligibility_data_rows(cells: DataFrame) -> DataFrame:
    """Sheet-0 rows from row 2 through the first sentinel row (all rows from 2 when there is none)."""
    rows = first_sheet(cells)
    bounds = sentinel_rows(rows)
    return (
        rows.join(bounds, "source_path", "left")
        .filter((F.col("row_idx") >= 2) & (F.col("row_idx") <= F.coalesce(F.col("total_row_idx"), F.lit(_BIG))))
    )


def exclusion_name(c: Column) -> Column:
    return F.upper(strip_ws(c))


def exclude_entities(cells: DataFrame, excluded=presets.EXCLUDED_ENTITIES) -> DataFrame:
    """Per file, data rows in, non-geographic rows excluded, and rows out."""
    rows = eligibility_data_rows(cells)
    hit = F.coalesce(exclusion_name(cell(0)).isin(list(excluded)), F.lit(False))
    return (
        rows.groupBy("source_path")
        .agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(hit).alias("rows_excluded"))
        .withColumn("rows_out", F.col("rows_in") - F.col("rows_excluded"))
    )


def repeated_headers(cells: DataFrame, first: int = 2, last: int = 11) -> DataFrame:
    """Rows among the first data rows whose cells equal the header row exactly (nothing is removed)."""
    sheet = first_sheet(cells)
    header = sheet.filter(F.col("row_idx") == 1).select("source_path", F.col("cells").alias("_header"))
    early = sheet.filter(F.col("row_idx").between(first, last))
    return early.join(header, "source_path").filter(F.col("cells") == F.col("_header")).select("source_path", "row_idx")


def normalize_column_names(cells: DataFrame, mapping=presets.ELIGIBILITY_HEADERS) -> DataFrame:
    """Each header cell of sheet 0, whitespace-normalised and mapped to its Silver column name."""
    header = first_sheet(cells).filter(F.col("row_idx") == 1)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    exploded = header.select("source_path", F.posexplode("cells").alias("col_idx", "raw"))
    normalized = collapse_ws("raw")
    return exploded.select(
        "source_path",
        F.col("col_idx").cast("int").alias("col_idx"),
        "raw",
        normalized.alias("normalized"),
        F.try_element_at(lookup, normalized).alias("silver_column"),
    )


def layout_detect(cells: DataFrame) -> DataFrame:
    """Per file, whether its text looks like the sectioned timeliness layout.

    The test is whether the sheet text (stripped cells joined with spaces,
    upper-cased) contains a section word and at least three header words. The
    words hold no spaces, so stripping cannot change a match and no word can span
    two cells: each row is tested on its own joined text, and the file's answer is
    the OR over its rows, without ever building the file's text.
    """
    text = F.upper(F.array_join("cells", " "))
    rows = cells.select(
        "source_path",
        *[text.contains(w).cast("int").alias(f"_m{i}") for i, w in enumerate(presets.LAYOUT_MARKERS)],
        *[text.contains(w).cast("int").alias(f"_h{i}") for i, w in enumerate(presets.LAYOUT_HEADER_WORDS)],
    )
    marks = [f"_m{i}" for i in range(len(presets.LAYOUT_MARKERS))]
    words = [f"_h{i}" for i in range(len(presets.LAYOUT_HEADER_WORDS))]
    agg = rows.groupBy("source_path").agg(*[F.max(c).alias(c) for c in marks + words])
    marker = sum(F.coalesce(F.col(c), F.lit(0)) for c in marks) > 0
    enough = sum(F.coalesce(F.col(c), F.lit(0)) for c in words) >= 3
    return agg.select("source_path", (marker & enough).alias("sectioned"))


def bronze_profile(cells: DataFrame, dataset: str) -> DataFrame:
    """Rows, sheets, width, blank cells and distinct first-column values of each decoded workbook."""
    blank = F.size(F.filter("cells", lambda x: strip_ws(x) == ""))
    first = F.when(stripped_cell(0) != "", stripped_cell(0))
    agg = cells.groupBy("source_path").agg(
        F.count_distinct("sheet_idx").alias("sheets"),
        F.count(F.lit(1)).alias("rows"),
        F.max(F.size("cells")).cast("int").alias("max_cells"),
        F.sum(F.size("cells")).cast("bigint").alias("total_cells"),
        F.sum(blank).cast("bigint").alias("blank_cells"),
        F.count_distinct(first).alias("distinct_first"),
    )
    return agg.select(
        "source_path",
        F.lit(dataset).alias("dataset"),
        "sheets",
        "rows",
        "max_cells",
        "total_cells",
        "blank_cells",
        "distinct_first",
        F.when(F.col("total_cells") != 0, F.col("blank_cells") / F.col("total_cells")).alias("blank_share"),
    )


def period_cross_check(cells: DataFrame) -> DataFrame:
    """Month in the file name against the month written in the title row (one pass per table)."""
    title = F.when((F.col("sheet_idx") == 0) & (F.col("row_idx") == 0), cell(0))
    per_file = cells.groupBy("source_path").agg(F.max(title).alias("_title"))
    file_month = P.period_from_name(P.base_name("source_path"))
    title_month = P.period_from_name("_title")
    both = per_file.select("source_path", file_month.alias("file_month"), title_month.alias("title_month"))
    agrees = F.when(
        F.col("file_month").isNotNull() & F.col("title_month").isNotNull(), F.col("file_month") == F.col("title_month")
    )
    return both.select("source_path", "file_month", "title_month", agrees.alias("agrees"))


# ---------------------------------------------------------------- timeliness sections

_TYPES = list(presets.SECTION_TITLES.items())  # (title, processing_type)


def _section_flags(cells: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Sheet-0 rows with the marks the section parser needs, computed in one projection."""
    stripped = F.transform("cells", lambda x: F.coalesce(strip_ws(x), F.lit("")))
    rows = first_sheet(cells).select(*keep, "source_path", "row_idx", "cells", stripped.alias("_s"))
    def has_title(title: str) -> Column:
        return F.exists("_s", lambda x: F.upper(x) == title)

    marks = {f"_is{i}": has_title(title) for i, (title, _) in enumerate(_TYPES)}
    non_blank = F.filter("_s", lambda x: x != "")
    v = [F.coalesce(F.get(F.col("_s"), i), F.lit("")) for i in range(4)]
    return rows.select(
        "*",
        *[m.alias(k) for k, m in marks.items()],
        (non_blank == F.array(*[F.lit(h) for h in presets.TIMELINESS_HEADER])).alias("_is_header"),
        (F.upper(v[0]) == "TOTAL").alias("_is_total"),
        *[x.alias(f"_v{i}") for i, x in enumerate(v)],
    )


def section_bounds(flags: DataFrame) -> DataFrame:
    """Per file: each section's start, count, end, header row and TOTAL row.

    Columns ``s{i}, n{i}, e{i}, h{i}, t{i}`` for section ``i`` in the order of
    ``SECTION_TITLES``; ``e`` is the other section's start when it comes later,
    else open. Only marker, header and TOTAL rows take part.
    """
    # The few marker, header and TOTAL rows are materialised once (reliable checkpoint),
    # so the three dependent aggregates below read them instead of rescanning every cell.
    special = cut_lineage(
        flags.filter(F.col("_is0") | F.col("_is1") | F.col("_is_header") | F.col("_is_total")).select(
            "source_path", "row_idx", "_is0", "_is1", "_is_header", "_is_total"
        )
    )
    markers = special.filter(F.col("_is0") | F.col("_is1")).groupBy("source_path").agg(
        *[_min_row_where(F.col(f"_is{i}")).alias(f"s{i}") for i in range(2)],
        *[F.count_if(F.col(f"_is{i}")).alias(f"n{i}") for i in range(2)],
    )
    markers = markers.select(
        "*",
        *[
            F.when(F.col(f"s{1 - i}") > F.col(f"s{i}"), F.col(f"s{1 - i}")).otherwise(F.lit(_BIG)).alias(f"e{i}")
            for i in range(2)
        ],
    )
    special = special.filter(F.col("_is_header") | F.col("_is_total"))
    with_marks = special.join(markers, "source_path")

    def inside(i: int, lower: Column) -> Column:
        return (F.col("row_idx") > lower) & (F.col("row_idx") < F.col(f"e{i}"))

    headers = with_marks.groupBy("source_path").agg(
        *[_min_row_where(F.col("_is_header") & inside(i, F.col(f"s{i}"))).alias(f"h{i}") for i in range(2)]
    )
    bounds = markers.join(headers, "source_path", "left")
    totals = (
        special.filter(F.col("_is_total"))
        .join(bounds, "source_path")
        .groupBy("source_path")
        .agg(*[_min_row_where(inside(i, F.col(f"h{i}"))).alias(f"t{i}") for i in range(2)])
    )
    return bounds.join(totals, "source_path", "left")


def _valid_file() -> Column:
    ok = F.lit(True)
    for i in range(2):
        ok = ok & (F.col(f"n{i}") == 1) & F.col(f"h{i}").isNotNull()
    return ok


def _section_of_row() -> Column:
    """Index of the section whose detail range holds the row, else NULL."""
    out = F.lit(None).cast("int")
    for i in range(2):
        end = F.coalesce(F.col(f"t{i}"), F.col(f"e{i}"))
        out = F.when((F.col("row_idx") > F.col(f"h{i}")) & (F.col("row_idx") < end), F.lit(i)).otherwise(out)
    return out


def _type_of(idx: Column) -> Column:
    return F.when(idx == 0, F.lit(_TYPES[0][1])).when(idx == 1, F.lit(_TYPES[1][1]))


def _skip_detail() -> Column:
    v0, v1 = F.upper(F.col("_v0")), F.upper(F.col("_v1"))
    all_blank = (F.col("_v0") == "") & (F.col("_v1") == "") & (F.col("_v2") == "") & (F.col("_v3") == "")
    note = v0.startswith("NOTE") | v0.startswith("DEFINITION") | v1.startswith("NOTE") | v1.startswith("DEFINITION")
    squeezed = F.regexp_replace(v0, " ", "")
    bad_region = (F.col("_v0") == "") | squeezed.isin("(BLANK)", "UNKNOWN")
    return all_blank | (v0 == "REGION") | note | bad_region


def sections(cells: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Flagged sheet-0 rows and the per-file section bounds."""
    flags = _section_flags(cells, keep)
    return flags, section_bounds(flags)


def section_rows(cells: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Per-file section bounds, and the sheet rows of well-formed files tagged with their section.

    ``_sec`` is the section whose detail range holds the row; ``_tsec`` the
    section whose TOTAL row it is. Both NULL for every other row.
    """
    flags, bounds = sections(cells, keep)
    good = bounds.filter(_valid_file())
    rows = flags.join(good, "source_path")
    tsec = F.when(F.col("row_idx") == F.col("t0"), F.lit(0)).when(F.col("row_idx") == F.col("t1"), F.lit(1))
    return bounds, rows.withColumn("_sec", _section_of_row()).withColumn("_tsec", tsec)


def _val(i: int) -> Column:
    return F.when(F.col(f"_v{i}") != "", F.col(f"_v{i}"))


def _detail(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    detail = rows.filter(F.col("_sec").isNotNull() & ~_skip_detail())
    return detail.select(
        *keep,
        "source_path",
        "row_idx",
        _type_of(F.col("_sec")).alias("processing_type"),
        F.col("_v0").alias("region"),
        _val(1).alias("disposed"),
        _val(2).alias("timely"),
        _val(3).alias("percent"),
    )


def section_detail_extract(cells: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Region detail rows of both sections of every well-formed timeliness sheet, by cell position.

    ``keep`` names further columns of the cell grid to carry along, such as the agency.
    """
    return _detail(section_rows(cells, keep)[1], keep)


def control_totals(cells: DataFrame) -> DataFrame:
    """Each section's TOTAL row as text, kept apart from the detail."""
    rows = section_rows(cells)[1]
    return rows.filter(F.col("_tsec").isNotNull()).select(
        "source_path",
        _type_of(F.col("_tsec")).alias("processing_type"),
        "row_idx",
        _val(1).alias("disposed"),
        _val(2).alias("timely"),
        _val(3).alias("percent"),
    )


def control_total_reconcile(cells: DataFrame) -> DataFrame:
    """Detail sums of each section against its TOTAL row; differences are reported, never blocking.

    Detail and TOTAL rows are aggregated together in one pass, grouped by file
    and section.
    """
    rows = section_rows(cells)[1]
    is_detail = F.col("_sec").isNotNull() & ~_skip_detail()
    keyed = rows.filter(is_detail | F.col("_tsec").isNotNull()).select(
        "source_path",
        F.when(is_detail, F.col("_sec")).otherwise(F.col("_tsec")).alias("_s"),
        is_detail.alias("_d"),
        count_value(_val(1)).alias("_disposed"),
        count_value(_val(2)).alias("_timely"),
    )
    agg = keyed.groupBy("source_path", "_s").agg(
        F.sum(F.when(F.col("_d"), F.col("_disposed"))).alias("detail_disposed"),
        F.sum(F.when(F.col("_d"), F.col("_timely"))).alias("detail_timely"),
        F.max(F.when(~F.col("_d"), F.col("_disposed"))).alias("total_disposed"),
        F.max(F.when(~F.col("_d"), F.col("_timely"))).alias("total_timely"),
        F.count_if(~F.col("_d")).alias("_has_total"),
    )
    return agg.filter(F.col("_has_total") > 0).select(
        "source_path",
        _type_of(F.col("_s")).alias("processing_type"),
        F.col("detail_disposed").cast("bigint").alias("detail_disposed"),
        "total_disposed",
        (F.col("total_disposed") - F.col("detail_disposed")).cast("bigint").alias("diff_disposed"),
        F.col("detail_timely").cast("bigint").alias("detail_timely"),
        "total_timely",
        (F.col("total_timely") - F.col("detail_timely")).cast("bigint").alias("diff_timely"),
    )


def timeliness_structure_errors(cells: DataFrame) -> DataFrame:
    """Why a timeliness workbook cannot be parsed: repeated or missing sections, missing headers, no detail."""
    bounds, rows = section_rows(cells)
    files = cells.select("source_path").distinct()
    b = files.join(bounds, "source_path", "left")
    reasons = []
    for i, (_, label) in enumerate(_TYPES):
        n = F.coalesce(F.col(f"n{i}"), F.lit(0))
        reasons.append(F.when(n > 1, F.lit(f"SECTION_REPEATED:{label}")))
        reasons.append(F.when(n == 0, F.lit(f"SECTION_MISSING:{label}")))
        reasons.append(F.when((n == 1) & F.col(f"h{i}").isNull(), F.lit(f"HEADER_MISSING:{label}")))
    per_file = b.select("source_path", F.explode(F.array_compact(F.array(*reasons))).alias("reason"))
    detail_files = _detail(rows).select("source_path").distinct()
    no_detail = (
        bounds.filter(_valid_file())
        .select("source_path")
        .join(detail_files, "source_path", "left_anti")
        .select("source_path", F.lit("NO_DETAIL_ROWS").alias("reason"))
    )
    return per_file.unionByName(no_detail)


def eligibility_structure_errors(cells: DataFrame) -> DataFrame:
    """Why an eligibility workbook cannot be read: no usable sheet, or no State Total row."""
    chosen = sheet_select(cells)
    no_sheet = chosen.filter(F.col("status") == "NO_SHEET").select("source_path", F.lit("NO_SHEET").alias("reason"))
    picked = cells.join(
        chosen.filter(F.col("status") != "NO_SHEET").select("source_path", F.col("chosen_sheet_idx").alias("sheet_idx")),
        ["source_path", "sheet_idx"],
    )
    sentinel = sentinel_rows(picked)
    no_total = (
        chosen.filter(F.col("status") != "NO_SHEET")
        .select("source_path")
        .join(sentinel, "source_path", "left")
        .filter(F.col("total_row_idx").isNull())
        .select("source_path", F.lit("NO_STATE_TOTAL").alias("reason"))
    )
    return no_sheet.unionByName(no_total)


def period_errors(cells: DataFrame) -> DataFrame:
    files = cells.select("source_path").distinct()
    return files.filter(P.period_from_name(P.base_name("source_path")).isNull()).select(
        "source_path", F.lit("NO_PERIOD").alias("reason")
    )


def structure_errors(timeliness_cells: DataFrame, eligibility_cells: DataFrame) -> DataFrame:
    """Every workbook that cannot be parsed, with each reason, instead of stopping at the first."""
    return (
        timeliness_structure_errors(timeliness_cells)
        .unionByName(period_errors(timeliness_cells))
        .unionByName(eligibility_structure_errors(eligibility_cells))
        .unionByName(period_errors(eligibility_cells))
    )
