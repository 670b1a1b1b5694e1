"""Parse each landed eligibility workbook once, and keep its rows for all jobs that build on them.

Workbooks come as decoded cell grids and as files. The rows of every readable workbook stay, as which one counts for
an agency and month may change when another lands: the last to arrive does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parsing, presets
from ..functions.periods import base_name
from ..functions.text import collapse_ws, standardize_county_name, strip_ws
from ..operators import conform
from ..operators import structure as S
from ..sources.ledger import FILE, FileLedger
from ..sources.storage import source_path, stored
from ..sources.tables import stack_frames
from ..sources.workbook import decode_files
from .common import cell_grid, tables

BATCH_KEYS = ["agency_code", "report_month"]


def landed_workbooks(spark: SparkSession, data_dir: str, with_files: bool) -> DataFrame:
    """(agency_code, source_path, modification_time, is_file) of every eligibility workbook; no cells are read.

    A file replaces a decoded grid of the same path. Workbooks that the landing folder's listing lacks have no time.
    """
    t = tables(spark, data_dir)
    grids = conform.workbook_files(cell_grid(spark, data_dir, "eligibility")).join(conform.arrivals(t.landing_files), "source_path", "left")
    grids = grids.select("agency_code", *FILE, F.lit(False).alias("is_file"))
    if not with_files:
        return grids
    files = t.workbook_files.filter(S.is_workbook("path") & (F.col("dataset") == "eligibility"))
    files = files.select("agency_code", F.col("path").alias("source_path"), "modification_time", F.lit(True).alias("is_file"))
    return grids.join(files, "source_path", "left_anti").unionByName(files)


def caseload_rows(cells: DataFrame, plan: DataFrame) -> DataFrame:
    """Typed county rows of the readable workbooks of ``plan``, columns found by their header text.

    Rows without any text and non-geographic ones are left out. Texts that cannot be converted become NULL and are named in
    conversion_errors.
    """
    headers = F.transform("cells", lambda x: collapse_ws(x))
    places = [(F.array_position(headers, h) - 1).cast("int").alias(f"at_{c}") for h, c in presets.ELIGIBILITY_HEADERS.items()]
    header = cells.filter(F.col("row_idx") == 1).select("source_path", "sheet_idx", *places)
    sheets = plan.filter(F.col("reason").isNull()).select("source_path", "sheet_idx", "total_row_idx", "report_month")
    rows = cells.join(sheets.join(header, ["source_path", "sheet_idx"]), ["source_path", "sheet_idx"])
    rows = rows.filter("row_idx >= 2 and row_idx <= total_row_idx").filter(F.exists("cells", lambda x: x != ""))
    texts = rows.select("agency_code", "source_path", "report_month", "row_idx", *[F.get("cells", F.col(f"at_{c}")).alias(c) for c in presets.ELIGIBILITY_COLUMNS])
    texts = texts.filter(~F.coalesce(S.exclusion_name(F.col("county_name")).isin(presets.EXCLUDED_ENTITIES), F.lit(False)))
    counts, money, average = presets.COUNT_COLUMNS, "total_snap_payments", "avg_payment_per_case"
    name = standardize_county_name("county_name")
    parsed = texts.select(
        "agency_code", "source_path", "report_month", "row_idx", F.when(strip_ws(name) != "", name).alias("county_name"),
        *[parsing.parse_count(c).alias(c) for c in counts], parsing.parse_money(money).alias(money), parsing.parse_float(average).alias(average),
    )
    errors = F.array_compact(F.array(*[F.when(F.col(f"{c}.error"), F.lit(c)) for c in (*counts, money)]))
    values = [F.when(~F.col(f"{c}.error"), F.col(f"{c}.value")).alias(c) for c in (*counts, money)]
    source = base_name("source_path").alias("source_file")
    return parsed.select("agency_code", "report_month", "source_path", source, "row_idx", "county_name", *values, average, errors.alias("conversion_errors"))


def take_workbooks(spark: SparkSession, data_dir: str, with_files: bool = False) -> FileLedger:
    """Parse the workbooks that no earlier run has taken, also those that arrive late with an old time; returns the ledger.

    Its entries have each workbook's agency, month and, if it cannot be used, the reason.
    """
    ledger = FileLedger(spark, source_path(spark, data_dir, "caseload_workbooks_and_files" if with_files else "caseload_workbooks"))
    new = stored(ledger.untaken(landed_workbooks(spark, data_dir, with_files)), "new_workbooks")
    if new.isEmpty():
        return ledger
    grid = cell_grid(spark, data_dir, "eligibility")
    parts = [grid.join(new.filter("not is_file"), "source_path", "left_semi")]
    unreadable = None
    if with_files:
        files = tables(spark, data_dir).workbook_files.withColumnRenamed("path", "source_path").join(new.filter("is_file"), "source_path", "left_semi")
        decoded = stored(decode_files(files.withColumnRenamed("source_path", "path").select("agency_code", "path", "content")), "decoded_workbooks")
        unreadable = decoded.filter("error is not null").select("source_path", F.lit("UNREADABLE").alias("unreadable"))
        parts.append(decoded.filter("error is null").drop("error"))
    cells = stack_frames(parts)
    plan = conform.eligibility_file_plan(cells)
    entries = new.join(plan.select("source_path", "report_month", "reason"), "source_path", "left")
    if unreadable is not None:
        entries = entries.join(unreadable, "source_path", "left").withColumn("reason", F.coalesce("unreadable", "reason")).drop("unreadable")
    # A file without any row has no plan.
    entries = entries.withColumn("reason", F.when(F.col("report_month").isNull() | F.col("reason").isNotNull(), F.coalesce("reason", F.lit("NO_SHEET"))))
    ledger.enter(entries, caseload_rows(cells, plan))
    return ledger


def last_entries(ledger: FileLedger) -> DataFrame:
    """Each path's last entry: a file comes after a decoded grid, and what arrived later after what arrived earlier."""
    order = F.struct("is_file", "modification_time", "batch")
    entry = F.struct("agency_code", "modification_time", "report_month", "reason", "batch")
    return ledger.entries().groupBy("source_path").agg(F.max_by(entry, order).alias("entry")).select("source_path", "entry.*")


def counting_workbooks(ledger: FileLedger) -> DataFrame:
    """The workbook that counts for each agency and month: of those accepted, the last to arrive (then the greater path)."""
    best = F.max_by(F.struct("source_path", "modification_time", "batch"), F.struct("modification_time", "source_path"))
    return last_entries(ledger).filter("reason is null").groupBy(*BATCH_KEYS).agg(best.alias("best")).select(*BATCH_KEYS, "best.*")


def rows_of(ledger: FileLedger, workbooks: DataFrame) -> DataFrame:
    """The kept rows of some workbooks (source_path, batch)."""
    return ledger.rows().join(workbooks, ["source_path", "batch"], "left_semi").drop("batch")


def changed_months(ledger: FileLedger, job: FileLedger) -> DataFrame:
    """Agency-months whose counting workbook is another than the last one that a job entered, with that workbook.

    Where no workbook counts any more, because the last one was sent again and cannot be used, source_path is NULL.
    """
    now, before = counting_workbooks(ledger), job.entries()
    if before is None:
        return now
    had = before.groupBy(*BATCH_KEYS).agg(F.max_by(F.struct(*FILE), "batch").alias("had"))
    return now.join(had, BATCH_KEYS, "full").filter(~F.struct(*FILE).eqNullSafe(F.col("had"))).drop("had")
