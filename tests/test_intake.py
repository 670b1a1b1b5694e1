"""Workbooks that land one after another, taken once each; their counties and figures are made up for the tests."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from ledgerline.functions import presets
from ledgerline.operators import conform
from ledgerline.plans import pipelines

CELLS = "agency_code string, source_path string, sheet_idx int, sheet_name string, row_idx long, cells array<string>"
LISTING = "file_id long, path string, agency_code string, dataset string, length long, modification_time timestamp"
FILES = "path string, agency_code string, dataset string, modification_time timestamp, length long, content binary"
LOADED = ("agency_code string, county_name string, case_count long, eligible_individual_count long, eligible_under_5_count long, "
          "eligible_5_17_count long, eligible_18_59_count long, eligible_60_64_count long, eligible_65_plus_count long, "
          "total_snap_payments decimal(18,2), avg_payment_per_case double, report_month string, source_file string")
HEADER = list(presets.ELIGIBILITY_HEADERS)


def grid(path, counties, total=True):
    """A decoded workbook: title, header, one row per (name, cases), total row."""
    rows = [["Caseload"], HEADER] + [[name, str(n), "9", "1", "2", "3", "1", "2", "$1,000.50", "10.5"] for name, n in counties]
    rows += [[""] * 10] + ([["State Total"]] if total else [])
    return [("A", path, 0, presets.CANONICAL_SHEET, i, cells) for i, cells in enumerate(rows)]


def day(n):
    return datetime(2024, 3, n, tzinfo=timezone.utc)


@pytest.fixture
def land(spark, tmp_path):
    """Writes the tables of a data folder anew, as they stand once the given workbooks have landed."""

    def write(name, workbooks, files=(), loaded=()):
        folder = str(tmp_path / name)
        save = lambda rows, schema, table: spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
        save([row for path, (_, counties, *total) in workbooks.items() for row in grid(path, counties, *total)], CELLS, "eligibility_cells")
        save([(i, path, "A", "eligibility", 1, at) for i, (path, (at, *_)) in enumerate(workbooks.items())], LISTING, "landing_files")
        save(list(files), FILES, "workbook_files")
        save(list(loaded), LOADED, "caseload_reports")
        save([("1", "A", "Alden", "01"), ("2", "A", "Birch", "02")], "county_fips string, agency_code string, county_name string, region_code string", "county_crosswalk")
        return folder

    return write


def loaded(month, name=" alden ", cases=5):
    return ("A", name, cases, 9, 1, 2, 3, 1, 2, Decimal("7.00"), 1.5, month, "old.xls")


JAN, JAN_REVISED, FEB = "landing/A/snap-jan-2024.xlsx", "landing/A/snap-jan-2024-v2.xlsx", "landing/A/snap-feb-2024.xlsx"
#: In the order of landing; the revised January workbook comes last, with a time before that of February.
WORKBOOKS = {JAN: (day(2), [("Alden", 10), ("birch", 20), ("State Office", 1)]), FEB: (day(9), [("Alden", 30)]), JAN_REVISED: (day(5), [("Alden", 11)])}


def history(spark, folder):
    return sorted((r.report_month, r.source, r.source_file, r.county_name, r.case_count) for r in pipelines.caseload_full_history(spark, folder).collect())


def test_history_in_steps_equals_one_run(spark, land, monkeypatch):
    rows = [loaded("2023-12"), loaded("2024-01"), loaded("20x4-01")]
    bad_file = [("landing/A/snap-mar-2024.xlsx", "A", "eligibility", day(20), 3, b"cut")]
    expected = [("2023-12", "loaded", "old.xls", "Alden", 5), ("2024-01", "workbook", "snap-jan-2024-v2.xlsx", "Alden", 11), ("2024-02", "workbook", "snap-feb-2024.xlsx", "Alden", 30)]
    assert history(spark, land("whole", WORKBOOKS, bad_file, rows)) == expected
    steps = []
    for n in (1, 2, 3):
        folder = land("steps", dict(list(WORKBOOKS.items())[:n]), bad_file if n > 1 else (), rows)
        steps.append(history(spark, folder))
    assert steps[0][1:] == [("2024-01", "workbook", "snap-jan-2024.xlsx", "Alden", 10), ("2024-01", "workbook", "snap-jan-2024.xlsx", "Birch", 20)]
    assert steps[-1] == expected
    monkeypatch.setattr(conform, "eligibility_file_plan", lambda cells: pytest.fail("parsed a workbook again"))
    assert history(spark, folder) == expected


def test_a_file_replaces_a_decoded_workbook_even_if_it_cannot_be_read(spark, land):
    first = {JAN: WORKBOOKS[JAN]}
    assert len(history(spark, land("same", first))) == 2
    file = [(JAN, "A", "eligibility", day(1), 3, b"cut")]
    assert history(spark, land("same", first, file, [loaded("2024-01")])) == [("2024-01", "loaded", "old.xls", "Alden", 5)]


def silver(spark, folder):
    return sorted((r.report_month, r.county_name, r.case_count) for r in pipelines.silver_eligibility(spark, folder).collect())


def test_silver_judges_new_workbooks_only(spark, land, monkeypatch):
    assert silver(spark, land("silver", {JAN: WORKBOOKS[JAN]})) == [("2024-01", "Alden", 10), ("2024-01", "Birch", 20)]
    folder = land("silver", WORKBOOKS)
    assert silver(spark, folder) == [("2024-01", "Alden", 11), ("2024-02", "Alden", 30)]
    monkeypatch.setattr(conform, "eligibility_file_plan", lambda cells: pytest.fail("parsed a workbook again"))
    monkeypatch.setattr(pipelines, "passing_batches", lambda *a: pytest.fail("judged a workbook again"))
    assert silver(spark, folder) == [("2024-01", "Alden", 11), ("2024-02", "Alden", 30)]
    monkeypatch.undo()
    # A revised workbook with a negative count fails, so its month has no published rows, as if all were judged anew.
    worse = WORKBOOKS | {"landing/A/snap-feb-2024-v2.xlsx": (day(12), [("Alden", -4)])}
    assert silver(spark, land("silver", worse)) == silver(spark, land("silver_whole", worse)) == [("2024-01", "Alden", 11)]


def test_upsert_takes_each_month_from_its_last_workbook(spark, land):
    merged = lambda folder: sorted((r.report_month or "", r.case_count, r._origin) for r in pipelines.caseload_history_upsert(spark, folder).collect())
    rows = [loaded("2024-01"), loaded("2023-12", cases=4), loaded(None, cases=3)]
    assert merged(land("upsert", {JAN: WORKBOOKS[JAN]}, loaded=rows)) == [("", 3, "history"), ("2023-12", 4, "history"), ("2024-01", 10, "batch"), ("2024-01", 20, "batch")]
    assert merged(land("upsert", WORKBOOKS, loaded=rows)) == [("", 3, "history"), ("2023-12", 4, "history"), ("2024-01", 11, "batch"), ("2024-02", 30, "batch")]


def test_a_late_file_with_an_old_time_is_taken_once(spark, land):
    rows = [loaded("2024-01", "Alden"), loaded("2024-02", "Birch")]
    refreshed = lambda workbooks: sorted(r.report_month for r in pipelines.incremental_month_refresh(spark, land("refresh", workbooks, loaded=rows)).collect())
    assert refreshed({FEB: WORKBOOKS[FEB]}) == ["2024-01", "2024-02"]
    late = {FEB: WORKBOOKS[FEB], JAN: WORKBOOKS[JAN]}
    assert refreshed(late) == ["2024-01"] and refreshed(late) == []


def test_a_broken_run_leaves_nothing_that_counts(spark, tmp_path):
    from ledgerline.sources.ledger import FileLedger

    ledger = FileLedger(spark, str(tmp_path / "job"))
    files = spark.createDataFrame([("a", None), ("b", day(1))], "source_path string, modification_time timestamp")
    spark.createDataFrame([("a", 1)], "source_path string, v int").write.parquet(f"{ledger.root}/rows/batch=0001-lost")
    assert ledger.untaken(files).count() == 2
    ledger.enter(files, spark.createDataFrame([("a", 2)], "source_path string, v int"))
    assert ledger.untaken(files).count() == 0
    assert [r.v for r in ledger.rows().join(ledger.entries(), ["source_path", "batch"]).collect()] == [2]


def test_what_was_known_at_any_time(spark, land):
    folder = land("known", WORKBOOKS | {"landing/A/snap-apr-2024.xlsx": (day(15), [("Alden", 1)], False), "landing/A/snap-may-2024.xlsx": (day(16), [("Elsewhere", 7)])})
    rows = pipelines.caseload_as_known(spark, folder).orderBy("report_month", "version").collect()
    utc = lambda t: t and t.astimezone(timezone.utc)
    assert [(r.report_month, r.version, utc(r.valid_from), utc(r.valid_to), r.cases, r.payments) for r in rows] == [
        ("2024-01", 1, day(2), day(5), 30, Decimal("2001.00")), ("2024-01", 2, day(5), None, 11, Decimal("1000.50")),
        ("2024-02", 1, day(9), None, 30, Decimal("1000.50")), ("2024-05", 1, day(16), None, None, None),
    ]
