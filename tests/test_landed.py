"""Incidents, drivers, coverage, decoding and crosswalk loading on small rows made up for the tests."""

import datetime as dt

import pytest

from ledgerline.functions import presets
from ledgerline.operators import checks, conform, monitoring, quality
from ledgerline.plans.landed import publish_crosswalk
from ledgerline.sources.tables import read_crosswalk_csv
from ledgerline.sources.workbook import _number

PROCESSING = "agency_code string, processing_type string, region string, disposed_count long, timely_count long, source_percent double, reporting_month string, source_file string"
CROSSWALK = "county_fips string, agency_code string, county_name string, region_code string"


def test_incidents_end_with_a_good_or_missing_month(spark):
    at = dt.datetime(2024, 5, 1)
    def result(month, status, run="r1", when=at):
        return ("A", "C", month and dt.date(*month, 1), when, run, status)

    rows = [
        result((2023, 12), "WARN"), result((2024, 1), "FAIL"), result((2024, 2), "PASS"), result((2024, 3), "WARN"),
        result((2024, 5), "PASS"), result((2024, 5), "WARN", "r2"), result((2024, 5), "WARN", "r2"), result(None, "FAIL"),
    ]
    history = spark.createDataFrame(rows, "agency_code string, check_name string, reporting_month date, run_timestamp timestamp, run_id string, status string")
    got = sorted(tuple(r)[2:] for r in monitoring.monitor_incidents(history).collect())
    assert got == [
        (dt.date(2023, 12, 1), dt.date(2024, 1, 1), 2, "FAIL", 1, False),
        (dt.date(2024, 3, 1), dt.date(2024, 3, 1), 1, "WARN", 2, False),
        (dt.date(2024, 5, 1), dt.date(2024, 5, 1), 1, "WARN", 3, True),
    ]


def test_region_effects_add_up_to_the_move(spark):
    rows = [("A", "Applications", r, d, t, None, m, "f") for r, d, t, m in [
        ("01", 100, 90, "2023-12"), ("03", 100, 80, "2023-12"), ("01", 50, 10, "2024-01"), ("04", 50, None, "2024-01"), ("VIC", 999, 0, "2024-01"),
    ]]
    got = {r.region: r for r in monitoring.rate_change_drivers(spark.createDataFrame(rows, PROCESSING)).collect()}
    assert set(got) == {"01", "03", "04"}
    assert (got["03"].disposed, got["03"].baseline_disposed, got["04"].timely, got["04"].baseline_timely) == (0, 100, 0, 0)
    assert sum(r.effect_points for r in got.values()) == pytest.approx(100 * (10 / 100 - 170 / 200))


def test_grain_uniqueness_counts_every_repeated_row(spark):
    rows = [("A", None, "01", 1, 1, 1.0, "2024-01", "f")] * 2 + [("A", "Applications", "01", 1, 1, 1.0, "2024-01", "f")]
    got = {r.rule: r.failed_rows for r in quality.timeliness_rule_results(spark.createDataFrame(rows, PROCESSING)).collect()}
    assert set(got) == {name for name, _ in presets.TIMELINESS_RULES}
    assert (got["Timeliness Grain Uniqueness"], got["Timeliness Required Fields"], got["Timeliness Count Relationship"]) == (2, 2, 0)


def test_coverage_lists_values_as_stored(spark):
    caseload = spark.createDataFrame([("A", " ada ", "2024-01"), ("A", "Bo", "2024-13"), ("A", None, "2024-01")], "agency_code string, county_name string, report_month string")
    processing = spark.createDataFrame([("A", "Applications", r, 1, 1, None, "2024-13", "f") for r in ("01", "02/09", "03", "VIC")], PROCESSING)
    crosswalk = spark.createDataFrame([("1", "A", "Ada", "01")], CROSSWALK)
    got = {tuple(r) for r in checks.check_source_coverage(caseload, processing, crosswalk).collect()}
    assert got == {("month", "A", "2024-13", 5), ("region", "A", "03", 1), ("county", "A", "Bo", 1), ("county", "A", None, 1)}


def test_last_workbook_with_detail_rows_counts(spark):
    detail = spark.createDataFrame([("A", "2024-01", p) for p in ("old", "new", "new", "unlisted")], "agency_code string, reporting_month string, source_path string")
    listing = spark.createDataFrame([("old", dt.datetime(2024, 2, 1)), ("new", dt.datetime(2024, 2, 2)), ("empty", dt.datetime(2024, 2, 3))], "path string, modification_time timestamp")
    assert [r.source_path for r in conform.last_timeliness_workbooks(detail, listing).collect()] == ["new", "new"]


def test_crosswalk_file_is_restored_exactly_and_compared(spark, tmp_path):
    rows = [("007", "A", ' Two "quoted", names\nhere ', "01"), ("008", "A", "Bo", ""), ("009", "A", "bo ", None), ("010", "B", "Cy", "12")]
    path = str(tmp_path / "csv")
    keep = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    spark.createDataFrame(rows, CROSSWALK).write.options(header="true", escape='"', **keep).csv(path)
    names = [c.split()[0] for c in CROSSWALK.split(", ")]
    assert sorted(tuple(r) for r in read_crosswalk_csv(spark, path, names).collect()) == rows
    caseload = spark.createDataFrame([("A", "BO"), ("A", "BO"), ("A", "new"), ("A", None), ("C", "x")], "agency_code string, county_name string")
    got = {tuple(r) for r in publish_crosswalk(path, caseload).collect()}
    assert got == {("A", 3, 2, 2, 1, 1, 1), ("B", 1, 1, 0, 0, 0, 1), ("C", 0, 0, 0, 0, 1, 0)}


@pytest.mark.parametrize("text, shown", [("200.0", "200"), ("0.68230000000000002", "0.6823"), ("1E3", "1000"), ("-0", "0"), ("1e-7", "0.0000001")])
def test_workbook_numbers_are_plain_and_short(text, shown):
    assert _number(text) == shown
