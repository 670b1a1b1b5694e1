"""Rules, metrics and monitoring checks on small histories built here (all values made up)."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from ledgerline.operators import checks, metrics, monitoring, quality, star

PROC = ("agency_code string, processing_type string, region string, disposed_count long, timely_count long, "
        "source_percent double, reporting_month string, source_file string")
CASE = ("agency_code string, county_name string, case_count long, eligible_individual_count long, eligible_under_5_count long, "
        "eligible_5_17_count long, eligible_18_59_count long, eligible_60_64_count long, eligible_65_plus_count long, "
        "total_snap_payments decimal(18,2), avg_payment_per_case double, report_month string, source_file string")
XW = "county_fips string, agency_code string, county_name string, region_code string"


def proc(spark, rows):
    return spark.createDataFrame([(r + (None,) * 8)[:8] for r in rows], PROC)


def rules_of(df):
    return {r["rule"]: (r["status"], r["failed_rows"]) for r in df.collect()}


def test_timeliness_rules(spark):
    rows = [
        ("A", "Applications", "01", 50, 51, 1.02, "2024-01", "f"),      # timely above disposed
        ("A", "Applications", "03", 0, 1, None, "2024-01", "f"),        # zero denominator, missing percent
        ("A", "Applications", "04", 0, 0, 0.0, "2024-01", "f"),         # 0 of 0 is fine
        ("A", "Applications", "MEPD", None, None, None, "2024-01", "f"),  # exempt from counts
        ("A", "Applications", "05", None, 3, 0.1, "2024-01", "f"),      # missing count, not exempt
        ("A", "Redeterminations", "02/09", 100, 38, 0.38, "2024-01", "f"),
        ("A", "Redeterminations", "06", 100, 38, 0.39, "2024-01", "f"),  # disagrees with the rate
        ("A", " Redeterminations", "07", 10, 5, 0.5, "2024-01", "f"),   # padded type passes when stripped
        ("A", "Redeterminations", "07", 10, 5, 0.5, "2024-01", "f"),
        ("A", "Redeterminations", "07", 10, 5, 0.5, "2024-01", "f"),    # repeated grain
    ]
    got = rules_of(quality.timeliness_rule_results(proc(spark, rows)))
    assert got["Timeliness Required Fields"] == ("FAIL", 1)
    assert got["Timeliness Count Relationship"] == ("FAIL", 2)
    assert got["Timeliness Zero Denominator Rule"] == ("FAIL", 1)
    assert got["Timeliness Source Percent Warning"] == ("WARNING", 2)
    assert got["Timeliness Source Percent Reconciliation"] == ("FAIL", 1)
    assert got["Timeliness Processing Type"] == ("PASS", 0)
    assert got["Timeliness Region Warning"] == ("WARNING", 1)
    assert got["Timeliness Grain Uniqueness"] == ("FAIL", 2)
    assert got["Timeliness Total Reconciliation"] == ("PROFILE", 0)


def test_region_watch_list_hides_malformed_codes(spark):
    rows = [("A", "Applications", "R03", 1, 1, 1.0, "2024-01", "f"), ("A", "Applications", "1", 1, 1, 1.0, "2024-01", "f")]
    assert rules_of(quality.timeliness_rule_results(proc(spark, rows)))["Timeliness Region Warning"] == ("WARNING", 2)
    rows.append(("A", "Applications", "VIC", 1, 1, 1.0, "2024-01", "f"))
    assert rules_of(quality.timeliness_rule_results(proc(spark, rows)))["Timeliness Region Warning"] == ("WARNING", 1)


def caseload(spark, rows):
    full = []
    for agency, name, cases, indiv, pay, month in rows:
        full.append((agency, name, cases, indiv, None, None, None, None, None,
                     None if pay is None else Decimal(pay), None, month, "f"))
    return spark.createDataFrame(full, CASE)


def test_eligibility_rules_and_quarantine(spark):
    xw = spark.createDataFrame([("1", "A", "Marhaven", "03"), ("2", "A", "Port Quarimore", None)], XW)
    cl = caseload(spark, [
        ("A", "Marhaven", 10, 20, "100.00", "2024-01"),
        ("A", "MARHAVEN ", 10, 20, "100.00", "2024-01"),
        ("A", None, 10, 20, "100.00", "2024-01"),
        ("A", "Nowhere", -1, None, "1.00", "2024/02"),
    ])
    got = rules_of(quality.eligibility_rule_results(cl, xw))
    assert got == {
        "County Name Required": ("FAIL", 1),
        "report_month Required": ("FAIL", 1),
        "Required Numeric Fields": ("FAIL", 1),
        "Non-negative Numeric Values": ("FAIL", 1),
        "Valid Reporting Entity": ("FAIL", 2),
    }
    q = quality.quarantine_split(cl, xw).collect()
    reasons = sorted(tuple(r["reasons"]) for r in q)
    assert reasons[0] == ()
    assert ("Non-negative Numeric Values", "Required Numeric Fields", "Valid Reporting Entity",
            "report_month Required") in reasons


def test_fact_caseload_matches_on_space_trim_only(spark):
    xw = spark.createDataFrame([("1", "A", "Marhaven", "03"), ("2", "B", "Marhaven", "04")], XW)
    cl = caseload(spark, [
        ("A", " MARHAVEN ", 1, 1, "1.00", "2024-01"),
        ("A", "Marhaven\t", 1, 1, "1.00", "2024-01"),   # a tab is not trimmed by the star-schema match
        ("A", "Marhaven", 1, 1, "1.00", "2024-13"),
        ("B", "marhaven", 2, 2, "2.00", "2024-01"),
        ("B", "marhaven", 2, 2, "2.00", "2024-01"),     # repeats stay
    ])
    got = sorted((r["county_fips"], r["month_key"]) for r in star.fact_caseload(cl, xw).collect())
    assert got == [("1", 202401), ("2", 202401), ("2", 202401)]


def test_processing_metrics_benchmark(spark):
    rows = [
        ("A", "Applications", "01", 100, 95, None, "2024-01", "f"),
        ("A", "Applications", "03", 0, 0, None, "2024-01", "f"),
        ("A", "Applications", "04", 10, None, None, "2024-01", "f"),
        ("A", "Redeterminations", "05", 10, 9, None, "2024-01", "f"),
        ("A", "Applications", "12", 10, 9, None, "2024-01", "f"),   # ungoverned region
    ]
    got = {r["region_code"]: (r["rate"], r["benchmark_gap"], r["benchmark_status"], r["benchmark_rate"])
           for r in star.processing_metrics(proc(spark, rows)).collect()}
    assert got["01"][2] == "Meets Benchmark" and got["01"][1] == pytest.approx(0.0)
    assert got["03"] == (None, None, None, 0.95)
    assert got["04"][2] == "Below Benchmark"
    assert got["05"] == (0.9, None, None, None)
    assert "12" not in got


def test_weighted_rate_is_ratio_of_sums(spark):
    rows = [("A", "Applications", "01", 100, 90, None, "2024-01", "f"), ("A", "Applications", "03", 1000, 800, None, "2024-01", "f")]
    (r,) = metrics.weighted_rate(proc(spark, rows)).collect()
    assert r["rate"] == pytest.approx(890 / 1100)


def test_combo_completeness_fails_with_twenty_rows(spark):
    regions = ["01", "02/09", "03", "04", "05", "06", "07", "08", "10", "11"]
    rows = [("A", t, r, 1, 1, 1.0, "2024-01", "f") for r in regions for t in ("Applications", "Redeterminations")]
    rows[-1] = ("A", "Applications", "01", 1, 1, 1.0, "2024-01", "f")   # one missing, one doubled
    rows.append(("A", "Applications", "MEPD", None, None, None, "2024-01", "f"))
    (r,) = monitoring.monitor_combo_completeness(proc(spark, rows)).collect()
    assert (r["rows"], r["combos"], r["status"], r["severity"]) == (20, 19, "FAIL", "HIGH")


def test_rate_anomaly_exactly_at_threshold_warns(spark):
    rows = [("A", "Applications", "01", 10, 6, None, "2024-01", "f"), ("A", "Applications", "01", 10, 7, None, "2024-02", "f"),
            ("A", "Applications", "01", 10, 7, None, "2024-06", "f")]
    got = {r["reporting_month"]: (r["status"], r["baseline"]) for r in monitoring.monitor_rate_anomaly(proc(spark, rows)).collect()}
    assert got["2024-02"] == ("WARN", pytest.approx(0.6))
    assert got["2024-06"] == ("PASS", None)   # no month among the three before is present


def test_volume_anomaly_exact_threshold_and_gaps(spark):
    cl = caseload(spark, [("A", "x", 100, 1, "1.00", "2024-01"), ("A", "x", 125, 1, "1.00", "2024-02"),
                          ("A", "x", 100, 1, "1.00", "2024-03"), ("A", "x", 1, 1, "1.00", "2024-09")])
    got = {r["report_month"]: (r["status"], r["baseline"]) for r in monitoring.monitor_volume_anomaly(cl).collect()}
    assert got["2024-02"] == ("WARN", 100.0)
    assert got["2024-03"][0] == "PASS" and got["2024-03"][1] == pytest.approx(112.5)
    assert got["2024-09"] == ("PASS", None)


def test_row_level_diff_counts_multiplicity(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "k int, v string")
    got = sorted((r["k"], r["side"], r["surplus"]) for r in checks.row_level_diff(a, b).collect())
    assert got == [(1, "left", 1), (3, "right", 1)]
    assert checks.row_level_diff(a, a).count() == 0


def test_last_success_overdue(spark):
    hist = "run_id string, run_timestamp timestamp, check_name string, status string, agency_code string"
    from ledgerline.functions.presets import EXPECTED_CHECKS
    ts = datetime(2024, 12, 20, tzinfo=timezone.utc)
    rows = [("r1", ts, c, "PASS", "A") for c in EXPECTED_CHECKS] + [("r2", ts, EXPECTED_CHECKS[0], "PASS", "B")]
    df = spark.createDataFrame(rows, hist)
    as_of = int(datetime(2025, 1, 20, tzinfo=timezone.utc).timestamp())
    got = {r["agency_code"]: r["overdue"] for r in monitoring.last_success_overdue(df, as_of).collect()}
    assert got == {"A": False, "B": True}


def test_approx_entity_counts_within_five_percent(spark):
    rows = [("A", f"County {i} ", i, 1, "1.00", "2024-01") for i in range(3000)]
    rows += [("A", f"COUNTY {i}", i, 1, "1.00", "2024-01") for i in range(100)]
    rows += [("B", None, 1, 1, "1.00", "2024-01"), ("B", "x", 1, 1, "1.00", "2024-01")]
    got = {r["agency_code"]: (r["approx_counties"], r["exact_counties"])
           for r in monitoring.approx_entity_counts(caseload(spark, rows)).collect()}
    assert got["A"][1] == 3000 and abs(got["A"][0] - 3000) <= 150
    assert got["B"] == (1, 1)


def test_round_ratio_half_up_is_exact_on_ties(spark):
    from ledgerline.operators.metrics import round_ratio_half_up

    df = spark.createDataFrame([(27300, 400), (-27300, 400), (1, 8), (-1, 8), (2, 3), (5, 0), (None, 3)], "p long, q long")
    got = [(r[0], r[1]) for r in df.select(round_ratio_half_up("p", "q", 1), round_ratio_half_up("p", "q", 2)).collect()]
    assert got == [(68.3, 68.25), (-68.3, -68.25), (0.1, 0.13), (-0.1, -0.13), (0.7, 0.67), (None, None), (None, None)]


def test_annual_kpi_rounds_percent_and_gap_half_up(spark):
    rows = [("A", "Applications", "01", 400, 273, None, "2024-01", "f")]  # 68.25 % exactly, gap -26.75 points
    (r,) = metrics.annual_kpi(proc(spark, rows)).collect()
    assert (r["percent"], r["gap_points"]) == (68.3, -26.75)
