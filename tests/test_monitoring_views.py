"""Catalog views over Gold, and health checks from one scan of each history; the built rows are made up."""

from decimal import Decimal

from ledgerline.operators import monitoring as M
from ledgerline.plans import gold, monitor, pipelines, reports

CASELOAD = ("agency_code string, county_name string, case_count long, eligible_individual_count long, total_snap_payments decimal(18,2), "
            "report_month string, source_file string")
PROCESSING = ("agency_code string, processing_type string, region string, disposed_count long, timely_count long, source_percent double, "
              "reporting_month string, source_file string")
HISTORY = ("run_id string, run_timestamp timestamp, reporting_month date, health_domain string, check_name string, object_name string, "
           "expected_value string, actual_value string, status string, severity string, message string, agency_code string")
CROSSWALK = "county_fips string, agency_code string, county_name string, region_code string"


def test_semantic_views_give_the_metrics_and_follow_gold(spark, data_root):
    small, other = f"{data_root}/sf0.001", f"{data_root}/sf0.01"
    described = pipelines.semantic_views(spark, small).collect()
    assert sorted(described) == sorted(pipelines.semantic_views(spark, small).collect())
    assert {r.view_name for r in described} == {"vw_processing_metrics", "vw_caseload_metrics"} and len(described) == 15 + 19

    def agree(folder):
        for view, job, rate in (("processing", gold.processing_metrics, "timeliness_rate"), ("caseload", gold.caseload_metrics, "avg_payment_per_case")):
            wanted = job(spark, folder)
            wanted = wanted.withColumnRenamed("rate", rate).withColumnRenamed("payment_per_case", rate)
            shown = spark.table(f"semantic.vw_{view}_metrics").select(*wanted.columns)
            assert shown.count() == wanted.count() and shown.exceptAll(wanted).isEmpty() and shown.dtypes == wanted.dtypes

    agree(small)
    pipelines.load_gold_tables(spark, other)
    agree(other)


def test_appended_key_check_equals_the_integrity_check(spark, tmp_path):
    row = lambda name, month, cases=5: ("A", name, cases, 9, Decimal("1.00"), month, "f")
    caseload = [row("Alden", "2024-01"), row("alden ", "2024-02"), row("Nowhere", "2024-01"), row("Nowhere", "2024-02"), row("Nowhere", "2024-02"), row("Nowhere", "Feb 24"), row(None, "2024-02")]
    processing = [("A", "Applications", "01", 10, 9, 0.9, "2024-02", "f"), ("A", "Applications", "01", 10, 9, 0.9, "2024-02", "f"), ("A", None, "02/09", 1, 1, None, "2024-02", "f")]
    for name, rows, schema in (("caseload_reports", caseload, CASELOAD), ("processing_reports", processing, PROCESSING),
                               ("monitoring_results", [], HISTORY), ("county_crosswalk", [("1", "A", "Alden", "01")], CROSSWALK)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    wanted = monitor.monitor_fk_integrity(spark, str(tmp_path)).first()
    appended = {r.check_name: r for r in monitor.monitoring_append(spark, str(tmp_path)).collect()}
    assert appended["CASELOAD_COUNTY_FK_INTEGRITY"].actual_value == str(wanted.orphans) == "4"
    every = spark.read.parquet(f"{tmp_path}/processing_reports.parquet")
    assert M.monitor_combo_completeness(M.processing_profile(every)).collect() == M.monitor_combo_completeness(every).collect()


def test_late_applications(spark, tmp_path):
    rows = [("A", "Applications", region, disposed, timely, None, "2024-02", "f") for region, disposed, timely in
            (("01", 100, 95), ("03", 100, 94), ("04", 21, 0), ("05", 1, 1), ("MEPD", 50, 0), ("06", 5, 6), ("07", None, 1), ("08", 19, 18))]
    spark.createDataFrame(rows, PROCESSING).write.parquet(f"{tmp_path}/processing_reports.parquet")
    found = {r.region_code: (r.late, r.missing_to_target, r.position, round(r.late_share, 4)) for r in reports.late_case_volume(spark, str(tmp_path)).collect()}
    assert found == {"04": (21, 20, 1, 0.6364), "03": (6, 1, 2, 0.1818), "01": (5, 0, 3, 0.1515), "08": (1, 1, 4, 0.0303), "05": (0, 0, 5, 0.0)}
