"""Publishing behind the gate and exactly-once streaming, with inputs built here (made up for the tests)."""

import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from ledgerline.plans.pipelines import gate_and_publish
from ledgerline.streaming import landing as stream

LISTING = "file_id bigint, path string, agency_code string, dataset string, length bigint, modification_time timestamp"


def test_gate_publishes_passing_batches_and_writes_report_first(spark):
    out = tempfile.mkdtemp(prefix="gate-")
    rows = spark.createDataFrame([("A", "2024-01", 1), ("A", "2024-02", 2), ("B", "2024-01", 3)], "agency_code string, report_month string, v int")
    results = spark.createDataFrame(
        [("A", "2024-01", "R1", "PASS", 0), ("A", "2024-01", "R2", "WARNING", 3),
         ("A", "2024-02", "R1", "FAIL", 1), ("B", "2024-01", "R1", "PASS", 0)],
        "agency_code string, report_month string, rule string, status string, failed_rows long",
    )
    published = gate_and_publish(rows, results, ["agency_code", "report_month"], f"{out}/report", f"{out}/silver")
    assert sorted(r["v"] for r in published.collect()) == [1, 3]
    report = spark.read.json(f"{out}/report")
    assert report.filter(F.col("status") == "FAIL").count() == 1


def _listing_file(spark, folder, name, rows):
    """One Parquet file of listing rows dropped into the watched folder."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table({
        "file_id": pa.array(cols[0], pa.int64()), "path": pa.array(cols[1]), "agency_code": pa.array(cols[2]),
        "dataset": pa.array(cols[3]), "length": pa.array(cols[4], pa.int64()),
        "modification_time": pa.array(cols[5], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, f"{folder}/{name}.parquet")


def test_landing_stream_is_exactly_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    src = f"{base}/listing"
    def t(d):
        return datetime(2024, 2, d, tzinfo=timezone.utc)

    _listing_file(spark, src, "a", [(1, "landing/A/eligibility/2024/snap-jan-2024.xls", "A", "eligibility", 10, t(3)),
                                   (2, "landing/A/eligibility/2024/~$snap-jan-2024.xls", "A", "eligibility", 1, t(3))])
    _listing_file(spark, src, "b", [(3, "landing/A/timeliness/2024/timeliness-sept-2023.XLSX", "A", "timeliness", 10, t(4)),
                                   (4, "landing/A/eligibility/2024/readme.txt", "A", "eligibility", 1, t(4))])
    sink, ckpt = f"{base}/accepted", f"{base}/ckpt"
    stream.run_landing_ingest(spark, src, sink, ckpt)
    stream.run_landing_ingest(spark, src, sink, ckpt)
    assert sorted(r["file_id"] for r in spark.read.parquet(sink).collect()) == [1, 3]
    _listing_file(spark, src, "c", [(5, "landing/B/eligibility/2024/snap-feb-2024.xls", "B", "eligibility", 10, t(20))])
    stream.run_landing_ingest(spark, src, sink, ckpt)
    got = {r["file_id"]: r["report_month"] for r in spark.read.parquet(sink).collect()}
    assert got == {1: "2024-01", 3: "2023-09", 5: "2024-02"}


def test_late_arrivals_counted_however_late(spark):
    base = tempfile.mkdtemp(prefix="late-")
    src = f"{base}/listing"
    sink, ckpt = f"{base}/counts", f"{base}/ckpt"
    _listing_file(spark, src, "a", [(1, "x/snap-jan-2024.xls", "A", "eligibility", 1, datetime(2024, 2, 15, 23, tzinfo=timezone.utc))])
    stream.run_late_arrivals(spark, src, sink, ckpt)
    _listing_file(spark, src, "b", [(2, "x/snap-jan-2024-v2.xls", "A", "eligibility", 1, datetime(2024, 2, 16, tzinfo=timezone.utc)),
                                   (3, "x/snap-jan-2023.xls", "A", "eligibility", 1, datetime(2024, 2, 15, 1, tzinfo=timezone.utc))])
    stream.run_late_arrivals(spark, src, sink, ckpt)
    from ledgerline.sources.storage import read_published

    got = sorted((str(r["arrival_date"]), r["files"], r["late_files"]) for r in read_published(spark, sink).collect())
    assert got == [("2024-02-15", 2, 1), ("2024-02-16", 1, 1)]


def test_typed_load_and_csv_crosswalk(spark, tmp_path):
    from decimal import Decimal

    from ledgerline.sources.tables import read_crosswalk_csv, stack_frames, typed_load

    (tmp_path / "xw.csv").write_text("county_name,county_fips,region_code\nAnderson,48001,04\nAndrews,48003,09\n")
    xw = read_crosswalk_csv(spark, str(tmp_path / "xw.csv"))
    assert [tuple(r) for r in xw.orderBy("county_fips").collect()] == [("Anderson", "48001", "04"), ("Andrews", "48003", "09")]
    a = spark.createDataFrame([("x", "12", "3.456")], "county_name string, case_count string, avg_payment_per_case string")
    b = spark.createDataFrame([("y", "n/a")], "county_name string, case_count string")
    stacked = stack_frames([a, b])
    typed = typed_load(stacked, {"county_name": "string", "case_count": "bigint", "avg_payment_per_case": "decimal(18,2)",
                                 "report_month": "string"})
    assert [tuple(r) for r in typed.orderBy("county_name").collect()] == [
        ("x", 12, Decimal("3.46"), None), ("y", None, None, None),
    ]
    assert stack_frames([], "a int").count() == 0


def test_publish_keeps_earlier_versions(spark):
    from ledgerline.sources.storage import publish, read_published

    root = tempfile.mkdtemp(prefix="pub-") + "/table"
    first = publish(spark.createDataFrame([(1,)], "x int"), root)
    publish(spark.createDataFrame([(2,), (3,)], "x int"), root)
    assert sorted(r["x"] for r in read_published(spark, root).collect()) == [2, 3]
    assert [r["x"] for r in first.collect()] == [1]


def test_partition_refresh_repoints_only_rebuilt_months(spark):
    from ledgerline.plans.pipelines import current_manifest, read_partitioned, write_partitions

    root = tempfile.mkdtemp(prefix="refresh-") + "/fact"
    schema = "agency_code string, report_month string, cases long"
    write_partitions(spark.createDataFrame([("A", "2024-01", 1), ("A", "2024-02", 2), ("B", "2024-01", 3)], schema), root)
    before = {r["report_month"] + r["agency_code"]: r["version"] for r in current_manifest(spark, root).collect()}
    write_partitions(spark.createDataFrame([("A", "2024-02", 20), ("A", "2024-02", 21)], schema), root)
    after = {r["report_month"] + r["agency_code"]: r["version"] for r in current_manifest(spark, root).collect()}
    assert after["2024-01A"] == before["2024-01A"] and after["2024-01B"] == before["2024-01B"]
    assert after["2024-02A"] != before["2024-02A"]
    got = sorted((r["agency_code"], r["report_month"], r["cases"]) for r in read_partitioned(spark, root).collect())
    assert got == [("A", "2024-01", 1), ("A", "2024-02", 20), ("A", "2024-02", 21), ("B", "2024-01", 3)]


def test_health_checks_give_seven_rows_per_agency_month(spark):
    from decimal import Decimal

    from ledgerline.functions.presets import EXPECTED_CHECKS
    from ledgerline.plans.monitor import health_checks, stamp_run

    case = ("agency_code string, county_name string, case_count long, eligible_individual_count long, "
            "total_snap_payments decimal(18,2), report_month string, source_file string")
    cl = spark.createDataFrame([("A", "X", 5, 9, Decimal("1.00"), "2024-01", "f"), ("A", "Y", 5, 9, Decimal("1.00"), "2024-02", "f")], case)
    proc = spark.createDataFrame([("A", "Applications", "01", 10, 9, 0.9, "2024-01", "f")],
                                 "agency_code string, processing_type string, region string, disposed_count long, "
                                 "timely_count long, source_percent double, reporting_month string, source_file string")
    xw = spark.createDataFrame([("1", "A", "X", "01"), ("2", "A", "Y", "02")], "county_fips string, agency_code string, county_name string, region_code string")
    rows = stamp_run(health_checks(cl, proc, xw), "RUN-T").collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(str(r["reporting_month"]), set()).add(r["check_name"])
    assert len(rows) == 14 and by_month == {"2024-01-01": set(EXPECTED_CHECKS), "2024-02-01": set(EXPECTED_CHECKS)}
    feb = {r["check_name"]: r["status"] for r in rows if str(r["reporting_month"]) == "2024-02-01"}
    assert feb["TIMELINESS_MONTH_ARRIVAL"] == "FAIL" and feb["ELIGIBILITY_MONTH_ARRIVAL"] == "PASS"
    assert feb["ELIGIBILITY_COUNTY_COMPLETENESS"] == feb["TIMELINESS_REGION_TYPE_COMPLETENESS"] == "FAIL"
    assert feb["APPLICATION_TIMELINESS_ANOMALY"] == "PASS"
    assert {r["severity"] for r in rows if r["status"] == "FAIL"} == {"HIGH"}


def test_append_window_gives_the_same_latest_checks_as_the_full_history(spark, data_root):
    from ledgerline.plans import monitor as M
    from ledgerline.plans.common import tables

    t = tables(spark, f"{data_root}/sf0.001")
    full = M.health_checks(t.caseload_reports, t.processing_reports, t.county_crosswalk)
    latest_all = full.groupBy("agency_code").agg(F.max("month").alias("month"))
    expected = sorted(tuple(r) for r in full.join(latest_all, ["agency_code", "month"], "left_semi").collect())
    latest, caseload, processing = M.latest_window(t.caseload_reports, t.processing_reports)
    got = sorted(tuple(r) for r in M.health_checks(caseload, processing, t.county_crosswalk)
                 .join(latest, ["agency_code", "month"], "left_semi").collect())
    assert got == expected and len(got) > 0
    assert caseload.select("report_month").distinct().count() <= 4 * latest.count()


def test_county_keys_are_dense_in_a_written_large_dimension(spark):
    from ledgerline.operators.star import dim_county

    n, path = 400_000, tempfile.mkdtemp(prefix="county-") + "/dim"
    rows = spark.range(n).selectExpr("lpad(cast((id * 7919) % 400000 as string), 10, '0') county_fips", "'A' agency_code",
                                     "cast(id as string) county_name", "'01' region_code")
    dim_county(rows).write.parquet(path)
    got = spark.read.parquet(path)
    assert got.count() == n and got.filter(F.col("county_key") != F.col("county_fips").cast("long") + 1).count() == 0


def test_jobs_that_keep_state_add_nothing_when_run_again(spark, data_root):
    from ledgerline.plans import pipelines, streams

    folder = f"{data_root}/sf0.001"
    assert streams.landing_stream_ingest(spark, folder).count() == streams.landing_stream_ingest(spark, folder).count() > 0
    assert sorted(streams.late_arrival_stream(spark, folder).collect()) == sorted(streams.late_arrival_stream(spark, folder).collect())
    assert pipelines.incremental_month_refresh(spark, folder).count() > 0
    assert pipelines.incremental_month_refresh(spark, folder).count() == 0


def test_history_takes_one_workbook_for_each_month(spark, data_root):
    from ledgerline.plans.pipelines import caseload_history_upsert, silver_eligibility

    folder = f"{data_root}/sf0.001"
    files = silver_eligibility(spark, folder).groupBy("agency_code", "report_month").agg(F.countDistinct("source_file").alias("n"))
    assert files.count() > 0 and files.filter("n > 1").count() == 0
    assert caseload_history_upsert(spark, folder).count() == caseload_history_upsert(spark, folder).count()
