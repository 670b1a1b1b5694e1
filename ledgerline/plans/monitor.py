"""Monitoring jobs: the seven health checks, the append-only history and its analysis."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import periods as P
from ..functions import presets
from ..operators import monitoring as M
from ..operators import star
from ..sources.storage import read_or_none, source_path, stored
from .common import tables

AS_OF = int(datetime(2025, 1, 20, tzinfo=timezone.utc).timestamp())
HISTORY_COLUMNS = [
    "run_id", "run_timestamp", "reporting_month", "health_domain", "check_name", "object_name",
    "expected_value", "actual_value", "status", "severity", "message", "agency_code",
]


def monitor_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival of each expected month per agency and dataset."""
    t = tables(spark, data_dir)
    return M.monitor_freshness(t.caseload_reports, t.processing_reports)


def monitor_entity_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reported counties against the crosswalk per agency-month."""
    t = tables(spark, data_dir)
    return M.monitor_entity_completeness(t.caseload_reports, t.county_crosswalk)


def monitor_combo_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-type completeness per agency-month."""
    return M.monitor_combo_completeness(tables(spark, data_dir).processing_reports)


def monitor_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case totals against the previous three months."""
    return M.monitor_volume_anomaly(tables(spark, data_dir).caseload_reports)


def rate_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each region adds to an unusual move of its agency's Applications timeliness."""
    return M.rate_change_drivers(tables(spark, data_dir).processing_reports)


def monitor_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each health problem began, how long it lasted and whether it is still open."""
    return M.monitor_incidents(tables(spark, data_dir).monitoring_results)


def monitor_rate_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications timeliness against the previous three months."""
    return M.monitor_rate_anomaly(tables(spark, data_dir).processing_reports)


def monitor_fk_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolvable caseload counties per agency."""
    t = tables(spark, data_dir)
    return M.monitor_fk_integrity(t.caseload_reports, t.county_crosswalk)


def monitor_log_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad rows in the monitoring history per agency."""
    return M.monitor_log_validity(tables(spark, data_dir).monitoring_results)


def monitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring results by domain and status."""
    return M.monitor_summary(tables(spark, data_dir).monitoring_results)


def monitor_actionable(spark: SparkSession, data_dir: str) -> DataFrame:
    """WARN and FAIL results, newest first."""
    return M.monitor_actionable(tables(spark, data_dir).monitoring_results)


def monitor_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: start, missing checks, failure."""
    return M.run_health(tables(spark, data_dir).monitoring_results)


def last_success_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last clean run per agency and whether it is overdue."""
    return M.last_success_overdue(tables(spark, data_dir).monitoring_results, AS_OF)


def expected_population_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected counties and region-type pairs missing or repeated per agency-month."""
    t = tables(spark, data_dir)
    return M.expected_population_gaps(t.caseload_reports, t.processing_reports, t.county_crosswalk)


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct county names per agency-month, for cheap completeness screening."""
    return M.approx_entity_counts(tables(spark, data_dir).caseload_reports)


# ---------------------------------------------------------------- the health-check run


def _check(df: DataFrame, month: str, domain: str, name: str, obj: str, expected, actual) -> DataFrame:
    return df.select(
        "agency_code",
        F.col(month).alias("month"),
        F.lit(domain).alias("health_domain"),
        F.lit(name).alias("check_name"),
        F.concat(F.col("agency_code"), F.lit(obj)).alias("object_name"),
        expected.cast("string").alias("expected_value"),
        actual.cast("string").alias("actual_value"),
        "status",
        "severity",
    )


def health_checks(
    caseload: DataFrame, processing: DataFrame, crosswalk: DataFrame, keyed: DataFrame | None = None
) -> DataFrame:
    """The seven checks for every agency and month present in either loaded table, one row per check.

    A month without rows has no counties or combinations, which fails, and nothing that could be an anomaly or
    an unknown key, which passes. ``keyed`` holds the rows whose county keys are checked, by default ``caseload``.
    The histories may be given as their profiles; otherwise each is scanned once to make its profile.
    """
    caseload, processing = _profiles(caseload, processing)
    elig_obj, tml_obj, fact_obj = ".SILVER.SNAP_ELIGIBILITY", ".SILVER.SNAP_TIMELINESS", ".GOLD.FACT_SNAP_CASELOAD_MONTHLY"
    months = (
        caseload.select("agency_code", F.col("report_month").alias("month"))
        .union(processing.select("agency_code", F.col("reporting_month").alias("month")))
        .filter(P.is_valid_month("month"))
        .distinct()
    )
    arrived = []
    for dataset, table, col, name, obj in (
        ("eligibility", caseload, "report_month", "ELIGIBILITY_MONTH_ARRIVAL", elig_obj),
        ("timeliness", processing, "reporting_month", "TIMELINESS_MONTH_ARRIVAL", tml_obj),
    ):
        seen = table.select("agency_code", F.col(col).alias("month")).distinct().withColumn("_seen", F.lit(True))
        rows = months.join(seen, ["agency_code", "month"], "left")
        ok = F.col("_seen").isNotNull()
        rows = rows.select("agency_code", "month", ok.alias("_ok"), *M.with_status(ok))
        arrived.append(
            _check(rows, "month", "FRESHNESS", name, obj, F.col("month"),
                   F.when(F.col("_ok"), F.lit("ARRIVED")).otherwise(F.lit("NOT ARRIVED")))
        )
    entity = M.monitor_entity_completeness(caseload, crosswalk)
    combos = M.monitor_combo_completeness(processing)
    volume = M.monitor_volume_anomaly(caseload)
    rate = M.monitor_rate_anomaly(processing)
    keys = star.crosswalk_keys(crosswalk).select("agency_code", "_name_key", F.lit(True).alias("_hit")).distinct()
    orphans = (
        (caseload if keyed is None else keyed).filter(P.is_valid_month("report_month"))
        .withColumn("_name_key", F.upper(F.trim("county_name")))
        .join(keys, ["agency_code", "_name_key"], "left")
        .groupBy("agency_code", "report_month")
        .agg(F.sum(F.when(F.col("_hit").isNull(), F.col("row_count")).otherwise(0)).alias("orphans"))
    )
    orphans = orphans.select("*", *M.with_status(F.col("orphans") == 0))
    parts = arrived + [
        _check(entity, "report_month", "VOLUME_POPULATION", "ELIGIBILITY_COUNTY_COMPLETENESS", elig_obj,
               F.col("expected"), F.col("actual")),
        _check(combos, "reporting_month", "VOLUME_POPULATION", "TIMELINESS_REGION_TYPE_COMPLETENESS", tml_obj,
               F.lit(presets.EXPECTED_REGION_TYPE_COMBOS), F.col("combos")),
        _check(volume, "report_month", "VOLUME", "CASELOAD_VOLUME_ANOMALY", elig_obj,
               F.round("baseline", 2), F.col("total_cases")),
        _check(orphans, "report_month", "MODEL", "CASELOAD_COUNTY_FK_INTEGRITY", fact_obj,
               F.lit(0), F.col("orphans")),
        _check(rate, "reporting_month", "METRIC", "APPLICATION_TIMELINESS_ANOMALY", tml_obj,
               F.round(F.col("baseline") * 100, 2), F.round(F.col("rate") * 100, 2)),
    ]
    found = reduce(DataFrame.unionByName, parts)
    counties = crosswalk.groupBy("agency_code").agg(F.countDistinct("county_name").cast("string").alias("_counties"))
    combos_expected = F.lit(str(presets.EXPECTED_REGION_TYPE_COMBOS))
    # Domain, check, table, expected and actual value of the checks that a month without rows would lack.
    empty = [
        ("VOLUME_POPULATION", "ELIGIBILITY_COUNTY_COMPLETENESS", elig_obj, F.coalesce("_counties", F.lit("0")), "0"),
        ("VOLUME_POPULATION", "TIMELINESS_REGION_TYPE_COMPLETENESS", tml_obj, combos_expected, "0"),
        ("VOLUME", "CASELOAD_VOLUME_ANOMALY", elig_obj, F.lit(None), None),
        ("MODEL", "CASELOAD_COUNTY_FK_INTEGRITY", fact_obj, F.lit("0"), "0"),
        ("METRIC", "APPLICATION_TIMELINESS_ANOMALY", tml_obj, F.lit(None), None),
    ]
    rows = [
        F.struct(
            F.lit(domain).alias("health_domain"), F.lit(name).alias("check_name"),
            F.concat("agency_code", F.lit(obj)).alias("object_name"), expected.cast("string").alias("expected_value"),
            F.lit(actual).cast("string").alias("actual_value"), *M.with_status(F.lit(not name.endswith("COMPLETENESS"))),
        )
        for domain, name, obj, expected, actual in empty
    ]
    absent = months.join(counties, "agency_code", "left").select("agency_code", "month", F.inline(F.array(*rows)))
    absent = absent.join(found.select("agency_code", "month", "check_name"), ["agency_code", "month", "check_name"], "left_anti")
    return found.join(months, ["agency_code", "month"], "left_semi").unionByName(absent)


def _profiles(caseload: DataFrame, processing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both histories as stored profiles, unless they are profiles already."""
    if "row_count" in caseload.columns:
        return caseload, processing
    return stored(M.caseload_profile(caseload), "caseload_profile"), stored(M.processing_profile(processing), "processing_profile")


def stamp_run(checks: DataFrame, batch_id: str) -> DataFrame:
    """History rows: one run per agency and month, with run id, run time and message."""
    return checks.select(
        F.concat_ws("-", F.lit(batch_id), "agency_code", "month").alias("run_id"),
        F.current_timestamp().alias("run_timestamp"),
        P.month_start("month").alias("reporting_month"),
        "health_domain",
        "check_name",
        "object_name",
        "expected_value",
        "actual_value",
        "status",
        "severity",
        F.concat(F.lower(F.regexp_replace("check_name", "_", " ")), F.lit(" checked.")).alias("message"),
        "agency_code",
    )


def append_history(spark: SparkSession, path: str, seed: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append rows to the history table (seeded once from the loaded history); earlier rows are never rewritten."""
    if read_or_none(spark, path) is None:
        seed.select(*HISTORY_COLUMNS).write.parquet(path)
    new_rows.select(*HISTORY_COLUMNS).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def monitoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven checks for every agency and month and append them to the history; returns this run's rows."""
    t = tables(spark, data_dir)
    batch = f"RUN-{uuid.uuid4().hex[:12]}"
    rows = stamp_run(health_checks(t.caseload_reports, t.processing_reports, t.county_crosswalk), batch)
    history = append_history(spark, source_path(spark, data_dir, "monitoring_history"), t.monitoring_results, rows)
    return history.filter(F.col("run_id").startswith(batch))


def latest_window(caseload: DataFrame, processing: DataFrame, months_back: int = presets.ANOMALY_LOOKBACK_MONTHS):
    """Each agency's latest loaded month, and both histories cut to that month and the months before it
    that its checks look back on, so an append run reads recent data rather than the whole history."""
    months = (
        caseload.select("agency_code", F.col("report_month").alias("month"))
        .union(processing.select("agency_code", F.col("reporting_month").alias("month")))
        .filter(P.is_valid_month("month"))
    )
    latest = months.groupBy("agency_code").agg(F.max("month").alias("_latest"))
    latest = latest.withColumn("_from", P.month_index("_latest") - months_back)

    def recent(df: DataFrame, col: str) -> DataFrame:
        joined = df.join(latest, "agency_code")
        keep = P.is_valid_month(col) & (P.month_index(col) >= F.col("_from")) & (F.col(col) <= F.col("_latest"))
        return joined.filter(keep).drop("_latest", "_from")

    return latest.select("agency_code", F.col("_latest").alias("month")), recent(caseload, "report_month"), recent(
        processing, "reporting_month"
    )


def monitoring_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one run (each agency's latest loaded month) to the history; returns the history after the append."""
    t = tables(spark, data_dir)
    every, processing = _profiles(t.caseload_reports, t.processing_reports)
    latest, caseload, processing = latest_window(every, processing)
    # Unknown keys count in whatever valid month they stand, so this check sees all months.
    keyed = every.filter(P.is_valid_month("report_month")).join(latest, "agency_code").withColumn("report_month", F.col("month")).drop("month")
    checks = health_checks(caseload, processing, t.county_crosswalk, keyed)
    batch = f"RUN-{uuid.uuid4().hex[:12]}"
    rows = stamp_run(checks.join(latest, ["agency_code", "month"], "left_semi"), batch)
    return append_history(spark, source_path(spark, data_dir, "monitoring_history"), t.monitoring_results, rows)
