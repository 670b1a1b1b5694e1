"""Metric, dashboard and model-check jobs over the loaded histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import checks, metrics, star
from .common import tables


def _cl(spark, data_dir):
    t = tables(spark, data_dir)
    return t.caseload_reports, t.county_crosswalk


def check_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months, governed regions and county names that no dimension row covers."""
    t = tables(spark, data_dir)
    return checks.check_source_coverage(t.caseload_reports, t.processing_reports, t.county_crosswalk)


def weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Σtimely / Σdisposed per agency, month and type."""
    return metrics.weighted_rate(tables(spark, data_dir).processing_reports)


def avg_payment_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Σpayments / Σcases per agency."""
    return metrics.avg_payment_per_case(*_cl(spark, data_dir))


def annual_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly Applications headline per agency."""
    return metrics.annual_kpi(tables(spark, data_dir).processing_reports)


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by Applications timeliness, lowest first."""
    return metrics.region_ranking(tables(spark, data_dir).processing_reports)


def monthly_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly timeliness trend per agency and type."""
    return metrics.monthly_rate_trend(tables(spark, data_dir).processing_reports)


def monthly_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly caseload per agency."""
    return metrics.monthly_caseload(*_cl(spark, data_dir))


def entity_monthly_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly caseload of every county of region 03."""
    return metrics.entity_monthly_caseload(*_cl(spark, data_dir), region_code="03")


def rate_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications rate as a region × month matrix per agency."""
    return metrics.rate_heatmap(tables(spark, data_dir).processing_reports)


def rate_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled rate as a type × quarter matrix."""
    return metrics.rate_crosstab(tables(spark, data_dir).processing_reports)


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 counties by cases per agency in 2023-06."""
    return metrics.top_entities(*_cl(spark, data_dir), month="2023-06", k=15)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties with no, zero or only NULL caseload per month."""
    return metrics.coverage_gaps(*_cl(spark, data_dir))


def age_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible individuals by age band with shares."""
    return metrics.age_band_mix(*_cl(spark, data_dir))


def semi_additive_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly caseload without adding month-end snapshots."""
    return metrics.semi_additive_rollup(*_cl(spark, data_dir))


def cross_fact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caseload rolled up to reporting regions beside Applications processing."""
    t = tables(spark, data_dir)
    return metrics.cross_fact_rollup(t.caseload_reports, t.county_crosswalk, t.processing_reports)


def weighted_vs_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of ratios beside ratio of sums, for both metrics."""
    t = tables(spark, data_dir)
    return metrics.weighted_vs_naive(t.processing_reports, t.caseload_reports)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated county names within an agency of the crosswalk."""
    return checks.check_unique_keys(tables(spark, data_dir).county_crosswalk)


def check_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated county × month grains in loaded caseload rows."""
    return checks.check_grain_duplicates(tables(spark, data_dir).caseload_reports)


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of key and required columns."""
    t = tables(spark, data_dir)
    return checks.check_null_keys(
        {n: getattr(t, n) for n in ("caseload_reports", "processing_reports", "county_crosswalk")}
    )


def check_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosswalk counties with a missing or unknown region."""
    return checks.check_orphan_rows(tables(spark, data_dir).county_crosswalk)


def check_fk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolvable county, region and month keys per agency."""
    t = tables(spark, data_dir)
    return checks.check_fk_counts(t.caseload_reports, t.processing_reports, t.county_crosswalk)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing types outside the accepted two."""
    return checks.check_accepted_values(tables(spark, data_dir).processing_reports)


def check_measure_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing rows with negative counts or timely above disposed."""
    return checks.check_measure_bounds(tables(spark, data_dir).processing_reports)


def check_parts_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caseload rows whose age bands do not add up."""
    return checks.check_parts_sum(tables(spark, data_dir).caseload_reports)


def check_zero_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero ratio denominators per agency."""
    t = tables(spark, data_dir)
    return checks.check_zero_denominators(t.caseload_reports, t.processing_reports)


def reconcile_layer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rows against the built caseload fact, per agency."""
    return checks.reconcile_layer_totals(*_cl(spark, data_dir))


def reconcile_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grains where loaded rows and the caseload fact disagree."""
    return checks.reconcile_by_grain(*_cl(spark, data_dir))


def reconcile_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact and semantic-view counts and sums side by side per agency."""
    t = tables(spark, data_dir)
    return checks.reconcile_view_totals(t.processing_reports, t.caseload_reports, t.county_crosswalk)


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five star-schema tables."""
    t = tables(spark, data_dir)
    return checks.check_row_counts(t.caseload_reports, t.processing_reports, t.county_crosswalk)


def check_benchmark_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-Applications rows carrying a benchmark."""
    return checks.check_benchmark_scope(tables(spark, data_dir).processing_reports)


def check_distinct_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region codes reached by each agency's caseload."""
    return checks.check_distinct_domain(*_cl(spark, data_dir))


def row_level_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two independent builds of the caseload metrics compared row by row with multiplicities.

    The first build is the DataFrame operator; the second is the same view written
    in Spark SQL over the loaded tables. Any row in the result is a disagreement.
    """
    caseload, crosswalk = _cl(spark, data_dir)
    first = star.caseload_metrics(caseload, crosswalk)
    caseload.createOrReplaceTempView("_rld_caseload")
    crosswalk.createOrReplaceTempView("_rld_crosswalk")
    second = spark.sql(CASELOAD_METRICS_SQL)
    return checks.row_level_diff(first, second)


# The caseload metrics view written as SQL, as an independent second build.
CASELOAD_METRICS_SQL = r"""
SELECT c.agency_code, x.county_fips, x.county_name, x.region_code, c.report_month AS reporting_month,
       CAST(substr(c.report_month, 1, 4) AS INT) AS year,
       concat('Q', CAST((CAST(substr(c.report_month, 6, 2) AS INT) + 2) DIV 3 AS STRING)) AS quarter,
       date_format(make_date(CAST(substr(c.report_month, 1, 4) AS INT), CAST(substr(c.report_month, 6, 2) AS INT), 1), 'MMM') AS month_name,
       c.case_count, c.eligible_individual_count, c.total_snap_payments,
       CASE WHEN c.case_count <> 0 THEN CAST(c.total_snap_payments AS DOUBLE) / CAST(c.case_count AS DOUBLE) END AS payment_per_case
FROM _rld_caseload c
JOIN _rld_crosswalk x
  ON x.agency_code = c.agency_code AND upper(x.county_name) = upper(trim(c.county_name))
WHERE c.report_month RLIKE '^[0-9]{4}-(0[1-9]|1[0-2])\\z'
"""


def late_case_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where late applications pile up each month, and how many each region fell short of the 95% target."""
    return metrics.late_case_volume(tables(spark, data_dir).processing_reports)
