"""Quality-rule jobs over the loaded histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import checks, quality
from ..operators.conform import backfill_month
from .common import tables
from pyspark.sql import functions as F


def eligibility_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five eligibility rules per agency."""
    t = tables(spark, data_dir)
    return quality.eligibility_rule_results(t.caseload_reports, t.county_crosswalk)


def timeliness_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten timeliness rules per agency."""
    return quality.timeliness_rule_results(tables(spark, data_dir).processing_reports)


def rule_grain_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated agency × month × type × region keys."""
    return quality.grain_repeats(tables(spark, data_dir).processing_reports)


def rule_rate_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose reported percent disagrees with timely / disposed."""
    return quality.rate_disagreements(tables(spark, data_dir).processing_reports)


def rule_reference_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported names matching no crosswalk county of the agency."""
    t = tables(spark, data_dir)
    return checks.rule_reference_member_detail(t.caseload_reports, t.county_crosswalk)


def rule_code_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch-listed and malformed region codes per agency and month."""
    return quality.region_code_warnings(tables(spark, data_dir).processing_reports)


def rule_required_with_exemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing identity fields or counts, with the MEPD exemption."""
    return quality.required_field_gaps(tables(spark, data_dir).processing_reports)


def metadata_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month of every (file, month) pair, from the column or else the file name."""
    pairs = tables(spark, data_dir).processing_reports.select("source_file", "reporting_month").distinct()
    return backfill_month(pairs)


def per_file_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source files whose rows carry more than one reporting month."""
    t = tables(spark, data_dir)
    rows = t.caseload_reports.select(
        F.lit("eligibility").alias("dataset"), "agency_code", "source_file", F.col("report_month").alias("m")
    ).unionByName(
        t.processing_reports.select(
            F.lit("timeliness").alias("dataset"), "agency_code", "source_file", F.col("reporting_month").alias("m")
        )
    )
    return (
        rows.filter(F.col("m").isNotNull())
        .groupBy("dataset", "agency_code", "source_file")
        .agg(F.count_distinct("m").alias("months"), F.min("m").alias("first_month"), F.max("m").alias("last_month"))
        .filter(F.col("months") >= 2)
    )
