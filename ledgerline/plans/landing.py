"""Jobs over the landing listing: discovery, months, versions and arrival deadlines."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import periods as P
from ..operators import conform
from ..sources import landing as L
from .common import cell_grid, tables

# The evaluation time of the deadline reports.
AS_OF = int(datetime(2025, 1, 20, tzinfo=timezone.utc).timestamp())


def source_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook files in the landing folder per agency and dataset."""
    return L.source_discovery(tables(spark, data_dir).landing_files)


def period_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting month of every landed file, from its name."""
    return L.period_from_filename(tables(spark, data_dir).landing_files)


def month_from_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month number from file-name tokens."""
    return L.month_from_tokens(tables(spark, data_dir).landing_files)


def latest_file_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workbook that counts per agency, dataset and month."""
    return L.latest_file_version(tables(spark, data_dir).landing_files)


def freshness_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected workbooks judged against their due dates."""
    return L.freshness_sla(tables(spark, data_dir).landing_files, AS_OF)


def revised_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """County rows added, removed or changed when a revised eligibility workbook supersedes the previous one.

    Each readable version is compared with the one before it for the same agency and month, by county and typed
    values (NULL equal to NULL). Only agency-months with several versions are read in full.
    """
    cells = cell_grid(spark, data_dir, "eligibility")
    plan = conform.eligibility_file_plan(cells)
    versions = conform.accepted_versions(plan, tables(spark, data_dir).landing_files).filter("versions > 1")
    bronze, _ = conform.eligibility_bronze(cells.join(versions.select("source_path"), "source_path", "left_semi"))
    typed = conform.convert_eligibility(conform.standardize_eligibility(conform.clean_eligibility(bronze)))
    keys = ["agency_code", "report_month", "version", "county"]
    reported = [c for c in typed.columns if c not in (*keys, "row_idx", "county_name", "source_file", "conversion_errors")]
    named = versions.select("agency_code", "report_month", "version", P.base_name("source_path").alias("source_file"))
    rows = typed.join(named, ["agency_code", "report_month", "source_file"]).withColumnRenamed("county_name", "county")
    # A version's county may appear more than once; compare the set of its value rows.
    per_county = rows.filter("county <> ''").groupBy(*keys).agg(F.array_sort(F.collect_set(F.struct(*reported))).alias("values"))
    later = per_county.filter(F.col("version") > 1).alias("n")
    earlier = per_county.withColumn("version", F.col("version") + 1).alias("o")
    revised = versions.filter(F.col("version") > 1).select("agency_code", "report_month", "version")
    both = later.join(earlier, keys, "full").join(revised, ["agency_code", "report_month", "version"])
    change = (
        F.when(F.col("o.values").isNull(), F.lit("added"))
        .when(F.col("n.values").isNull(), F.lit("removed"))
        .when(F.col("o.values") != F.col("n.values"), F.lit("changed"))
    )
    return both.select(
        *keys, change.alias("change"), F.col("o.values").alias("previous_values"), F.col("n.values").alias("revised_values")
    ).filter(F.col("change").isNotNull())
