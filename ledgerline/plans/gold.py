"""Star-schema jobs: dimensions, facts and the semantic views over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import star
from ..sources.storage import output_path, publish
from .common import tables


def dim_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month dimension from every valid month in either loaded history."""
    t = tables(spark, data_dir)
    return star.dim_month(t.caseload_reports, t.processing_reports)


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region dimension per agency, with the merged 02/09 member."""
    return star.dim_region(tables(spark, data_dir).county_crosswalk)


def dim_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """County dimension with a surrogate key in county-code order."""
    return star.dim_county(tables(spark, data_dir).county_crosswalk)


def fact_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing fact: governed regions, valid months, no aggregation."""
    return star.fact_processing(tables(spark, data_dir).processing_reports)


def fact_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caseload fact, replacing the previously published fact table in full."""
    t = tables(spark, data_dir)
    fact = star.fact_caseload(t.caseload_reports, t.county_crosswalk)
    return publish(fact, output_path(spark, "gold", "fact_caseload"))


def staging_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded processing rows under staging names."""
    return star.staging_projection(tables(spark, data_dir).processing_reports)


def processing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing fact rows with rate and the Applications benchmark."""
    return star.processing_metrics(tables(spark, data_dir).processing_reports)


def caseload_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caseload fact rows with attributes and payment per case."""
    t = tables(spark, data_dir)
    return star.caseload_metrics(t.caseload_reports, t.county_crosswalk)
