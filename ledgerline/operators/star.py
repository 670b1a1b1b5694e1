"""Star schema: month, region and county dimensions; processing and caseload facts.

Facts keep one row per loaded row (no aggregation), so every later sum can be
reconciled with the loaded history. Dimension lookups are equi-joins on small
keys; AQE turns them into broadcast joins when the runtime size of the
dimension side is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and
keeps a sort-merge join otherwise, so nothing is broadcast without a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage
from ..functions import periods as P
from ..functions import presets
from ..functions.text import space_trim_key

COUNT_AND_MONEY = presets.COUNT_COLUMNS + ["total_snap_payments"]


def crosswalk_keys(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk with the match key used by the caseload fact (upper-cased official name)."""
    return crosswalk.select(
        "agency_code",
        F.upper("county_name").alias("_name_key"),
        "county_fips",
        F.col("county_name").alias("cw_county_name"),
        "region_code",
    )


def matched_caseload(caseload: DataFrame, crosswalk: DataFrame, require_valid_month: bool = True) -> DataFrame:
    """Loaded caseload rows joined to their crosswalk county; unmatched rows drop out.

    The reported name is matched after trimming spaces and upper-casing, within the
    same agency. Adds ``county_fips``, ``cw_county_name``, ``region_code``,
    ``reporting_month`` and ``month_key``. Repeated rows stay repeated.
    """
    rows = caseload.withColumn("_name_key", space_trim_key("county_name"))
    if require_valid_month:
        rows = rows.filter(P.is_valid_month("report_month"))
    return (
        rows.join(crosswalk_keys(crosswalk), ["agency_code", "_name_key"], "inner")
        .drop("_name_key")
        .withColumn("reporting_month", F.col("report_month"))
        .withColumn("month_key", P.month_key("report_month"))
    )


def fact_caseload(caseload: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Caseload fact: one row per matched loaded row, keyed by county code and month."""
    return matched_caseload(caseload, crosswalk).select("county_fips", "month_key", *COUNT_AND_MONEY)


def governed_processing(processing: DataFrame, regions=presets.GOVERNED_REGIONS) -> DataFrame:
    """Processing rows of governed regions with a valid month, plus ``region_code`` and ``month_key``."""
    return (
        processing.filter(F.col("region").isin(list(regions)) & P.is_valid_month("reporting_month"))
        .withColumn("region_code", F.col("region"))
        .withColumn("month_key", P.month_key("reporting_month"))
    )


def fact_processing(processing: DataFrame) -> DataFrame:
    """Processing fact: governed regions only, month key attached, source rate dropped."""
    return governed_processing(processing).select(
        "agency_code", "region_code", "month_key", "processing_type", "disposed_count", "timely_count"
    )


def dim_month(caseload: DataFrame, processing: DataFrame) -> DataFrame:
    """One row per valid month present in either history table."""
    months = (
        caseload.select(F.col("report_month").alias("reporting_month"))
        .union(processing.select("reporting_month"))
        .filter(P.is_valid_month("reporting_month"))
        .distinct()
    )
    m = F.col("reporting_month")
    return months.select(
        P.month_key(m).alias("month_key"),
        m,
        P.month_year(m).alias("year"),
        P.quarter_label(m).alias("quarter"),
        P.month_number(m).alias("month_number"),
        P.month_label(m).alias("month_name"),
    )


def dim_region(
    crosswalk: DataFrame,
    extra_code: str = presets.MERGED_REGION_CODE,
    extra_number: int = presets.MERGED_REGION_NUMBER,
) -> DataFrame:
    """Each agency's crosswalk regions plus the merged reporting member."""
    codes = crosswalk.filter(F.col("region_code").isNotNull()).select("agency_code", "region_code").distinct()
    merged = crosswalk.select("agency_code").distinct().withColumn("region_code", F.lit(extra_code))
    both = codes.withColumn("region_number", F.col("region_code").try_cast("int")).unionByName(
        merged.withColumn("region_number", F.lit(extra_number))
    )
    return both.select(
        "agency_code",
        "region_code",
        F.col("region_number").cast("int").alias("region_number"),
        F.concat(F.lit("Region "), F.col("region_code")).alias("region_name"),
    )


def dim_county(crosswalk: DataFrame) -> DataFrame:
    """County dimension with a surrogate key in county-code order.

    The key is a dense global position. Instead of a single-partition window, the
    crosswalk is range-partitioned by code, each partition is numbered locally, and
    the sizes of the preceding partitions (one small row per partition) are added.
    The numbered rows are stored first: computed twice, their partitions could differ.
    """
    ordered = crosswalk.select("county_fips", "agency_code", "county_name", "region_code").repartitionByRange(
        "county_fips"
    )
    parts = cut_lineage(ordered.withColumn("_part", F.spark_partition_id()))
    local = parts.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy("county_fips")))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return local.join(F.broadcast(offsets), "_part").select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint").alias("county_key"),
        "county_fips",
        "agency_code",
        "county_name",
        "region_code",
    )


def processing_metrics(processing: DataFrame) -> DataFrame:
    """Processing fact rows with month attributes, rate and the Applications benchmark."""
    rows = governed_processing(processing)
    disposed, timely = F.col("disposed_count"), F.col("timely_count")
    rate = F.when(disposed != 0, timely.cast("double") / disposed.cast("double"))
    is_bench = F.coalesce(F.col("processing_type") == presets.BENCHMARK_TYPE, F.lit(False))
    bench = F.lit(presets.BENCHMARK_RATE)
    m = F.col("reporting_month")
    return rows.select(
        "agency_code",
        "region_code",
        "reporting_month",
        P.month_year(m).alias("year"),
        P.quarter_label(m).alias("quarter"),
        P.month_label(m).alias("month_name"),
        "processing_type",
        "disposed_count",
        "timely_count",
        rate.alias("rate"),
        F.when(is_bench, bench).alias("benchmark_rate"),
        F.when(is_bench & (disposed > 0), rate - bench).alias("benchmark_gap"),
        F.when(is_bench & ~F.coalesce(disposed == 0, F.lit(False)),
               F.when(F.coalesce(rate >= bench, F.lit(False)), F.lit("Meets Benchmark"))
               .otherwise(F.lit("Below Benchmark"))).alias("benchmark_status"),
    )


def caseload_metrics(caseload: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Caseload fact rows with county, region and month attributes and payment per case."""
    rows = matched_caseload(caseload, crosswalk)
    m = F.col("reporting_month")
    cases = F.col("case_count")
    return rows.select(
        "agency_code",
        "county_fips",
        F.col("cw_county_name").alias("county_name"),
        "region_code",
        "reporting_month",
        P.month_year(m).alias("year"),
        P.quarter_label(m).alias("quarter"),
        P.month_label(m).alias("month_name"),
        "case_count",
        "eligible_individual_count",
        "total_snap_payments",
        F.when(cases != 0, F.col("total_snap_payments").cast("double") / cases.cast("double")).alias(
            "payment_per_case"
        ),
    )


def staging_projection(processing: DataFrame) -> DataFrame:
    """Loaded processing rows under staging names; the source rate is left out."""
    return processing.select(
        "agency_code", "processing_type", "region", "disposed_count", "timely_count", "reporting_month", "source_file"
    )
