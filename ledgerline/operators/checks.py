"""Model checks and reconciliation.

Each check returns the violating rows or per-group counts; an empty result (or
all-zero counts) means the check passes. Counts are computed in one aggregate
per table, so a check reads its input once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import periods as P
from ..functions import presets
from ..functions.text import name_key, space_trim_key
from . import star
from .metrics import money_sum


def check_unique_keys(crosswalk: DataFrame) -> DataFrame:
    """County names held more than once within an agency (trimmed, upper-cased)."""
    return (
        crosswalk.groupBy("agency_code", space_trim_key("county_name").alias("name_key"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def check_grain_duplicates(caseload: DataFrame) -> DataFrame:
    """Repeated agency × county × month grains, telling exact repeats from conflicting ones.

    Distinct full rows are counted with a two-level aggregate (distinct rows per
    grain first), so a hot grain never holds all its rows in one task.
    """
    keyed = caseload.withColumn("name_key", space_trim_key("county_name"))
    per_row = keyed.groupBy("agency_code", "name_key", "report_month", *[
        c for c in caseload.columns if c not in ("agency_code", "report_month")
    ]).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("agency_code", "name_key", "report_month")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") > 1)
        .withColumn("conflicting", F.col("distinct_rows") > 1)
    )


NULL_KEY_COLUMNS = {
    "caseload_reports": ["county_name", "report_month", "case_count", "eligible_individual_count", "total_snap_payments"],
    "processing_reports": ["processing_type", "region", "reporting_month", "disposed_count", "timely_count"],
    "county_crosswalk": ["county_fips", "county_name", "region_code"],
}


def check_null_keys(tables: dict[str, DataFrame], columns=NULL_KEY_COLUMNS) -> DataFrame:
    """NULL count of every key and required measure column, one aggregate per table."""
    parts = []
    for table, cols in columns.items():
        df = tables[table]
        agg = df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
        )
        parts.append(
            agg.unpivot(["total_rows"], cols, "column_name", "null_rows").select(
                F.lit(table).alias("table_name"), "column_name", "null_rows", "total_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_orphan_rows(crosswalk: DataFrame, codes=presets.COUNTY_REGION_CODES) -> DataFrame:
    """Crosswalk counties whose region is missing or not a known code."""
    bad = F.col("region_code").isNull() | ~F.col("region_code").isin(list(codes))
    return crosswalk.filter(bad).select("county_fips", "agency_code", "county_name", "region_code")


def check_fk_counts(caseload: DataFrame, processing: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per agency, fact candidates whose county, region or month keys would not resolve, in one pass."""
    cw = star.crosswalk_keys(crosswalk).select(
        "agency_code", "_name_key", F.lit(True).alias("_hit"), F.col("region_code").alias("_region")
    )
    cl = caseload.withColumn("_name_key", space_trim_key("county_name")).join(cw, ["agency_code", "_name_key"], "left")
    c_agg = cl.groupBy("agency_code").agg(
        F.count_if(F.col("_hit").isNull()).alias("county_unmatched"),
        F.count_if(F.col("_hit") & F.col("_region").isNull()).alias("region_unmatched"),
        F.count_if(~P.is_valid_month("report_month")).alias("_month_bad_c"),
    )
    p_agg = processing.groupBy("agency_code").agg(
        F.count_if(~P.is_valid_month("reporting_month")).alias("_month_bad_p"),
        F.count_if(~F.coalesce(F.col("region").isin(presets.GOVERNED_REGIONS), F.lit(False))).alias(
            "region_ungoverned"
        ),
    )
    both = c_agg.join(p_agg, "agency_code", "full")

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return both.select(
        "agency_code",
        z("county_unmatched").alias("county_unmatched"),
        z("region_unmatched").alias("region_unmatched"),
        (z("_month_bad_c") + z("_month_bad_p")).alias("month_invalid"),
        z("region_ungoverned").alias("region_ungoverned"),
    )


def check_accepted_values(processing: DataFrame, accepted=presets.PROCESSING_TYPES) -> DataFrame:
    """Distinct non-NULL processing types outside the accepted values, with row counts."""
    return (
        processing.filter(F.col("processing_type").isNotNull() & ~F.col("processing_type").isin(list(accepted)))
        .groupBy("processing_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_measure_bounds(processing: DataFrame) -> DataFrame:
    """Processing rows with a negative count or more timely than disposed."""
    d, t = F.col("disposed_count"), F.col("timely_count")
    bad = F.coalesce(d < 0, F.lit(False)) | F.coalesce(t < 0, F.lit(False)) | F.coalesce(t > d, F.lit(False))
    return processing.filter(bad).select(
        "agency_code", "reporting_month", "processing_type", "region", "disposed_count", "timely_count"
    )


def check_parts_sum(caseload: DataFrame) -> DataFrame:
    """Caseload rows whose five age bands (NULL read as 0) do not add to eligible individuals."""
    band_sum = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in presets.AGE_BAND_COLUMNS])
    rows = caseload.filter(F.col("eligible_individual_count").isNotNull()).withColumn("band_sum", band_sum)
    return rows.filter(F.col("band_sum") != F.col("eligible_individual_count")).select(
        "agency_code",
        "county_name",
        "report_month",
        "eligible_individual_count",
        F.col("band_sum").cast("bigint").alias("band_sum"),
        (F.col("band_sum") - F.col("eligible_individual_count")).cast("bigint").alias("diff"),
    )


def check_zero_denominators(caseload: DataFrame, processing: DataFrame) -> DataFrame:
    """Rows with zero disposed or zero cases per agency."""
    p = processing.groupBy("agency_code").agg(F.count_if(F.col("disposed_count") == 0).alias("zero_disposed"))
    c = caseload.groupBy("agency_code").agg(F.count_if(F.col("case_count") == 0).alias("zero_cases"))
    both = p.join(c, "agency_code", "full")
    return both.select(
        "agency_code",
        F.coalesce("zero_disposed", F.lit(0)).cast("bigint").alias("zero_disposed"),
        F.coalesce("zero_cases", F.lit(0)).cast("bigint").alias("zero_cases"),
    )


def reconcile_layer_totals(caseload: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Row counts and measure sums of loaded rows (silver) beside the built fact (gold), per agency."""

    def totals(df: DataFrame, layer: str) -> DataFrame:
        sums = df.groupBy("agency_code").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("case_count").alias("case_count"),
            F.sum("eligible_individual_count").alias("eligible_individual_count"),
            money_sum("total_snap_payments").alias("total_snap_payments"),
        )
        # Every agency of the loaded table gets both layers; no rows gives 0 and NULL sums.
        return agencies.join(sums, "agency_code", "left").select(
            "agency_code",
            F.lit(layer).alias("layer"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            "case_count",
            "eligible_individual_count",
            "total_snap_payments",
        )

    agencies = caseload.select("agency_code").distinct()
    silver = caseload.filter(P.is_valid_month("report_month"))
    gold = star.matched_caseload(caseload, crosswalk)
    return totals(silver, "silver").unionByName(totals(gold, "gold"))


def reconcile_by_grain(caseload: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Grains where the loaded rows and the built fact disagree or exist on one side only.

    NULL sums compare equal only to NULL (null-safe comparison), and presence is
    tracked with explicit flags, so a one-sided grain whose sums are NULL is kept.
    """
    keys = ["agency_code", "name_key", "report_month"]
    silver = (
        caseload.filter(P.is_valid_month("report_month"))
        .groupBy("agency_code", space_trim_key("county_name").alias("name_key"), "report_month")
        .agg(F.sum("case_count").alias("silver_cases"), money_sum("total_snap_payments").alias("silver_payments"))
        .withColumn("in_silver", F.lit(True))
    )
    gold = (
        star.matched_caseload(caseload, crosswalk)
        .groupBy("agency_code", F.upper("cw_county_name").alias("name_key"), "report_month")
        .agg(F.sum("case_count").alias("gold_cases"), money_sum("total_snap_payments").alias("gold_payments"))
        .withColumn("in_gold", F.lit(True))
    )
    both = silver.join(gold, keys, "full").select(
        *keys,
        F.coalesce("in_silver", F.lit(False)).alias("in_silver"),
        F.coalesce("in_gold", F.lit(False)).alias("in_gold"),
        "silver_cases",
        "gold_cases",
        "silver_payments",
        "gold_payments",
    )
    differs = (
        (F.col("in_silver") != F.col("in_gold"))
        | ~F.col("silver_cases").eqNullSafe(F.col("gold_cases"))
        | ~F.col("silver_payments").eqNullSafe(F.col("gold_payments"))
    )
    return both.filter(differs)


def check_benchmark_scope(processing: DataFrame) -> DataFrame:
    """Non-Applications processing rows that carry a benchmark field (must be none)."""
    rows = star.processing_metrics(processing)
    non_app = ~F.coalesce(F.col("processing_type") == presets.BENCHMARK_TYPE, F.lit(False))
    carries = (
        F.col("benchmark_rate").isNotNull() | F.col("benchmark_gap").isNotNull() | F.col("benchmark_status").isNotNull()
    )
    return rows.groupBy("agency_code").agg(
        F.count_if(non_app).alias("non_applications"),
        F.count_if(non_app & carries).alias("with_benchmark"),
    )


def check_distinct_domain(caseload: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Distinct crosswalk region codes reached by each agency's caseload fact, with row counts."""
    return (
        star.matched_caseload(caseload, crosswalk)
        .groupBy("agency_code", "region_code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def row_level_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that occur more often in one build than in the other.

    Multiplicities are counted per distinct row on each side (a partial
    aggregate), then compared with a null-safe full join; ``side`` tells which
    build holds the surplus and ``surplus`` by how many copies.
    """
    cols = left.columns
    l_counts = left.groupBy(*[F.col(c).alias(f"_l_{c}") for c in cols]).agg(F.count(F.lit(1)).alias("_left"))
    r_counts = right.groupBy(*[F.col(c).alias(f"_r_{c}") for c in cols]).agg(F.count(F.lit(1)).alias("_right"))
    cond = reduce(lambda a, b: a & b, [F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}")) for c in cols])
    joined = l_counts.join(r_counts, cond, "full")
    out = joined.select(
        *[F.coalesce(F.col(f"_l_{c}"), F.col(f"_r_{c}")).alias(c) for c in cols],
        F.coalesce(F.col("_left"), F.lit(0)).alias("left_rows"),
        F.coalesce(F.col("_right"), F.lit(0)).alias("right_rows"),
    )
    return (
        out.filter(F.col("left_rows") != F.col("right_rows"))
        .withColumn("side", F.when(F.col("left_rows") > F.col("right_rows"), F.lit("left")).otherwise(F.lit("right")))
        .withColumn("surplus", F.abs(F.col("left_rows") - F.col("right_rows")))
    )


def rule_reference_member_detail(caseload: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Reported names matching no crosswalk county of the same agency, with row and month counts."""
    keys = crosswalk.select("agency_code", name_key("county_name").alias("_key")).distinct().withColumn(
        "_hit", F.lit(True)
    )
    rows = caseload.withColumn("_key", name_key("county_name")).join(keys, ["agency_code", "_key"], "left")
    return (
        rows.filter(F.col("_hit").isNull())
        .groupBy("agency_code", "county_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("report_month").alias("months"))
    )


def check_source_coverage(caseload: DataFrame, processing: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Months, governed regions and county names of the loaded tables that no dimension row covers, with their rows."""

    def found(rows: DataFrame, kind: str, value: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), "agency_code", F.col(value).alias("value"))

    months = found(caseload, "month", "report_month").unionByName(found(processing, "month", "reporting_month"))
    months = months.filter(~P.is_valid_month("value"))
    regions = found(processing.filter(F.col("region").isin(presets.GOVERNED_REGIONS)), "region", "region")
    known = star.dim_region(crosswalk).select("agency_code", F.col("region_code").alias("value"))
    names = found(caseload, "county", "county_name").withColumn("_key", space_trim_key("value"))
    counties = crosswalk.select("agency_code", space_trim_key("county_name").alias("_key"))
    missing = [
        months,
        regions.join(known, ["agency_code", "value"], "left_anti"),
        names.join(counties, ["agency_code", "_key"], "left_anti").drop("_key"),
    ]
    return reduce(DataFrame.unionByName, missing).groupBy("kind", "agency_code", "value").agg(F.count(F.lit(1)).alias("rows"))


def reconcile_view_totals(processing: DataFrame, caseload: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Fact and semantic-view row counts and measure sums side by side, one row per agency.

    The views add attributes and ratios only, so each pair must be equal; the
    caseload fact is keyed by county code and reaches its agency through the crosswalk.
    """
    fp = star.fact_processing(processing).groupBy("agency_code").agg(
        F.count(F.lit(1)).alias("processing_fact_rows"), F.sum("disposed_count").alias("fact_disposed")
    )
    vp = star.processing_metrics(processing).groupBy("agency_code").agg(
        F.count(F.lit(1)).alias("processing_view_rows"), F.sum("disposed_count").alias("view_disposed")
    )
    owner = crosswalk.select("county_fips", "agency_code")
    fc = (
        star.fact_caseload(caseload, crosswalk)
        .join(owner, "county_fips")
        .groupBy("agency_code")
        .agg(F.count(F.lit(1)).alias("caseload_fact_rows"), F.sum("case_count").alias("fact_cases"))
    )
    vc = star.caseload_metrics(caseload, crosswalk).groupBy("agency_code").agg(
        F.count(F.lit(1)).alias("caseload_view_rows"), F.sum("case_count").alias("view_cases")
    )
    both = fp.join(vp, "agency_code", "full").join(fc, "agency_code", "full").join(vc, "agency_code", "full")
    counts = ["processing_fact_rows", "processing_view_rows", "caseload_fact_rows", "caseload_view_rows"]
    return both.select(
        "agency_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "fact_disposed",
        "view_disposed",
        "fact_cases",
        "view_cases",
    )


def check_row_counts(caseload: DataFrame, processing: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Row count of each of the five star-schema tables, as built from the loaded tables."""
    built = {
        "dim_month": star.dim_month(caseload, processing),
        "dim_region": star.dim_region(crosswalk),
        "dim_county": star.dim_county(crosswalk),
        "fact_processing": star.fact_processing(processing),
        "fact_caseload": star.fact_caseload(caseload, crosswalk),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in built.items()]
    return reduce(DataFrame.unionByName, parts)
