"""Governed metrics and the dashboard tables behind each chart.

Ratios are always recomputed from sums at the requested grain (never a mean of
row ratios), snapshots (cases, individuals) are not added over months, and the
two processing types are never pooled into one rate. Every aggregation is a
``groupBy`` with partial (map-side) aggregation, so a very large agency only
adds rows to the partial aggregates, never one oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import periods as P
from ..functions import presets
from . import star


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def round_ratio_half_up(p, q, digits: int) -> Column:
    """p / q rounded half up (away from zero) to ``digits`` decimals, computed exactly on integers.

    Rounding a binary double can put an exact tie on the wrong side; this works on
    the integer numerator and denominator instead:
    ``sign · ((|p|·2·10^d + |q|) div 2|q|) / 10^d``. NULL when q is 0 or either is NULL.
    """
    p = F.col(p) if isinstance(p, str) else p
    q = F.col(q) if isinstance(q, str) else q
    scale = 10 ** digits
    big_p, big_q = F.abs(p.cast("decimal(38,0)")), F.abs(q.cast("decimal(38,0)"))
    numerator = (big_p * F.lit(2 * scale).cast("decimal(38,0)") + big_q).cast("decimal(38,0)")
    denominator = (big_q * 2).cast("decimal(38,0)")
    # Subtracting the remainder first makes the division exact, so no rounding creeps in.
    steps = ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")
    sign = F.signum(p.cast("double")) * F.signum(q.cast("double"))
    return F.when(q != 0, sign * steps.cast("double") / scale)


def money_sum(c) -> Column:
    return F.sum(F.col(c) if isinstance(c, str) else c).cast("decimal(28,2)")


def applications(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("processing_type") == presets.BENCHMARK_TYPE)


def weighted_rate(processing: DataFrame, dims=("agency_code", "reporting_month", "processing_type")) -> DataFrame:
    """Σtimely / Σdisposed at any grain of the processing fact."""
    return (
        star.governed_processing(processing)
        .groupBy(*dims)
        .agg(F.sum("disposed_count").alias("disposed"), F.sum("timely_count").alias("timely"))
        .withColumn("rate", ratio(F.col("timely"), F.col("disposed")))
    )


def avg_payment_per_case(caseload: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Σpayments / Σcases per agency over rows with both values present."""
    rows = star.matched_caseload(caseload, crosswalk).filter(
        F.col("total_snap_payments").isNotNull() & F.col("case_count").isNotNull()
    )
    return (
        rows.groupBy("agency_code")
        .agg(money_sum("total_snap_payments").alias("payments"), F.sum("case_count").alias("cases"))
        .withColumn("avg_payment", ratio(F.col("payments"), F.col("cases")))
    )


def annual_kpi(processing: DataFrame) -> DataFrame:
    """Yearly Applications headline: rows, sums, percent and gap to the benchmark in points."""
    rows = applications(star.governed_processing(processing))
    agg = rows.groupBy("agency_code", P.month_year("reporting_month").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("disposed_count").alias("disposed"),
        F.sum("timely_count").alias("timely"),
    )
    t, d = F.col("timely"), F.col("disposed")
    # (t/d - 0.95) * 100 == (100 t - 95 d) / d, rounded exactly.
    gap_numerator = t * 100 - d * int(round(presets.BENCHMARK_RATE * 100))
    return agg.select(
        "agency_code",
        "year",
        "rows",
        "disposed",
        "timely",
        round_ratio_half_up(t * 100, d, 1).alias("percent"),
        round_ratio_half_up(gap_numerator, d, 2).alias("gap_points"),
    )


def region_ranking(processing: DataFrame) -> DataFrame:
    """Applications rate per region, ranked within the agency, lowest first."""
    agg = (
        applications(star.governed_processing(processing))
        .groupBy("agency_code", "region_code")
        .agg(F.sum("disposed_count").alias("disposed"), F.sum("timely_count").alias("timely"))
        .withColumn("rate", ratio(F.col("timely"), F.col("disposed")))
    )
    w = Window.partitionBy("agency_code").orderBy(F.col("rate").asc_nulls_last(), F.col("region_code").asc())
    return agg.withColumn("position", F.row_number().over(w).cast("int"))


def monthly_rate_trend(processing: DataFrame) -> DataFrame:
    """Regions reporting, sums and percent per agency, month and type."""
    agg = (
        star.governed_processing(processing)
        .groupBy("agency_code", "reporting_month", "processing_type")
        .agg(
            F.count_distinct("region_code").alias("regions"),
            F.sum("disposed_count").alias("disposed"),
            F.sum("timely_count").alias("timely"),
        )
    )
    return agg.withColumn("percent", round_ratio_half_up(F.col("timely") * 100, F.col("disposed"), 2))


def _caseload_sums(rows: DataFrame, keys) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("county_fips").alias("counties"),
        F.sum("case_count").alias("cases"),
        F.sum("eligible_individual_count").alias("individuals"),
        money_sum("total_snap_payments").alias("payments"),
    )


def monthly_caseload(caseload: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Rows, distinct counties, cases, individuals and payments per agency and month."""
    return _caseload_sums(star.matched_caseload(caseload, crosswalk), ["agency_code", "reporting_month"])


def entity_monthly_caseload(caseload: DataFrame, crosswalk: DataFrame, region_code: str = "03") -> DataFrame:
    """Monthly caseload of chosen counties (here: every county of one crosswalk region)."""
    chosen = crosswalk.filter(F.col("region_code") == region_code)
    rows = star.matched_caseload(caseload, chosen)
    return _caseload_sums(rows, ["county_fips", "agency_code", "reporting_month"]).select(
        "county_fips", "agency_code", "reporting_month", "rows", "cases", "individuals", "payments"
    )


def rate_heatmap(processing: DataFrame) -> DataFrame:
    """Applications rate as a region × month matrix per agency.

    One row per agency and region; ``rates`` maps each reported month to total
    timely over total disposed. A map keeps the matrix open-ended in months
    without a driver-side pass to discover the columns; each map holds at most
    one entry per month.
    """
    sums = (
        applications(star.governed_processing(processing))
        .groupBy("agency_code", "region_code", "reporting_month")
        .agg(F.sum("timely_count").alias("t"), F.sum("disposed_count").alias("d"))
    )
    cells = sums.withColumn("rate", ratio(F.col("t"), F.col("d")))
    return cells.groupBy("agency_code", "region_code").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("reporting_month", "rate")))).alias("rates")
    )


def rate_crosstab(processing: DataFrame, quarters=("2022-1", "2022-2", "2022-3", "2022-4", "2023-1", "2023-2")) -> DataFrame:
    """Pooled rate of all agencies as a processing-type × calendar-quarter matrix."""
    rows = star.governed_processing(processing).withColumn(
        "q",
        F.concat(
            P.month_year("reporting_month").cast("string"),
            F.lit("-"),
            (F.floor((P.month_number("reporting_month") - 1) / 3) + 1).cast("string"),
        ),
    )
    sums = rows.groupBy("processing_type", "q").agg(
        F.sum("timely_count").alias("t"), F.sum("disposed_count").alias("d")
    ).withColumn("rate", ratio(F.col("t"), F.col("d")))
    wide = sums.groupBy("processing_type").pivot("q", list(quarters)).agg(F.first("rate"))
    return wide.select(
        "processing_type", *[F.col(q).alias("q" + q.replace("-", "_")) for q in quarters]
    )


def top_entities(caseload: DataFrame, crosswalk: DataFrame, month: str = "2023-06", k: int = 15) -> DataFrame:
    """The k counties with the most cases per agency in one month (a top-k report)."""
    rows = star.matched_caseload(caseload, crosswalk).filter(F.col("reporting_month") == month)
    per_county = rows.groupBy("agency_code", "county_fips", "cw_county_name").agg(F.sum("case_count").alias("cases"))
    w = Window.partitionBy("agency_code").orderBy(F.col("cases").desc_nulls_last(), F.col("county_fips").asc())
    return (
        per_county.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= k)
        .select("agency_code", "position", "county_fips", F.col("cw_county_name").alias("county_name"), "cases")
    )


def month_range(first: str, last: str) -> list[str]:
    y, m = int(first[:4]), int(first[5:7])
    out = []
    while f"{y:04d}-{m:02d}" <= last:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def coverage_gaps(caseload: DataFrame, crosswalk: DataFrame, first: str = "2022-01", last: str = "2023-06") -> DataFrame:
    """Crosswalk counties with no caseload ('absent'), zero cases or only NULL cases in a month."""
    months = F.array(*[F.lit(m) for m in month_range(first, last)])
    per = (
        star.matched_caseload(caseload, crosswalk)
        .groupBy("county_fips", "reporting_month")
        .agg(F.sum("case_count").alias("cases"))
        .withColumn("_present", F.lit(True))
    )
    grid = crosswalk.select("county_fips", "agency_code", F.explode(months).alias("reporting_month"))
    joined = grid.join(per, ["county_fips", "reporting_month"], "left")
    state = (
        F.when(F.col("_present").isNull(), F.lit("absent"))
        .when(F.col("cases").isNull(), F.lit("null"))
        .when(F.col("cases") == 0, F.lit("zero"))
    )
    return joined.withColumn("state", state).filter(F.col("state").isNotNull()).select(
        "county_fips", "agency_code", "reporting_month", "state", "cases"
    )


def age_band_mix(caseload: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Eligible individuals by age band per agency and month, with each band's share."""
    rows = star.matched_caseload(caseload, crosswalk)
    sums = rows.groupBy("agency_code", "reporting_month").agg(
        *[F.sum(c).alias(b) for c, b in zip(presets.AGE_BAND_COLUMNS, presets.AGE_BANDS)]
    )
    long = sums.unpivot(
        ["agency_code", "reporting_month"], list(presets.AGE_BANDS), "band", "individuals"
    )
    total = F.sum("individuals").over(Window.partitionBy("agency_code", "reporting_month"))
    return long.withColumn("share", ratio(F.col("individuals"), total)).select(
        "agency_code", "reporting_month", "band", F.col("individuals").cast("bigint"), "share"
    )


def semi_additive_rollup(caseload: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Quarterly rollup: payments add, cases take the last month present and the monthly mean."""
    rows = star.matched_caseload(caseload, crosswalk)
    monthly = rows.groupBy("agency_code", "reporting_month").agg(
        F.sum("case_count").alias("cases"), money_sum("total_snap_payments").alias("payments")
    )
    quarter = F.concat(P.month_year("reporting_month").cast("string"), F.lit("-"), P.quarter_label("reporting_month"))
    return (
        monthly.withColumn("quarter", quarter)
        .groupBy("agency_code", "quarter")
        .agg(
            F.count(F.lit(1)).alias("months"),
            money_sum("payments").alias("payments"),
            F.max_by("cases", "reporting_month").alias("cases_last"),
            F.avg(F.col("cases").cast("double")).alias("cases_mean"),
        )
    )


def cross_fact_rollup(caseload: DataFrame, crosswalk: DataFrame, processing: DataFrame) -> DataFrame:
    """County caseload rolled up to reporting regions beside Applications processing.

    Joined on agency, region and month together, never on month alone.
    """
    region = F.when(F.col("region_code").isin(presets.MERGED_REGION_PARTS), F.lit(presets.MERGED_REGION_CODE)).otherwise(
        F.col("region_code")
    )
    cases = (
        star.matched_caseload(caseload, crosswalk)
        .filter(F.col("region_code").isNotNull())
        .groupBy("agency_code", region.alias("region_code"), "reporting_month")
        .agg(F.sum("case_count").alias("cases"))
    )
    disposed = (
        applications(star.governed_processing(processing))
        .groupBy("agency_code", "region_code", "reporting_month")
        .agg(F.sum("disposed_count").alias("disposed"))
    )
    both = cases.join(disposed, ["agency_code", "region_code", "reporting_month"], "full")
    return both.select(
        "agency_code",
        "region_code",
        "reporting_month",
        "cases",
        "disposed",
        F.when(F.col("cases") != 0, F.col("disposed").cast("double") * 1000 / F.col("cases").cast("double")).alias(
            "applications_per_1000_cases"
        ),
    )


def weighted_vs_naive(processing: DataFrame, caseload: DataFrame) -> DataFrame:
    """Mean of row ratios next to the ratio of sums, for timeliness and payment per case."""

    def pair(df: DataFrame, month: str, num: str, den: str, metric: str) -> DataFrame:
        both = F.col(num).isNotNull() & F.col(den).isNotNull()
        row_ratio = F.when(both & (F.col(den) > 0), F.col(num).cast("double") / F.col(den).cast("double"))
        agg = df.groupBy("agency_code", F.col(month).alias("month")).agg(
            F.avg(row_ratio).alias("naive"),
            F.sum(F.when(both, F.col(num))).alias("_n"),
            F.sum(F.when(both, F.col(den))).alias("_d"),
        )
        return agg.select(
            "agency_code", "month", F.lit(metric).alias("metric"), "naive", ratio(F.col("_n"), F.col("_d")).alias("weighted")
        )

    timeliness = pair(applications(processing), "reporting_month", "timely_count", "disposed_count", "timeliness")
    payment = pair(caseload, "report_month", "total_snap_payments", "case_count", "payment_per_case")
    return timeliness.unionByName(payment)


def regional_extract(
    caseload: DataFrame,
    crosswalk: DataFrame,
    first: str = "2023-01",
    last: str = "2023-06",
    agencies: list[str] | None = None,
    grain: str = "region",
) -> DataFrame:
    """Validated caseload extract by period and agency, at county or region grain.

    Names match the crosswalk after stripping and upper-casing; exact repeated
    rows count once.
    """
    from ..functions.text import name_key

    rows = caseload.filter((F.col("report_month") >= first) & (F.col("report_month") <= last))
    if agencies:
        rows = rows.filter(F.col("agency_code").isin(agencies))
    rows = rows.distinct().withColumn("_key", name_key("county_name"))
    cw = crosswalk.select("agency_code", F.upper("county_name").alias("_key"), "county_fips", "region_code")
    if agencies:
        cw = cw.filter(F.col("agency_code").isin(agencies))
    matched = rows.join(cw, ["agency_code", "_key"], "inner")
    keys = ["agency_code", "region_code", "report_month"] if grain == "region" else [
        "agency_code", "region_code", "county_fips", "report_month"
    ]
    return matched.groupBy(*keys).agg(
        F.count_distinct("county_fips").alias("counties"),
        F.sum("case_count").alias("case_count"),
        money_sum("total_snap_payments").alias("total_snap_payments"),
    )


def late_case_volume(processing: DataFrame, target_percent: int = 95) -> DataFrame:
    """Late applications of each region and month, their share of the agency's, and how many more in time would have met the target.

    The target is compared in whole numbers, so a region exactly at it misses nothing.
    """
    disposed, timely = F.col("disposed_count"), F.col("timely_count")
    rows = star.governed_processing(processing).filter(F.col("processing_type") == presets.BENCHMARK_TYPE)
    sums = rows.filter((timely >= 0) & (timely <= disposed)).groupBy("agency_code", "region_code", "reporting_month").agg(
        F.sum(disposed).alias("disposed"), F.sum(timely).alias("timely")
    ).withColumn("late", F.col("disposed") - F.col("timely"))
    month = Window.partitionBy("agency_code", "reporting_month")
    total = F.sum("late").over(month)
    short = F.expr(f"cast(({target_percent} * disposed + 99) div 100 as long) - timely")  # the target, rounded up
    return sums.select(
        "*", F.when(total != 0, F.col("late") / total).alias("late_share"), F.greatest(short, F.lit(0)).alias("missing_to_target"),
        F.row_number().over(month.orderBy(F.desc("late"), "region_code")).alias("position"),
    )
