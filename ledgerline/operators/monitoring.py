"""Health checks over the loaded histories and analysis of the monitoring log.

Every check first aggregates to one row per agency and month (partial
aggregation absorbs a very large agency), so the windows that compare a month
with its predecessors run over tiny monthly series. Look-backs use a range
frame on a month index, so a missing month is a gap rather than pulling an
older month into the baseline.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import periods as P
from ..functions import presets
from ..functions.text import name_key
from . import star
from .metrics import month_range, round_ratio_half_up


def with_status(ok: Column, bad_status: str = "FAIL") -> list[Column]:
    """``status`` and ``severity`` columns: PASS/INFO when ``ok``, else the bad status and its severity."""
    status = F.when(ok, F.lit("PASS")).otherwise(F.lit(bad_status))
    severity = F.when(ok, F.lit("INFO")).otherwise(F.lit(presets.SEVERITY_OF[bad_status]))
    return [status.alias("status"), severity.alias("severity")]


def monitor_freshness(caseload: DataFrame, processing: DataFrame, first: str = "2022-01", last: str = "2023-06") -> DataFrame:
    """Whether each expected month has arrived, per agency and dataset."""
    months = F.array(*[F.lit(m) for m in month_range(first, last)])
    arrived = (
        caseload.select("agency_code", F.lit("eligibility").alias("dataset"), F.col("report_month").alias("reporting_month"))
        .union(processing.select("agency_code", F.lit("timeliness").alias("dataset"), "reporting_month"))
        .distinct()
        .withColumn("_arrived", F.lit(True))
    )
    agencies = caseload.select("agency_code").union(processing.select("agency_code")).distinct()
    datasets = F.array(F.lit("eligibility"), F.lit("timeliness"))
    expected = agencies.select(
        "agency_code", F.explode(datasets).alias("dataset")
    ).select("agency_code", "dataset", F.explode(months).alias("reporting_month"))
    joined = expected.join(arrived, ["agency_code", "dataset", "reporting_month"], "left")
    ok = F.col("_arrived").isNotNull()
    return joined.select(
        "agency_code",
        "dataset",
        "reporting_month",
        F.when(ok, F.lit("ARRIVED")).otherwise(F.lit("NOT ARRIVED")).alias("actual_value"),
        *with_status(ok),
    )


def monitor_entity_completeness(caseload: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Distinct reported counties per agency-month against the agency's crosswalk size."""
    expected = crosswalk.groupBy("agency_code").agg(F.count(F.lit(1)).alias("expected"))
    actual = caseload.groupBy("agency_code", "report_month").agg(
        F.count_distinct(name_key("county_name")).alias("actual")
    )
    joined = actual.join(expected, "agency_code", "left").withColumn(
        "expected", F.coalesce("expected", F.lit(0)).cast("bigint")
    )
    return joined.select(
        "agency_code", "report_month", "expected", "actual", *with_status(F.col("expected") == F.col("actual"))
    )


def caseload_profile(caseload: DataFrame) -> DataFrame:
    """Cases and rows per agency, month and county name: all that the checks need to know of the history, from one scan."""
    return caseload.groupBy("agency_code", "report_month", "county_name").agg(F.sum("case_count").alias("case_count"), F.count(F.lit(1)).alias("row_count"))


def processing_profile(processing: DataFrame) -> DataFrame:
    """Counts and rows per agency, month, region and processing type, from one scan."""
    sums = [F.sum(c).alias(c) for c in ("disposed_count", "timely_count")]
    return processing.groupBy("agency_code", "reporting_month", "region", "processing_type").agg(*sums, F.count(F.lit(1)).alias("row_count"))


def monitor_combo_completeness(processing: DataFrame, expected: int = presets.EXPECTED_REGION_TYPE_COMBOS) -> DataFrame:
    """Rows and distinct region-type pairs per agency-month after dropping non-geographic units.

    Takes the history or its :func:`processing_profile`.
    """
    rows = F.sum("row_count") if "row_count" in processing.columns else F.count(F.lit(1))
    kept = processing.filter(F.col("region").isNotNull() & ~F.col("region").isin(presets.NON_GEOGRAPHIC_UNITS))
    pair = F.when(F.col("processing_type").isNotNull(), F.struct("region", "processing_type"))
    agg = processing.select("agency_code", "reporting_month").distinct().join(
        kept.groupBy("agency_code", "reporting_month").agg(
            rows.alias("rows"), F.count_distinct(pair).alias("combos")
        ),
        ["agency_code", "reporting_month"],
        "left",
    )
    agg = agg.select(
        "agency_code",
        "reporting_month",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("combos", F.lit(0)).cast("bigint").alias("combos"),
    )
    ok = (F.col("rows") == expected) & (F.col("combos") == expected)
    return agg.select("*", *with_status(ok))


def _exact(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(38,0)")


def _at_least(lhs: Column, threshold: float, rhs: Column) -> Column:
    """lhs >= threshold * rhs on integers, with the threshold as an exact fraction."""
    frac = Fraction(str(threshold))
    return _exact(lhs) * F.lit(frac.denominator).cast("decimal(38,0)") >= _exact(rhs) * F.lit(
        frac.numerator
    ).cast("decimal(38,0)")


def _lookback(order_col: str = "_mi") -> Window:
    n = presets.ANOMALY_LOOKBACK_MONTHS
    return Window.partitionBy("agency_code").orderBy(order_col).rangeBetween(-n, -1)


def monitor_volume_anomaly(caseload: DataFrame, threshold: float = presets.VOLUME_ANOMALY_THRESHOLD) -> DataFrame:
    """Monthly case totals against the mean of the previous three calendar months present."""
    monthly = (
        caseload.filter(P.is_valid_month("report_month"))
        .groupBy("agency_code", "report_month")
        .agg(F.sum("case_count").alias("total_cases"))
        .withColumn("_mi", P.month_index("report_month"))
    )
    w = _lookback()
    base_sum = F.sum("total_cases").over(w)
    base_n = F.count("total_cases").over(w)
    rows = monthly.withColumn("_s", base_sum).withColumn("_k", base_n)
    baseline = F.when(F.col("_k") > 0, F.col("_s").cast("double") / F.col("_k"))
    deviation = F.when(F.col("_s") != 0, (F.col("total_cases") - baseline) / baseline)
    # |total - S/k| >= t * |S/k|  <=>  |k*total - S| >= t*|S|, compared exactly in decimals.
    k_total = _exact("_k") * _exact("total_cases")
    s = _exact("_s")
    warn = F.coalesce((F.col("_k") > 0) & (s != 0) & _at_least(F.abs(k_total - s), threshold, F.abs(s)), F.lit(False))
    return rows.select(
        "agency_code",
        "report_month",
        F.col("total_cases").cast("bigint").alias("total_cases"),
        baseline.alias("baseline"),
        # 100 (total - S/k) / (S/k) == 100 (k total - S) / S, rounded exactly.
        F.when(deviation.isNotNull(), round_ratio_half_up((k_total - s) * 100, s, 2)).alias("deviation_pct"),
        *with_status(~warn, "WARN"),
    )


def regional_applications(processing: DataFrame) -> DataFrame:
    """Applications rows of geographic regions with a valid month."""
    return processing.filter(
        (F.col("processing_type") == presets.BENCHMARK_TYPE)
        & F.col("region").isNotNull()
        & ~F.col("region").isin(presets.NON_GEOGRAPHIC_UNITS)
        & P.is_valid_month("reporting_month")
    )


def monitor_rate_anomaly(processing: DataFrame, threshold: float = presets.RATE_ANOMALY_THRESHOLD) -> DataFrame:
    """Applications timeliness against the pooled rate of the previous three calendar months."""
    monthly = (
        regional_applications(processing).groupBy("agency_code", "reporting_month")
        .agg(F.sum("timely_count").alias("_t"), F.sum("disposed_count").alias("_d"))
        .withColumn("_mi", P.month_index("reporting_month"))
    )
    w = _lookback()
    m = monthly.withColumn("_bt", F.sum("_t").over(w)).withColumn("_bd", F.sum("_d").over(w))
    rate = F.when(F.col("_d") != 0, F.col("_t").cast("double") / F.col("_d").cast("double"))
    baseline = F.when(F.col("_bd") != 0, F.col("_bt").cast("double") / F.col("_bd").cast("double"))
    # |t/d - bt/bd| >= x  <=>  |t*bd - bt*d| >= x*|d*bd|, compared exactly in decimals.
    lhs = F.abs(_exact("_t") * _exact("_bd") - _exact("_bt") * _exact("_d"))
    rhs = F.abs(_exact("_d") * _exact("_bd"))
    warn = F.coalesce((F.col("_d") != 0) & (F.col("_bd") != 0) & _at_least(lhs, threshold, rhs), F.lit(False))
    return m.select(
        "agency_code",
        "reporting_month",
        rate.alias("rate"),
        baseline.alias("baseline"),
        # 100 (t/d - bt/bd) == 100 (t bd - bt d) / (d bd), rounded exactly.
        F.when(rate.isNotNull() & baseline.isNotNull(),
               round_ratio_half_up((_exact("_t") * _exact("_bd") - _exact("_bt") * _exact("_d")) * 100,
                                   _exact("_d") * _exact("_bd"), 2)).alias("diff_points"),
        *with_status(~warn, "WARN"),
    )


def rate_change_drivers(processing: DataFrame) -> DataFrame:
    """How many points each region adds to an unusual move of an agency's Applications timeliness.

    A region's effect is its timely count beyond what the baseline rate would give, as a share of the
    month's disposed count, less the same in the baseline months; the effects add up to the whole move.
    """
    regional = (
        regional_applications(processing)
        .groupBy("agency_code", "region", P.month_index("reporting_month").alias("_mi"))
        .agg(F.coalesce(F.sum("disposed_count"), F.lit(0)).alias("_d"), F.coalesce(F.sum("timely_count"), F.lit(0)).alias("_t"))
    )
    month = P.month_index("reporting_month")
    moved = monitor_rate_anomaly(processing).filter(F.col("status") == "WARN").select(
        "agency_code", "reporting_month", month.alias("_month"),
        F.explode(F.sequence(month - presets.ANOMALY_LOOKBACK_MONTHS, month)).alias("_mi"),
    )
    now = F.col("_mi") == F.col("_month")
    sums = moved.join(regional, ["agency_code", "_mi"]).groupBy("agency_code", "reporting_month", "region").agg(*[
        F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).alias(name)
        for name, c, when in (
            ("disposed", "_d", now), ("timely", "_t", now), ("baseline_disposed", "_d", ~now), ("baseline_timely", "_t", ~now),
        )
    ])
    whole = Window.partitionBy("agency_code", "reporting_month")
    baseline = F.sum("baseline_timely").over(whole) / F.sum("baseline_disposed").over(whole)

    def beyond(timely: str, disposed: str) -> Column:
        return (F.col(timely) - F.col("_baseline") * F.col(disposed)) / F.sum(disposed).over(whole)

    effect = 100 * (beyond("timely", "disposed") - beyond("baseline_timely", "baseline_disposed"))
    return sums.withColumn("_baseline", baseline).withColumn("effect_points", effect).drop("_baseline")


def monitor_incidents(history: DataFrame) -> DataFrame:
    """Unbroken series of calendar months in which a check warned or failed, per agency and check.

    The last result of a month counts. A month with another status, or without a result, ends a series.
    """
    keys = ["agency_code", "check_name"]
    month = F.trunc("reporting_month", "month")
    level = F.when(F.col("status") == "FAIL", 2).when(F.col("status") == "WARN", 1).otherwise(0)
    last = F.max(F.struct("run_timestamp", "run_id", level.alias("level")))
    monthly = (
        history.filter(F.col("reporting_month").isNotNull())
        .groupBy(*keys, month.alias("month"))
        .agg(last["level"].alias("level"))
        .withColumn("latest", F.max("month").over(Window.partitionBy(*keys)))
        .filter(F.col("level") > 0)
    )
    ordered = Window.partitionBy(*keys).orderBy("month")
    series = F.year("month") * 12 + F.month("month") - F.row_number().over(ordered)
    incidents = monthly.withColumn("series", series).groupBy(*keys, "series").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.when(F.max("level") == 2, F.lit("FAIL")).otherwise(F.lit("WARN")).alias("worst_status"),
        F.max("latest").alias("latest"),
    )
    occurrence = F.row_number().over(Window.partitionBy(*keys).orderBy("first_month"))
    return incidents.select(
        *keys, "first_month", "last_month", "months", "worst_status", occurrence.alias("occurrence"),
        (F.col("last_month") == F.col("latest")).alias("still_open"),
    )


def monitor_fk_integrity(caseload: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Caseload rows (valid month) whose county would not resolve, per agency."""
    keys = star.crosswalk_keys(crosswalk).select("agency_code", "_name_key", F.lit(True).alias("_hit")).distinct()
    rows = caseload.withColumn("_name_key", F.upper(F.trim("county_name"))).join(keys, ["agency_code", "_name_key"], "left")
    agg = rows.groupBy("agency_code").agg(
        F.count_if(P.is_valid_month("report_month") & F.col("_hit").isNull()).alias("orphans")
    )
    return agg.select("agency_code", "orphans", *with_status(F.col("orphans") == 0))


def monitor_log_validity(history: DataFrame) -> DataFrame:
    """History rows with a bad status, a bad severity or a missing required field, per agency."""
    required = ["run_id", "run_timestamp", "reporting_month", "health_domain", "check_name", "status", "severity"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    return history.groupBy("agency_code").agg(
        F.count_if(~F.coalesce(F.col("status").isin(presets.MONITOR_STATUSES), F.lit(False))).alias("bad_status"),
        F.count_if(~F.coalesce(F.col("severity").isin(presets.MONITOR_SEVERITIES), F.lit(False))).alias("bad_severity"),
        F.count_if(missing).alias("missing_required"),
    )


def monitor_summary(history: DataFrame) -> DataFrame:
    """Check results counted by health domain and status."""
    return history.groupBy("health_domain", "status").agg(F.count(F.lit(1)).alias("checks"))


def monitor_actionable(history: DataFrame) -> DataFrame:
    """WARN and FAIL results, newest first."""
    return history.filter(F.col("status").isin("WARN", "FAIL")).orderBy(
        F.col("run_timestamp").desc(), F.col("check_name").asc(), F.col("agency_code").asc()
    )


def run_health(history: DataFrame, expected=presets.EXPECTED_CHECKS) -> DataFrame:
    """Per run: agency, start, checks run, expected checks missing (sorted) and whether anything failed."""
    agg = history.groupBy("run_id").agg(
        F.min("agency_code").alias("agency_code"),
        F.min("run_timestamp").alias("started"),
        F.count_distinct("check_name").alias("checks_run"),
        F.collect_set(F.when(F.col("check_name").isin(list(expected)), F.col("check_name"))).alias("_seen"),
        F.max(F.coalesce(F.col("status") == "FAIL", F.lit(False))).alias("failed"),
    )
    wanted = F.array(*[F.lit(c) for c in sorted(expected)])
    return agg.select(
        "run_id", "agency_code", "started", "checks_run",
        F.array_sort(F.array_except(wanted, F.col("_seen"))).alias("missing_checks"),
        "failed",
    )


def last_success_overdue(history: DataFrame, as_of_epoch_seconds: int, limit_days: int = 45) -> DataFrame:
    """Per agency, the start of the last run with no failure and every expected check, and whether it is overdue."""
    runs = run_health(history)
    ok = runs.filter(~F.col("failed") & (F.size("missing_checks") == 0))
    last = ok.groupBy("agency_code").agg(F.max("started").alias("last_success"))
    agencies = history.select("agency_code").distinct()
    as_of = F.timestamp_seconds(F.lit(as_of_epoch_seconds))
    out = agencies.join(last, "agency_code", "left")
    overdue = F.col("last_success").isNull() | (
        (F.unix_micros(as_of) - F.unix_micros("last_success")) > F.lit(limit_days * 86400 * 1_000_000)
    )
    return out.select("agency_code", "last_success", overdue.alias("overdue"))


def expected_population_gaps(caseload: DataFrame, processing: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Expected counties and region-type pairs that are missing or repeated in a reported agency-month."""
    months_c = caseload.select("agency_code", F.col("report_month").alias("month")).filter(P.is_valid_month("month")).distinct()
    matched = (
        star.matched_caseload(caseload, crosswalk)
        .groupBy("agency_code", F.col("report_month").alias("month"), F.col("county_fips").alias("member"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # Each county is paired with its agency's reported months by exploding a per-agency
    # month list (bounded by the calendar), so a very large agency is spread over the
    # crosswalk's partitions instead of meeting its months in one join task.
    month_lists = months_c.groupBy("agency_code").agg(F.collect_set("month").alias("_months"))
    expected_c = crosswalk.select("agency_code", F.col("county_fips").alias("member")).join(
        month_lists, "agency_code"
    ).select("agency_code", F.explode("_months").alias("month"), "member")
    county = expected_c.join(matched, ["agency_code", "month", "member"], "left").withColumn("kind", F.lit("county"))

    months_p = processing.select("agency_code", F.col("reporting_month").alias("month")).filter(P.is_valid_month("month")).distinct()
    members = F.array(*[F.lit(f"{r}|{t}") for r in presets.GOVERNED_REGIONS for t in presets.PROCESSING_TYPES])
    expected_p = months_p.select("agency_code", "month", F.explode(members).alias("member"))
    seen = (
        processing.filter(F.col("region").isin(presets.GOVERNED_REGIONS) & F.col("processing_type").isin(presets.PROCESSING_TYPES))
        .groupBy("agency_code", F.col("reporting_month").alias("month"), F.concat_ws("|", "region", "processing_type").alias("member"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    combos = expected_p.join(seen, ["agency_code", "month", "member"], "left").withColumn("kind", F.lit("region_type"))

    both = county.unionByName(combos).withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
    state = F.when(F.col("rows") == 0, F.lit("missing")).when(F.col("rows") > 1, F.lit("repeated"))
    return both.withColumn("state", state).filter(F.col("state").isNotNull()).select(
        "agency_code", "month", "kind", "member", "state", "rows"
    )


def approx_entity_counts(caseload: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct reported county names per agency and month, beside the exact count.

    HyperLogLog++ with a 1% relative standard deviation keeps every group far
    inside a 5% error band while using a fixed-size sketch per group, so the
    screening cost does not grow with the number of distinct names.
    """
    keyed = caseload.select("agency_code", "report_month", name_key("county_name").alias("_key"))
    keys = ["agency_code", "report_month"]
    # Two separate aggregates: mixed with an exact distinct count, Spark would first group by
    # the name itself and carry one sketch per name instead of one per agency-month.
    approx = keyed.groupBy(*keys).agg(F.approx_count_distinct("_key", rsd=relative_sd).cast("bigint").alias("approx_counties"))
    exact = keyed.groupBy(*keys).agg(F.count_distinct("_key").alias("exact_counties"))
    return approx.join(exact, keys)
