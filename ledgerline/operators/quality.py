"""Data-quality rules, suites and the row-level quarantine.

A rule is a row predicate plus a level. A suite evaluates all its rules in one
grouped aggregate (``count_if`` per rule), so the input is read once however
many rules there are, and the per-group result is unpivoted into one row per
rule. The timeliness suite counts by grain first and sums those counts, which also
tells how many rows share a repeated key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import periods as P
from ..functions import presets
from ..functions.text import name_key, strip_ws

REGION_CODE_SHAPE = r"^\d{2}(/\d{2})?\z"
TIMELINESS_GRAIN = ["reporting_month", "processing_type", "region"]


@dataclass(frozen=True)
class Rule:
    """A named row predicate: rows where ``failing`` is true count against the rule."""

    name: str
    level: str
    failing: Column


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def eligibility_rules(with_entity_match: str = "_entity_hit") -> list[Rule]:
    """The five FAIL rules of the eligibility suite.

    ``with_entity_match`` names a boolean column that is true when the row's name
    matched a reference county (added by :func:`attach_entity_match`).
    """
    measures = presets.REQUIRED_MEASURES
    return [
        Rule("County Name Required", "FAIL", F.col("county_name").isNull()),
        Rule("report_month Required", "FAIL", ~P.is_valid_month("report_month")),
        Rule("Required Numeric Fields", "FAIL", _any_null(measures)),
        Rule(
            "Non-negative Numeric Values",
            "FAIL",
            reduce(lambda a, b: a | b, [_flag(F.col(c) < 0) for c in measures]),
        ),
        Rule("Valid Reporting Entity", "FAIL", F.col(with_entity_match).isNull()),
    ]


def attach_entity_match(caseload: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add ``_entity_hit`` (true or NULL): whether the stripped, upper-cased name is a county of the agency."""
    keys = (
        crosswalk.select("agency_code", F.upper("county_name").alias("_entity_key"))
        .distinct()
        .withColumn("_entity_hit", F.lit(True))
    )
    return caseload.withColumn("_entity_key", name_key("county_name")).join(
        keys, ["agency_code", "_entity_key"], "left"
    )


def timeliness_rules() -> list[Rule]:
    """The row rules of the timeliness suite; grain uniqueness comes from the counts of each grain."""
    d, t, pct = F.col("disposed_count"), F.col("timely_count"), F.col("source_percent")
    region = F.col("region")
    ids_null = _any_null(["processing_type", "region", "reporting_month", "source_file"])
    exempt = _flag(F.upper(region) == presets.COUNT_EXEMPT_REGION)
    counts_null = d.isNull() | t.isNull()
    stripped_region = strip_ws(region)
    return [
        Rule("Timeliness Required Fields", "FAIL", ids_null | (counts_null & ~exempt)),
        Rule("Timeliness Source Percent Warning", "WARNING", pct.isNull()),
        Rule("Timeliness Non-negative Counts", "FAIL", _flag(d < 0) | _flag(t < 0)),
        Rule("Timeliness Count Relationship", "FAIL", _flag(t > d)),
        Rule("Timeliness Zero Denominator Rule", "FAIL", _flag((d == 0) & (t > 0))),
        Rule(
            "Timeliness Processing Type",
            "FAIL",
            ~_flag(strip_ws("processing_type").isin(presets.PROCESSING_TYPES)),
        ),
        # Two counts; which one is reported is decided after aggregation (see suite).
        Rule("_watch", "WARNING", _flag(stripped_region.isin(presets.REGION_WATCH_LIST))),
        Rule(
            "Timeliness Source Percent Reconciliation",
            "FAIL",
            _flag((d > 0) & t.isNotNull() & pct.isNotNull() & (F.abs(t.cast("double") / d.cast("double") - pct) > presets.RATE_TOLERANCE)),
        ),
        Rule(
            "_malformed",
            "WARNING",
            region.isNotNull()
            & ~_flag(stripped_region.isin(presets.REGION_WATCH_LIST))
            & ~_flag(stripped_region.rlike(REGION_CODE_SHAPE)),
        ),
    ]


def _run_rules(df: DataFrame, group: list[str], rules: list[Rule]) -> tuple[DataFrame, list[str]]:
    """Rows (``_rows``) and failing rows of each rule per group, and the names of the rules' columns."""
    aliases = [f"_r{i}" for i in range(len(rules))]
    failing = [F.count_if(r.failing).alias(a) for r, a in zip(rules, aliases)]
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"), *failing), aliases


def _status(failed: Column, level: str) -> Column:
    return F.when(failed == 0, F.lit("PASS")).otherwise(F.lit(level))


def eligibility_rule_results(caseload: DataFrame, crosswalk: DataFrame, group: str = "agency_code") -> DataFrame:
    """Per agency, each eligibility rule's status and failing row count."""
    rules = eligibility_rules()
    agg, aliases = _run_rules(attach_entity_match(caseload, crosswalk), [group], rules)
    entries = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.level).alias("level"), F.col(a).alias("failed_rows"))
        for r, a in zip(rules, aliases)
    ])
    return agg.select(group, F.inline(entries)).select(
        group, "rule", _status(F.col("failed_rows"), "FAIL").alias("status"), "failed_rows"
    )


def timeliness_rule_results(processing: DataFrame, group: str = "agency_code") -> DataFrame:
    """Per agency, each timeliness rule's status (PASS, FAIL, WARNING, PROFILE) and failing row count."""
    rules = timeliness_rules()
    by_grain, aliases = _run_rules(processing, [group, *TIMELINESS_GRAIN], rules)
    repeated = F.sum(F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(0)).alias("_repeated")
    agg = by_grain.groupBy(group).agg(*[F.sum(a).alias(a) for a in aliases], repeated)
    by_name = {r.name: F.col(a) for r, a in zip(rules, aliases)} | {"Timeliness Grain Uniqueness": F.col("_repeated")}
    region_warned = F.when(by_name["_watch"] > 0, by_name["_watch"]).otherwise(by_name["_malformed"])
    entries = []
    for name, level in presets.TIMELINESS_RULES:
        if name == "Timeliness Region Warning":
            failed = region_warned
        elif name == "Timeliness Total Reconciliation":
            failed = F.lit(0).cast("bigint")
        else:
            failed = by_name[name]
        status = F.lit("PROFILE") if level == "PROFILE" else _status(failed, level)
        entries.append(F.struct(F.lit(name).alias("rule"), status.alias("status"), failed.alias("failed_rows")))
    return agg.select(group, F.inline(F.array(*entries)))


def suite_summary(rule_results: DataFrame, row_counts: DataFrame, dataset: str, group: str = "agency_code") -> DataFrame:
    """Rows, rule counts by status and the overall status per group; only FAIL fails the run."""
    tallies = rule_results.groupBy(group).agg(
        *[F.count_if(F.col("status") == s).alias(f"rules_{s.lower()}") for s in ("PASS", "FAIL", "WARNING", "PROFILE")]
    )
    return (
        row_counts.join(tallies, group, "left")
        .select(
            group,
            F.lit(dataset).alias("dataset"),
            "input_row_count",
            F.col("rules_pass").alias("rules_passed"),
            F.col("rules_fail").alias("rules_failed"),
            F.col("rules_warning").alias("rules_warning"),
            F.col("rules_profile").alias("rules_profile"),
        )
        .withColumn("status", F.when(F.col("rules_failed") > 0, F.lit("FAIL")).otherwise(F.lit("PASS")))
    )


def validate_suite(caseload: DataFrame, processing: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Validation summary per agency for both datasets."""
    elig = suite_summary(
        eligibility_rule_results(caseload, crosswalk),
        caseload.groupBy("agency_code").agg(F.count(F.lit(1)).alias("input_row_count")),
        "eligibility",
    )
    tml = suite_summary(
        timeliness_rule_results(processing),
        processing.groupBy("agency_code").agg(F.count(F.lit(1)).alias("input_row_count")),
        "timeliness",
    )
    return elig.unionByName(tml)


def quarantine_split(caseload: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every loaded row with ``reasons``: the sorted names of the rules it fails (empty when it passes)."""
    rows = attach_entity_match(caseload, crosswalk)
    reasons = F.array_compact(
        F.array(*[F.when(r.failing, F.lit(r.name)) for r in eligibility_rules()])
    )
    return rows.withColumn("reasons", F.array_sort(reasons)).drop("_entity_key", "_entity_hit")


def grain_repeats(processing: DataFrame) -> DataFrame:
    """Repeated agency × month × type × region keys, as stored, with group size and distinct rows."""
    keys = ["agency_code", "reporting_month", "processing_type", "region"]
    others = [c for c in processing.columns if c not in keys]
    per_row = processing.groupBy(*keys, *others).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") > 1)
    )


def rate_disagreements(processing: DataFrame, tolerance: float = presets.RATE_TOLERANCE) -> DataFrame:
    """Processing rows whose reported percent disagrees with timely / disposed."""
    rows = processing.filter(
        (F.col("disposed_count") > 0) & F.col("timely_count").isNotNull() & F.col("source_percent").isNotNull()
    )
    computed = F.col("timely_count").cast("double") / F.col("disposed_count").cast("double")
    return (
        rows.withColumn("computed_rate", computed)
        .withColumn("diff", F.col("source_percent") - F.col("computed_rate"))
        .filter(F.abs("diff") > tolerance)
        .select(
            "agency_code", "reporting_month", "processing_type", "region", "disposed_count", "timely_count",
            "source_percent", "computed_rate", "diff",
        )
    )


def region_code_warnings(processing: DataFrame) -> DataFrame:
    """Watch-listed and malformed region codes per agency and month."""
    region = strip_ws("region")
    watch = _flag(region.isin(presets.REGION_WATCH_LIST))
    malformed = F.col("region").isNotNull() & ~watch & ~_flag(region.rlike(REGION_CODE_SHAPE))
    agg = (
        processing.filter(F.col("region").isNotNull())
        .groupBy("agency_code", "reporting_month")
        .agg(F.count_if(watch).alias("watch_rows"), F.count_if(malformed).alias("malformed_rows"))
    )
    return agg.withColumn(
        "warned_rows", F.when(F.col("watch_rows") > 0, F.col("watch_rows")).otherwise(F.col("malformed_rows"))
    )


def required_field_gaps(processing: DataFrame) -> DataFrame:
    """Rows missing identity fields or counts per agency and month, with the MEPD exemption counted apart."""
    ids_null = _any_null(["processing_type", "region", "reporting_month", "source_file"])
    counts_null = F.col("disposed_count").isNull() | F.col("timely_count").isNull()
    mepd = _flag(F.upper("region") == presets.COUNT_EXEMPT_REGION)
    return processing.groupBy("agency_code", "reporting_month").agg(
        F.count_if(ids_null).alias("identity_missing"),
        F.count_if(~ids_null & counts_null & ~mepd).alias("counts_missing"),
        F.count_if(mepd & counts_null).alias("exempt"),
    )
