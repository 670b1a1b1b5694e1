"""Jobs from landed workbooks straight to results, with the evidence of each run written first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import parsing, presets
from ..functions import periods as P
from ..functions.text import collapse_ws, space_trim_key, standardize_county_name
from ..operators import conform, quality
from ..operators import structure as S
from ..operators.metrics import applications
from ..sources.storage import output_path, publish, run_folder, stored
from ..sources.tables import read_crosswalk_csv
from ..sources.workbook import decode_files
from .common import cell_grid, tables
from .pipelines import timeliness_detail, write_report

BY_HEADER = ["county_name", "case_count", "eligible_individual_count", "total_snap_payments"]


def raw_workbook_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell grid of every landed ``.xlsx`` file, decoded from its bytes; unreadable files are recorded with their reason."""
    files = tables(spark, data_dir).workbook_files
    grid = stored(decode_files(files.select("agency_code", "path", "content")), "workbook_grid")
    unreadable = grid.filter(F.col("error").isNotNull()).select("agency_code", "source_path", "error")
    publish(unreadable, output_path(spark, "bronze", "unreadable_workbooks"))
    return grid.filter(F.col("error").isNull()).select("agency_code", "source_path", "sheet_idx", "sheet_name", "row_idx", "cells")


def caseload_from_workbooks(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Monthly caseload by region for a year, each agency-month from its last readable workbook.

    Columns are found by their header text. Rows without a crosswalk county are kept apart, with their workbook.
    """
    t, cells = tables(spark, data_dir), cell_grid(spark, data_dir, "eligibility")
    plan = conform.eligibility_file_plan(cells)
    chosen = conform.accepted_versions(plan, t.landing_files).filter("version = versions")
    chosen = chosen.filter(F.col("report_month").startswith(f"{year}-"))
    names = {v: k for k, v in presets.ELIGIBILITY_HEADERS.items()}
    headers = F.transform("cells", lambda x: collapse_ws(x))
    # array_position counts from 1 and gives 0 for an absent header; get() makes NULL of position -1.
    places = [(F.array_position(headers, names[c]) - 1).cast("int").alias(f"at_{c}") for c in BY_HEADER]
    header = cells.filter(F.col("row_idx") == 1).select("source_path", "sheet_idx", *places)
    sheets = chosen.select("source_path", "sheet_idx", "total_row_idx", "report_month").join(header, ["source_path", "sheet_idx"])
    rows = cells.join(sheets, ["source_path", "sheet_idx"]).filter("row_idx >= 2 and row_idx <= total_row_idx")
    texts = rows.select("agency_code", "source_path", "row_idx", "report_month", *[F.get("cells", F.col(f"at_{c}")).alias(c) for c in BY_HEADER])
    texts = texts.filter(~F.coalesce(S.exclusion_name(F.col("county_name")).isin(presets.EXCLUDED_ENTITIES), F.lit(False)))
    counties = t.county_crosswalk.groupBy("agency_code", F.upper("county_name").alias("_key")).agg(
        F.min(F.struct("county_fips", "region_code")).alias("county")
    )
    typed = texts.withColumn("_key", F.upper(standardize_county_name("county_name"))).join(counties, ["agency_code", "_key"], "left")
    typed = stored(
        typed.select(
            "agency_code", "source_path", "row_idx", "report_month", "county_name", "county.county_fips", "county.region_code",
            parsing.parse_count("case_count").alias("cases"), parsing.parse_count("eligible_individual_count").alias("individuals"),
            parsing.parse_money("total_snap_payments").alias("payments"),
        ),
        "caseload_from_workbooks",
    )
    rejected = plan.filter(F.col("reason").isNotNull()).select("agency_code", "source_path", "reason")
    publish(rejected, output_path(spark, "reports", "caseload_rejected_workbooks"))
    apart = F.col("county_fips").isNull()
    publish(typed.filter(apart), output_path(spark, "reports", "caseload_rows_without_county"))
    report = typed.groupBy("agency_code", "report_month", "source_path").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(apart).alias("rows_without_county"),
        *[F.count_if(F.col(f"{c}.error")).alias(f"{c}_errors") for c in ("cases", "individuals", "payments")],
    )
    write_report(report, f"{run_folder(spark, 'caseload_from_workbooks')}/report")
    result = typed.filter(~apart).groupBy("agency_code", "report_month", "region_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("county_fips").alias("counties"),
        *[F.sum(f"{c}.value").alias(c) for c in ("cases", "individuals", "payments")],
    )
    return publish(result, output_path(spark, "reports", "caseload_by_region"))


def timeliness_from_workbooks(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Each agency's regions by Applications timeliness over a year, lowest first, from its last workbook of each month."""
    cells = cell_grid(spark, data_dir, "timeliness")
    detail = stored(timeliness_detail(spark, data_dir), "timeliness_from_workbooks")
    errors = S.timeliness_structure_errors(cells).unionByName(S.period_errors(cells))
    publish(errors, output_path(spark, "reports", "timeliness_rejected_workbooks"))
    last = conform.last_timeliness_workbooks(detail, tables(spark, data_dir).landing_files)
    last = last.filter(F.col("reporting_month").startswith(f"{year}-"))
    report = last.groupBy("agency_code", "reporting_month", "source_path").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("disposed_count").isNull() | F.col("timely_count").isNull()).alias("rows_without_counts")
    )
    write_report(report, f"{run_folder(spark, 'timeliness_from_workbooks')}/report")
    rows = applications(last).filter(F.col("region").isin(presets.GOVERNED_REGIONS))
    sums = rows.groupBy("agency_code", F.col("region").alias("region_code")).agg(
        F.count_distinct("reporting_month").alias("months"), F.sum("disposed_count").alias("disposed"), F.sum("timely_count").alias("timely")
    )
    ranked = sums.withColumn("rate", F.when(F.col("disposed") != 0, F.col("timely") / F.col("disposed")))
    order = Window.partitionBy("agency_code").orderBy(F.col("rate").asc_nulls_last(), "region_code")
    ranked = ranked.withColumn("gap", F.col("rate") - presets.BENCHMARK_RATE).withColumn("position", F.row_number().over(order))
    return publish(ranked, output_path(spark, "reports", "timeliness_by_region"))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule's result and the rows in and out of each workbook, per agency and dataset; written as JSON, failed or not.

    Beside it stand the structure counts of the workbooks, the TOTAL rows of the timeliness sections and the paths read.
    """
    t = tables(spark, data_dir)
    cells = {name: cell_grid(spark, data_dir, name) for name in ("eligibility", "timeliness")}
    run = run_folder(spark, "validation_report")

    bronze, _ = conform.eligibility_bronze(cells["eligibility"], keep=["source_path"])
    blank = F.forall(F.array(*presets.ELIGIBILITY_COLUMNS), lambda x: F.coalesce(x, F.lit("")) == "")
    excluded = F.coalesce(S.exclusion_name(F.col("county_name")).isin(presets.EXCLUDED_ENTITIES), F.lit(False))
    bronze = bronze.withColumn("kept", ~blank & ~excluded)
    typed = stored(conform.convert_eligibility(conform.standardize_eligibility(bronze)), "validated_eligibility")
    name = F.when(F.col("county_name") != "", F.col("county_name"))
    out = typed.filter("kept").withColumn("county_name", name)
    rules = quality.eligibility_rule_results(out, t.county_crosswalk)
    passed = [(rule, "PASS") for rule in presets.ELIGIBILITY_RULES]
    eligibility = _evidence("eligibility", typed.select("agency_code", "source_path", "report_month", F.col("kept").cast("int").alias("out")), rules, passed)

    source, _ = conform.timeliness_bronze(cells["timeliness"], keep=["source_path"])
    detail = stored(timeliness_detail(spark, data_dir).filter(F.col("reporting_month").isNotNull()), "validated_timeliness")
    rows_in = source.select("agency_code", "source_path", "report_month", F.lit(0).alias("out"))
    rows_out = detail.select("agency_code", "source_path", F.col("reporting_month").alias("report_month"), F.lit(1).alias("out"))
    passed = [(rule, "PROFILE" if level == "PROFILE" else "PASS") for rule, level in presets.TIMELINESS_RULES]
    timeliness = _evidence("timeliness", rows_in.unionByName(rows_out), quality.timeliness_rule_results(detail), passed, apart=True)

    report = eligibility.unionByName(timeliness)
    write_report(report, f"{run}/report")
    grid = cells["eligibility"]
    for kind, part in {
        "blank_rows": S.drop_empty_rows(grid), "blank_columns": S.drop_empty_columns(grid),
        "excluded_rows": S.exclude_entities(grid), "repeated_headers": S.repeated_headers(grid),
        "section_totals": S.control_totals(cells["timeliness"]),
        "paths": spark.range(1).select(F.lit(data_dir).alias("input"), F.lit(run).alias("output")),
    }.items():
        write_report(part, f"{run}/{kind}")
    return spark.read.schema(report.schema).json(f"{run}/report")


def _evidence(dataset: str, rows: DataFrame, rules: DataFrame, passed: list[tuple[str, str]], apart: bool = False) -> DataFrame:
    """One report row per agency. ``out`` of ``rows`` is 1 for output rows; ``apart`` if those are not input rows too."""
    rows_in = F.count_if(F.col("out") == 0) if apart else F.count(F.lit(1))
    workbooks = rows.groupBy("agency_code", "source_path", "report_month").agg(rows_in.alias("rows_in"), F.sum("out").alias("rows_out"))
    entry = F.struct("source_path", "report_month", "rows_in", "rows_out")
    totals = workbooks.groupBy("agency_code").agg(
        F.sum("rows_in").alias("input_row_count"), F.sum("rows_out").alias("output_row_count"),
        F.array_sort(F.collect_list(entry)).alias("workbooks"),
    )
    results = rules.groupBy("agency_code").agg(F.array_sort(F.collect_list(F.struct("rule", "status", "failed_rows"))).alias("rules"))
    # An agency whose workbooks leave no rows has nothing that could fail.
    nothing = F.array(*[_rule(name, status) for name, status in sorted(passed)])
    both = totals.join(results, "agency_code", "left").withColumn("rules", F.coalesce("rules", nothing))
    failed = F.exists("rules", lambda r: r["status"] == "FAIL")
    return both.select(
        "agency_code", F.lit(dataset).alias("dataset"), F.when(failed, "FAIL").otherwise("PASS").alias("status"),
        "input_row_count", "output_row_count", "rules", "workbooks",
    )


def _rule(name: str, status: str) -> Column:
    return F.struct(F.lit(name).alias("rule"), F.lit(status).alias("status"), F.lit(0).cast("long").alias("failed_rows"))


def publish_crosswalk(crosswalk_csv: str, caseload: DataFrame) -> DataFrame:
    """Publish a delivered county list, and count per agency how it fits the counties that are reported.

    Names are compared without surrounding spaces and upper-cased. The names that no county has, and counties that
    share a name, are written as lists beside the published table.
    """
    spark = caseload.sparkSession
    columns = ["county_fips", "agency_code", "county_name", "region_code"]
    listed = publish(read_crosswalk_csv(spark, crosswalk_csv, columns), output_path(spark, "silver", "county_region_list"))
    keys = ["agency_code", "_key"]
    reported = caseload.select("agency_code", space_trim_key("county_name").alias("_key")).distinct().withColumn("_reported", F.lit(True))
    by_name = listed.groupBy("agency_code", space_trim_key("county_name").alias("_key")).agg(
        F.count(F.lit(1)).alias("_listed"),
        F.count_if(~F.coalesce(F.col("region_code").isin(presets.COUNTY_REGION_CODES), F.lit(False))).alias("_no_region"),
    )
    names = stored(by_name.join(reported, keys, "full"), "crosswalk_names")
    listed_rows, named = F.coalesce("_listed", F.lit(0)), F.col("_key").isNotNull()
    run = run_folder(spark, "crosswalk")
    write_report(names.filter((listed_rows == 0) & named).select(*keys), f"{run}/unmatched_names")
    shared = names.filter((listed_rows > 1) & named).select(*keys)
    write_report(listed.withColumn("_key", space_trim_key("county_name")).join(shared, keys, "left_semi").drop("_key"), f"{run}/ambiguous_counties")
    count = lambda rows, when: F.coalesce(F.sum(F.when(when, rows)), F.lit(0)).cast("long")
    return names.groupBy("agency_code").agg(
        F.sum(listed_rows).alias("counties"), count(F.col("_no_region"), F.lit(True)).alias("without_region"),
        count(listed_rows, (listed_rows > 1) & named).alias("ambiguous"),
        F.count_if((listed_rows > 0) & F.col("_reported")).alias("mapped"),
        F.count_if((listed_rows == 0) & named).alias("unmatched"),
        count(listed_rows, F.col("_reported").isNull()).alias("unreported"),
    )
