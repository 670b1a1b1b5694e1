"""End-to-end jobs that write: Bronze ingestion, Silver publishing behind the quality gate,
history upserts, the Gold build and refresh, validation reports and extracts.

Every writing job validates the exact rows it is about to write (stored once),
writes its evidence first, and touches its target only afterwards. Published
tables are replaced in full or by partition; nothing is deleted that the job did
not write itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import periods as P
from ..functions import presets
from ..functions.text import standardize_county_name, strip_ws
from ..operators import conform, quality, star
from ..operators import structure as S
from ..operators.metrics import regional_extract
from ..sources import landing as L
from ..sources.ledger import FileLedger
from ..sources.storage import new_version, output_path, publish, read_or_none, run_folder, source_path, stored
from ..sources.tables import stack_frames
from . import intake
from .common import cell_grid, tables
from .intake import BATCH_KEYS


# ---------------------------------------------------------------- Bronze


def ingest_eligibility_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility workbooks → Bronze rows; rejected files are recorded with their reason."""
    bronze, rejected = conform.eligibility_bronze(cell_grid(spark, data_dir, "eligibility"))
    publish(rejected, output_path(spark, "bronze", "eligibility_rejected"))
    return publish(bronze, output_path(spark, "bronze", "eligibility"))


def ingest_timeliness_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeliness workbooks → Bronze rows with positional cells; unreadable months are recorded."""
    bronze, rejected = conform.timeliness_bronze(cell_grid(spark, data_dir, "timeliness"))
    publish(rejected, output_path(spark, "bronze", "timeliness_rejected"))
    return publish(bronze, output_path(spark, "bronze", "timeliness"))


# ---------------------------------------------------------------- Silver behind the gate


def write_report(df: DataFrame, path: str) -> None:
    """JSON evidence; NULL fields are written, not dropped."""
    df.write.option("ignoreNullFields", "false").json(path)


def gate_and_publish(
    rows: DataFrame,
    rule_results: DataFrame,
    batch_keys: list[str],
    report_path: str,
    target_path: str,
) -> DataFrame:
    """Write the rule report, then publish only the batches with no FAIL rule; returns the published rows read back."""
    return publish(passing_batches(rows, rule_results, batch_keys, report_path), target_path, partition_by=None)


def passing_batches(rows: DataFrame, rule_results: DataFrame, batch_keys: list[str], report_path: str) -> DataFrame:
    """Write the rule report, then give the rows of the batches with no FAIL rule.

    ``rule_results`` has the batch keys plus ``rule, status, failed_rows``. Warnings and profiles still pass.
    """
    write_report(rule_results, report_path)
    # The gate reads the report it just wrote: the decision is the evidence, and the
    # rules are not evaluated a second time.
    report = rule_results.sparkSession.read.schema(rule_results.schema).json(report_path)
    failed = report.filter(F.col("status") == "FAIL").select(*batch_keys).distinct()
    return rows.join(failed, batch_keys, "left_anti")


def silver_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed county caseload rows published per agency and month only when no quality rule fails.

    Each run judges the agency-months whose last workbook is new; a failing one has no published rows until a
    later workbook passes. So the result is that of judging all anew, but nothing is parsed or judged twice.
    """
    parsed = intake.take_workbooks(spark, data_dir)
    judged = FileLedger(spark, source_path(spark, data_dir, "silver_eligibility"))
    new = stored(intake.changed_months(parsed, judged), "workbooks_to_judge")
    if not new.isEmpty():
        some = F.coalesce(*[F.col(c).cast("string") for c in presets.ELIGIBILITY_COLUMNS]).isNotNull()
        rows = stored(intake.rows_of(parsed, new).filter(some).drop("source_path", "row_idx"), "silver_eligibility")
        with_batch = rows.withColumn("_batch", F.concat_ws("|", *BATCH_KEYS))
        results = quality.eligibility_rule_results(with_batch, tables(spark, data_dir).county_crosswalk, group="_batch")
        conversion = with_batch.groupBy("_batch").agg(F.count_if(F.size("conversion_errors") > 0).alias("failed_rows"))
        conversion = conversion.select(
            "_batch", F.lit("Value Conversion").alias("rule"),
            F.when(F.col("failed_rows") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"), "failed_rows",
        )
        passing = passing_batches(with_batch, results.unionByName(conversion), ["_batch"], f"{run_folder(spark, 'silver_eligibility')}/report")
        write_partitions(passing.drop("conversion_errors", "_batch"), judged.root, new.select(*BATCH_KEYS))
        judged.enter(new.drop("batch"))
    return read_partitioned(spark, judged.root)


def timeliness_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed region rows of every timeliness workbook, with its agency."""
    cells = cell_grid(spark, data_dir, "timeliness").filter(S.is_workbook("source_path"))
    return conform.rename_timeliness(S.section_detail_extract(cells, ["agency_code"]), ["agency_code"])


def silver_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed region processing rows published per agency and month only when no quality rule fails.

    Each agency-month comes from its last workbook with detail rows.
    """
    rows = stored(timeliness_detail(spark, data_dir), "silver_timeliness")
    rows = conform.last_timeliness_workbooks(rows, tables(spark, data_dir).landing_files).select(
        "agency_code", "processing_type", "region", "disposed_count", "timely_count", "source_percent",
        "reporting_month", "source_file",
    )
    with_batch = rows.withColumn("_batch", F.concat_ws("|", "agency_code", "reporting_month"))
    results = quality.timeliness_rule_results(with_batch.drop("agency_code").withColumnRenamed("_batch", "_b"), group="_b")
    results = results.withColumnRenamed("_b", "_batch")
    run = run_folder(spark, "silver_timeliness")
    published = gate_and_publish(with_batch, results, ["_batch"], f"{run}/report", output_path(spark, "silver", "timeliness"))
    return published.drop("_batch")


def publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both loaded histories per agency, write the report, then publish passing agencies only.

    Returns one row per agency and dataset with the suite status and whether the
    batch was published.
    """
    t = tables(spark, data_dir)
    caseload = t.caseload_reports
    processing = t.processing_reports
    summary = quality.validate_suite(caseload, processing, t.county_crosswalk)
    run = run_folder(spark, "publish_gate")
    write_report(summary, f"{run}/report")
    report = spark.read.json(f"{run}/report")
    for dataset, rows in (("eligibility", caseload), ("timeliness", processing)):
        failed = report.filter((F.col("dataset") == dataset) & (F.col("status") == "FAIL")).select("agency_code")
        passing = rows.join(failed, "agency_code", "left_anti").hint("rebalance", "agency_code")
        publish(passing, output_path(spark, "silver", f"{dataset}_published"), partition_by=["agency_code"])
    return report.select(
        "agency_code", "dataset", "status", (F.col("status") != "FAIL").alias("published"),
        F.col("rules_failed").cast("bigint").alias("rules_failed"),
        F.col("rules_warning").cast("bigint").alias("rules_warning"),
    )


def validate_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation summary per agency and dataset; one JSON report per agency and dataset is written."""
    t = tables(spark, data_dir)
    summary = quality.validate_suite(t.caseload_reports, t.processing_reports, t.county_crosswalk)
    path = f"{run_folder(spark, 'validation')}/reports"
    (
        summary.withColumn("_agency", F.col("agency_code")).withColumn("_dataset", F.col("dataset"))
        .write.option("ignoreNullFields", "false")
        .partitionBy("_agency", "_dataset").json(path)
    )
    return spark.read.json(path).select(*summary.columns).select(
        [F.col(c).cast(summary.schema[c].dataType) for c in summary.columns]
    )


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split loaded caseload rows: passing rows to the published table, failing rows with reasons to quarantine."""
    t = tables(spark, data_dir)
    cols = [
        "agency_code", "county_name", "case_count", "eligible_individual_count", "total_snap_payments",
        "report_month", "source_file",
    ]
    split = stored(quality.quarantine_split(t.caseload_reports, t.county_crosswalk), "quarantine")
    publish(split.filter(F.size("reasons") == 0).drop("reasons"), output_path(spark, "silver", "caseload_clean"))
    quarantined = publish(split.filter(F.size("reasons") > 0), output_path(spark, "silver", "caseload_quarantine"))
    return quarantined.select(*cols, "reasons")


def caseload_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly landed workbooks into the caseload history.

    The history is kept by agency and month, first filled from the loaded table. An agency-month whose last workbook is new
    takes its rows from that; all others stay as they are stored.
    """
    history = tables(spark, data_dir).caseload_reports
    merged = FileLedger(spark, source_path(spark, data_dir, "caseload_history"))
    if current_manifest(spark, merged.root) is None:
        write_partitions(history.withColumn("_origin", F.lit("history")), merged.root)
    parsed = intake.take_workbooks(spark, data_dir)
    new = stored(intake.changed_months(parsed, merged).filter("source_path is not null"), "workbooks_to_merge")
    if not new.isEmpty():
        rows = intake.rows_of(parsed, new).select(*history.columns, F.lit("batch").alias("_origin"))
        write_partitions(rows, merged.root, new.select(*BATCH_KEYS))
        merged.enter(new.drop("batch"))
    return read_partitioned(spark, merged.root).select(*history.columns, "_origin")


def caseload_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One county caseload history from workbooks, decoded or not, and the loaded table, stacked by column name.

    An agency-month with a readable workbook takes the rows of its last one, any other those of the loaded table. Each run
    parses only workbooks that no earlier run has taken; unusable ones are listed with their reason.
    """
    ledger = intake.take_workbooks(spark, data_dir, with_files=True)
    publish(ledger.entries().filter("reason is not null").select("agency_code", "source_path", "reason"), output_path(spark, "reports", "unusable_workbooks"))
    counting = stored(intake.counting_workbooks(ledger), "counting_workbooks")
    workbooks = intake.rows_of(ledger, counting).drop("source_path", "row_idx", "conversion_errors").withColumn("source", F.lit("workbook"))
    loaded = tables(spark, data_dir).caseload_reports.filter(P.is_valid_month("report_month")).join(counting, BATCH_KEYS, "left_anti")
    name = standardize_county_name("county_name")
    loaded = loaded.withColumn("county_name", F.when(strip_ws(name) != "", name)).withColumn("source", F.lit("loaded"))
    first = [*BATCH_KEYS, "source", "source_file"]
    return stack_frames([workbooks, loaded]).select(*first, *presets.ELIGIBILITY_COLUMNS)


def caseload_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agency-month's caseload as every one of its workbooks gave it, and from when to when that was the latest known."""
    t, ledger = tables(spark, data_dir), intake.take_workbooks(spark, data_dir)
    entries = intake.last_entries(ledger)
    publish(entries.filter("reason is not null").select("agency_code", "source_path", "reason"), output_path(spark, "reports", "rejected_workbooks"))
    workbooks = entries.filter("reason is null and modification_time is not null")
    order = Window.partitionBy(*BATCH_KEYS).orderBy("modification_time", "source_path")
    versions = workbooks.select(
        *BATCH_KEYS, F.row_number().over(order).alias("version"), "source_path", F.col("modification_time").alias("valid_from"),
        F.lead("modification_time").over(order).alias("valid_to"),
    )
    counties = t.county_crosswalk.select("agency_code", F.upper("county_name").alias("_key")).distinct()
    rows = intake.rows_of(ledger, workbooks).withColumn("_key", F.upper("county_name")).join(counties, ["agency_code", "_key"], "left_semi")
    sums = rows.groupBy("source_path").agg(
        F.sum("case_count").alias("cases"), F.sum("eligible_individual_count").alias("individuals"), F.sum("total_snap_payments").alias("payments")
    )
    return versions.join(sums, "source_path", "left").select(*BATCH_KEYS, "version", "source_path", "valid_from", "valid_to", "cases", "individuals", "payments")


# ---------------------------------------------------------------- Gold


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the three dimensions and two facts in one run; returns each table's row count."""
    t = tables(spark, data_dir)
    built = {
        "dim_month": star.dim_month(t.caseload_reports, t.processing_reports),
        "dim_region": star.dim_region(t.county_crosswalk),
        "dim_county": star.dim_county(t.county_crosswalk),
        "fact_processing": star.fact_processing(t.processing_reports),
        "fact_caseload": star.fact_caseload(t.caseload_reports, t.county_crosswalk),
    }
    counts = None
    for name, df in built.items():
        out = publish(df, output_path(spark, "gold", name))
        c = out.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def incremental_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the agency-months of the published caseload fact that newly landed eligibility files touch.

    The first run publishes the whole fact. Later runs take the workbooks that no earlier one has taken, whether
    new, revised, left without rows or late with an old time, and rebuild only their agency-months. Returns what this run rebuilt.
    """
    t = tables(spark, data_dir)
    root = source_path(spark, data_dir, "fact_caseload_by_month")
    rows = star.matched_caseload(t.caseload_reports, t.county_crosswalk).select(
        "agency_code", "report_month", "county_fips", "month_key", *star.COUNT_AND_MONEY
    )
    ledger = FileLedger(spark, root)
    files = L.workbook_months(t.landing_files).filter(F.col("dataset") == "eligibility")
    new = stored(ledger.untaken(files.withColumnRenamed("path", "source_path").select("source_path", "modification_time", *BATCH_KEYS)), "new_files")
    if current_manifest(spark, root) is None:
        version = write_partitions(rows, root)
    else:
        touched = new.select(*BATCH_KEYS).distinct()
        version = write_partitions(rows.join(touched, BATCH_KEYS, "left_semi"), root, touched)
    ledger.enter(new)
    return read_partitioned(spark, root, version)


def write_partitions(rows: DataFrame, root: str, touched: DataFrame | None = None) -> str:
    """Store rows as a new version, and record that it now holds their agency-months.

    A version is one folder whose files are clustered by month and agency, so there are few files, and a reader skips most
    of them by their key ranges. ``touched`` names agency-months that may have no rows any more; without it, those of the rows count.
    """
    version = new_version()
    place = ["report_month", "agency_code", F.xxhash64(*rows.columns)]  # the hash splits an agency-month too large for one task
    rows.repartitionByRange(*place).sortWithinPartitions(*place[:2]).write.parquet(f"{root}/data/version={version}")
    if touched is None:
        touched = rows.sparkSession.read.parquet(f"{root}/data/version={version}").select(*BATCH_KEYS)
    touched.distinct().withColumn("version", F.lit(version)).write.mode("append").parquet(f"{root}/_manifest")
    return version


def current_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """The version that holds each agency-month, or None before the first write."""
    manifest = read_or_none(spark, f"{root}/_manifest")
    return None if manifest is None else manifest.groupBy(*BATCH_KEYS).agg(F.max("version").alias("version"))


def read_partitioned(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """The current rows of each agency-month, or only of those that ``version`` wrote."""
    current, data = current_manifest(spark, root), spark.read.parquet(f"{root}/data")
    if version:
        current, data = current.filter(F.col("version") == version), data.filter(F.col("version") == version)
    same = F.expr("data.version = now.version and data.agency_code <=> now.agency_code and data.report_month <=> now.report_month")
    return data.alias("data").join(current.alias("now"), same, "left_semi").drop("version")


# ---------------------------------------------------------------- extracts


def dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated CSV extract of county caseload (2023-01..2023-06, all agencies, region grain), as written."""
    t = tables(spark, data_dir)
    extract = regional_extract(t.caseload_reports, t.county_crosswalk, "2023-01", "2023-06", None, "region")
    path = f"{run_folder(spark, 'export')}/caseload_by_region"
    extract.write.option("header", "true").csv(path)
    return spark.read.schema(extract.schema).option("header", "true").csv(path)


def typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the Silver tables and load the histories and crosswalk into them, cast by name.

    Returns each loaded table with its row count, read back from the catalog.
    """
    from ..sources import catalog
    from ..sources.tables import SILVER_ELIGIBILITY_TYPES, SILVER_TIMELINESS_TYPES, typed_load as cast_by_name

    t = tables(spark, data_dir)
    catalog.declare_layer_tables(spark)
    loads = {
        "silver.snap_eligibility": cast_by_name(t.caseload_reports, SILVER_ELIGIBILITY_TYPES, keep=["agency_code"]),
        "silver.snap_timeliness": cast_by_name(t.processing_reports, SILVER_TIMELINESS_TYPES, keep=["agency_code"]),
        "silver.county_region_reference": t.county_crosswalk.select("agency_code", "county_name", "county_fips", "region_code"),
    }
    out = None
    for name, df in loads.items():
        catalog.load_table(df, name)
        c = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


def load_gold_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Declare the Gold tables in the catalog if they are absent, fill them anew, and return their names."""
    from ..sources import catalog

    t = tables(spark, data_dir)
    catalog.declare_layer_tables(spark, {k: v for k, v in catalog.GOLD_AND_MONITORING_TABLES.items() if k[0] == "gold"})
    loads = {
        "gold.dim_month": star.dim_month(t.caseload_reports, t.processing_reports),
        "gold.dim_region": star.dim_region(t.county_crosswalk),
        "gold.dim_county": star.dim_county(t.county_crosswalk),
        "gold.fact_processing": star.fact_processing(t.processing_reports),
        "gold.fact_caseload": star.fact_caseload(t.caseload_reports, t.county_crosswalk),
    }
    for name, df in loads.items():
        catalog.load_table(df, name)
    return list(loads)


def layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the Gold and Monitoring tables in the catalog, fill them, and show what each column holds."""
    from ..sources import catalog

    names = load_gold_tables(spark, data_dir)
    catalog.declare_layer_tables(spark, {k: v for k, v in catalog.GOLD_AND_MONITORING_TABLES.items() if k[0] == "monitoring"})
    catalog.load_table(tables(spark, data_dir).monitoring_results, "monitoring.monitoring_results")
    return reduce(DataFrame.unionByName, [catalog.column_fill(spark, name) for name in (*names, "monitoring.monitoring_results")])


def semantic_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the processing and caseload metrics as catalog views over Gold, and show what each column holds."""
    from ..sources import catalog

    load_gold_tables(spark, data_dir)
    catalog.declare_semantic_views(spark)
    columns = reduce(DataFrame.unionByName, [catalog.column_fill(spark, name) for name in catalog.SEMANTIC_VIEWS])
    return columns.drop("layer").withColumnRenamed("table_name", "view_name")
