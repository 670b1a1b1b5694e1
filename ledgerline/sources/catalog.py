"""Layer schemas and tables in the session catalog, declared idempotently.

Tables are external Parquet tables under the shared storage folder, so their
data outlives the session; re-running the declaration changes nothing. Loading
publishes a new version folder and points the table at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.presets import COUNT_COLUMNS
from .storage import current_version, output_path, publish
from .tables import SILVER_ELIGIBILITY_TYPES, SILVER_TIMELINESS_TYPES

LAYER_TABLES = {
    ("silver", "snap_eligibility"): {"agency_code": "string", **SILVER_ELIGIBILITY_TYPES},
    ("silver", "snap_timeliness"): {"agency_code": "string", **SILVER_TIMELINESS_TYPES},
    ("silver", "county_region_reference"): {
        "agency_code": "string", "county_name": "string", "county_fips": "string", "region_code": "string",
    },
}
GOLD_AND_MONITORING_TABLES = {
    ("gold", "dim_month"): {
        "month_key": "int", "reporting_month": "string", "year": "int", "quarter": "string", "month_number": "int",
        "month_name": "string",
    },
    ("gold", "dim_region"): {
        "agency_code": "string", "region_code": "string", "region_number": "int", "region_name": "string",
    },
    ("gold", "dim_county"): {
        "county_key": "bigint", "county_fips": "string", "agency_code": "string", "county_name": "string",
        "region_code": "string",
    },
    ("gold", "fact_processing"): {
        "agency_code": "string", "region_code": "string", "month_key": "int", "processing_type": "string",
        "disposed_count": "bigint", "timely_count": "bigint",
    },
    ("gold", "fact_caseload"): {
        "county_fips": "string", "month_key": "int", **{c: "bigint" for c in COUNT_COLUMNS},
        "total_snap_payments": "decimal(18,2)",
    },
    ("monitoring", "monitoring_results"): {
        "run_id": "string", "run_timestamp": "timestamp", "reporting_month": "date", "health_domain": "string",
        "check_name": "string", "object_name": "string", "expected_value": "string", "actual_value": "string",
        "status": "string", "severity": "string", "message": "string", "agency_code": "string",
    },
}

#: The governed metrics that SQL users query by name. They read the Gold tables, so they follow every reload of these.
SEMANTIC_VIEWS = {
    "semantic.vw_processing_metrics": """
        SELECT agency_code, region_code, 'Region ' || region_code AS region_name, reporting_month, year, quarter, month_name, month_number,
               processing_type, disposed_count, timely_count, timeliness_rate, benchmark_rate,
               CASE WHEN disposed_count > 0 THEN timeliness_rate - benchmark_rate END AS benchmark_gap,
               CASE WHEN benchmark_rate IS NULL OR disposed_count = 0 THEN NULL
                    WHEN timeliness_rate >= benchmark_rate THEN 'Meets Benchmark'
                    ELSE 'Below Benchmark' END AS benchmark_status
        FROM (SELECT *, CASE WHEN disposed_count <> 0 THEN CAST(timely_count AS DOUBLE) / CAST(disposed_count AS DOUBLE) END AS timeliness_rate,
                     CASE WHEN processing_type = 'Applications' THEN 0.95D END AS benchmark_rate
              FROM gold.fact_processing) JOIN gold.dim_month USING (month_key)""",
    "semantic.vw_caseload_metrics": """
        SELECT agency_code, county_fips, county_name, region_code, 'Region ' || region_code AS region_name,
               reporting_month, year, quarter, month_name, month_number, case_count, eligible_individual_count,
               eligible_under_5_count, eligible_5_17_count, eligible_18_59_count, eligible_60_64_count, eligible_65_plus_count,
               total_snap_payments,
               CASE WHEN case_count <> 0 THEN CAST(total_snap_payments AS DOUBLE) / CAST(case_count AS DOUBLE) END AS avg_payment_per_case
        FROM gold.fact_caseload JOIN gold.dim_county USING (county_fips) JOIN gold.dim_month USING (month_key)""",
}


def declare_semantic_views(spark: SparkSession, views: dict[str, str] = SEMANTIC_VIEWS) -> None:
    """Put the views into the catalog; the tables that they read must be declared. Doing so again changes nothing."""
    for name, query in views.items():
        schema = name.split(".")[0]
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{output_path(spark, 'catalog', schema)}'")
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def declare_layer_tables(spark: SparkSession, tables=LAYER_TABLES) -> list[str]:
    """CREATE SCHEMA / CREATE TABLE ... USING parquet, if they do not exist yet; returns the table names."""
    names = []
    for (schema, table), columns in tables.items():
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{output_path(spark, 'catalog', schema)}'")
        cols = ", ".join(f"`{c}` {t}" for c, t in columns.items())
        location = output_path(spark, "catalog", schema, table, "v_empty")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {schema}.{table} ({cols}) USING parquet LOCATION '{location}'")
        names.append(f"{schema}.{table}")
    return names


def load_table(df: DataFrame, name: str) -> None:
    """Point a declared table at a freshly published version of ``df`` (columns picked by name, cast to the table's types).

    The earlier version's files stay where they are; the table switches once the
    new files are complete.
    """
    spark = df.sparkSession
    target = spark.table(name)
    typed = df.select(*[df[c].cast(f.dataType).alias(c) for c, f in zip(target.columns, target.schema.fields)])
    schema, table = name.split(".")
    root = output_path(spark, "catalog", schema, table)
    publish(typed, root)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{root}/v_{current_version(spark, root)}'")
    spark.catalog.refreshTable(name)


def column_fill(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of a catalog table or view: its declared type, the table's rows and how many have a value."""
    table = spark.table(name)
    layer, short = name.split(".")
    counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"_{i}") for i, c in enumerate(table.columns)])
    columns = [
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(f"_{i}").alias("filled"))
        for i, (c, t) in enumerate(table.dtypes)
    ]
    return counts.select("rows", F.inline(F.array(*columns))).select(
        F.lit(layer).alias("layer"), F.lit(short).alias("table_name"), "column_name", "data_type", "rows", "filled"
    )
