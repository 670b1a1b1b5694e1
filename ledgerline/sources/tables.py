"""Access to the loaded tables of one data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "eligibility_cells",
    "timeliness_cells",
    "landing_files",
    "county_crosswalk",
    "caseload_reports",
    "processing_reports",
    "monitoring_results",
    "workbook_files",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy handles on the tables of one folder, e.g. ``Tables(spark, d).caseload_reports``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


# Column types of the Silver tables, in load order.
SILVER_ELIGIBILITY_TYPES = {
    "county_name": "string",
    "case_count": "bigint",
    "eligible_individual_count": "bigint",
    "eligible_under_5_count": "bigint",
    "eligible_5_17_count": "bigint",
    "eligible_18_59_count": "bigint",
    "eligible_60_64_count": "bigint",
    "eligible_65_plus_count": "bigint",
    "total_snap_payments": "decimal(18,2)",
    "avg_payment_per_case": "decimal(18,2)",
    "report_month": "string",
    "source_file": "string",
}
SILVER_TIMELINESS_TYPES = {
    "processing_type": "string",
    "region": "string",
    "disposed_count": "bigint",
    "timely_count": "bigint",
    "source_percent": "double",
    "reporting_month": "string",
    "source_file": "string",
}
CROSSWALK_COLUMNS = ["county_name", "county_fips", "region_code"]


def read_crosswalk_csv(spark: SparkSession, path: str, columns=CROSSWALK_COLUMNS) -> DataFrame:
    """Reference crosswalk from CSV with a header, every text exactly as delivered.

    All columns are text, so leading zeros stay; quoted texts may hold quotes, commas and line breaks. A quoted empty
    text is '', an empty field without quotes is NULL.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    # The reader turns fields equal to nullValue into NULL, so that must be a text that no field holds, unlike ''.
    exact = {"escape": '"', "emptyValue": "", "nullValue": "\0"}
    return spark.read.schema(schema).options(header="true", multiLine="true", **exact).csv(path)


def stack_frames(frames: list[DataFrame], empty_schema: str | None = None) -> DataFrame | None:
    """Stack monthly frames by column name, filling missing columns with NULL.

    With no frames, an empty frame of ``empty_schema`` (or None when no schema is given).
    """
    if not frames:
        if empty_schema is None:
            return None
        from pyspark.sql import SparkSession as _S

        return _S.getActiveSession().createDataFrame([], empty_schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def typed_load(df: DataFrame, types: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Pick fields by name and cast each to its table type; absent fields load as NULL.

    Values that do not fit the type become NULL (``try_cast``) rather than failing
    the load; ``keep`` lists extra columns passed through unchanged.
    """
    from pyspark.sql import functions as F

    cols = [
        (F.col(c).try_cast(t) if c in df.columns else F.lit(None).cast(t)).alias(c) for c, t in types.items()
    ]
    return df.select(*(keep or []), *cols)

