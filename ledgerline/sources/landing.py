"""The landing folder listing: which files are workbooks, which month they report, which version counts.

The listing is either the ``landing_files`` table or a live ``binaryFile``
listing of a folder (see :func:`list_folder`); both give ``path``,
``modification_time`` and ``length``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import periods as P
from ..operators.structure import is_workbook


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Live listing of a landing folder (recursive), without reading file contents."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime", "length")
    )
    return listing.select(
        "path", F.col("modificationTime").alias("modification_time"), "length"
    )


def source_discovery(listing: DataFrame) -> DataFrame:
    """Workbook files only (lock files and other types left out), with their base name."""
    return listing.filter(is_workbook("path")).select(
        "file_id", "agency_code", "dataset", "path", P.base_name("path").alias("file_name"), "modification_time"
    )


def period_from_filename(listing: DataFrame) -> DataFrame:
    """Reporting month read from each file's base name (NULL when unreadable)."""
    return listing.select("file_id", "path", P.period_from_name(P.base_name("path")).alias("report_month"))


def month_from_tokens(listing: DataFrame) -> DataFrame:
    """Month number from the first '-'-separated token of the base name that is a month name."""
    return listing.select("file_id", "path", P.month_from_tokens(P.base_name("path")).alias("month"))


def workbook_months(listing: DataFrame) -> DataFrame:
    """Workbook files with a readable reporting month."""
    return (
        source_discovery(listing)
        .withColumn("report_month", P.period_from_name("file_name"))
        .filter(F.col("report_month").isNotNull())
    )


def latest_file_version(listing: DataFrame) -> DataFrame:
    """Per agency, dataset and month, the latest arrival (greater path on ties) and the number of versions.

    ``max_by`` over a struct is a plain aggregate with map-side combine, so even a
    month with many re-sent files costs one small partial row per task.
    """
    files = workbook_months(listing)
    latest = F.max_by(F.struct("file_id", "path"), F.struct("modification_time", "path"))
    agg = files.groupBy("agency_code", "dataset", "report_month").agg(
        latest.alias("_latest"), F.count(F.lit(1)).alias("versions")
    )
    return agg.select(
        "agency_code", "dataset", "report_month", "_latest.file_id", "_latest.path", "versions"
    )


def freshness_sla(
    listing: DataFrame,
    as_of_epoch_seconds: int,
    first: str = "2023-01",
    last: str = "2024-12",
) -> DataFrame:
    """Each expected workbook judged against its due date (the 15th of the next month) as of a time."""
    from ..operators.metrics import month_range

    files = workbook_months(listing)
    arrived = files.groupBy("agency_code", "dataset", "report_month").agg(
        F.min("modification_time").alias("arrived")
    )
    months = F.array(*[F.lit(m) for m in month_range(first, last)])
    expected = source_discovery(listing).select("agency_code", "dataset").distinct().select(
        "agency_code", "dataset", F.explode(months).alias("report_month")
    )
    due = P.due_instant("report_month")
    give_up = P.utc_midnight(F.add_months(P.month_start("report_month"), 2))
    as_of = F.timestamp_seconds(F.lit(as_of_epoch_seconds))
    rows = expected.join(arrived, ["agency_code", "dataset", "report_month"], "left").withColumn("due", due)
    status = (
        F.when(F.col("arrived").isNotNull() & (F.col("arrived") < F.col("due")), F.lit("ON_TIME"))
        .when(F.col("arrived").isNotNull(), F.lit("LATE"))
        .when(as_of < F.col("due"), F.lit("PENDING"))
        .when(as_of < give_up, F.lit("WARN"))
        .otherwise(F.lit("FAIL"))
    )
    return rows.select("agency_code", "dataset", "report_month", "arrived", "due", status.alias("status"))


def file_versions(listing: DataFrame) -> DataFrame:
    """Every workbook with its version number within its agency, dataset and month (1 = first arrival)."""
    files = workbook_months(listing)
    w = Window.partitionBy("agency_code", "dataset", "report_month").orderBy("modification_time", "path")
    return files.withColumn("version", F.row_number().over(w))
