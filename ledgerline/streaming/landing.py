"""Structured Streaming over the landing listing.

Listing rows arrive as Parquet files in a folder. Progress lives in a
checkpoint folder, so a restarted query resumes after the last committed
micro-batch: files are neither dropped nor repeated. Sinks are either the file
sink (its commit log makes appends exactly-once) or an idempotent
``foreachBatch`` overwrite of a small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import periods as P
from ..operators.structure import is_workbook
from ..sources.storage import publish

LANDING_SCHEMA = (
    "file_id bigint, path string, agency_code string, dataset string, length bigint, modification_time timestamp"
)


def landing_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream of listing rows from the table ``source``, a folder of Parquet files or one file; a run takes all that are new."""
    folder, _, name = source.rstrip("/").rpartition("/")
    # As a pattern, the path may also be that of a single file.
    return spark.readStream.schema(LANDING_SCHEMA).parquet(f"{folder}/{{{name}}}")


def accepted_workbooks(listing: DataFrame) -> DataFrame:
    """Workbook rows of the listing with the month their name reports (NULL when unreadable)."""
    return listing.filter(is_workbook("path")).select(
        "file_id",
        "path",
        "agency_code",
        "dataset",
        P.period_from_name(P.base_name("path")).alias("report_month"),
        F.col("modification_time").alias("arrived_at"),
    )


def run_landing_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Append accepted workbooks to an append-only Parquet table; runs until the source is drained."""
    query = (
        accepted_workbooks(landing_stream(spark, source))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()


def arrival_counts(listing: DataFrame) -> DataFrame:
    """Workbooks per dataset and UTC arrival day, and how many came on or after their due date."""
    files = listing.filter(is_workbook("path")).withColumn("report_month", P.period_from_name(P.base_name("path")))
    files = files.filter(F.col("report_month").isNotNull())
    late = F.col("modification_time") >= P.due_instant("report_month")
    return files.groupBy("dataset", P.utc_date("modification_time").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if(late).alias("late_files")
    )


def run_late_arrivals(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Maintain arrival counts as files stream in; no watermark, so late files are always counted.

    The state holds one row per dataset and day. Each micro-batch writes the full
    (small) result as a new version of the sink (see
    :func:`ledgerline.sources.storage.read_published`); a batch replayed after a
    restart writes the same rows again, so the latest version is always whole.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, sink)

    query = (
        arrival_counts(landing_stream(spark, source))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
