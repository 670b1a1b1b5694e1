"""Streaming jobs over the landing listing, run until the listing is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.storage import read_published, source_path
from ..sources.tables import table_path
from ..streaming import landing as stream


def landing_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept landed workbooks exactly once: each run takes only the listing files added since the last."""
    kept = source_path(spark, data_dir, "landing_stream")
    stream.run_landing_ingest(spark, table_path(data_dir, "landing_files"), f"{kept}/accepted", f"{kept}/checkpoint")
    return spark.read.parquet(f"{kept}/accepted")


def late_arrival_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival counts per dataset and day with late files, kept as listing files are added."""
    kept = source_path(spark, data_dir, "late_arrivals")
    stream.run_late_arrivals(spark, table_path(data_dir, "landing_files"), f"{kept}/counts", f"{kept}/checkpoint")
    return read_published(spark, f"{kept}/counts")
