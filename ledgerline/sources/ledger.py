"""A ledger of the files that a job has taken, so that each is taken once, whenever it lands.

A file is known by its path and arrival time. One that arrives late with an old time is therefore new, and so is one that is sent
again. A job writes its rows first, in a batch of its own, and enters the files afterwards: readers look only at batches in
the ledger, so a run that breaks off leaves nothing behind that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import new_version, read_or_none

FILE = ("source_path", "modification_time")


class FileLedger:
    """Files taken so far, under a folder; each entry has the columns given to :meth:`enter` and its batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def entries(self) -> DataFrame | None:
        """All entries, or None before the first."""
        return read_or_none(self.spark, f"{self.root}/_ledger")

    def untaken(self, files: DataFrame) -> DataFrame:
        """Those of ``files`` (source_path, modification_time and any others) that are not in the ledger."""
        taken = self.entries()
        if taken is None:
            return files
        same = F.expr(" and ".join(f"new.{c} <=> old.{c}" for c in FILE))
        return files.alias("new").join(taken.select(*FILE).alias("old"), same, "left_anti")

    def enter(self, files: DataFrame, rows: DataFrame | None = None) -> None:
        """Write ``rows``, if any, as a new batch, then enter ``files`` with it."""
        batch = new_version()
        if rows is not None:
            rows.write.parquet(f"{self.root}/rows/batch={batch}")
        files.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{self.root}/_ledger")

    def rows(self) -> DataFrame:
        """The rows of all batches, with their batch."""
        return self.spark.read.parquet(f"{self.root}/rows").withColumn("batch", F.col("batch").cast("string"))
