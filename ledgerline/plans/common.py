"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import Tables, read_table


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def cell_grid(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Decoded workbook rows of one dataset ('eligibility' or 'timeliness'), one row per sheet row.

    The decoded tables hold each (file, sheet, row) once, so no de-duplication
    shuffle is needed; a source without that guarantee goes through
    :func:`ledgerline.operators.structure.dedupe_rows` first.
    """
    return read_table(spark, data_dir, f"{dataset}_cells")
