"""Interleave sources so that every stretch of the corpus has the target mix.

Each source hands out its documents in blocks. With weight w, its block i (from 1) may not start before slot
(i - 1) / w and must be done by slot i / w; in each slot, of the blocks released so far, the one with the
earliest deadline goes first. Then no source is ever a whole block ahead of or behind its weight.
Both times come from the exact weights, so this holds however long the corpus is.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.links import written
from ledgerline.sources.storage import run_folder
from ledgerline.sources.tables import read_table

BLOCK_ROWS = 16
BUCKET_ROWS = 10_000  # about so many rows of a source are numbered together
PLAN_ROWS = 1_000_000  # blocks whose slots are written at a time


def block_slots(weights: Mapping[str, float], blocks: Mapping[str, int]) -> Iterator[tuple[str, int, int]]:
    """(source, block, slot), both from 0, of all ``blocks``: by earliest deadline among the released ones.

    Sources without weight come after all others.
    """
    exact = {s: Fraction(weights[s]) for s in sorted(blocks)}
    unit = math.lcm(*(w.denominator for w in exact.values()))
    parts = {s: int(w * unit) for s, w in exact.items()}
    total, slot, ready = sum(parts.values()), 0, []
    waiting = [(0, s, 0) for s in parts if parts[s] and blocks[s]]
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // parts[source]), source, block))
        _, source, block = heapq.heappop(ready)
        yield source, block, slot
        slot += 1
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, ((block + 1) * total // parts[source], source, block + 1))
    rest = ((s, block) for s in parts if not parts[s] for block in range(blocks[s]))
    yield from ((s, block, at) for at, (s, block) in enumerate(rest, slot))


def _written_slots(spark: SparkSession, weights: Mapping[str, float], blocks: Mapping[str, int]) -> DataFrame:
    """The slots as a table (_name, _block, _slot), written part by part so that the schedule is never held whole."""
    path, slots = run_folder(spark, "block_slots"), block_slots(weights, blocks)
    while part := list(islice(slots, PLAN_ROWS)):
        names, block, slot = zip(*part)
        table = pa.table({"_name": pa.array(names, pa.string()), "_block": pa.array(block, pa.int64()), "_slot": pa.array(slot, pa.int64())})
        spark.createDataFrame(table).write.mode("append").parquet(path)
    return spark.read.schema("_name string, _block long, _slot long").parquet(path)


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` (doc_id, source and any others) with columns _block, _slot and _place; all rows stay.

    A source's documents are taken in a fixed random order, ``block_rows`` to a block. _slot is the block's slot,
    _place the row's number within the block; ordering by both gives the mixed corpus. Without
    ``weights`` a source weighs the square root of its number of rows, which raises small sources. Once a source
    has run out, its slots stay free and the others go on in their proportions. A null source is a
    source of its own; sources that ``weights`` does not name get its smallest weight. Columns of ``docs`` with the
    names of the three new ones are replaced.
    """
    kept = [F.col("_row").getField(c).alias(c) for c in docs.columns if c not in ("_block", "_slot", "_place")]
    docs = docs.select("doc_id", "source", F.struct(*docs.columns).alias("_row"))
    name = F.coalesce(F.col("source").cast("string"), F.lit("\0"))
    sizes = {r.name: r.n for r in docs.groupBy(name.alias("name")).agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return docs.select(*kept, *(F.lit(0).cast("long").alias(c) for c in ("_block", "_slot", "_place")))
    weights = {s: weights.get(s, min(weights.values())) if weights else n**0.5 for s, n in sizes.items()}
    spark = docs.sparkSession
    slots = _written_slots(spark, weights, {s: -(-n // block_rows) for s, n in sizes.items()})
    # Ranks within a source: rows fall into many small buckets by hash, so that no task numbers a whole source.
    buckets = spark.createDataFrame([(s, -(-n // BUCKET_ROWS)) for s, n in sizes.items()], "_name string, _buckets long")
    by_hash = F.xxhash64("doc_id", F.lit("order"))
    keyed = docs.withColumn("_name", name).join(F.broadcast(buckets), "_name").withColumn("_bucket", F.pmod(F.xxhash64("doc_id"), F.col("_buckets")))
    counts = written(keyed.groupBy("_name", "_bucket").agg(F.count("*").alias("_n")), "source_buckets")
    before = Window.partitionBy("_name").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_name", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number: Column = F.row_number().over(Window.partitionBy("_name", "_bucket").orderBy(by_hash, "doc_id"))
    ranked = keyed.withColumn("_number", number).join(counts, ["_name", "_bucket"]).withColumn("_rank", F.col("_before") + F.col("_number") - 1)
    ranked = ranked.withColumn("_block", F.floor(F.col("_rank") / block_rows)).withColumn("_place", F.col("_rank") % block_rows)
    return ranked.join(slots, ["_name", "_block"]).select(*kept, "_block", "_slot", "_place")


def mixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands in the mixed corpus: its source's block, the block's slot and the place in it."""
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))
    return mixed.select("doc_id", "source", F.col("_block").alias("block"), F.col("_slot").alias("slot"), F.col("_place").alias("place"))


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All of ``docs`` with their slot and place in the mixed corpus, in that order.

    Files are not always read again in the order they were written, so later steps sort by these columns. They replace
    columns of ``docs`` with their names.
    """
    mixed = mix_sources(docs).select(*(c for c in docs.columns if c not in ("slot", "place")), F.col("_slot").alias("slot"), F.col("_place").alias("place"))
    return mixed.orderBy("slot", "place")
