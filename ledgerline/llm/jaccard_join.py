"""Documents whose word shingles overlap: an exact Jaccard join by vertical partitioning.

All shingles stand in one global order, rare ones first. Two sets with a similarity of at least
t share one of their first ``n - ceil(t * n) + 1`` shingles in any fixed order, so these first
shingles find every pair, and the rare-first order keeps common passages out of them. The
order is then cut into fragments of equal weight; overlaps are counted in each fragment
apart and summed for each pair. Before that, a sketch of each set rules out most pairs that
only have some common passages, so that whole sets move for likely pairs only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import textarrays as ta
from ledgerline.llm.links import linked_groups, maybe_in, overlap_links, parity_sketches, possible_links, slot_filter, written
from ledgerline.sources.tables import read_table

SLOTS = 1 << 22  # counters for the global order; their number is fixed, so they can go to every task
CHUNKS = 64
FRAGMENTS = 8


def _sets(batch: pa.RecordBatch, size: int, place=lambda values: values) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, places of the shingles in order, where each set begins, set ids) for slices of a batch of (id, text)."""
    for low, high, data, offsets in ta.slices(batch.column(1)):
        w = ta.words(data, offsets)
        values, begins = ta.shingles(w.hashes, w.first, size)
        places, begins = ta.distinct_sorted(place(values), begins)
        yield slice(low, high), places, begins, ta.set_ids(places & np.uint64((1 << ta.HASH_BITS) - 1), begins)


def _slot(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(ta.HASH_BITS - 22)).astype(np.int64)


def count_slots(counts: np.ndarray, values: np.ndarray) -> None:
    """Add shingles to the counters in place, without a second table of counters."""
    np.add.at(counts, _slot(values), np.uint32(1))


def shingle_counts(rows: DataFrame) -> np.ndarray:
    """Sum counters that tasks packed by chunk, in two steps so that no step gathers one row from every task."""

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zlib.decompress(x.as_py()), np.uint32).astype(np.uint64) for x in part["counts"])
        packed = zlib.compress(np.minimum(total, 2**32 - 1).astype(np.uint32), 1)
        return pa.table({"chunk": part["chunk"][:1], "part": part["part"][:1], "counts": [packed]}, pa.schema([("chunk", pa.int32()), ("part", pa.int32()), ("counts", pa.binary())]))

    schema = "chunk int, part int, counts binary"
    once = rows.select("chunk", "part", "counts").groupBy("chunk", "part").applyInArrow(add, schema)
    out = np.zeros((CHUNKS, SLOTS // CHUNKS), np.uint32)
    for r in once.groupBy("chunk").applyInArrow(add, schema).toLocalIterator():
        out[r.chunk] = np.frombuffer(zlib.decompress(bytes(r.counts)), np.uint32)
    return out.ravel()


class GlobalOrder:
    """Places shingles by how common they are, ties by hash; ``pivots`` cut the order into fragments of equal weight."""

    def __init__(self, counts: np.ndarray):
        self.level = np.minimum(31, np.log2(counts + 1.0)).astype(np.uint8)
        weight = np.bincount(self.level, weights=counts, minlength=32)
        ends = np.cumsum(weight)
        at = ends[-1] * np.arange(1, FRAGMENTS) / FRAGMENTS
        level = np.searchsorted(ends, at)
        part = (at - ends[level] + weight[level]) / np.maximum(weight[level], 1)
        self.pivots = ((level + part) * (1 << ta.HASH_BITS)).astype(np.uint64)

    def place(self, values: np.ndarray) -> np.ndarray:
        return (self.level[_slot(values)].astype(np.uint64) << np.uint64(ta.HASH_BITS)) | values


def similar_documents(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """(id, n_shingles, component_id) for each row of ``docs``, whose first two columns are an integer id and a text.

    Two texts are linked if ``100 * intersection >= percent * union`` holds for their sets of
    ``size``-word shingles (words between white space, A-Z lower-cased); a text with fewer words has its
    whole sequence as one shingle. component_id is the smallest id reachable by links. Null, empty
    and blank texts have no shingles and are their own component. Equal sets stay one record
    throughout, so copies cost no pairs. Further columns are ignored.
    """
    docs = ta.in_small_batches(docs).select(F.col(docs.columns[0]).cast("long").alias("id"), F.col(docs.columns[1]).alias("text"))

    columns = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("sketch", pa.list_(pa.int64())), ("chunk", pa.int32()), ("part", pa.int32()), ("counts", pa.binary())])

    def rows_of(n: int, **given) -> pa.RecordBatch:
        return pa.record_batch([pa.array(given[c.name], c.type) if c.name in given else pa.nulls(n, c.type) for c in columns], columns)

    def profile(batches):
        counts, part = np.zeros(SLOTS, np.uint32), None
        for batch in batches:
            for rows, values, begins, sets in _sets(batch, size):
                count_slots(counts, values)
                part = int(sets[0]) % 256 if part is None else part
                yield rows_of(len(sets), id=batch.column(0)[rows], n_shingles=np.diff(begins), set_id=sets, sketch=parity_sketches(values, begins))
        if part is not None:
            for chunk, own in enumerate(np.split(counts, CHUNKS)):
                yield rows_of(1, chunk=[chunk], part=[part], counts=[zlib.compress(own, 1)])

    seen = written(docs.mapInArrow(profile, "id long, n_shingles long, set_id long, sketch array<long>, chunk int, part int, counts binary"), "shingle_profile")
    order = GlobalOrder(shingle_counts(seen.where("chunk is not null")))
    known = seen.where("chunk is null").select("id", "n_shingles", "set_id")
    sketches = seen.where("n_shingles > 0").select(F.col("set_id").alias("id"), F.col("n_shingles").alias("n"), "sketch")

    def first_shingles(wanted: np.ndarray | None) -> DataFrame:
        def cut(batches):
            for batch in batches:
                for _, places, begins, sets in _sets(batch, size, order.place):
                    n = np.diff(begins)
                    take = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
                    at = np.repeat(begins[:-1] - np.concatenate(([0], np.cumsum(take)[:-1])), take) + np.arange(take.sum())
                    owner = np.repeat(np.arange(len(n)), take)
                    if wanted is not None:
                        some = maybe_in(wanted, places[at])
                        at, owner = at[some], owner[some]
                    yield pa.record_batch([pa.array(places[at].view(np.int64)), pa.array(sets[owner]), pa.array(n[owner]), pa.array(at - begins[owner])], names=["key", "id", "n", "place"])

        return docs.mapInArrow(cut, "key long, id long, n long, place long")

    def link(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        pairs = written(possible_links(pairs, sketches.join(ids, "id", "left_semi").dropDuplicates(["id"]), percent), "possible_links")
        if pairs.isEmpty():
            return pairs
        wanted = slot_filter(pairs.select("a").union(pairs.select("b")))

        def cut(batches):
            for batch in batches:
                for _, places, begins, sets in _sets(batch, size, order.place):
                    n = np.diff(begins)
                    keep = np.repeat(maybe_in(wanted, sets) & (n > 0), n)
                    owner, places = np.repeat(np.arange(len(sets)), n)[keep], places[keep]
                    run = owner * FRAGMENTS + np.searchsorted(order.pivots, places, "right")
                    starts = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1]))) if len(run) else np.zeros(0, int)
                    items = pa.ListArray.from_arrays(pa.array(np.append(starts, len(run)).astype(np.int32)), pa.array(places.view(np.int64)))
                    yield pa.record_batch([pa.array(sets[owner[starts]]), pa.array((run[starts] % FRAGMENTS).astype(np.int32)), pa.array(n[owner[starts]]), items], names=["id", "fragment", "n", "items"])

        pieces = docs.mapInArrow(cut, "id long, fragment int, n long, items array<long>")
        pieces = pieces.groupBy("id", "fragment").agg(F.first("n").alias("n"), F.first("items").alias("items"))
        return overlap_links(pairs, written(pieces, "compared_sets"), percent)

    groups = linked_groups(first_shingles, link, percent)
    named = known.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
    named = named.withColumn("label", F.when(F.col("n_shingles") > 0, F.coalesce("label", "set_id")))
    smallest = named.where("label is not null").groupBy("label").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "label", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents say nearly the same: each document's component and number of distinct shingles."""
    return similar_documents(read_table(spark, data_dir, "documents").select("doc_id", "text")).withColumnRenamed("id", "doc_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near duplicates."""
    groups = similar_documents(docs.select("doc_id", "text"))
    extra = groups.where("id <> component_id").select(F.col("id").alias("doc_id"))
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
