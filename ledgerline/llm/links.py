"""Group records that are alike: shared keys propose pairs, a check of the contents links them.

Everything stays in Spark tables. A key shared by very many records never yields all of
its pairs at once: its records first meet one central record, and only records that this
leaves in different groups meet each other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.storage import run_folder

FILTER_SLOTS = 1 << 26  # of a filter, up to four times as many if it holds many ids
_BUCKET = 32768
ONE_TASK = 500_000


def written(df: DataFrame, kind: str = "links") -> DataFrame:
    """Write to the session's shared folder and read back, so that later steps do not compute it again."""
    path = run_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slot_filter(ids: DataFrame) -> np.ndarray:
    """One bit per slot of a table: false means that no id of the slot is in ``ids``.

    It has about 16 slots for each id within fixed limits, so it can go to every task. With very
    many ids all slots fill up and it merely stops saving work.
    """
    slots, count = FILTER_SLOTS, ids.count()
    while slots < min(16 * count, 4 * FILTER_SLOTS):
        slots *= 2
    slot = F.pmod(F.col(ids.columns[0]), F.lit(slots))
    rows = (
        ids.select(slot.alias("slot"))
        .groupBy((F.col("slot") / _BUCKET).cast("int").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.col("slot") % _BUCKET).alias("bits"))
    )
    out = np.zeros((slots // _BUCKET, _BUCKET // 8), np.uint8)
    for r in rows.toLocalIterator():
        out[r.bucket] = np.frombuffer(bytes(r.bits), np.uint8)
    return out.ravel()


def maybe_in(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slot = ids.astype(np.int64) % (8 * len(bits))
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _join_up(batches):
    """Labels of the records of all links in ``batches``."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            parent[top(b)] = top(a)
    ids = list(parent)
    yield pa.record_batch([pa.array(ids, pa.int64()), pa.array([top(x) for x in ids], pa.int64())], names=["id", "label"])


def components(links: DataFrame) -> DataFrame:
    """(id, label) of every record in ``links`` (a, b): records joined by any path share a label.

    Each round every record follows its neighbour of least random rank and the links are
    redrawn between those, which removes a fixed share of the records on average whatever
    the shape of the graph. What is left fits in one task once it has at most ``ONE_TASK`` links.
    """
    edges = written(links.select("a", "b").where("a <> b").distinct())
    steps: list[DataFrame] = []
    while edges.count() > ONE_TASK:
        rank = lambda c: F.xxhash64(F.col(c), F.lit(len(steps)))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("id")).agg(F.min(F.struct(rank("b").alias("rank"), "b")).alias("best"))
        step = step.select("id", F.when(F.col("best.rank") < rank("id"), F.col("best.b")).otherwise(F.col("id")).alias("label"))
        steps.append(written(step))
        of = lambda side: steps[-1].select(F.col("id").alias(side), F.col("label").alias(f"{side}_label"))
        edges = edges.join(of("a"), "a").join(of("b"), "b").select(F.col("a_label").alias("a"), F.col("b_label").alias("b"))
        edges = written(edges.where("a <> b").distinct())
    out = edges.repartition(1).mapInArrow(_join_up, "id long, label long")
    for step in reversed(steps):
        end = out.select(F.col("id").alias("label"), F.col("label").alias("last"))
        out = step.join(end, "label", "left").select("id", F.coalesce("last", "label").alias("label"))
    return written(out)


def shared_keys(keys: Callable[[np.ndarray | None], DataFrame]) -> DataFrame:
    """(key, id, n, place) of the keys that two records or more have.

    Most keys occur once, so only a key and half of its record's id are shuffled at first; ``keys`` then makes the rows
    again, given a filter that lets pass the keys found twice and few others.
    """
    half = F.shiftright("id", 32).cast("int")
    twice = keys(None).groupBy("key").agg(F.min(half).alias("low"), F.max(half).alias("high")).where("low < high").select("key")
    twice = written(twice, "keys_found_twice")
    return written(keys(slot_filter(twice)).join(twice, "key").distinct(), "shared_keys")


def linked_groups(keys: Callable[[np.ndarray | None], DataFrame], link: Callable[[DataFrame], DataFrame], percent: int, finer: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """(id, label) of the records that ``link`` connects among those that share a key.

    ``keys`` gives (key, id, n, place), the key being the one at ``place``, from 0, among the record's n
    ordered items (n 1 and place 0 for keys without an order); given a filter of :func:`slot_filter`, only keys that may be in it. ``link`` takes pairs (a, b) and returns
    those whose similarity is at least ``percent`` / 100. At the first key that two records share,
    no more than the items from there on can be common; a pair that this rules out is left alone.
    Every other pair with a common key is either compared or already in one group.

    Keys that say little about likeness, such as MinHash bands, leave many unlike records under one key. ``finer``
    takes the records (id, label) still in different groups and returns (key, id, n, place, label) with
    keys of which any two similar records share one; only those then meet.
    """
    shared = shared_keys(keys)
    possible = f"{100 + percent} * least(n - place, other.n - other.place) >= {percent} * (n + other.n)"
    # The record in which a key has the fewest rarer items before it is the likeliest original of the others.
    centre = shared.groupBy("key").agg(F.min(F.struct("place", "id", "n")).alias("other"))
    first = shared.join(centre, "key").where(f"id <> other.id and {possible}")
    links = written(link(written(_pairs(first))))
    labelled = shared.join(components(links), "id", "left").withColumn("label", F.coalesce("label", "id"))
    mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    labelled = written(labelled.join(mixed.select("key"), "key"))
    if finer:
        labelled = written(finer(labelled.select("id", "label").distinct()))
    others = labelled.select("key", F.struct("place", "id", "n", "label").alias("other"))
    rest = _pairs(labelled.join(others, "key").where(f"label < other.label and {possible}"))
    return components(links.unionByName(written(link(written(rest)))))


def _pairs(df: DataFrame) -> DataFrame:
    return df.select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct()


def parity_sketches(hashes: np.ndarray, begins: np.ndarray) -> pa.ListArray:
    """For each run of distinct hashes at least as many bits as it has hashes, as 64-bit numbers.

    A bit tells whether an odd number of hashes falls on it.
    """
    n = np.diff(begins)
    size = 1 << np.ceil(np.log2(np.maximum(n, 64) / 64)).astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(size)))
    at = (hashes & np.repeat(64 * size - 1, n).astype(np.uint64)).astype(np.int64) + np.repeat(64 * ends[:-1], n)
    odd = np.bincount(at, minlength=64 * ends[-1]) & 1
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.packbits(odd.astype(bool), bitorder="little").view(np.int64)))


def possible_links(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose sketches show that their sets are too different; ``sketches``: (id, n, sketch).

    Each bit in which two sketches differ stands for another item that only one of both sets has, so no similar pair
    is lost. Most pairs that merely share a few items end here, and their sets need not be moved.
    """
    side = lambda s: sketches.select(F.col("id").alias(s), F.struct("n", "sketch").alias(f"of_{s}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.select("a", "b", F.expr("of_a.n + of_b.n").alias("n"), F.greatest("of_a", "of_b").sketch.alias("long"), F.least("of_a", "of_b").sketch.alias("short"))
    # A sketch of twice the size folds onto the shorter one. Sets of sizes still further apart are left to the exact count.
    folded = "zip_with(slice(long, 1, size(short)), slice(long, size(short) + 1, size(short)), (x, y) -> x ^ y)"
    same = f"case when size(long) = size(short) then long when size(long) = 2 * size(short) then {folded} else short end"
    differ = F.expr(f"aggregate(zip_with({same}, short, (x, y) -> bit_count(x ^ y)), 0, (sum, x) -> sum + x)")
    return both.where((100 + percent) * (F.col("n") - differ) >= 2 * percent * F.col("n")).select("a", "b")


def overlap_links(pairs: DataFrame, pieces: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sets have a Jaccard similarity of at least ``percent`` / 100.

    ``pieces``: (id, fragment, n, items), one row for each part of a record's set; n is the size
    of the whole set. Overlaps are counted for each fragment apart and summed for each pair.
    """
    side = lambda s: pieces.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), "fragment", F.col("items").alias(f"items_{s}"))
    common = F.size(F.array_intersect("items_a", "items_b"))
    counted = pairs.join(side("a"), "a").join(side("b"), ["b", "fragment"]).select("a", "b", "n_a", "n_b", common.alias("common"))
    sums = counted.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return sums.where(f"100 * common >= {int(percent)} * (n_a + n_b - common)").select("a", "b")
