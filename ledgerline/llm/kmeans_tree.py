"""Nearest neighbours by inner product over a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector then descends to its leaf. A query visits leaves best bin
first: a priority queue holds the branches not taken, nearest centre first. The number of
leaves to visit is widened until the sample's own neighbours are found again. They are visited in a few
steps, and each step returns only vectors at least as near as the neighbours found before it.
"""

from __future__ import annotations

import heapq
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.links import written
from ledgerline.sources.tables import read_table

SAMPLE = 20_000  # vectors that the tree is fitted on
BRANCHES = 8
LEAF_ROWS = 1_000  # aimed-at vectors in a leaf
BLOCK_ROWS = 4_000  # larger leaves and their queries are compared in blocks of about this size
FIRST_LEAVES, WIDER = 4, 8  # leaves visited in the first step, and how many times as many after each further one
TARGET = 0.985  # share of the sample's true neighbours that the visited leaves must hold


class KMeansTree:
    """Nodes are (centres, children); a child is another node or the number of a leaf."""

    def __init__(self, vectors: np.ndarray, least: int, seed: int = 5):
        self.random, self.leaves = np.random.Generator(np.random.PCG64(seed)), 0
        self.root = self._split(vectors, max(least, 2))

    def _split(self, x: np.ndarray, least: int):
        distinct = np.unique(x, axis=0) if len(x) > least else x[:1]
        if len(distinct) < 2 * BRANCHES:
            self.leaves += 1
            return self.leaves - 1
        centres = distinct[self.random.choice(len(distinct), BRANCHES, replace=False)]
        for _ in range(12):
            near = self._near(x, centres)
            used = [k for k in range(len(centres)) if (near == k).any()]
            centres = np.stack([x[near == k].mean(0) for k in used])
        near = self._near(x, centres)
        parts = [x[near == k] for k in range(len(centres))]
        if max(map(len, parts)) == len(x):
            self.leaves += 1
            return self.leaves - 1
        return centres, [self._split(p, least) for p in parts]

    @staticmethod
    def _near(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return (x @ centres.T - (centres**2).sum(1) / 2).argmax(1)

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        out, todo = np.zeros(len(x), np.int64), [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                out[rows] = node
            elif len(rows):
                near = self._near(x[rows], node[0])
                todo += [(child, rows[near == k]) for k, child in enumerate(node[1])]
        return out

    def visit(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves, always following the nearest branch seen so far."""
        queue, out, number = [(0.0, 0, self.root)], [], 0
        while queue and len(out) < most:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                out.append(node)
                continue
            for child, d in zip(node[1], ((node[0] - query) ** 2).sum(1).tolist()):
                number += 1
                heapq.heappush(queue, (d, number, child))
        return out


def leaves_to_visit(tree: KMeansTree, sample: np.ndarray, k: int, queries: int = 300) -> int:
    """Fewest leaves whose members hold ``TARGET`` of the k nearest of some of the sample's vectors."""
    asked, leaf = sample[:queries], tree.leaf_of(sample)
    need = []
    for q in asked:
        place = {x: i for i, x in enumerate(tree.visit(q, tree.leaves))}
        best = np.argpartition(-(sample @ q), min(k, len(sample) - 1))[: k + 1]
        need += [place[x] + 1 for x in leaf[best]]
    return int(np.quantile(need, TARGET, method="higher")) if need else 1


def _best(block: pa.Table, k: int) -> pa.Table:
    """The k nearest of a block's vectors for each of its queries, none below the query's ``floor``; ties to the smaller id."""
    asked = block["asked"].to_numpy()
    ids = block["id"].to_numpy()
    x = np.array(block["vector"].combine_chunks().flatten()).reshape(len(ids), -1).astype(float)
    q, v, floors = x[asked], x[~asked], block["floor"].to_numpy()[asked]
    order = np.argsort(ids[~asked], kind="stable")
    v, names = v[order], ids[~asked][order]
    out = [[], [], []]
    for low in range(0, len(q) if len(v) else 0, 256):
        own = ids[asked][low : low + 256]
        for name, vector, floor, near in zip(own, q[low : low + 256], floors[low : low + 256], np.round(q[low : low + 256] @ v.T, 12)):
            near = np.where(names == name, -np.inf, near)
            at = np.flatnonzero(near >= np.partition(near, -k)[-k]) if len(near) > k else np.arange(len(near))
            at = at[np.lexsort((at, -near[at]))][:k]
            at = at[(near[at] > -np.inf) & (near[at] >= floor)]
            for column, values in zip(out, (np.full(len(at), name), names[at], (v[at] * vector).sum(1))):
                column.append(values)
    columns = [np.concatenate(c) if c else np.zeros(0) for c in out]
    return pa.table([pa.array(c, t, safe=False) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, asked: str, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other rows of each row for which the SQL condition ``asked`` holds.

    ``vectors``: an integer id and an array of numbers; others are ignored. Nearness is the inner product in double
    precision, ties go to the smaller id. Null and zero vectors, and those with null or non-finite components, take no
    part. All vectors must have the same length. With fewer than k candidates, all are returned.
    """
    name, array = vectors.columns[:2]
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = vectors.select(F.col(name).cast("long").alias("id"), F.col(array).cast("array<double>").alias("vector"), F.coalesce(F.expr(asked), F.lit(False)).alias("asked"))
    rows = rows.where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda c: c != 0))
    total = rows.count()
    picked = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    schema = "query_id long, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array(picked["vector"].combine_chunks().flatten()).reshape(len(picked), -1)
    tree = KMeansTree(sample, LEAF_ROWS * len(sample) // total)
    visits = leaves_to_visit(tree, sample, k)
    share = np.bincount(tree.leaf_of(sample), minlength=tree.leaves) / len(sample)
    blocks = np.ceil((share * total + 1) / BLOCK_ROWS).astype(int)  # of a leaf's vectors, and of its queries

    def deal(batches, done, most):
        for batch in batches:
            ids, wanted = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            x = np.array(batch.column(1).flatten()).reshape(len(ids), -1)
            spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            out = []
            for i, leaf in enumerate(tree.leaf_of(x).tolist()):
                n = int(blocks[leaf])
                out += [(i, False, leaf, int(spread[i]) % n, b) for b in range(n)]
            for i in np.flatnonzero(wanted).tolist():
                for leaf in tree.visit(x[i], most)[done:]:
                    n = int(blocks[leaf])
                    out += [(i, True, leaf, b, int(spread[i]) % n) for b in range(n)]
            at, query, leaf, one, two = (np.array(c) for c in zip(*out)) if out else [np.zeros(0, int)] * 5
            for low in range(0, len(at), 20_000):
                cut = slice(low, low + 20_000)
                yield pa.record_batch([batch.column(0).take(pa.array(at[cut])), batch.column(1).take(pa.array(at[cut])), batch.column(3).take(pa.array(at[cut])), *map(pa.array, (query[cut].astype(bool), leaf[cut], one[cut], two[cut]))], names=["id", "vector", "floor", "asked", "leaf", "row_block", "query_block"])

    dealt = "id long, vector array<double>, floor double, asked boolean, leaf long, row_block long, query_block long"
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "vec_id"))
    found, done, most = None, 0, FIRST_LEAVES
    while done < visits:
        most = min(most, visits)
        if found is None:
            step = rows.withColumn("floor", F.lit(float("-inf")))
        else:
            # A little below the last of the k found, as products are rounded.
            last = found.withColumn("rank", rank).where(F.col("rank") == k).select(F.col("query_id").alias("id"), (F.col("score") - 1e-11).alias("floor"))
            step = rows.join(last, "id", "left").select("id", "vector", "asked", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
        step = step.mapInArrow(partial(deal, done=done, most=most), dealt).groupBy("leaf", "row_block", "query_block")
        near = written(step.applyInArrow(lambda t: _best(t, k), schema), "neighbours")
        found = near if found is None else found.unionByName(near)
        done, most = most, most * WIDER
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "vec_id % 20 = 0")
