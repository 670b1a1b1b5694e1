"""Find near copies among vectors with a neighbour graph that improves itself.

Each vector keeps a short list of its nearest others. The first lists come from blocks of vectors on the same side of random
planes; then each vector visits its neighbours, and those that meet there are compared, as neighbours of neighbours are
often neighbours. Pairs above the threshold form groups. A list that holds nothing but links may miss some, so the next
search leaves a vector's own group out and its list reaches further. Within a group all links are counted exactly, and a
sample compared with all vectors tells whether enough was found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.links import components
from ledgerline.sources.storage import stored
from ledgerline.sources.tables import read_table

NEAREST = 8  # neighbours in a list
ORDERS = 6  # random orders in which first neighbours are looked for
BLOCK = 1024  # vectors compared at once
MEETING = 32  # visitors compared at once
MEETINGS = 1  # rounds of visits in a search
UNSURE = 2e-3  # halves give the cosine to about a thousandth; pairs this close to the threshold are checked exactly
AUDIT = 300  # vectors whose links are counted over the whole table
RECALL = 0.98  # least share of their links that must have been found


def _unit(lists: pa.Array) -> np.ndarray:
    x = np.array(lists.flatten(), float).reshape(len(lists), -1)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _halves(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1).astype(np.float32)


def _lists(ids: np.ndarray, labels: np.ndarray, x: np.ndarray, size: int) -> pa.RecordBatch:
    """The nearest others of each vector with another label, within equal blocks of at most ``size``."""
    owners, near, score = [], [], []
    for at in np.array_split(np.arange(len(ids)), -(-len(ids) // size)):
        cosine = x[at] @ x[at].T
        cosine[labels[at][:, None] == labels[at]] = -2
        k = min(NEAREST, len(at) - 1)
        if k:
            best = np.argpartition(-cosine, k - 1, 1)[:, :k]
            value = np.take_along_axis(cosine, best, 1)
            some = value > -2
            owners.append(np.repeat(ids[at], k)[some.ravel()])
            near.append(ids[at][best][some])
            score.append(value[some])
    columns = [np.concatenate(c) if c else np.zeros(0, t) for c, t in ((owners, np.int64), (near, np.int64), (score, np.float32))]
    return pa.record_batch([pa.array(c) for c in columns], names=["id", "near", "score"])


def first_neighbours(points: DataFrame, seed: int) -> DataFrame:
    """(id, near, score) from ``points`` (id, label, unit) laid out in random orders that keep like vectors close together."""

    def deal(batches):
        for batch in batches:
            x = _halves(batch.column(2))
            for order in range(ORDERS):
                planes = np.random.Generator(np.random.PCG64([seed, order])).normal(size=(x.shape[1], 62)).astype(np.float32)
                place = ((x @ planes > 0) @ (1 << np.arange(62))[::-1]).astype(np.int64)
                yield pa.record_batch([pa.array([order] * len(x), pa.int32()), pa.array(place), *batch.columns], names=["order", "place", "id", "label", "unit"])

    def compare(batches):
        for batch in batches:
            order = batch.column(0).to_numpy()
            for one in np.unique(order):
                own = batch.filter(pa.array(order == one))
                yield _lists(own.column(2).to_numpy(), own.column(3).to_numpy(), _halves(own.column(4)), BLOCK)

    dealt = points.select("id", "label", "unit").mapInArrow(deal, "order int, place long, id long, label long, unit binary")
    return dealt.repartitionByRange("order", "place", "id").sortWithinPartitions("order", "place", "id").mapInArrow(compare, "id long, near long, score float")


def best_neighbours(found: DataFrame) -> DataFrame:
    """(id, near, score) as lists of the nearest distinct neighbours of each vector."""
    pairs = found.groupBy("id", "near").agg(F.max("score").alias("score"))
    lists = pairs.groupBy("id").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "near")), asc=False), 1, NEAREST).alias("list"))
    return lists.select("id", F.col("list.near").alias("near"), F.col("list.score").alias("score"))


def meet(points: DataFrame, lists: DataFrame, seed: int) -> DataFrame:
    """(id, near, score) of vectors that have a common neighbour, where they are nearer than the last of a list."""
    visits = points.join(lists, "id").select("id", "label", "unit", F.array_min("score").alias("least"), F.explode(F.array_append("near", F.col("id"))).alias("host"))
    order = ["host", "turn"]
    visits = visits.withColumn("turn", F.xxhash64("id", F.lit(seed)))  # a host with many visitors may be shared out among tasks

    def compare(batches):
        for batch in batches:
            host, ids, labels, least = (batch.column(i).to_numpy() for i in (0, 2, 3, 5))
            x = _halves(batch.column(4))
            begins = np.flatnonzero(np.concatenate(([True], host[1:] != host[:-1])))
            sizes = np.diff(np.append(begins, len(host)))
            place = np.arange(len(host)) - np.repeat(begins, sizes)
            table = np.repeat(np.cumsum(-(-sizes // MEETING)) - -(-sizes // MEETING), sizes) + place // MEETING
            seats = np.full((table[-1] + 1, MEETING), -1)
            seats[table, place % MEETING] = np.arange(len(host))
            for some in np.array_split(seats, -(-len(seats) // 1000)):
                cosine = x[some] @ x[some].transpose(0, 2, 1)
                new = (cosine > least[some][:, :, None]) & (labels[some][:, :, None] != labels[some][:, None]) & (some >= 0)[:, :, None] & (some >= 0)[:, None]
                t, i, j = np.nonzero(new)
                yield pa.record_batch([pa.array(ids[some[t, i]]), pa.array(ids[some[t, j]]), pa.array(cosine[t, i, j])], names=["id", "near", "score"])

    visits = visits.select("host", "turn", "id", "label", "unit", "least").repartitionByRange(*order).sortWithinPartitions(*order)
    return visits.mapInArrow(compare, "id long, near long, score float")


def search(points: DataFrame, vectors: DataFrame, least: float, seed: int) -> tuple[DataFrame, bool]:
    """Links (a, b) between vectors with different labels, and whether some list holds nothing but links."""
    found = stored(first_neighbours(points, seed), "first_neighbours")
    for turn in range(MEETINGS):
        met = stored(meet(points, best_neighbours(found), turn), "met_neighbours")
        found = found.unionByName(met)
    near = found.where(F.col("score") >= least - UNSURE).select(F.least("id", "near").alias("a"), F.greatest("id", "near").alias("b"), "score")
    near = stored(near.groupBy("a", "b").agg(F.max("score").alias("score")), "near_pairs")
    unsure = near.where(F.col("score") < least + UNSURE)
    side = lambda c: vectors.select(F.col("id").alias(c), F.col("vector").alias(f"vector_{c}"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    cosine = dot("vector_a", "vector_b") / F.sqrt(dot("vector_a", "vector_a")) / F.sqrt(dot("vector_b", "vector_b"))
    checked = unsure.join(side("a"), "a").join(side("b"), "b").where(cosine >= least).select("a", "b")
    links = stored(near.where(F.col("score") >= least + UNSURE).select("a", "b").unionByName(checked), "vector_pairs")
    full = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").count().where(F.col("count") >= NEAREST)
    return links, not full.isEmpty()


def links_within(members: DataFrame, least: float) -> DataFrame:
    """(id, links): how many others each vector of ``members`` (id, label, vector, copies) links with in its group.

    Vectors within half of the threshold's angle of their group's middle all link with each other, so that in
    large groups only those further out are compared with all.
    """
    sizes = members.groupBy("label").agg(F.count("*").alias("size"))
    large = members.join(sizes.where(F.col("size") > BLOCK), "label")

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            labels, x = batch.column(0).to_numpy(), _unit(batch.column(1))
            for label in np.unique(labels).tolist():
                sums[label] = sums.get(label, 0) + x[labels == label].sum(0)
        yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))], names=["label", "sum"])

    each = large.select("label", "vector").mapInArrow(add, "label long, sum array<double>").select("label", F.posexplode("sum").alias("at", "value"))
    middle = each.groupBy("label", "at").agg(F.sum("value").alias("value")).groupBy("label").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("middle"))
    middle = middle.select("label", F.col("middle.value").alias("middle"))
    limit = math.cos(math.acos(least) / 2) + 1e-9

    def place(batches):
        for batch in batches:
            close, has = np.zeros(len(batch), bool), batch["middle"].is_valid()
            some = batch.filter(has)
            if len(some):
                close[has.to_numpy(zero_copy_only=False)] = (_unit(some["vector"]) * _unit(some["middle"])).sum(1) >= limit
            yield pa.record_batch([*(batch[c] for c in ("id", "label", "vector", "copies")), pa.array(close)], names=["id", "label", "vector", "copies", "close"])

    placed = stored(members.join(middle, "label", "left").mapInArrow(place, "id long, label long, vector array<double>, copies long, close boolean"), "placed_members")
    far = placed.groupBy("label").agg(F.count("*").alias("size"), F.sum((~F.col("close")).cast("long")).alias("far"), F.sum(F.when(F.col("close"), F.col("copies")).otherwise(0)).alias("close_copies"))
    parts = lambda c: F.greatest(F.ceil(F.col(c) / BLOCK), F.lit(1))
    dealt = placed.join(far, "label").where("far > 0").withColumns({"rows": parts("size"), "columns": parts("far"), "hash": F.xxhash64("id")})
    everyone = dealt.select("*", F.lit(False).alias("column"), F.pmod("hash", "rows").alias("one"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)).alias("two"))
    outer = dealt.where("not close").select("*", F.lit(True).alias("column"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("one"), F.pmod("hash", "columns").alias("two"))

    def compare(part: pa.Table) -> pa.Table:
        column, close = (part[c].to_numpy() for c in ("column", "close"))
        x, copies, ids = _unit(part["vector"].combine_chunks()), part["copies"].to_numpy(), part["id"].to_numpy()
        linked = x[~column] @ x[column].T >= least
        linked |= ids[~column][:, None] == ids[column]
        inner = close[~column]  # those further out are counted as columns
        links = np.concatenate((linked[inner] @ copies[column], copies[~column] @ linked))
        return pa.table({"id": np.concatenate((ids[~column][inner], ids[column])), "links": links.astype(np.int64)})

    pieces = everyone.unionByName(outer).select("id", "label", "vector", "copies", "close", "column", "one", "two")
    counted = pieces.groupBy("label", "one", "two").applyInArrow(compare, "id long, links long")
    inside = placed.where("close").join(far, "label").select("id", F.col("close_copies").alias("links"))
    own = placed.select("id", (-F.col("copies")).alias("links"))
    return counted.unionByName(inside).unionByName(own).groupBy("id").agg(F.sum("links").alias("links"))


def true_links(vectors: DataFrame, sample: pa.Table, least: float) -> dict[int, int]:
    """Links of the sample's vectors with all of ``vectors`` (id, vector, copies), themselves left out."""
    asked, names = _unit(sample["vector"].combine_chunks()), sample["id"].to_numpy()

    def compare(batches):
        total = np.zeros(len(names), np.int64)
        for batch in batches:
            linked = _unit(batch.column(1)) @ asked.T >= least
            linked &= batch.column(0).to_numpy()[:, None] != names
            total += batch.column(2).to_numpy() @ linked
        yield pa.record_batch([pa.array(names), pa.array(total)], names=["id", "links"])

    counts = vectors.select("id", "vector", "copies").mapInArrow(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    return {r.id: r.links for r in counts.collect()}


def similar_vectors(rows: DataFrame, least: float = 0.9, recall: float = RECALL) -> DataFrame:
    """(id, n_links, component_id) for each row of ``rows``, whose first two columns are an integer id and an array of numbers.

    Two vectors link if their cosine is at least ``least``. n_links counts the other rows linked directly, component_id is the
    smallest id reachable by links. Equal vectors are one record throughout. Null, empty and zero vectors and those with null or
    non-finite numbers link with nothing; all others must have the same length. Rows with the same id count
    apart. The search goes on until ``recall`` of a sample's links are found. Further columns are ignored.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = rows.select(F.col(rows.columns[0]).cast("long").alias("id"), F.col(rows.columns[1]).cast("array<double>").alias("vector"))
    some = F.forall("vector", finite) & F.exists("vector", lambda c: c != 0)
    same = F.when(some, F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))
    rows = rows.withColumn("same", same)
    distinct = rows.where("same is not null").groupBy("same").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct_vectors")

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([x.tobytes() for x in _unit(batch.column(1)).astype(np.float16)], pa.binary())], names=["id", "unit"])

    units = stored(distinct.select("id", "vector").mapInArrow(halve, "id long, unit binary"), "unit_vectors")
    sample = distinct.select("id", "vector").orderBy("same").limit(AUDIT).toArrow()
    wanted = true_links(distinct, sample, least) if len(sample) else {}
    links, labels = None, units.select("id", F.col("id").alias("label"))
    for seed in count():
        found, full = search(units.join(labels, "id"), distinct, least, seed)
        links = found if links is None else links.unionByName(found)
        groups = components(links)
        labels = stored(units.select("id").join(groups, "id", "left").select("id", F.coalesce("label", "id").alias("label")), "vector_groups")
        if full:
            continue
        counts = stored(links_within(distinct.join(groups, "id"), least), "vector_links")
        got = {r.id: r.links for r in counts.where(F.col("id").isin([int(i) for i in wanted])).collect()} if wanted else {}
        if sum(got.values()) >= recall * sum(wanted.values()):
            break
    result = stored(distinct.select("same", "id", "first_id", "copies").join(labels, "id"), "labelled_vectors")
    smallest = result.groupBy("label").agg(F.min("first_id").alias("component_id"))
    result = result.join(smallest, "label").join(counts, "id", "left")
    result = result.select("same", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("id", "same").join(result, "same", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings nearly coincide: each one's links and component, and whether it stays as the component's first."""
    found = similar_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
