"""Find passages that recur across a corpus, and cut the repeats out of the texts.

A paragraph is one line of a text. Lines with equal word shingles are one record; MinHash bands
propose similar ones among longer lines, their exact Jaccard similarity decides, and linked
lines form one group, so changed copies are found as well. A passage can also begin and end within lines: of every
few runs of ``RUN`` words the one with the least hash is kept as a fingerprint, and two texts that share a passage share its
fingerprints, wherever its lines break and whatever its punctuation. Adjacent repeated parts make up a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import textarrays as ta
from ledgerline.llm.links import linked_groups, maybe_in, overlap_links, slot_filter, written
from ledgerline.sources.tables import read_table

#: Bands of rows: a pair with similarity 0.8 shares a band with probability 1 - (1 - 0.8 ** 3) ** 8 = 0.997.
BANDS, ROWS = 8, 3
#: With fewer words, even one word added at either end brings the similarity of 5-word shingles below 0.8.
BAND_WORDS = 8
#: A fingerprint is a run of RUN words; of any NEXT runs in a row, at least one is kept.
RUN, NEXT = 24, 8
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(w: ta.Words, data: np.ndarray, bounds: np.ndarray, size: int):
    """(words, shingles, where each part's begin, set ids) of the parts that begin at ``bounds``."""
    first = np.searchsorted(w.starts, np.append(bounds, len(data)))
    values, begins = ta.distinct_sorted(*ta.shingles(w.hashes, first, size))
    return np.diff(first), values, begins, ta.set_ids(values, begins)


def _lines(batch: pa.RecordBatch, size: int):
    """(words, shingles, where each line's begin, set ids) of all lines, slice by slice."""
    for _, _, data, offsets in ta.slices(batch.column(1)):
        yield _sets(ta.words(data, offsets), data, ta.line_bounds(data, offsets)[0], size)


def fingerprints(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, places of their first words) of the fingerprints of texts whose words begin at ``first``."""
    runs = ta.windows(hashes, RUN)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    runs = np.where(text[: len(runs)] == text[RUN - 1 :], runs, np.uint64(0))
    padded = np.pad(runs, NEXT)
    # The least of the NEXT runs from each place on; it is 0, and no run's, where these do not lie in one text.
    least = np.lib.stride_tricks.sliding_window_view(padded, NEXT).min(1)
    kept = np.lib.stride_tricks.sliding_window_view(least, NEXT).max(1)[1 : len(runs) + 1] == runs
    at = np.flatnonzero(kept & (runs > 0))
    return runs[at], at


def repeated_passages(docs: DataFrame, percent: int = 80, size: int = 5, least_words: int = 50) -> DataFrame:
    """(id, first_word, last_word, n_words, first_id, removed) for each passage that another text has too.

    The first two columns of ``docs`` are an integer id and a text; others are ignored. Words stand between white space and are
    numbered from 0 within a text. What stands earliest (smaller id, then place) stays; later passages are ``removed``. A passage
    of which only a part stands earlier is given in two rows, and a later part that is too short by itself stays.
    first_id is the smallest id that has a part of the passage. A line counts as repeated if its group has another line in any
    text. All passages of ``least_words`` words are found; their ends may lack up to ``NEXT - 1`` words each, so that passages a
    little shorter are reported too. Null, empty and blank texts have no passages. Rows with the same id count as one text.
    """
    docs = ta.in_small_batches(docs).select(F.col(docs.columns[0]).cast("long").alias("id"), F.col(docs.columns[1]).alias("text"))

    def prints(wanted: np.ndarray | None) -> DataFrame:
        """(key, id, start) of all fingerprints, or of those that may be in a filter."""

        def cut(batches):
            for batch in batches:
                for low, _, data, offsets in ta.slices(batch.column(1)):
                    w = ta.words(data, offsets)
                    keys, at = fingerprints(w.hashes, w.first)
                    if wanted is not None:
                        some = maybe_in(wanted, keys)
                        keys, at = keys[some], at[some]
                    text = np.searchsorted(w.first, at, "right") - 1
                    yield pa.record_batch([pa.array(keys.view(np.int64)), batch.column(0).take(pa.array(low + text)), pa.array(at - w.first[text])], names=["key", "id", "start"])

        return docs.mapInArrow(cut, "key long, id long, start long")

    def lines(wanted: np.ndarray) -> DataFrame:
        """(line_set, id, start, end) of the lines whose set may be in a filter."""

        def cut(batches):
            for batch in batches:
                for low, _, data, offsets in ta.slices(batch.column(1)):
                    w = ta.words(data, offsets)
                    bounds, owner = ta.line_bounds(data, offsets)
                    n, _, _, sets = _sets(w, data, bounds, size)
                    at = np.flatnonzero((n >= BAND_WORDS) & maybe_in(wanted, sets))
                    start = np.searchsorted(w.starts, bounds[at]) - w.first[owner[at]]
                    yield pa.record_batch([pa.array(sets[at]), batch.column(0).take(pa.array(low + owner[at])), pa.array(start), pa.array(start + n[at])], names=["line_set", "id", "start", "end"])

        return docs.mapInArrow(cut, "line_set long, id long, start long, end long")

    def bands(batches, wanted):
        for batch in batches:
            for n, values, begins, sets in _lines(batch, size):
                at = np.flatnonzero(n >= BAND_WORDS)
                at = at[np.unique(sets[at], return_index=True)[1]]
                if not len(at):
                    continue
                keep = np.zeros(len(n), bool)
                keep[at] = True
                own = values[np.repeat(keep, np.diff(begins))]
                starts = np.concatenate(([0], np.cumsum(np.diff(begins)[keep])[:-1]))
                ids = sets[keep]
                for b in range(BANDS):
                    key = np.full(len(ids), np.uint64(b + 1))
                    for f in _FACTORS[b * ROWS : (b + 1) * ROWS]:
                        key = ta.mix(key ^ np.minimum.reduceat(own * f, starts))
                    some = slice(None) if wanted is None else maybe_in(wanted, key)
                    one = np.ones(len(ids[some]), np.int64)
                    yield pa.record_batch([pa.array(key[some].view(np.int64)), pa.array(ids[some]), pa.array(one), pa.array(one - 1)], names=["key", "id", "n", "place"])

    def sets(ids: DataFrame) -> DataFrame:
        """(id, n, items): the shingles of at least the given sets."""
        wanted = slot_filter(ids)

        def sets_of(batches):
            for batch in batches:
                for n, values, begins, sets in _lines(batch, size):
                    keep = maybe_in(wanted, sets) & (n >= BAND_WORDS)
                    count = np.diff(begins)
                    items = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(count[keep]))).astype(np.int32)), pa.array(values[np.repeat(keep, count)].view(np.int64)))
                    yield pa.record_batch([pa.array(sets[keep]), pa.array(count[keep]), items], names=["id", "n", "items"])

        found = docs.mapInArrow(sets_of, "id long, n long, items array<long>")
        return found.groupBy("id").agg(F.first("n").alias("n"), F.first("items").alias("items"))

    def link(pairs: DataFrame) -> DataFrame:
        return overlap_links(pairs, sets(pairs.select("a").union(pairs.select("b"))).withColumn("fragment", F.lit(0)), percent)

    def rare_shingles(records: DataFrame) -> DataFrame:
        """The rarest shingles of each record: two similar sets share one of the first n - ceil(t * n) + 1 in any fixed order."""
        items = written(sets(records.select("id")).join(records, "id").select("id", "label", "n", F.explode("items").alias("key")), "line_shingles")
        times = items.groupBy("key").agg(F.count("*").alias("times"))
        place = F.row_number().over(Window.partitionBy("id").orderBy("times", "key")) - 1
        placed = items.join(times, "key").withColumn("place", place).where(f"times > 1 and place <= n - ceil({percent} * n / 100)")
        return placed.select("key", "id", "n", "place", "label")

    keys = lambda wanted: docs.mapInArrow(lambda batches: bands(batches, wanted), "key long, id long, n long, place long")
    groups = linked_groups(keys, link, percent, rare_shingles).withColumnRenamed("id", "line_set")
    place = F.struct("id", "start")
    found = written(lines(slot_filter(groups.select("line_set"))).join(groups, "line_set"), "similar_lines").distinct()
    first = found.groupBy("label").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").drop("last")
    parts = found.join(first, "label").select("id", "start", "end", "first")
    twice = prints(None).groupBy("key").agg(F.min(place).alias("first"), F.max("id").alias("last")).where("first.id <> last").drop("last")
    twice = written(twice, "repeated_runs")
    runs = prints(slot_filter(twice.select("key"))).join(twice, "key")
    parts = parts.unionByName(runs.select("id", "start", (F.col("start") + RUN).alias("end"), "first"))
    parts = written(parts.select("id", "start", "end", F.col("first.id").alias("first_id"), (place != F.col("first")).alias("later")), "repeated_parts")
    enough = least_words - 2 * (NEXT - 1)

    def joined(parts: DataFrame, *by: str) -> DataFrame:
        """``parts`` with the number of their passage: those that touch or overlap are one."""
        order = Window.partitionBy(*by).orderBy("start", "end")
        apart = F.col("start") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        return parts.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("number", F.sum("apart").over(order)).drop("apart")

    whole = Window.partitionBy("id", "number")
    parts = joined(parts, "id").withColumn("words", F.max("end").over(whole) - F.min("start").over(whole)).where(F.col("words") >= enough)
    passages = joined(parts.drop("number"), "id", "later").groupBy("id", "later", "number").agg(
        F.min("start").alias("first_word"), (F.max("end") - 1).alias("last_word"), F.min("first_id").alias("first_id")
    )
    length = F.col("last_word") - F.col("first_word") + 1
    return passages.select("id", "first_word", "last_word", length.alias("n_words"), "first_id", (F.col("later") & (length >= enough)).alias("removed"))


def without_passages(text: bytes, passages: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of each (first, last), and the white space after them."""
    data = np.frombuffer(text, np.uint8)
    starts = np.append(ta.words(data, np.array([0, len(data)])).starts, len(data))
    keep = np.ones(len(data), bool)
    for first, last in passages:
        keep[starts[first] : starts[last + 1]] = False
    return data[keep].tobytes()


def recurring_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of 50 or more words that recur in the documents, and which of them to remove."""
    return repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text")).withColumnRenamed("id", "doc_id").withColumnRenamed("first_id", "first_doc_id")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with repeated passages cut down to their first occurrence; a text that had nothing else goes."""
    gone = repeated_passages(docs.select("doc_id", "text")).where("removed").groupBy("id").agg(F.collect_list(F.struct("first_word", "last_word")).alias("gone"))
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(gone, F.col("row.doc_id") == F.col("id"), "left").select("row", "gone")
    docs_names = docs.columns

    def cut(batches):
        for batch in batches:
            row, gone = batch.column(0), batch.column(1).to_pylist()
            columns = dict(zip(docs_names, row.flatten()))
            changed = [i for i, g in enumerate(gone) if g]
            if changed:
                texts = columns["text"].to_pylist()
                for i in changed:
                    texts[i] = without_passages(texts[i].encode(), [(g["first_word"], g["last_word"]) for g in gone[i]]).decode()
                columns["text"] = pa.array(texts, columns["text"].type)
                if "n_chars" in columns:
                    sizes = columns["n_chars"].to_pylist()
                    for i in changed:
                        sizes[i] = len(texts[i])
                    columns["n_chars"] = pa.array(sizes, columns["n_chars"].type)
            keep = np.ones(len(batch), bool)
            keep[[i for i in changed if not texts[i].strip()]] = False
            yield pa.record_batch(list(columns.values()), names=docs_names).filter(pa.array(keep))

    return rows.mapInArrow(cut, docs.schema)
