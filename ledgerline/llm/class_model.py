"""Score texts with a class-based bigram model.

Every word of the training texts has a class, chosen so that the class of a word tells most about the next one's class.
Exchange clustering starts the classes from the most frequent words and from groups of word endings; then each other word,
however rare, joins the class whose places in the texts are most like its own. The probability of a text is the product
of class transitions and of words within their class.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import textarrays as ta
from ledgerline.llm.links import written
from ledgerline.sources.tables import read_table

FREQUENT = 400  # words that the classes start from
ENDINGS = 111  # groups of endings that stand for the others at the start, and for words never seen
CLASSES = 24
TRUST = 4  # places of a word that count as much as those of all words with its ending
TABLE = 1 << 18  # frequent words whose counts and classes go to every task; the others are joined
END = FREQUENT + ENDINGS  # the unit of the end of a text
UNITS = END + 1
END_WORD = np.uint64(1)  # stands for the end of a text among the word hashes


def _tokens(batch: pa.RecordBatch):
    """(rows, tokens, endings, where each text's tokens begin), the end of each text being its last token."""
    for low, high, data, offsets in ta.slices(batch.column(1)):
        w = ta.words(data, offsets)
        tail = np.maximum(w.ends - 3, w.starts)
        ending = (ta.hash_ranges(ta.LOWER[data], tail, w.ends) % np.uint64(ENDINGS)).astype(np.int64) + FREQUENT
        yield slice(low, high), np.insert(w.hashes, w.first[1:], END_WORD), np.insert(ending, w.first[1:], END), w.first + np.arange(high - low + 1)


def _units(tokens: np.ndarray, endings: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Own unit of a frequent word, else that of its ending; ``frequent``: sorted hashes."""
    if not len(frequent):
        return endings
    at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
    return np.where((frequent[at] == tokens) & (tokens != END_WORD), at, endings)


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 12) -> np.ndarray:
    """Class of each unit, from how often units follow each other.

    Units start in classes by frequency; each in turn moves to the class that gains most likelihood, until none moves.
    The end of a text keeps a class of its own, the last one.
    """
    units = len(pairs)
    label = np.empty(units, int)
    label[np.argsort(-pairs.sum(1), kind="stable")] = np.arange(units) % (classes - 1)
    label[-1] = classes - 1
    one = np.eye(classes)[label]
    grams = one.T @ pairs @ one
    worth = lambda x: np.where(x > 0, x * np.log(np.maximum(x, 1)), 0)
    for _ in range(rounds):
        moved = 0
        for u in range(units - 1):
            after, before, own = pairs[u] @ one, pairs[:, u] @ one, pairs[u, u]
            old = label[u]
            after[old] -= own
            before[old] -= own
            grams[old] -= after
            grams[:, old] -= before
            grams[old, old] -= own
            # Only one row and one column change with each class tried.
            rows, columns = grams + after, grams + before[:, None]
            corner = np.diag(grams) + after + before + own
            gain = (worth(rows) - worth(grams)).sum(1) + (worth(columns) - worth(grams)).sum(0)
            gain += worth(corner) - worth(np.diag(rows)) - worth(np.diag(columns)) + worth(np.diag(grams))
            left, right = grams.sum(1), grams.sum(0)
            gain -= worth(left + after.sum() + own) - worth(left) + worth(right + before.sum() + own) - worth(right)
            gain[-1] = -np.inf
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            label[u] = new
            one[u] = 0
            one[u, new] = 1
            grams[new] += after
            grams[:, new] += before
            grams[new, new] += own
            moved += new != old
        if not moved:
            break
    return label


def _counted(*columns: np.ndarray) -> list[np.ndarray]:
    """Distinct rows of ``columns``, and how often each occurs."""
    order = np.lexsort(columns)
    columns = [c[order] for c in columns]
    new = np.flatnonzero(np.concatenate(([True], np.any([c[1:] != c[:-1] for c in columns], axis=0)))) if len(order) else order
    return [*(c[new] for c in columns), np.diff(np.append(new, len(order)))]


def place_words(learnt: DataFrame, frequent: np.ndarray, pairs: np.ndarray, label: np.ndarray) -> DataFrame:
    """(word, n, class) of every word in the texts of ``learnt`` (id, text).

    ``label`` holds the first class of each unit, ``pairs`` how often units follow each other. Frequent words keep their
    class. Any other word takes the one whose words follow the same classes as it does; the fewer its
    places, the more those of its ending count.
    """
    one = np.eye(CLASSES)[label]
    grams = one.T @ pairs @ one
    likely = np.log((grams + 0.1) / (grams.sum(0) + 0.1 * CLASSES))
    after = pairs.T @ one
    start = TRUST * (after @ likely) / np.maximum(after.sum(1, keepdims=True), 1)
    start[:, -1] = -np.inf
    fixed = np.r_[:FREQUENT, END]
    start[fixed] = np.where(one[fixed] > 0, 0, -np.inf)

    def places(batches):
        for batch in batches:
            for _, tokens, endings, _ in _tokens(batch):
                unit = _units(tokens, endings, frequent)
                before = np.concatenate(([CLASSES - 1], label[unit[:-1]]))
                word, unit, before, n = _counted(tokens.view(np.int64), unit, before)
                yield pa.record_batch([word, unit, before, n], names=["word", "unit", "before", "n"])

    def choose(batches):
        """Rows come sorted by word; those of a batch's last word wait for the next batch."""
        rest = [np.zeros(0, np.int64)] * 4
        for batch in chain(batches, [None]):
            rows = rest if batch is None else [np.concatenate((r, c.to_numpy())) for r, c in zip(rest, batch.columns)]
            end = len(rows[0]) if batch is None or not len(rows[0]) else int(np.searchsorted(rows[0], rows[0][-1]))
            rest = [c[end:] for c in rows]
            word, unit, before, n = (c[:end] for c in rows)
            if end:
                new = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
                best = (np.add.reduceat(n[:, None] * likely[before], new) + start[unit[new]]).argmax(1)
                yield pa.record_batch([word[new], np.add.reduceat(n, new), best], names=["word", "n", "class"])

    found = learnt.mapInArrow(places, "word long, unit long, before long, n long")
    found = found.groupBy("word", "before").agg(F.min("unit").alias("unit"), F.sum("n").alias("n")).select("word", "unit", "before", "n")
    return written(found.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word long, n long, class long"), "word_classes")


def _class_pairs(docs: DataFrame, words: DataFrame, label: np.ndarray) -> DataFrame:
    """(id, n, known, logs, pairs): rows whose sums and joined ``pairs`` describe each text.

    n counts tokens and known those in ``words``, logs sums the logarithms of their counts plus one, and pairs holds
    class * CLASSES + next class for all neighbours. Words never seen have the first class of their ending.
    """
    # The most frequent words are looked up within the tasks, which leaves few to join.
    sizes = words.groupBy("n").count().orderBy(F.desc("n")).toArrow()
    fit = sizes["n"].to_numpy()[np.cumsum(sizes["count"].to_numpy()) <= TABLE]
    top = words.where(F.col("n") >= (int(fit[-1]) if len(fit) else 1 << 62)).toArrow()
    names = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(names)
    names, counts, classes = names[order], top["n"].to_numpy()[order], top["class"].to_numpy()[order]

    def look_up(batches):
        for batch in batches:
            for rows, tokens, endings, first in _tokens(batch):
                ids, n = batch.column(0)[rows], np.diff(first)
                text = np.repeat(np.arange(len(n)), n)
                at = np.minimum(np.searchsorted(names, tokens), max(len(names) - 1, 0))
                known = names[at] == tokens if len(names) else np.zeros(len(tokens), bool)
                own = np.full(len(tokens), -1)
                own[known] = classes[at[known]]
                own[tokens == END_WORD] = CLASSES - 1
                before = np.concatenate(([CLASSES - 1], own[:-1]))
                sure = (own >= 0) & (before >= 0)
                logs = np.bincount(text[known], weights=np.log10(counts[at[known]] + 1.0), minlength=len(n))
                ends = np.concatenate(([0], np.cumsum(np.bincount(text[sure], minlength=len(n)))))
                pairs = pa.ListArray.from_arrays(ends.astype(np.int32), (before * CLASSES + own)[sure].astype(np.int16))
                none = pa.nulls(len(n), pa.int64())
                yield pa.record_batch([ids, n, np.bincount(text[known], minlength=len(n)), logs, pairs, *[none] * 6], names=names_out)
                rare = np.flatnonzero(~known)
                spare, tokens = label[endings], tokens.view(np.int64)
                after = np.minimum(rare + 1, len(tokens) - 1)
                open_ = own[rare] < 0  # not so for the end of a text
                joined = open_ & (own[after] < 0)
                zero = np.zeros(len(rare), np.int64)
                where = lambda values, mask: pa.array(values, mask=~mask)
                yield pa.record_batch([
                    ids.take(pa.array(text[rare])), zero, zero, zero.astype(float), pa.nulls(len(rare), pa.list_(pa.int16())), tokens[rare], spare[rare],
                    where(before[rare], open_ & (before[rare] >= 0)), where(own[after], open_ & ~joined), where(tokens[after], joined), where(spare[after], joined),
                ], names=names_out)

    schema = "id long, n long, known long, logs double, pairs array<short>, word long, spare long, before long, after long, next long, next_spare long"
    names_out = [c.split()[0] for c in schema.split(", ")]
    parts = written(docs.mapInArrow(look_up, schema), "class_pairs")
    columns = ["id", "n", "known", "logs", "pairs"]
    pair = lambda a, b: (F.col(a) * CLASSES + F.col(b)).cast("short")
    found = words.select("word", "class", F.col("n").alias("times"))
    rare = parts.where("word is not null").select("id", "n", "word", "spare", "before", "after", "next", "next_spare").join(found, "word", "left")
    rare = rare.withColumn("class", F.coalesce("class", "spare")).select(
        "id", "n", F.col("times").isNotNull().cast("long").alias("known"), F.coalesce(F.log10(F.col("times") + 1.0), F.lit(0.0)).alias("logs"),
        F.array_compact(F.array(pair("before", "class"), pair("class", "after"))).alias("pairs"), F.when(F.col("next").isNotNull(), F.col("class")).alias("before"), "next", "next_spare",
    )
    rare = written(rare, "rare_words")
    both = rare.where("next is not null").select("id", "n", "before", F.col("next").alias("word"), "next_spare").join(found, "word", "left")
    both = both.withColumn("class", F.coalesce("class", "next_spare")).select("id", "n", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("logs"), F.array(pair("before", "class")).alias("pairs"))
    return parts.where("word is null").select(columns).unionByName(rare.select(columns)).unionByName(written(both, "rare_neighbours"))


def score_texts(docs: DataFrame, training: str) -> DataFrame:
    """Score each row of ``docs`` (id, text), learning from the rows for which the SQL condition ``training`` on id holds.

    Returns id, held_out, n_tokens (words and one end), n_known (tokens seen in training), train_tokens, base_score (log10
    probability with single word frequencies, smoothed by one) and score (that of the class model). Null and empty texts
    consist of their end alone. Ids should be unique; further columns are ignored.
    """
    docs = docs.select(F.col(docs.columns[0]).cast("long").alias("id"), F.col(docs.columns[1]).alias("text"))
    learnt = docs.where(F.expr(training))

    def count(batches):
        for batch in batches:
            for _, tokens, _, _ in _tokens(batch):
                word, n = np.unique(tokens[tokens != END_WORD], return_counts=True)
                yield pa.record_batch([word.view(np.int64), n], names=["word", "n"])

    top = learnt.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = np.sort(top["word"].to_numpy().view(np.uint64))

    def follow(batches):
        pairs = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            for _, tokens, endings, _ in _tokens(batch):
                unit = _units(tokens, endings, frequent)
                pairs += np.bincount(np.concatenate(([END], unit[:-1])) * UNITS + unit, minlength=len(pairs))
        at = np.flatnonzero(pairs)
        yield pa.record_batch([pa.array(at), pa.array(pairs[at])], names=["pair", "n"])

    pairs = np.zeros(UNITS * UNITS)
    found = learnt.mapInArrow(follow, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    pairs = pairs.reshape(UNITS, UNITS)
    label = exchange_clusters(pairs)
    words = place_words(learnt, frequent, pairs, label)
    parts = _class_pairs(docs, words, label)

    def transitions(batches):
        grams = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            grams += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(grams))
        yield pa.record_batch([np.arange(len(grams)), grams], names=["pair", "n"])

    grams = np.zeros(CLASSES * CLASSES)
    found = parts.where(F.expr(training)).select("pairs").mapInArrow(transitions, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    grams[found["pair"].to_numpy()] = found["n"].to_numpy()
    grams = grams.reshape(CLASSES, CLASSES)
    size, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        size[r["class"]], kinds[r["class"]] = r.n, r.kinds
    step = np.log10((grams + 0.1) / (grams.sum(1, keepdims=True) + 0.1 * CLASSES))
    step = (step - np.log10(size + kinds + 1)).ravel()
    total, distinct = int(size.sum()), int(kinds.sum())

    def path(batches):
        for batch in batches:
            pairs = batch.column(4)
            ends = np.concatenate(([0], np.cumsum(pairs.value_lengths().to_numpy())))
            sums = np.concatenate(([0], np.cumsum(step[pairs.flatten().to_numpy()])))[ends]
            yield pa.record_batch([*batch.columns[:4], np.diff(sums)], names=["id", "n", "known", "logs", "path"])

    sums = parts.mapInArrow(path, "id long, n long, known long, logs double, path double").groupBy("id").agg(*(F.sum(c).alias(c) for c in ("n", "known", "logs", "path")))
    base = F.col("logs") - F.col("n") * float(np.log10(total + distinct + 1.0))
    return sums.select("id", (~F.expr(training)).alias("held_out"), F.col("n").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("logs") + F.col("path")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's text is under a class model learnt from six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_texts(docs, "crc32(cast(id as string)) % 7 <> 2").withColumnRenamed("id", "doc_id")
