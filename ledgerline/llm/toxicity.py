"""Score texts for toxicity with a weighted lexicon of words and word beginnings.

Texts are folded first: letters that look alike in other alphabets and digits written for letters become plain
letters. The lexicon is learnt from labelled texts; an Aho-Corasick automaton matches it in one
pass, leaves out matches inside exception phrases, and the weight found is normalised by length.
"""

from __future__ import annotations

import re
from collections import Counter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.links import written
from ledgerline.sources.tables import read_table

#: Letters of other alphabets that look like Latin ones, and the Latin ones.
LOOKALIKES = ("асеорхуіјѕԁһӏԛԝαοεικνρτυχ", "aceopxyijsdhlqwaoeiknptux")
#: Digits and signs written for letters, and the letters.
DIGITS = ("013457@$", "oieastas")
#: Phrases in which a listed word is harmless.
EXCEPTIONS = ("clown fish", "idiot proof", "trash can", "trash bin", "sore loser rule", "pond scum", "scum line")
SHORTEST, LONGEST = 4, 6  # characters of word beginnings in the lexicon
LABELLED = 20_000  # labelled texts that the lexicon is learnt from
ENTRIES = 2_000

_FOLD = str.maketrans(LOOKALIKES[0], LOOKALIKES[1])
_DIGIT = str.maketrans(*DIGITS)
_CODED = re.compile(r"(?<=[^\W\d_])[0-9@$]+|[0-9@$]+(?=[^\W\d_])")
_OTHER = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """Lower case, plain letters, and single spaces around every word."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(_FOLD)
    text = _CODED.sub(lambda m: m[0].translate(_DIGIT), text)
    return f" {_OTHER.sub(' ', text).strip()} "


def _entries(text: str) -> set[str]:
    words = set(fold(text).split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in range(SHORTEST, LONGEST + 1) if len(w) > n}


def learn_lexicon(labelled: DataFrame, least_texts: int = 4, least_weight: float = 2.5) -> dict[str, float]:
    """Weights of the words and word beginnings that mark toxic texts among ``labelled`` (text, toxic).

    The weight is a cautious estimate, 1.3 standard errors down, of the log of how much likelier an entry is in
    a toxic text. At most ``ENTRIES`` entries, those
    with the most evidence, are returned, whatever the size of the input.
    """

    def count(batches):
        for batch in batches:
            n = {0: Counter(), 1: Counter()}
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                n[toxic].update(_entries(text or ""))
                n[toxic][""] += 1
            names = list(n[0] | n[1])
            yield pa.record_batch([pa.array(names, pa.string()), *(pa.array([n[k][x] for x in names], pa.int64()) for k in (0, 1))], names=["entry", "clean", "toxic"])

    rows = labelled.select(F.col(labelled.columns[0]).alias("text"), F.col(labelled.columns[1]).cast("int").alias("toxic")).where("toxic in (0, 1)")
    sums = written(rows.mapInArrow(count, "entry string, clean long, toxic long").groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "lexicon")
    total = sums.where("entry = ''").first()
    if total is None or not total.toxic:
        return {}
    weight = F.log((F.col("toxic") + 0.5) / (total.toxic + 1)) - F.log((F.col("clean") + 0.5) / (total.clean + 1))
    weight -= 1.3 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = sums.where(f"entry <> '' and toxic >= {least_texts}").withColumn("weight", weight).where(f"weight >= {least_weight}")
    return {r.entry: r.weight for r in best.orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "entry").limit(ENTRIES).collect()}


class LexiconMatcher:
    def __init__(self, lexicon: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.items():
            self.automaton.add_word(entry, (len(entry), weight))
        for phrase in EXCEPTIONS:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        self.automaton.make_automaton()

    def __call__(self, text: str) -> float:
        """Weight of the matched words, each counted with its heaviest entry, per square root of hundred words."""
        text, found, spared = fold(text), {}, []
        for end, (length, weight) in self.automaton.iter(text):
            start = end + 1 - length
            if weight is None:
                spared.append((start, end))
            else:
                found[start] = max(found.get(start, 0.0), weight)
        total = sum(w for at, w in found.items() if not any(a <= at < b for a, b in spared))
        return total / np.sqrt(1 + text.count(" ") / 100)


def score_toxicity(docs: DataFrame, lexicon: dict[str, float], even: float = 1.5) -> DataFrame:
    """(id, score) for each row of ``docs`` (id, text); ``even`` is the normalised weight with a score of one half.

    Null, empty and wordless texts score 0, and so does any text without a match. Further columns are ignored.
    """

    def score(batches):
        match = LexiconMatcher(lexicon)
        for batch in batches:
            weights = np.array([match(x) if x else 0.0 for x in batch.column(1).to_pylist()], float)
            yield pa.record_batch([batch.column(0), pa.array(weights / (weights + even))], names=["id", "score"])

    docs = docs.select(F.col(docs.columns[0]).cast("long").alias("id"), F.col(docs.columns[1]).alias("text"))
    return docs.mapInArrow(score, "id long, score double")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the labels takes no part in learning, for checks."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out & F.col("toxic").isin(0, 1))
    sample = labels.orderBy(F.xxhash64("doc_id")).limit(LABELLED)
    lexicon = learn_lexicon(docs.join(sample, "doc_id").select("text", "toxic"))
    scored = score_toxicity(docs, lexicon).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
