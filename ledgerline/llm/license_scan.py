"""Find licence phrases and short licence notices, also with typing errors, in whole texts.

A notice with at most k errors contains at least one of k + 1 disjoint parts of it unchanged. An
Aho-Corasick automaton finds these parts in one pass over a text; the regex library then
matches the whole notice with bounded errors around each of them and reports the span.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import textarrays as ta
from ledgerline.sources.tables import read_table

#: Phrases whose words stand consecutively, and the licence that each of them names.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Short notices searched with errors.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the apache license, version 2.0": "apache-2",
    "licensed under cc by-nc 4.0": "cc-by-nc",
    "licensed under the gnu general public license, version 3": "gpl-3",
    "licensed under the bsd 3-clause license": "bsd-3",
    "licensed under the mozilla public license, version 2.0": "mpl-2",
    "all rights reserved": "all-rights-reserved",
}
ERROR_SHARE = 8  # one error for so many characters of a notice


class NoticeSearch:
    """Spans of notices with at most one insertion, deletion or substitution for each ``ERROR_SHARE`` characters."""

    def __init__(self, notices: dict[str, str]):
        self.notices, self.seeds = [], ahocorasick.Automaton()
        parts: dict[str, list[tuple[int, int]]] = {}
        for k, (notice, label) in enumerate(notices.items()):
            most = max(1, len(notice) // ERROR_SHARE)
            self.notices.append((notice, label, most, regex.compile(f"(?e)(?:{regex.escape(notice)}){{e<={most}}}")))
            cuts = [len(notice) * i // (most + 1) for i in range(most + 2)]
            for a, b in zip(cuts, cuts[1:]):
                parts.setdefault(notice[a:b], []).append((k, a))
        for part, places in parts.items():
            self.seeds.add_word(part, (len(part), places))
        self.seeds.make_automaton()

    def __call__(self, text: str) -> list[tuple[int, int, str, float]]:
        """(start, end, label, similarity) of the notices in a lower-cased text, in order."""
        windows: dict[int, list[list[int]]] = {}
        for end, (length, places) in self.seeds.iter(text):
            for k, at in places:
                notice, _, most, _ = self.notices[k]
                low = max(0, end + 1 - length - at - most)
                high = low + len(notice) + 2 * most + 1
                own = windows.setdefault(k, [])
                if own and low <= own[-1][1]:
                    own[-1] = [min(own[-1][0], low), max(own[-1][1], high)]
                else:
                    own.append([low, high])
        found = []
        for k, spans in windows.items():
            notice, label, _, pattern = self.notices[k]
            for low, high in spans:
                for m in pattern.finditer(text, low, min(high, len(text))):
                    found.append((m.start(), m.end(), label, 1 - sum(m.fuzzy_counts) / len(notice)))
        return sorted(found)


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (id, text): exact phrases, notices with errors, and their labels.

    Returns id, n_words, n_base (places where a phrase stands), first_word and last_word (where the first and
    last of them start, null without any), base_labels, labels (sorted, comma-joined, empty without any), score
    (similarity of the best notice, 1 for an exact phrase, 0 without any) and notices (start, end, label, similarity,
    in characters). A null text counts as empty; further columns are ignored.
    """
    schema = "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, notices array<struct<start: int, end: int, label: string, similarity: double>>"

    def scan(batches):
        search = NoticeSearch(NOTICES)
        phrases = []
        for phrase, label in PHRASES.items():
            raw = np.frombuffer(phrase.encode(), np.uint8)
            phrases.append((ta.words(raw, np.array([0, len(raw)]), ta.ALPHANUMERIC).hashes, label))
        for batch in batches:
            rows = []
            for low, high, data, offsets in ta.slices(batch.column(1)):
                w = ta.words(data, offsets, ta.ALPHANUMERIC)
                hits: dict[int, list[tuple[int, str]]] = {}
                for wanted, label in phrases:
                    at = np.flatnonzero(w.hashes == wanted[0])
                    for k in range(1, len(wanted)):
                        at = at[at + k < len(w.hashes)]
                        at = at[w.hashes[at + k] == wanted[k]]
                    text = np.searchsorted(w.first, at, "right") - 1
                    inside = at + len(wanted) <= w.first[text + 1]
                    for i, t in zip(at[inside], text[inside]):
                        hits.setdefault(int(t), []).append((int(i - w.first[t]), label))
                raw = ta.LOWER[data].tobytes()
                for t, n in enumerate(w.counts.tolist()):
                    base = hits.get(t, [])
                    notices = search(raw[offsets[t] : offsets[t + 1]].decode("utf-8", "replace"))
                    labels = {x for _, x in base}
                    rows.append((n, len(base), min(base)[0] if base else None, max(base)[0] if base else None, ",".join(sorted(labels)), ",".join(sorted(labels | {x[2] for x in notices})), 1.0 if base else max((x[3] for x in notices), default=0.0), [dict(zip(("start", "end", "label", "similarity"), x)) for x in notices]))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.string()), ("similarity", pa.float64())]))]
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names="id,n_words,n_base,first_word,last_word,base_labels,labels,score,notices".split(","))

    return docs.select(F.col(docs.columns[0]).cast("long").alias("id"), F.col(docs.columns[1]).alias("text")).mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, exactly or with typing errors."""
    return find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text")).withColumnRenamed("id", "doc_id")
