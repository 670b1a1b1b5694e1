"""Judge texts by how a public tokenizer splits them: natural text gives long, varied tokens.

Shouting, sign runs and foreign scripts break into short tokens or single bytes, and repeated text uses few
different tokens. Each script has its own band of accepted values.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import textarrays as ta
from ledgerline.llm.segments import SegmentEncoder, piece_starts
from ledgerline.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
#: Least and most characters per token, most byte-fallback share, least entropy share; measured on clean texts of each script, with some room.
BANDS = {
    "latin": (1.6, 8.0, 0.15, 0.33), "other": (0.25, 8.0, 0.98, 0.15), "greek": (0.9, 2.5, 0.1, 0.2), "cyrillic": (1.7, 8.0, 0.18, 0.2),
    "armenian": (0.8, 1.4, 0.35, 0.2), "hebrew": (0.8, 2.0, 0.23, 0.2), "arabic": (0.8, 2.0, 0.31, 0.2), "devanagari": (0.75, 1.6, 0.25, 0.2),
    "bengali": (0.65, 1.5, 0.45, 0.2), "gurmukhi": (0.35, 1.3, 0.95, 0.15), "gujarati": (0.4, 1.3, 0.87, 0.15), "oriya": (0.32, 0.8, 0.98, 0.15),
    "tamil": (0.7, 2.0, 0.35, 0.2), "telugu": (0.5, 1.6, 0.71, 0.2), "kannada": (0.6, 1.9, 0.57, 0.2), "malayalam": (0.4, 0.8, 0.89, 0.15),
    "sinhala": (0.47, 1.0, 0.77, 0.2), "thai": (0.9, 2.6, 0.12, 0.2), "tibetan": (0.55, 1.2, 0.64, 0.2), "myanmar": (0.57, 1.0, 0.62, 0.2),
    "georgian": (0.85, 2.5, 0.16, 0.2), "khmer": (0.7, 1.3, 0.36, 0.2), "kana": (0.85, 2.7, 0.26, 0.2), "han": (0.8, 5.0, 0.47, 0.2), "hangul": (0.8, 3.8, 0.31, 0.2),
}
#: First and last character of each script.
RANGES = {
    "greek": (0x370, 0x3FF), "cyrillic": (0x400, 0x52F), "armenian": (0x530, 0x58F), "hebrew": (0x590, 0x5FF), "arabic": (0x600, 0x77F),
    "devanagari": (0x900, 0x97F), "bengali": (0x980, 0x9FF), "gurmukhi": (0xA00, 0xA7F), "gujarati": (0xA80, 0xAFF), "oriya": (0xB00, 0xB7F),
    "tamil": (0xB80, 0xBFF), "telugu": (0xC00, 0xC7F), "kannada": (0xC80, 0xCFF), "malayalam": (0xD00, 0xD7F), "sinhala": (0xD80, 0xDFF),
    "thai": (0xE00, 0xE7F), "tibetan": (0xF00, 0xFFF), "myanmar": (0x1000, 0x107F), "georgian": (0x10C0, 0x10FF), "khmer": (0x1780, 0x17FF),
    "kana": (0x3040, 0x30FF), "han": (0x3400, 0x9FFF), "hangul": (0xAC00, 0xD7A3),
}
NAMES = np.array(list(BANDS))
#: Script of a character by its first two bytes: 0 for Latin letters and signs, 1 for scripts without a band of their own.
SCRIPT = np.zeros(1 << 16, np.int64)
SCRIPT[0xCE00:0xE200] = SCRIPT[0xE381:] = 1
for _name, (_low, _high) in RANGES.items():
    for _c in range(_low, _high + 1, 64 if _low >= 0x800 else 1):
        SCRIPT[int.from_bytes(chr(_c).encode()[:2])] = list(BANDS).index(_name)
#: In clean text, equal pairs of adjacent letters are at least so many times as frequent as in the same letters shuffled.
PAIR_EXCESS = 1.4
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


@lru_cache(1)
def _model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def _pieces(path: str) -> tuple[SegmentEncoder, np.ndarray]:
    """An encoder for one task, which forgets what it has seen when the task ends, and which ids are single bytes."""
    model, single = _model(path)
    # The tokenizer puts a word mark before all that it gets. A line break keeps that mark, which no piece joins to it, apart from the segment.
    return SegmentEncoder(lambda xs: [ids[2:] for ids in model.encode(["\n" + x for x in xs], num_threads=1)], _starts), single


def _starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces surely begin. The tokenizer takes the sign U+2581 for a space, so spaces after it belong to one run with it."""
    starts = piece_starts(data, offsets)
    sign = np.zeros(len(data) + 1, bool)
    sign[3:] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
    return starts[~sign[starts] | np.isin(starts, offsets)] if sign.any() else starts


def token_ids(encode: SegmentEncoder, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that the tokenizer gives for whole texts, which it begins with one word mark each, and where each text's begin."""
    some = np.diff(offsets) > 0
    marked = np.insert(data, offsets[:-1][some], 0x20)
    return encode(marked, offsets + np.concatenate(([0], np.cumsum(some))))


def _per_text(flags: np.ndarray, begins: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags)))
    return sums[begins[1:]] - sums[begins[:-1]]


def _scripts(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Number of each text's script: the most frequent one if over half of its ``letters`` are not Latin."""
    at = np.flatnonzero(data >= 0xCD)
    kind = SCRIPT[data[at].astype(np.int64) << 8 | data[np.minimum(at + 1, len(data) - 1)]]
    owner = np.searchsorted(offsets, at, "right") - 1
    n = np.bincount(owner * len(NAMES) + kind, minlength=len(letters) * len(NAMES)).reshape(-1, len(NAMES))[:, 1:]
    return np.where(2 * n.sum(1) > letters, n.argmax(1) + 1, 0)


def _shuffled(text: bytes) -> bool:
    """Whether non-Latin letters follow each other as if by chance; false if too few pairs recur to tell."""
    c = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.int64)
    letter = (c > 0x36F) & ((c < 0x2000) | (c > 0x3040))
    at = np.flatnonzero(letter[:-1] & letter[1:])

    def equal(values: np.ndarray) -> float:
        n = np.unique(values, return_counts=True)[1].astype(float)
        return float((n * (n - 1)).sum())

    chance = equal(c[at]) * equal(c[at + 1]) / max(1, len(at) * (len(at) - 1))
    return chance >= 20 and equal(c[at] << 21 | c[at + 1]) < PAIR_EXCESS * chance


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text inside 3-word windows that the text has twice or more."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys = ta.windows(hashes, 3)
    same = owner[: len(keys)] == owner[2:] if len(keys) else np.zeros(0, bool)
    at = np.flatnonzero(same)
    _, each, n = np.unique(ta.mix(keys[at] + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    at = at[n[each] > 1]
    marked = np.zeros(len(hashes), bool)
    for k in range(3):
        marked[at + k] = True
    return _per_text(marked, first)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line."""
    bounds, owner = ta.line_bounds(data, offsets)
    ends = np.append(bounds[1:], len(data))
    ends = np.where((ends > bounds) & (data[np.maximum(ends, 1) - 1] == 0x0A), ends - 1, ends) if len(data) else ends
    has = np.searchsorted(starts, ends) > np.searchsorted(starts, bounds)
    keys = ta.mix(ta.hash_ranges(data, bounds[has], ends[has]) + owner[has].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(owner[has][again], minlength=len(offsets) - 1)


SCHEMA = "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, chars_per_token double, byte_share double, entropy_share double, script string, kept boolean"


def _judge(texts: pa.Array, encode: SegmentEncoder, single: np.ndarray, bands: dict) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """(first row, row after the last, measures in the order of ``SCHEMA``, the verdict last) for slices of a column of texts."""
    for low, high, data, offsets in ta.slices(texts):
        w = ta.words(data, offsets, lower=False)
        letter = (data & 0xC0) != 0x80
        chars = _per_text(letter, offsets)
        repeats = _repeated_words(w.hashes, w.first)
        ids, begins = token_ids(encode, data, offsets)
        n = np.diff(begins)
        some = np.maximum(n, 1)
        owner = np.repeat(np.arange(len(n)), n)
        keys, count = np.unique(owner * len(single) + ids, return_counts=True)
        own = np.bincount(keys // len(single), weights=count * np.log2(count), minlength=len(n))
        entropy = np.where(n > 1, (np.log2(some) - own / some) / np.log2(np.maximum(some, 2)), 0)
        per_token, fallback = chars / some, _per_text(single[ids], begins) / some
        letters = _per_text(letter & ta.SPACED[data], offsets)
        script = _scripts(data, offsets, letters)
        low_c, high_c, most, least = np.array([bands[x] for x in NAMES])[script].T
        failed = (w.counts < 50) | (100 * repeats > 50 * w.counts)
        kept = ~failed & (per_token >= low_c) & (per_token <= high_c) & (fallback <= most) & (entropy >= least)
        for i in np.flatnonzero(kept & (script > 0)):
            kept[i] = not _shuffled(data[offsets[i] : offsets[i + 1]].tobytes())
        yield low, high, [w.counts, letters, _per_text(SYMBOLS[data], offsets), _repeated_lines(data, offsets, w.starts), repeats, failed, per_token, fallback, entropy, NAMES[script], kept]


def text_quality(docs: DataFrame, model_path: str, bands: dict = BANDS) -> DataFrame:
    """One row per row of ``docs`` (id, text): counts, tokenizer measures and whether the text is kept.

    Returns id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer than 50 words, or over half of
    them in repeated 3-word windows), chars_per_token, byte_share (tokens that are single bytes), entropy_share
    (entropy of the tokens, 1 if all differ), script and kept. Null, empty and blank texts have no words and
    are not kept, nor are non-Latin texts whose letters are shuffled. Further columns are ignored.
    """

    def measure(batches):
        tools = _pieces(model_path)
        for batch in batches:
            for low, high, columns in _judge(batch.column(1), *tools, bands):
                yield pa.record_batch([batch.column(0)[low:high], *map(pa.array, columns)], names=[x.split()[0] for x in SCHEMA.split(", ")])

    return ta.in_small_batches(docs).select(F.col(docs.columns[0]).cast("long").alias("id"), F.col(docs.columns[1]).alias("text")).mapInArrow(measure, SCHEMA)


def good_texts(docs: DataFrame, model_path: str, text: str = "text", bands: dict = BANDS) -> DataFrame:
    """The rows of ``docs`` whose text :func:`text_quality` keeps, with all their columns and in their order."""
    at = docs.columns.index(text)

    def keep(batches):
        tools = _pieces(model_path)
        for batch in batches:
            for low, high, columns in _judge(batch.column(at), *tools, bands):
                yield batch.slice(low, high - low).filter(pa.array(columns[-1]))

    return ta.in_small_batches(docs).mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document, and whether the tokenizer's measures keep it."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return text_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"), path).withColumnRenamed("id", "doc_id")


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that the quality rules reject."""
    return good_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
