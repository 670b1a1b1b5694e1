"""Encode texts with a sentence-piece vocabulary, and decode them again.

One Aho-Corasick automaton holds all pieces. As it runs over a text, each match that ends at a
position, the longer ones first and then those its output links lead to, relaxes that position's best score;
by then every earlier position is final, so one pass finds the best segmentation. Where pieces have log probabilities, the
best is the greatest sum. Where they have merge ranks, a segmentation scores 0 if merging would leave all its neighbours
apart and nothing otherwise; exactly one does, and it is what merging by rank gives.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.llm import textarrays as ta
from ledgerline.llm.segments import SegmentEncoder, piece_starts
from ledgerline.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
MARK = "▁"
MOST_PAIRS = 300_000  # pairs of pieces kept once they are checked; beyond it the store starts afresh


class PieceCodec:
    """Pieces, scores and ids of a vocabulary; characters without a piece become one piece for each byte.

    ``ranked`` says that the scores are merge ranks, as in byte-pair vocabularies, and not log probabilities.
    """

    def __init__(self, path: str, ranked: bool = True):
        self.ranked, self.scores, self.fits = ranked, {}, {}
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.automaton = ahocorasick.Automaton()
        self.texts = [b""] * model.get_piece_size()
        self.byte_ids, self.single = [0] * 256, set()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.texts[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.automaton.add_word(piece, (piece, model.get_score(i), i))
                self.scores[piece] = model.get_score(i)
                self.texts[i] = piece.replace(MARK, " ").encode()
                self.single |= {piece} if len(piece) == 1 else set()
        self.automaton.make_automaton()
        self.lengths = np.array([len(x) for x in self.texts])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(self.texts), np.uint8)

    def encoder(self) -> SegmentEncoder:
        """An encoder for one task, which forgets what it has seen when the task ends."""
        return SegmentEncoder(lambda xs: [self.encode(x) for x in xs], piece_starts)

    def encode(self, text: str) -> list[int]:
        """Ids of the segmentation with the greatest sum of scores; spaces stand for the pieces' word mark."""
        if not self.single.issuperset(text.replace(" ", MARK)) or MARK in text:
            out, run = [], ""
            for c in text:
                if c != MARK and (c in self.single or c == " "):
                    run += c
                else:
                    out += self._best(run) if run else []
                    out += [self.byte_ids[b] for b in c.encode()]
                    run = ""
            return out + (self._best(run) if run else [])
        return self._best(text)

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging by rank makes these two pieces, or one if ``left`` is empty, of their characters."""
        parts, none = list(left + right), -np.inf
        while len(parts) > 1:
            ranks = [self.scores.get(a + b, none) for a, b in zip(parts, parts[1:])]
            best = max(ranks)
            if best == none:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(self.fits) == MOST_PAIRS:
            self.fits.clear()
        self.fits[left, right] = parts == [x for x in (left, right) if x]
        return self.fits[left, right]

    def _best(self, text: str) -> list[int]:
        score, back = [None] * (len(text) + 1), [("", 0)] * (len(text) + 1)
        score[0], fits = 0.0, self.fits
        for end, (piece, own, i) in self.automaton.iter(text.replace(" ", MARK)):
            end += 1
            start = end - len(piece)
            if score[start] is None:
                continue
            if self.ranked:
                if score[end] is None and (fits.get(pair := (back[start][0], piece)) or (pair not in fits and self._apart(*pair))):
                    score[end], back[end] = 0.0, (piece, i)
            elif score[end] is None or score[start] + own > score[end]:
                score[end], back[end] = score[start] + own, (piece, i)
        out, at = [], len(text)
        while at:
            piece, i = back[at]
            out.append(i)
            at -= len(piece)
        return out[::-1]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for, in a row."""
        n = self.lengths[ids]
        return self.bytes[np.repeat(self.begins[ids] - (np.cumsum(n) - n), n) + np.arange(n.sum())]


@lru_cache(1)
def codec(path: str) -> PieceCodec:
    """One codec per Python worker, so that tasks share the vocabulary."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model_path: str, keep: Sequence[str] = ()) -> DataFrame:
    """(id, n_pieces, ids, intact) and the columns ``keep`` for each row of ``docs`` (id, text), in their order.

    The vocabulary has merge ranks, and the ids are those that merging gives. As it expects, a text begins with one more space,
    which decoding takes off. ``intact`` says that decoding the ids gives exactly the text; for that, the sign U+2581, which
    stands for a space in the pieces, is kept as bytes. Null and empty texts have no ids. Other columns are ignored.
    """

    def encode(batches):
        own = codec(model_path)
        encoder = own.encoder()
        for batch in batches:
            text = pc.fill_null(batch.column(1), "")
            text = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(" ", text, ""))
            for low, high, data, offsets in ta.slices(text):
                ids, begins = encoder(data, offsets)
                back = own.decode(ids)
                ends = np.concatenate(([0], np.cumsum(own.lengths[ids])))[begins]
                if len(back) == len(data) and (back == data).all():
                    intact = ends == offsets
                    intact = intact[1:] & intact[:-1]
                else:
                    intact = np.array([back[a:b].tobytes() == data[c:d].tobytes() for a, b, c, d in zip(ends, ends[1:], offsets, offsets[1:])])
                yield pa.record_batch([batch.column(0)[low:high], pa.array(np.diff(begins)), pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids)), pa.array(intact), *(c[low:high] for c in batch.columns[2:])], names=["id", "n_pieces", "ids", "intact", *keep])

    kept = docs.select(*keep).schema.fields
    docs = ta.in_small_batches(docs).select(F.col(docs.columns[0]).cast("long").alias("id"), F.col(docs.columns[1]).alias("text"), *keep)
    schema = StructType.fromDDL("id long, n_pieces long, ids array<int>, intact boolean")
    return docs.mapInArrow(encode, StructType(schema.fields + kept))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """(id, text) from the id and ids columns of :func:`encode_pieces`; null ids give an empty text."""

    def decode(batches):
        own = codec(model_path)
        for batch in batches:
            texts = [own.decode(np.array(x or [], int)).tobytes()[1:].decode("utf-8", "replace") for x in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return encoded.select("id", "ids").mapInArrow(decode, "id long, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence-piece ids of each document, checked by decoding them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), path).withColumnRenamed("id", "doc_id")


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The corpus as ids: one row per document with its sentence pieces, slot and place, in the order of the mixed corpus."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    ordered = docs.select("doc_id", "text", "slot", "place").orderBy("slot", "place")
    return encode_pieces(ordered, path, ["slot", "place"]).withColumnRenamed("id", "doc_id")
