"""Store a corpus as token ids in compressed byte planes, in document order, with a chunk index.

A chunk holds whole documents. Its ids are cut into blocks of a fixed size; each block is transposed into four planes
(all lowest bytes, all second bytes and so on), which compress far better than whole ids, and
each plane is compressed with zstandard. Chunks are rows of a Parquet table, so any
file system that Spark writes to will do, and a lost task is simply written again.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import textarrays as ta
from ledgerline.llm.segments import SegmentEncoder
from ledgerline.sources.storage import run_folder
from ledgerline.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
BLOCK = 1 << 16
CHUNK = 1 << 20  # a chunk is closed once it has so many ids
CHUNK_SCHEMA = "shard long, chunk int, doc_ids array<long>, lengths array<long>, planes array<binary>"


def pack(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes for each block of ids."""
    out, compress = [], zstandard.ZstdCompressor(level=3).compress
    for low in range(0, len(ids), BLOCK):
        planes = ids[low : low + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4).T
        out += [compress(np.ascontiguousarray(p).data) for p in planes]
    return out


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`pack` stored."""
    expand = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(expand(p), np.uint8) for p in planes[k : k + 4]], 1) for k in range(0, len(planes), 4)]
    return np.ascontiguousarray(np.concatenate(blocks)).view("<u4").ravel() if blocks else np.zeros(0, "<u4")


@lru_cache(1)
def _encoder(path: str) -> SegmentEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = tokenizers.Tokenizer.from_file(path)
    return SegmentEncoder(lambda xs: [e.ids for e in model.encode_batch_fast(xs, add_special_tokens=False)])


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Write the ids of ``docs`` (id, text) to ``path``, in ascending id order, each text followed by id 0.

    ``path``/chunks has the chunks of each shard, ``path``/index the number of ids before each shard. A null text
    counts as empty; rows with the same id follow each other in the order of their texts.
    """
    docs = docs.select(F.col(docs.columns[0]).cast("long").alias("id"), F.col(docs.columns[1]).alias("text"))

    def encode(batches):
        own, shard, number = _encoder(tokenizer_path), None, 0
        ids, names, lengths, held = [], [], [], 0

        def chunk():
            values = [[shard], [number], [np.concatenate(names)], [np.concatenate(lengths)], [pack(np.concatenate(ids))]]
            types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.record_batch([pa.array(v, t) for v, t in zip(values, types)], names=["shard", "chunk", "doc_ids", "lengths", "planes"])

        for batch in batches:
            for low, high, data, offsets in ta.slices(batch.column(1)):
                own_ids, begins = own(data, offsets)
                own_names = batch.column(0)[low:high].to_numpy()
                shard = int(own_names[0]) if shard is None else shard
                ids.append(np.insert(own_ids, begins[1:], 0))
                names.append(own_names)
                lengths.append(np.diff(begins) + 1)
                held += len(ids[-1])
                if held >= CHUNK:
                    yield chunk()
                    number, ids, names, lengths, held = number + 1, [], [], [], 0
        if held:
            yield chunk()

    ordered = docs.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(encode, CHUNK_SCHEMA).write.parquet(f"{path}/chunks")
    chunks = docs.sparkSession.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")
    sizes = chunks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0).cast("long"))).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids_crc32, ids) of each stored document; start counts the ids of all documents before it."""
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")
    index = spark.read.schema("shard long, n_ids long, start long").parquet(f"{path}/index")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    sizes = chunks.select("shard", "chunk", size.alias("size"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0))).join(index, "shard")
    offsets = offsets.select("shard", "chunk", (F.col("offset") + F.col("start")).alias("start"))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, n = unpack(row["planes"]), np.array(row["lengths"])
                ends = np.cumsum(n)
                crc = [zlib.crc32(ids[b - k : b].data) for b, k in zip(ends, n)]
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - n), pa.array(n), pa.array(crc, pa.int64()), lists], names=["id", "start", "n_tokens", "ids_crc32", "ids"])

    schema = "id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
    return chunks.join(offsets, ["shard", "chunk"]).select("doc_ids", "lengths", "planes", "start").mapInArrow(decode, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read them back, and give each document's place, length and checksum."""
    path = run_folder(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents").select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path)
    return read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")
