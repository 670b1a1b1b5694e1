"""From raw documents to token ids: quality, near duplicates, repeated passages, mixing, encoding."""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.fertility import keep_good_texts
from ledgerline.llm.jaccard_join import one_of_each_group
from ledgerline.llm.mixing import mix_documents
from ledgerline.llm.paragraphs import cut_repeats
from ledgerline.llm.pieces import encode_documents
from ledgerline.sources.storage import run_folder
from ledgerline.sources.tables import read_table

#: Each stage takes (spark, docs, data folder) and works on all that the stage before it kept.
STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", cut_repeats),
    ("mixing sources to target weights", mix_documents),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
