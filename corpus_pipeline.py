"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept and decides on all of them:
quality rules, toxicity, one document of each group of near duplicates, passages that an
earlier document holds, and packing into sequences of 2,048 tokens. Between stages the
documents are written to the session's shared folder, so a lost executor costs no more
than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import jaccard_join, packing, quality_rules, substring_dedup, toxicity
from larder.llm.queries import tokenizer_file
from larder.sources.lakehouse import scratch_root


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def harmless_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the classifier, trained on the folder's labels, finds toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.keep_harmless(docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word sequences."""
    return jaccard_join.keep_one_of_each(docs)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages of 50 words or more that an earlier document holds."""
    return substring_dedup.drop_repeats(docs, counts=False).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", harmless_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", new_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written as Parquet and read again."""
    docs, base = spark.read.parquet(f"{folder}/documents.parquet"), scratch_root(spark)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/stage-{number}")
        docs = spark.read.parquet(f"{base}/stage-{number}")
    return docs
