"""Each operator of this package over whole tables of a folder, with production settings.

``TOKENIZER_DIR`` names the folder with the public tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from larder.llm import fingerprints, jaccard_join, language, packing, piece_encoding, quality_model, quality_rules, substring_dedup, token_alignment, token_store, toxicity, url_filter
from larder.sources.lakehouse import scratch_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def piece_encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document with the 32,000-piece model; digests of ids and texts."""
    return piece_encoding.piece_digests(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: where each piece goes."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), end_id=0, capacity=2048)


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to a token store and reads back where each lies there."""
    path = f"{scratch_root(spark)}/tokens"
    token_store.write_tokens(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json").decode(), end_id=1)
    return token_store.read_tokens(spark, path, with_ids=False)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    return quality_model.quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address may be crawled: by rule, or else by the classifier."""
    allow, block = ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/", "net/fr/"]
    return url_filter.judge_urls(_table(spark, folder, "pages"), allow, block, url_filter.fit_url_model(spark))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality_rules.judge_quality(_table(spark, folder, "documents")).drop("content")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    return toxicity.toxicity_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.compare_edited(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one holds; counts and digest."""
    return substring_dedup.repeat_digests(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word n-grams, Jaccard similarity of 0.8 or more."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents")).drop("row_key")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those with a known one that are not held out."""
    return language.language_verdicts(_table(spark, folder, "documents"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers group over the same bytes of every document, and how usual its pairs are."""
    definition, model = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.alignment_digests(_table(spark, folder, "documents"), definition, model)
