"""The stages one after another: each keeps the columns of documents and works on what is left."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_thin_out_the_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        assert docs.schema.simpleString() == before.schema.simpleString()
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[1] < left[0] and left[3] < left[2]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == left[-1]


def test_stages_keep_columns_of_any_name(spark, data_dir, odd_docs, no_docs):
    folder = os.path.join(data_dir, "sf0.001")
    # Made-up columns that are called like those the operators work with.
    own = {"_row": "a", "_content": "b", "predicted": "c", "n_removed": "d", "_id": "e", "content": "f"}
    for docs in (odd_docs, no_docs):
        docs = docs.withColumns({"n_chars": F.length("text").cast("long"), **{name: F.concat(F.lit(value), F.coalesce("doc_id", F.lit(0))) for name, value in own.items()}})
        given = {tuple(r) for r in docs.drop("text", "n_chars").collect()}
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, folder)
            assert kept.columns == docs.columns
            assert {tuple(r) for r in kept.drop("text", "n_chars").collect()} <= given
        assert corpus_pipeline.packed_sequences(spark, docs, folder).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
