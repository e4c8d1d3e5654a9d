"""Labelled documents to learn from, and the split that keeps a fifth of all documents out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents never learned from: their id's checksum is divisible by five. A NULL id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int, longest: int = 1_000_000) -> tuple[list[str], list[int]]:
    """Texts and their labels for fitting: at most ``limit`` of each class, drawn by a hash of the id.

    Repeated rows count once. Texts over ``longest`` characters are left out of the fit,
    which bounds what the driver holds; they are scored like all others. The draw itself
    handles ids and hashes only, so no text but the drawn ones leaves its executor.
    """
    marks = labels.filter(F.col(label).isNotNull() & ~held_out()).select("doc_id", F.col(label).cast("int").alias("_mark"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("_text")).filter(F.col("text").isNotNull() & (F.length("text") <= longest))
    found = texts.select("doc_id", "_text").join(marks, "doc_id").distinct()
    order = [F.xxhash64("doc_id"), "_text"]
    drawn = [found.filter(F.col("_mark") == mark).orderBy(*order).limit(limit) for mark in (0, 1)]
    # At most twice the limit of short rows, whatever the size of the input.
    rows = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), ["doc_id", "_text"]).dropDuplicates(["doc_id", "_text", "_mark"])
    chosen = rows.orderBy("_mark", *order).select("text", "_mark").collect()
    return [row["text"] for row in chosen], [row["_mark"] for row in chosen]
