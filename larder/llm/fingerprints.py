"""Document fingerprints by winnowing, from built-in functions only.

The hashes of all runs of four words are taken in order; of every eight neighbours the
smallest is kept, the rightmost one of equals. Two texts that share any eleven words in a
row therefore share a fingerprint hash, and each hash knows the word where it stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.text_stats import words_of

GRAM, WINDOW = 4, 8

#: The lower bits of a kept number hold the place of its first word, counted down from this.
PLACES = (1 << 26) - 1

#: Documents with ids in the same thousand or so are put in order together.
BLOCK = 1024


def _smaller(column: str, by: int) -> Callable[[Column, Column], Column]:
    return lambda x, i: F.least(x, F.get(column, i + by))


def add_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Adds ``out``: the kept (hash, place) pairs of a text, packed into one long each, in order.

    A text of fewer than four words has one hash, that of all its words; a text without
    words, or NULL, has none.
    """
    df = df.withColumn("_words", words_of(F.coalesce(text, F.lit(""))))
    # Missing words at the end do not change a hash, so the last, shorter runs are cut off.
    run = lambda w, i: F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, GRAM)))
    pack = lambda w, i: run(w, i).bitwiseAND(F.lit(~PLACES)).bitwiseOR(F.lit(PLACES) - i)
    df = df.withColumn("_grams", F.slice(F.transform("_words", pack), 1, F.greatest(F.size("_words") - GRAM + 1, F.lit(1))))
    df, width = df.withColumn("_least", F.col("_grams")), 1
    while width < WINDOW:
        df = df.withColumn("_least", F.transform("_least", _smaller("_least", width)))
        width *= 2
    kept = F.array_distinct(F.slice("_least", 1, F.greatest(F.size("_grams") - WINDOW + 1, F.lit(1))))
    return df.withColumn(out, kept).drop("_words", "_grams", "_least")


def hashes(kept: Column) -> Column:
    """The hashes of a fingerprint without their places."""
    return F.transform(kept, lambda x: F.shiftrightunsigned(x, 26))


def places(kept: Column) -> Column:
    """For each hash, the place of its first word."""
    return F.transform(kept, lambda x: (F.lit(PLACES) - x.bitwiseAND(F.lit(PLACES))).cast("int"))


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes over all hashes of two texts (0 to 1); two texts without words are alike."""
    both = F.size(F.array_union(one, other))
    return F.when(both > 0, F.size(F.array_intersect(one, other)) / both).otherwise(1.0)


def _next_higher(ids: DataFrame, column: str, levels: int = 2) -> DataFrame:
    """Each distinct id with the next higher one (``_above``; NULL for the highest), in groups of neighbours."""
    if not levels:
        return ids.withColumn("_above", F.lead(column).over(Window.orderBy(column)))
    group = f"_group{levels}"
    groups = ids.withColumn(group, F.floor(F.col(column) / BLOCK))
    inner = groups.withColumn("_above", F.lead(column).over(Window.partitionBy(group).orderBy(column)))
    lowest = groups.groupBy(group).agg(F.min(column).alias("_lowest"))
    after = _next_higher(lowest.select(group), group, levels - 1).withColumnRenamed("_above", "_next")
    start = lowest.select(F.col(group).alias("_next"), "_lowest")
    found = inner.join(after.join(start, "_next").select(group, "_lowest"), group, "left")
    return found.select(column, F.coalesce("_above", "_lowest").alias("_above"))


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, kept, next_text, next_kept): each document and the one before it by id, with fingerprints.

    The lowest document is followed by the highest. NULL texts count as empty, NULL ids as the lowest; rows that share an id are ordered
    by text. Documents are sorted in blocks of neighbouring ids. Each block is completed by
    a copy of the highest document of the block below, so no step needs all of them.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("_block", F.coalesce(F.floor(F.col("doc_id") / BLOCK), F.lit(-(1 << 54)))).withColumn("_copy", F.lit(0))
    tops = rows.groupBy("_block").agg(F.max(F.struct("doc_id", "text")).alias("_top"))
    blocks = rows.select("_block").distinct()
    above = _next_higher(blocks, "_block")
    first = blocks.agg(F.min("_block").alias("_first"))
    target = above.join(F.broadcast(first)).select("_block", F.coalesce("_above", "_first").alias("_to"))
    copies = tops.join(target, "_block").select("_top.doc_id", "_top.text", F.col("_to").alias("_block"), F.lit(1).alias("_copy"))
    order = Window.partitionBy("_block").orderBy("_copy", F.desc_nulls_last("doc_id"), F.desc("text"))
    both = add_fingerprint(rows.unionByName(copies), "text", "kept")
    after = {f"next_{c}": F.lead(c).over(order) for c in ("text", "kept")}
    return both.withColumns(after).filter("_copy = 0").select("doc_id", "text", "kept", *after)


def compare_edited(docs: DataFrame) -> DataFrame:
    """How well fingerprints recognise a text whose last third was replaced by the next document's start.

    (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next) for each row; fingerprints are written as their hashes in hexadecimal.
    """
    rows = with_next(docs)
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))
    rows = add_fingerprint(rows.withColumn("_edited", edited), "_edited", "_kept")
    rows = rows.withColumns({"_own": hashes(F.col("kept")), "_new": hashes(F.col("_kept")), "_next": hashes(F.col("next_kept"))})
    written = lambda c: F.array_join(F.transform(c, F.hex), " ")
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"),
        written("_own").alias("fingerprint"),
        written("_new").alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_new")).alias("near_edited"),
        likeness(F.col("_own"), F.col("_next")).alias("near_next"),
    )
