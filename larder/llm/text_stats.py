"""Statistics of whole texts from built-in functions, one pass without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8


def words_of(text: Column) -> Column:
    """The words of a text: its runs of anything but white space."""
    return F.array_remove(F.split(text, SPACES), "")


def _wider(width: int) -> Callable[[Column, Column], Column]:
    return lambda h, i: F.shiftleft(h, width).bitwiseXOR(F.get("_hashes", i + width))


def _covered(starts: Column, width: int) -> Column:
    """Places covered by windows of ``width`` at these ascending starts."""
    step = F.transform(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))), lambda x, i: F.least(F.lit(width), x - F.get(starts, i)))
    return F.when(F.size(starts) > 0, F.aggregate(step, F.lit(width), lambda a, x: a + x)).otherwise(0)


def document_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """doc_id, the ``keep`` columns and the text's counts (long), for each row.

    n_words; word_chars: characters in words; n_symbols: characters of ``#*$%&|<>``;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words in
    8-word windows found twice or more in the text; n_upper: upper-case letters. A NULL text has no words.
    """
    text = F.col("_text")
    found = docs.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("_text")).withColumn("_words", words_of(text))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = found.select(
        "doc_id",
        *keep,
        "_words",
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_upper"),
        lines.alias("_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    # A window's hash is its words' hashes, each shifted by its place; every step doubles the width.
    last, width = F.size("_words") - WINDOW + 1, 1
    while width < WINDOW:
        found = found.withColumn("_hashes", F.transform("_hashes", _wider(width)))
        width *= 2
    found = found.withColumn("_windows", F.slice("_hashes", 1, F.greatest(last, F.lit(0))))
    # Only texts with a repeated window pay for sorting: equal windows become neighbours.
    pairs = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    found = found.withColumn("_pairs", F.when(repeated, pairs))
    same = lambda x, i, by: F.coalesce(F.get("_pairs", i + by)["h"] == x["h"], F.lit(False))
    twice = F.filter("_pairs", lambda x, i: same(x, i, -1) | same(x, i, 1))
    found = found.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(F.col("_starts").isNull(), 0).otherwise(_covered(F.col("_starts"), WINDOW)),
        "n_upper": F.col("n_upper"),
    }
    return found.select("doc_id", *keep, *(c.cast("long").alias(n) for n, c in counts.items()))
