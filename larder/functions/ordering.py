"""Sort keys that give deterministic, nulls-last tie-breaking inside aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(c: str | Column) -> Column:
    """A struct that sorts like ``c`` ascending with NULLs last.

    Spark orders NULL first inside structs, so a NULL flag leads the value.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.struct(col.isNull().alias("null"), col.alias("v"))


def tags_as_text(c: str | Column) -> Column:
    """A tag array compared as its items joined by commas (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_join(col, ",")


def count_below(sorted_values: str | Column, value: str | Column, max_size: int) -> Column:
    """How many elements of an ascending array are strictly below ``value`` (a binary search).

    Runs a fixed number of halving steps (enough for ``max_size`` elements) with
    ``aggregate``, so locating a value among many boundaries costs logarithmic time.
    """
    arr = F.col(sorted_values) if isinstance(sorted_values, str) else sorted_values
    v = F.col(value) if isinstance(value, str) else value
    steps = max(1, int(max_size).bit_length() + 1)
    start = F.struct(F.lit(0).alias("lo"), F.size(arr).alias("hi"))

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        below = F.element_at(arr, mid + 1) < v
        active = lo < hi
        return F.struct(
            F.when(active & below, mid + 1).otherwise(lo).alias("lo"),
            F.when(active & ~below, mid).otherwise(hi).alias("hi"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)["lo"]
