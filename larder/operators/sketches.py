"""Mergeable profiles of numeric columns: computed once per load, combined at any time.

A profile is a count and a KLL sketch, a few kilobytes whatever the number of rows. Merging
the profiles of several loads gives the percentiles of all their rows together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values that a sketch keeps at each level; with 1,000 the rank error is well under 1 %.
SKETCH_SIZE = 1000


#: A sketch takes no NaN. In it, infinity stands for NaN and the largest number for infinity.
LARGEST = 1.7976931348623157e308


def column_profiles(df: DataFrame, cols: Sequence[str], by: str, name: str) -> DataFrame:
    """(by, name, n, sketch) for each group and column: how many values are not NULL, and a sketch of them."""
    values = df.select(by, F.explode(F.array(*(F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("_v")) for c in cols))).alias("x")).select(by, "x.*")
    number = F.when(F.isnan("_v"), float("inf")).otherwise(F.least("_v", F.lit(LARGEST)))
    return values.filter("_v IS NOT NULL").groupBy(by, name).agg(F.count("_v").alias("n"), F.kll_sketch_agg_double(number, SKETCH_SIZE).alias("sketch"))


def profile_quantile(p: float, n: Column, sketch: Column) -> Column:
    """The value at share ``p`` of a profile's values, NaN being the largest; NULL without values."""
    found = F.kll_sketch_get_quantile_double(sketch, F.lit(p))
    return F.when(n > 0, F.when(found == float("inf"), float("nan")).when(found == LARGEST, float("inf")).otherwise(found))


def drift(profiles: DataFrame, groups: DataFrame, by: str, name: str, quantiles: dict[str, float]) -> DataFrame:
    """How each column's distribution changes along ``by``: per group, and over all groups up to it.

    ``groups`` has a row (by, name) for each line of the result, so a group without values has
    one too. ``profiles`` may hold several for a group. Reads profiles only, never their rows.
    """
    merged = profiles.groupBy(by, name).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    so_far = Window.partitionBy(name).orderBy(by)
    known = groups.join(merged, [by, name], "left").fillna(0, ["n"])
    known = known.withColumns({"n_so_far": F.sum("n").over(so_far), "sketch_so_far": F.kll_merge_agg_double("sketch").over(so_far)})
    figures = []
    for end in ("", "_so_far"):
        n, sketch = F.col(f"n{end}"), F.col(f"sketch{end}")
        figures += [n, *(profile_quantile(p, n, sketch).alias(f"{q}{end}") for q, p in quantiles.items())]
    return known.select(by, name, *figures)
