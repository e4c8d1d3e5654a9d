"""Data-profiling operators: counts, null rates, quantiles, duplicates, frequencies, time span.

Each returns a DataFrame and scans its input once. Wide profiles are one aggregate
(one pass, partial aggregation map-side) followed by an unpivot of a single row.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import epoch_to_text, epoch_year, keyed_sample_hit, rounded_ratio
from larder.functions.ordering import count_below


def table_summary(df: DataFrame) -> DataFrame:
    """One row: row_count and column_count."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def column_null_rates(df: DataFrame, cols: Sequence[str] | None = None, sort: bool = False) -> DataFrame:
    """(col_name, null_rate): each column's NULL share, rounded half up to two decimals.

    One aggregate computes every count in a single pass; the one-row result is unpivoted.
    ``sort`` orders by rate, highest first, then name.
    """
    cols = list(cols) if cols is not None else df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = counts.select(
        F.col("_rows"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])
        ).alias("x"),
    )
    out = stacked.select(
        F.col("x.col_name").alias("col_name"),
        rounded_ratio(F.col("x.nulls"), F.col("_rows"), 2).alias("null_rate"),
    )
    if sort:
        out = out.orderBy(F.desc("null_rate"), "col_name")
    return out


def _unpivot_values(df: DataFrame, cols: Sequence[str], name: str = "column") -> DataFrame:
    """(name, value) rows for the non-NULL values of ``cols``."""
    return (
        df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in cols])).alias("x")
        )
        .select(f"x.{name}", "x.value")
        .filter(F.col("value").isNotNull())
    )


def column_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    exact: bool = True,
    relative_error: float = 0.01,
    name: str = "nutrient",
    buckets: int = 256,
) -> DataFrame:
    """(name, p, value): percentiles of each numeric column, NULLs ignored, NaN largest.

    Exact mode returns the smallest value v with at least p of the values <= v, without
    ever placing a whole column in one task:

    1. each distinct value is counted with a partial aggregate;
    2. a sketch over the distinct values gives up to ``buckets`` edges per column;
    3. running totals over the buckets locate the bucket holding each target rank;
    4. only the distinct values of those target buckets are ordered, one window
       partition per (column, target bucket).

    Approximate mode returns the sketch's answer with the given relative rank error.
    """
    cols = list(cols)
    probs = [float(p) for p in probs]
    spark = df.sparkSession
    grid = spark.createDataFrame([(c, p) for c in cols for p in probs], f"{name} string, p double")
    # Each p as an exact fraction, so that ranks are compared without rounding.
    shares = [Fraction(repr(p)).limit_denominator(10**9) for p in probs]
    ranks = spark.createDataFrame(
        [(c, p, s.numerator, s.denominator) for c in cols for p, s in zip(probs, shares, strict=True)], f"{name} string, p double, top long, parts long"
    )
    values = _unpivot_values(df, cols, name)
    if not exact:
        accuracy = max(1, int(round(1.0 / relative_error)))
        sketch = values.groupBy(name).agg(F.percentile_approx("value", probs, accuracy).alias("qs"))
        per_p = sketch.select(name, F.posexplode("qs").alias("i", "value")).select(
            name, F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "value"
        )
        return grid.join(F.broadcast(per_p), on=[name, "p"], how="left").select(name, "p", "value")

    # 1. Each distinct value with its row count (partial aggregate: repeats collapse map-side).
    per_value = values.groupBy(name, "value").agg(F.count(F.lit(1)).alias("n"))
    # 2. Bucket edges: up to `buckets` sketch quantiles of each column's distinct values,
    #    so buckets hold similar numbers of distinct values (a small, bounded table).
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = per_value.groupBy(name).agg(
        F.array_sort(F.array_distinct(F.percentile_approx("value", fractions, 4 * buckets))).alias("bounds")
    )
    # A value's bucket is the number of edges strictly below it (NaN sorts last).
    bucketed = per_value.join(F.broadcast(bounds), on=name).select(
        name, "value", "n", count_below("bounds", "value", buckets).alias("bucket")
    )
    # 3. Rows per bucket, running totals, and the bucket where each p's rank falls.
    per_bucket = bucketed.groupBy(name, "bucket").agg(F.sum("n").alias("n"))
    w = Window.partitionBy(name).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_bucket.select(
        name, "bucket", (F.sum("n").over(w) - F.col("n")).alias("before"), F.sum("n").over(w).alias("through"),
        F.sum("n").over(Window.partitionBy(name)).alias("total"),
    )
    wide = lambda c: c.cast("decimal(20,0)")
    need = wide(F.col("total")) * wide(F.col("top"))
    reached = lambda rows: wide(rows) * wide(F.col("parts")) >= need
    targets = running.join(F.broadcast(ranks), on=name).filter(
        reached(F.col("through")) & ~reached(F.col("before"))
    ).select(name, "p", "bucket", "before", "total", "top", "parts")
    # 4. Exact order inside the target buckets only.
    inside = bucketed.join(F.broadcast(targets.select(name, "bucket").distinct()), on=[name, "bucket"], how="left_semi")
    wv = Window.partitionBy(name, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = inside.select(name, "bucket", "value", F.sum("n").over(wv).alias("cum_in_bucket"))
    hits = cum.join(F.broadcast(targets), on=[name, "bucket"]).filter(reached(F.col("before") + F.col("cum_in_bucket")))
    picked = hits.groupBy(name, "p").agg(F.min("value").alias("value"))
    return grid.join(F.broadcast(picked), on=[name, "p"], how="left").select(name, "p", "value")


def quantile_cuts(df: DataFrame, cols: Sequence[str], p: float = 0.99) -> dict[str, float | None]:
    """The exact p-quantile of each column, as a dict (one value per column).

    The result is a handful of numbers, so it is collected and later inlined as literals,
    which lets Catalyst fold them into the filter instead of joining a one-row table.
    """
    rows = column_quantiles(df, cols, [p], exact=True, name="column").collect()
    return {r["column"]: r["value"] for r in rows}


def filter_quantile_outliers(df: DataFrame, cols: Sequence[str], upper: float = 0.99) -> DataFrame:
    """Drop rows with any column above its exact ``upper`` quantile; NULL passes.

    NaN is ordered above every number, both in the cut and in the values.
    """
    cuts = quantile_cuts(df, cols, upper)
    cond = F.lit(True)
    for c in cols:
        cut = cuts.get(c)
        if cut is None:
            continue
        cond = cond & (F.col(c).isNull() | (F.col(c) <= F.lit(cut).cast("double")))
    return df.filter(cond)


def duplicate_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: total_rows, distinct key values (NULL counts as one), surplus rows and share."""
    keys = list(keys)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_codes"),
    ).select(
        "total_rows",
        "distinct_codes",
        (F.col("total_rows") - F.col("distinct_codes")).alias("surplus_rows"),
        F.try_divide((F.col("total_rows") - F.col("distinct_codes")).cast("double"), F.col("total_rows")).alias("surplus_share"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], time_col: str, limit: int | None = None) -> DataFrame:
    """Keys held by more than one row, with rows and the oldest and newest time.

    ``limit`` keeps the most frequent ones (ties by key) for a top-k report.
    """
    keys = list(keys)
    out = (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.min(time_col).alias("oldest_t"),
            F.max(time_col).alias("latest_t"),
        )
        .filter(F.col("rows") > 1)
    )
    if limit is not None:
        out = out.orderBy(F.desc("rows"), *[F.asc_nulls_last(k) for k in keys]).limit(limit)
    return out


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the exact number of distinct non-NULL values per column.

    Values are unpivoted to (column, value) and de-duplicated with one partial aggregate,
    instead of one Expand copy of every row per counted column.
    """
    cols = list(cols)
    pairs = (
        df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])).alias("x"))
        .select("x.c", "x.v")
        .filter(F.col("v").isNotNull())
        .distinct()
    )
    per_col = pairs.groupBy("c").agg(F.count(F.lit(1)).alias("n"))
    wide = per_col.groupBy().pivot("c", cols).agg(F.first("n"))
    return wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def approx_distinct_counts(df: DataFrame, cols: Sequence[str], rsd: float = 0.02) -> DataFrame:
    """One row with HyperLogLog++ distinct-count estimates per column (mergeable sketches).

    The default 2% relative standard deviation keeps a 5% error bound 2.5 deviations away.
    """
    return df.agg(*[F.approx_count_distinct(c, rsd).cast("long").alias(c) for c in cols])


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Frequency of each whole value (NULL is a group)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias(count_name))


def top_values(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """(rank, value, count) for the k most frequent values; ties by value, NULLs last.

    A partial aggregate, then a distributed top-k (each task keeps its best k before
    the final merge); ranks are numbered on the k survivors only.
    """
    order = [F.desc("count"), F.asc_nulls_last(col)]
    best = value_counts(df, col).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), col, "count")


def time_range(df: DataFrame, time_col: str) -> DataFrame:
    """One row: min_date and max_date of epoch seconds, as UTC 'yyyy-MM-dd HH:mm:ss'."""
    agg = df.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi"))
    return agg.select(epoch_to_text("lo").alias("min_date"), epoch_to_text("hi").alias("max_date"))


def counts_by_year(df: DataFrame, time_col: str) -> DataFrame:
    """Rows per UTC calendar year; rows without a time form the NULL year."""
    return df.groupBy(epoch_year(time_col).alias("year")).agg(F.count(F.lit(1)).cast("long").alias("count"))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample without replacement (depends on partitioning)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_by_key(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every row whose key falls in a repeatable md5-based sample; NULL keys never do."""
    return df.filter(F.col(key).isNotNull() & keyed_sample_hit(key, fraction, seed))


def preview(df: DataFrame, cols: Sequence[str], n: int = 10, non_null: str | None = None, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first n rows of ``cols`` in a repeatable order (ascending, NULLs last)."""
    out = df
    if non_null is not None:
        out = out.filter(F.col(non_null).isNotNull())
    order = list(order_by) if order_by is not None else list(cols)
    return out.select(*cols).orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)
