"""Upsert by key without a transactional table format, plus its metrics.

The merge is an unconditional replace: a matching target row is replaced whole by the
source row (even an older one), new keys are inserted and nothing is deleted. It is a
single full outer join on the key, so each side shuffles once; silver holds one row
per key, so neither side of the join concentrates on one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.dedup import tie_key


def unique_keys_or_fail(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The source unchanged, failing at run time if any key occurs twice.

    The check is a count over a window partitioned by the keys: it runs inside the job
    that consumes the source, and the join that follows reuses its hash partitioning,
    so it adds neither a separate pass nor a shuffle.
    """
    keys = list(keys)
    copies = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    others = [c for c in source.columns if c not in keys]
    # The guard sits on a value column when there is one, so the key columns (and their
    # partitioning) stay untouched.
    guarded = others[0] if others else keys[0]
    message = F.concat(F.lit("merge source holds a key more than once: "), F.col(keys[0]).cast("string"))
    check = F.when(copies > 1, F.raise_error(message)).otherwise(F.col(guarded))
    return source.select(*[check.alias(c) if c == guarded else F.col(c) for c in source.columns])


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str], check_unique: bool = True) -> DataFrame:
    """The target with matched rows replaced by the source row and new source rows added.

    A target key held by k rows yields k copies of the source row, as a row-wise merge
    updates each of them. With no target the source is returned as is. A source key
    held twice fails the job that evaluates the result.
    """
    keys = list(keys)
    if check_unique:
        source = unique_keys_or_fail(source, keys)
    if target is None:
        return source
    cols = target.columns
    src = source.select(*cols, F.lit(True).alias("_from_source"))
    joined = target.alias("t").join(src.alias("s"), on=keys, how="full_outer")
    hit = F.col("s._from_source").isNotNull()
    return joined.select(
        *[F.col(c) if c in keys else F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols]
    )


def upsert_metrics(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: source_rows, rows_updated, rows_inserted and rows_copied of the upsert above."""
    keys = list(keys)
    t = target.groupBy(*keys).agg(F.count(F.lit(1)).alias("t_rows"))
    s = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("s_rows"))
    both = t.join(s, on=keys, how="full_outer")
    zero = F.lit(0).cast("long")
    return both.agg(
        F.coalesce(F.sum("s_rows"), zero).cast("long").alias("source_rows"),
        F.coalesce(F.sum(F.when(F.col("s_rows").isNotNull(), F.col("t_rows"))), zero).cast("long").alias("rows_updated"),
        F.coalesce(F.sum(F.when(F.col("t_rows").isNull(), F.col("s_rows"))), zero).cast("long").alias("rows_inserted"),
        F.coalesce(F.sum(F.when(F.col("s_rows").isNull(), F.col("t_rows"))), zero).cast("long").alias("rows_copied"),
    )


def merge_newest(target: DataFrame | None, offered: DataFrame, key: str, time: str, tie_columns: Sequence[str]) -> DataFrame:
    """The target after offering one row per key, which wins where it is newer.

    Rows are compared by greatest ``time`` (whole numbers), then the least by ``tie_columns``, as
    ``latest_per_key`` does. That is a total order, so offering rows in any order and number
    of steps gives the same table as picking from all rows at once. Both sides are read and
    shuffled once. Keys that are not offered keep their rows; others keep exactly one.
    """
    if target is None:
        return offered
    rows = target.select(*offered.columns, F.lit(False).alias("_offered")).unionByName(offered.withColumn("_offered", F.lit(True)))
    own = Window.partitionBy(key)
    rank = F.row_number().over(own.orderBy(F.bitwise_not(F.col(time)), *(tie_key(rows, c) for c in tie_columns)))
    ranked = rows.withColumns({"_contested": F.max("_offered").over(own), "_rank": rank})
    return ranked.filter(~F.col("_contested") | (F.col("_rank") == 1)).select(*offered.columns)


def reconcile(target: DataFrame, source: DataFrame, key: str, time: str) -> DataFrame:
    """Keys whose target rows are not exactly the one ``source`` row, and what is wrong with them.

    ``status`` is the first that applies: missing (no target row), unsourced (no source
    row), stale or ahead (older or newer than the source), differs, repeated. ``source``
    holds one row per key; equal means equal in every column, NULL equal to NULL.
    """
    columns = [c for c in source.columns if c != key]
    t = target.select(key, F.struct(*columns).alias("t"))
    s = source.select(key, F.struct(*columns).alias("s"))
    found = t.join(s, key, "full_outer").groupBy(key).agg(
        F.max(f"s.{time}").alias("source_t"),
        F.max(f"t.{time}").alias("target_t"),
        F.count("t").alias("target_rows"),
        F.count("s").alias("_sourced"),
        F.bool_and(F.col("t").eqNullSafe(F.col("s"))).alias("_equal"),
    )
    status = (
        F.when(F.col("target_rows") == 0, "missing")
        .when(F.col("_sourced") == 0, "unsourced")
        .when(F.col("target_t") < F.col("source_t"), "stale")
        .when(F.col("target_t") > F.col("source_t"), "ahead")
        .when(~F.col("_equal"), "differs")
        .when(F.col("target_rows") > 1, "repeated")
    )
    return found.select(key, status.alias("status"), "source_t", "target_t", "target_rows").filter("status is not null")
