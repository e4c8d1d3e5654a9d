"""Validity intervals of revisions: each (key, time) with the key's next later time.

A plain ``lead`` over a window partitioned by the key would put every revision of a hot
key (such as a shared in-store barcode) into one task. Instead the distinct (key, time)
pairs are range-partitioned on (key, time), so a hot key spans several partitions; the
next time is taken within each partition, and the only row per partition whose key can
continue into the next partition (its last one) is completed from a table holding each
partition's first pair -- one row per partition, so it is small and broadcast. The
partitioned pairs are checkpointed to the session's shared checkpoint folder so every
step sees the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.lakehouse import use_checkpoint_dir


def validity_intervals(df: DataFrame, key: str, time_col: str, partitions: int | None = None) -> DataFrame:
    """(key, valid_from, valid_to, revisions) for each distinct (key, time) with both non-NULL.

    ``valid_to`` is the key's next greater time (NULL for its newest); ``revisions`` counts
    the rows at that time. ``partitions`` sets the range partitions (default: the
    session's shuffle partitions).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        df.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(key, time_col)
        .agg(F.count(F.lit(1)).alias("revisions"))
    )
    # Materialise the partitioned pairs once: range bounds come from a sample, and two
    # evaluations of the plan could draw different bounds.
    use_checkpoint_dir(df.sparkSession)
    ranged = pairs.repartitionByRange(n, key, time_col).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    within = Window.partitionBy("_part", key).orderBy(time_col)
    local = ranged.withColumn("_next", F.lead(time_col).over(within))
    firsts = ranged.groupBy("_part").agg(F.min(F.struct(F.col(key).alias("k"), F.col(time_col).alias("t"))).alias("_first"))
    following = firsts.select("_part", F.lead("_first").over(Window.orderBy("_part")).alias("_following"))
    joined = local.join(F.broadcast(following), on="_part", how="left")
    continues = F.col("_following.k") == F.col(key)
    valid_to = F.coalesce(F.col("_next"), F.when(continues, F.col("_following.t")))
    return joined.select(
        F.col(key), F.col(time_col).alias("valid_from"), valid_to.alias("valid_to"), F.col("revisions").cast("long")
    )


def value_counts_by_year(newest: DataFrame, key: str, year: str, value: str, values: Sequence[str], count_name: str = "products") -> DataFrame:
    """Keys per ``value`` as things stood at the end of each year.

    ``newest`` holds one row per key and year in which the key changed; ``value`` is one
    of ``values`` or NULL. A key adds one to its new value and takes one from its old
    one, so the running sums per value need no row for years without a change.
    """
    before = Window.partitionBy(key).orderBy(year)
    steps = newest.select(year, value, F.lag(F.struct(value)).over(before).alias("_old"))
    gained = steps.select(year, value, F.lit(1).alias("_n"))
    lost = steps.filter("_old is not null").select(year, F.col(f"_old.{value}").alias(value), F.lit(-1).alias("_n"))
    every = F.explode(F.array(*[F.lit(v) for v in values], F.lit(None).cast("string")))
    none = newest.select(year).distinct().select(year, every.alias(value), F.lit(0).alias("_n"))
    changes = gained.unionByName(lost).unionByName(none).groupBy(year, value).agg(F.sum("_n").alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy(value).orderBy(year)).cast("long")
    return changes.select(year, value, so_far.alias(count_name)).filter(F.col(count_name) > 0)
