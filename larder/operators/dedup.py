"""Greatest-per-group: keep each key's newest revision(s).

Both modes avoid a window partitioned by the key alone, whose single task would have
to sort every row of a hot key (a shared in-store barcode can hold a large share of a
dump). Instead:

* ``ties="keep"``: the per-key maximum comes from a partial (map-side) aggregate and
  is joined back on (key, time). The join hashes on both columns, so a hot key's
  revisions spread over many partitions; a hot (key, time) pair is left to adaptive
  execution's skew-join splitting.
* ``ties="first"``: a single ``min`` over a struct sort key, which Spark aggregates
  partially before the shuffle, so each key crosses the network at most once per
  map task whatever its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import nulls_last_key, tags_as_text


def tie_key(df: DataFrame, c: str) -> Column:
    """What a column is compared by when times are equal: ascending, NULLs last, arrays as text."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, T.ArrayType):
        col = tags_as_text(col)
    elif not isinstance(dtype, (T.StringType, T.NumericType, T.BooleanType, T.DateType, T.TimestampType)):
        col = col.cast("string")
    return nulls_last_key(col)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    ties: str = "keep",
    tie_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rows at each key's greatest ``order_col``; rows with a NULL key or time are dropped.

    ``ties="keep"`` keeps every row tied at the maximum (identical rows included).
    ``ties="first"`` keeps exactly one: the least by ``tie_columns`` (default: all other
    columns in table order), ascending, NULLs last, arrays compared as comma-joined text.
    """
    keys = list(keys)
    valid = df.filter(F.col(order_col).isNotNull())
    for k in keys:
        valid = valid.filter(F.col(k).isNotNull())

    if ties == "keep":
        newest = valid.groupBy(*keys).agg(F.max(order_col).alias(order_col))
        return valid.join(newest, on=keys + [order_col], how="inner").select(*df.columns)

    if ties != "first":
        raise ValueError("ties must be 'keep' or 'first'")
    others = list(tie_columns) if tie_columns is not None else [c for c in df.columns if c not in set(keys) | {order_col}]
    integral = isinstance(df.schema[order_col].dataType, T.IntegralType)
    if integral:
        # bitwise_not reverses the order of an integer without overflow: newest sorts first.
        newest_first = [F.bitwise_not(F.col(order_col)).alias("newest_first")]
        source = valid
    else:
        newest_first = []
        source = latest_per_key(df, keys, order_col, "keep")
    # Columns whose sort key holds the value itself are read back from the key; only the
    # rest (arrays compared as text, the order column when not integral, columns outside
    # the tie order) travel a second time, which keeps the shuffled aggregates small.
    from_key = {c: i for i, c in enumerate(others) if _key_holds_value(df, c)}
    carried = [c for c in df.columns if c not in set(keys) and c not in from_key and not (integral and c == order_col)]
    sort_key = F.struct(
        *newest_first,
        *[tie_key(df, c).alias(f"k{i}") for i, c in enumerate(others)],
        F.struct(*[F.col(c) for c in carried]).alias("row") if carried else F.lit(None).alias("row"),
    )
    best = source.groupBy(*keys).agg(F.min(sort_key).alias("best"))

    def out(c: str) -> Column:
        # Keys come from the grouping columns, so the output keeps the aggregate's hash
        # partitioning and a later join or window on the keys needs no new shuffle.
        if c in keys:
            return F.col(c)
        if integral and c == order_col:
            return F.bitwise_not(F.col("best.newest_first")).cast(df.schema[c].dataType).alias(c)
        if c in from_key:
            return F.col(f"best.k{from_key[c]}.v").alias(c)
        return F.col(f"best.row.{c}").alias(c)

    return best.select(*[out(c) for c in df.columns])


def _key_holds_value(df: DataFrame, c: str) -> bool:
    """True when a column's tie key stores the column's own value (not a text rendering)."""
    return isinstance(df.schema[c].dataType, (T.StringType, T.NumericType, T.BooleanType, T.DateType, T.TimestampType))
