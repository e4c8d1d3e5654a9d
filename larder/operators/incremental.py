"""Incremental-load operators: load stamps, row times, high-water marks and late data.

The high-water mark is a batch concept: one global maximum, collected as a single
value and inlined as a literal so the filter pushes down to the scan when the time
column is already numeric.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import spec
from larder.functions import lenient_long


def epoch_micros(at: dt.datetime) -> int:
    """Epoch microseconds of a datetime; a naive value is read as UTC."""
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    delta = at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def stamp_ingest_time(df: DataFrame, at: dt.datetime | None = None, col: str = spec.INGEST_TIME) -> DataFrame:
    """Add the load instant: ``at`` when given (naive means UTC), else the query's current
    timestamp, which is one value for the whole query. Built from epoch microseconds so
    no session or machine time zone can shift it."""
    stamp = F.timestamp_micros(F.lit(epoch_micros(at))) if at is not None else F.current_timestamp()
    return df.withColumn(col, stamp)


def row_time(df: DataFrame, col: str = spec.TIME) -> Column:
    """A row's time as bigint: the column itself when numeric, else its lenient parse."""
    if isinstance(df.schema[col].dataType, T.IntegralType):
        return F.col(col).cast("long")
    return lenient_long(col)


def high_watermark(df: DataFrame, col: str = spec.TIME) -> DataFrame:
    """One row: the greatest row time, compared as numbers (NULL when none parses)."""
    return df.agg(F.max(row_time(df, col)).alias("high_watermark"))


def high_watermark_value(df: DataFrame, col: str = spec.TIME) -> int | None:
    """The high-water mark as a Python value (a single aggregate row)."""
    return high_watermark(df, col).collect()[0]["high_watermark"]


def filter_after_watermark(df: DataFrame, mark: int | None, col: str = spec.TIME) -> DataFrame:
    """Rows whose time is strictly above ``mark``; a NULL mark keeps everything."""
    if mark is None:
        return df
    return df.filter(row_time(df, col) > F.lit(int(mark)))


def watermark_reasons(df: DataFrame, mark: int | None, col: str = spec.TIME) -> DataFrame:
    """(reason, rows): how an incremental load treats each row against the mark."""
    t = row_time(df, col)
    if mark is None:
        reason = F.lit("appended")
    else:
        reason = F.when(t > F.lit(int(mark)), "appended").when(t.isNull(), "no_time").otherwise("at_or_below_mark")
    return df.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).cast("long").alias("rows"))


def late_revisions(bronze: DataFrame, load_col: str = spec.INGEST_TIME, col: str = spec.TIME) -> DataFrame:
    """Per load: rows, untimed rows and late rows (time at or below every earlier load's maximum).

    Loads are few (one per run), so the per-load maxima form a small table; a running
    maximum over it gives each load's prior mark, broadcast back to the rows.
    """
    timed = bronze.select(F.col(load_col).alias("load_stamp"), row_time(bronze, col).alias("_t"))
    per_load = timed.groupBy("load_stamp").agg(F.max("_t").alias("_max"))
    prior = per_load.select(
        "load_stamp",
        F.max("_max").over(Window.orderBy("load_stamp").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    joined = timed.join(F.broadcast(prior), on="load_stamp", how="inner")
    return joined.groupBy("load_stamp").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("_t").isNull()).cast("long").alias("untimed_rows"),
        F.count_if(F.col("_prior").isNotNull() & (F.col("_t") <= F.col("_prior"))).cast("long").alias("late_rows"),
    )
