"""Intermediate results written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.sources.lakehouse import scratch_root


def stored(df: DataFrame) -> DataFrame:
    """The same rows read from a written table: lineage ends there, and Spark knows their true size.

    A checkpoint keeps the estimates of the plan before it, which joins multiply in every
    round of a loop.
    """
    path = f"{scratch_root(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
