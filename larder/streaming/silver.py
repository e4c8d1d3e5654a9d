"""Keep silver current from a stream of dump rows.

Each micro-batch offers its newest valid revision per code to silver, which takes it where
it is newer than what it holds. Offering a batch twice, or splitting the input differently,
gives the same table, so a batch that is repeated after a crash does no harm, and an older
row that arrives late never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from larder.plans.jobs import offer_to_silver
from larder.sources.lakehouse import LayerStore
from larder.streaming import batch_limit


def start_dump_to_silver(
    spark: SparkSession,
    source: str,
    schema: StructType,
    store: LayerStore,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream Parquet dump files from ``source`` into the store's silver table (available-now)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        offer_to_silver(store, batch)

    rows = spark.readStream.schema(schema).options(**batch_limit(files_per_batch)).parquet(source)
    return rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
