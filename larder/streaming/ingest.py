"""Stream export files into the bronze table that the batch jobs read, as they land.

Each micro-batch becomes one committed load, which names the stream and the batch. After a
crash Spark repeats the last batch; a load that was committed already is then left as it
is, so every record gets into bronze exactly once.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder import spec
from larder.operators.incremental import stamp_ingest_time
from larder.plans.jobs import silver_upsert_changed
from larder.sources.delimited import read_delimited
from larder.sources.lakehouse import LayerStore
from larder.streaming import batch_limit

FILES = "path string, modificationTime timestamp, length long, content binary"


def start_export_ingest(
    spark: SparkSession,
    landing: str,
    store: LayerStore,
    checkpoint: str,
    files_per_batch: int | None = None,
    columns: Sequence[str] = tuple(spec.KEPT_COLUMNS),
    available_now: bool = True,
    silver: bool = False,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once every landed file is in.

    Each landed file is one export with its own header. Bronze also gets its ``file_name``.
    With ``silver``, every batch then merges the products it touched into silver, as a
    batch job would.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # The checkpoint names its stream; a new checkpoint starts another one.
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        name = f"{stream}/{batch_id}"
        if name not in {c["batch"] for c in store.commits(spec.BRONZE)}:
            rows = read_delimited(spark, [r["path"] for r in batch.collect()], columns, require_all=False)
            at = dt.datetime.now(dt.timezone.utc)
            store.write(spec.BRONZE, stamp_ingest_time(rows, at), "Append", load_stamp=at, batch=name)
        if silver:
            silver_upsert_changed(store)

    # Only the files' paths travel through the stream.
    files = spark.readStream.format("binaryFile").schema(FILES).options(**batch_limit(files_per_batch)).load(landing).select("path")
    writer = files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
