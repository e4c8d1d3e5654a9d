"""A running count of valid dump rows per country item and grade, kept by a stream.

The aggregate state lives in the checkpoint's state store, so a restart resumes the
counts without counting any row twice. The result has one row per (country, grade)
pair, a size bounded by the catalogue's vocabulary, so each micro-batch rewrites the
whole (small) result table as a new committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from larder import spec
from larder.functions import distinct_items
from larder.plans.cleaning import valid_rows
from larder.sources.lakehouse import LayerStore
from larder.streaming import batch_limit

RESULT_TABLE = "grade_country_counts"


def grade_country_rows(rows: DataFrame) -> DataFrame:
    """(country, grade) pairs of valid, timed rows with a grade: one per country item of a row."""
    valid = valid_rows(rows).filter(F.col(spec.TIME).isNotNull() & F.col(spec.GRADE).isNotNull())
    return valid.select(F.explode(distinct_items("countries_en")).alias("country"), F.col(spec.GRADE))


def start_grade_country_counts(
    spark: SparkSession,
    source: str,
    schema: StructType,
    store: LayerStore,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream Parquet dump files from ``source`` and keep the counts table current (available-now)."""
    rows = spark.readStream.schema(schema).options(**batch_limit(files_per_batch)).parquet(source)
    counts = grade_country_rows(rows).groupBy("country", spec.GRADE).agg(F.count(F.lit(1)).cast("long").alias("rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write(RESULT_TABLE, batch, "Overwrite", "WRITE")

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
