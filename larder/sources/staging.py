"""Stage parsed records as a compressed Parquet copy that later runs reuse."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the storage Spark reads (any Hadoop file-system URI)."""
    jvm = spark.sparkContext._jvm
    if jvm is None:
        try:
            spark.read.format("binaryFile").load(path)
            return True
        except AnalysisException:
            return False
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


STAGE_LOG = "_stages"


STAGE_SCHEMA = "location string, finished_us long, source string"


def finished_stage(spark: SparkSession, dest: str, source: str | None = None) -> str | None:
    """The location of the newest finished stage under ``dest``, if any; with ``source`` only if it was made from that."""
    log = f"{dest.rstrip('/')}/{STAGE_LOG}"
    if not path_exists(spark, log):
        return None
    rows = spark.read.schema(STAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(log).orderBy(F.desc("finished_us")).limit(1).collect()
    return rows[0]["location"] if rows and (source is None or rows[0]["source"] == source) else None


def stage_parquet(df: DataFrame, dest: str, refresh: bool = False, compression: str = "snappy", source: str | None = None) -> DataFrame:
    """Stage ``df`` as compressed Parquet under ``dest`` once and return a scan of the stage.

    A finished stage is reused as is unless ``refresh`` is set. ``source`` says what ``df`` was
    read from; a stage made from anything else is not reused. A refresh writes a new
    stage beside the old one; a stage counts as finished once its row is in the stage
    log, which is written after the data, so a crashed staging is never reused.
    """
    spark = df.sparkSession
    base = dest.rstrip("/")
    done = None if refresh else finished_stage(spark, base, source)
    if done is not None:
        return spark.read.parquet(done)
    attempt = uuid.uuid4().hex[:12]
    location = f"{base}/stage-{attempt}"
    df.write.mode("errorifexists").option("compression", compression).parquet(location)
    finished = int(time.time() * 1_000_000)
    row = spark.createDataFrame([(location, finished, source)], STAGE_SCHEMA)
    row.coalesce(1).write.mode("errorifexists").parquet(f"{base}/{STAGE_LOG}/{finished:020d}-{attempt}")
    return spark.read.parquet(location)
