"""Read tab-separated export files and dumps with Spark's CSV reader.

Files may name their columns in any order. The headers are looked at first, files with as
many columns are read together, and their fields are picked by each file's own order. Fields in double quotes
may hold tabs, line breaks and doubled quotes. Spark reads such a file as a stream in one
task, compressed or not, so its size is not limited; several files are read in parallel.
"""

from __future__ import annotations

import gzip
import re
import sys
from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import spec
from larder.sources.lakehouse import scratch_root

# Unzipping runs in Python workers, which need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The line end is given because Spark would otherwise take a carriage return in a field for one.
FORMAT = {"sep": "\t", "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n", "encoding": "utf-8"}

#: The folder that names an export when Spark wrote it there.
NAME_FOLDER = "file_name"


def _file_name() -> Column:
    """The export's own name: that of its ``file_name=`` folder, or else of its file without a compression suffix."""
    plain = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    folder = F.regexp_extract("_metadata.file_path", rf"/{NAME_FOLDER}=([^/]*)/", 1)
    # Spark escapes the folder's name, and then the whole path.
    return F.when(folder != "", plain(plain(folder))).otherwise(F.regexp_replace("_metadata.file_name", r"\.(gz|bz2|deflate|zst|lz4|snappy)$", ""))


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(path, uri, file_name, length, modified_us) of the files at ``paths``, without reading them."""
    found = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    return found.select("path", F.col("_metadata.file_path").alias("uri"), _file_name().alias("file_name"), "length", F.unix_micros("modificationTime").alias("modified_us"))


def _exact(path: str) -> str:
    """A path whose characters all stand for themselves."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _by_header(spark: SparkSession, paths: str | Sequence[str]) -> dict[tuple[str | None, ...], list]:
    """The files at ``paths`` by the names in their first record. Files without one are left out."""
    files = list_files(spark, paths).orderBy("path").collect()
    first = lambda f: spark.read.csv(_exact(f["path"]), header=False, **FORMAT).head(1)
    with ThreadPool(8) as pool:
        heads = pool.map(first, files)
    groups: dict[tuple[str | None, ...], list] = {}
    for file, head in zip(files, heads, strict=True):
        if head:
            groups.setdefault(tuple(head[0]), []).append(file)
    return groups


def _records(spark: SparkSession, width: int, files: list, *more: str) -> DataFrame:
    """The records after the headers of files with ``width`` columns, as ``_c0``, ``_c1`` and so on.

    A column named in ``more`` gets the text of records that have fewer or more fields than the header.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*(f"_c{i}" for i in range(width)), *more)])
    unequal = {"columnNameOfCorruptRecord": c for c in more}
    return spark.read.csv([_exact(f["path"]) for f in files], schema=schema, header=True, **unequal, **FORMAT)


def read_delimited(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] = tuple(spec.KEPT_COLUMNS), require_all: bool = True) -> DataFrame:
    """One row per record of every file: ``file_name``, then ``columns`` by header name, all strings.

    An empty field is NULL, short records are filled up with NULL, and fields beyond the
    header are dropped. With ``require_all`` a file that lacks one of ``columns`` is an error.
    """
    widths: dict[int, list[tuple]] = {}
    for header, files in _by_header(spark, paths).items():
        # Lines that end in a carriage return and a line feed leave the former in their last field.
        returns = (header[-1] or "").endswith("\r")
        names = [(n or "").removesuffix("\r") if returns else n for n in header]
        missing = [c for c in columns if c not in names]
        if missing and require_all:
            raise ValueError(f"{files[0]['path']} lacks the columns {missing}")
        places = [names.index(c) if c in names else None for c in columns]
        widths.setdefault(len(header), []).append((files, returns, places))
    parts = []
    for width, orders in widths.items():
        records = _records(spark, width, [f for files, *_ in orders for f in files])
        records = records.select("*", _file_name().alias("file_name"), F.col("_metadata.file_path").alias("_uri"))
        if len(orders) == 1:
            _, returns, places = orders[0]
            returns, fields = F.lit(returns), [F.lit(None).cast("string") if i is None else F.col(f"_c{i}") for i in places]
        else:
            # However many orders there are, the files are read in one scan.
            known = [(f["uri"], returns, places) for files, returns, places in orders for f in files]
            order = spark.createDataFrame(known, "_uri string, _returns boolean, _places array<int>")
            records = records.join(F.broadcast(order), "_uri")
            every = F.array(*(f"_c{i}" for i in range(width)))
            returns, fields = F.col("_returns"), [F.get(every, F.get("_places", F.lit(i))) for i in range(len(columns))]
        value = lambda field: F.nullif(F.when(returns, F.regexp_replace(field, r"\r\z", "")).otherwise(field), F.lit(""))
        parts.append(records.select("file_name", *(value(f).alias(c) for f, c in zip(fields, columns, strict=True))))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in ("file_name", *columns)))
    return reduce(DataFrame.unionByName, parts)


@F.pandas_udf(T.StringType())
def _unzipped(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda b: None if b is None else (gzip.decompress(b) if b[:2] == b"\x1f\x8b" else b).decode())


def land_files(files: DataFrame, folder: str) -> None:
    """Write the bodies in a table of (file_name, body) as one compressed file each; they may be gzipped already."""
    body = _unzipped("body") if isinstance(files.schema["body"].dataType, T.BinaryType) else F.col("body")
    files.select("file_name", body.alias("body")).write.mode("append").partitionBy(NAME_FOLDER).option("compression", "gzip").text(folder)


def parse_export_files(files: DataFrame, columns: Sequence[str] = tuple(spec.KEPT_COLUMNS), require_all: bool = False) -> DataFrame:
    """``read_delimited`` for files that are kept in a table of (file_name, body)."""
    folder = f"{scratch_root(files.sparkSession)}/exports"
    land_files(files, folder)
    return read_delimited(files.sparkSession, folder, columns, require_all)


def audit_files(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] = tuple(spec.KEPT_COLUMNS)) -> DataFrame:
    """Per file: header width, ``columns`` it lacks, records, short and long records
    (fewer or more fields than the header) and records with a line break in a field."""
    parts, known = [], []
    for header, files in _by_header(spark, paths).items():
        known += [(f["file_name"], len(header), sum(c not in header for c in columns)) for f in files]
        records = _records(spark, len(header), files, "_text")
        fields = F.regexp_count(F.regexp_replace("_text", r'"(?:[^"]|"")*"', ""), F.lit("\t")) + 1
        broken = F.concat_ws("", *(f"_c{i}" for i in range(len(header)))).rlike(r"[\r\n]")
        parts.append(records.select(_file_name().alias("file_name"), fields.alias("fields"), F.lit(len(header)).alias("width"), broken.alias("broken")))
    files = spark.createDataFrame(known, "file_name string, header_columns int, missing_kept_columns int")
    if not parts:
        parts = [spark.createDataFrame([], "file_name string, fields int, width int, broken boolean")]
    counts = reduce(DataFrame.unionByName, parts).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("fields") < F.col("width")).alias("short_records"),
        F.count_if(F.col("fields") > F.col("width")).alias("long_records"),
        F.count_if("broken").alias("multiline_records"),
    )
    return files.join(counts, "file_name", "left").fillna(0)
