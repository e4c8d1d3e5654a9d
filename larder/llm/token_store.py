"""Token ids of a corpus in compact binary shards that any Hadoop file system can hold.

A store is a Parquet folder with one row per shard: the concatenated ids of consecutive
documents as little-endian numbers of two or four bytes, and the documents' ends as an
Elias-Fano sequence, which takes about two bits a document plus the logarithm of their
mean length, where a table of 64-bit offsets takes 64. ``EliasFano.select`` finds any
boundary without unpacking the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.word_ids import byte_level_words

#: Ids after which a shard is closed; a longer document makes a longer shard.
SHARD_IDS = 4_000_000

#: Every so many values the place of one in the upper bits is kept.
SAMPLE = 256


class EliasFano:
    """A non-decreasing sequence of numbers: low bits packed, high bits in unary code.

    Layout: count, low-bit width and universe as 64-bit numbers, then the low bits, the high bits and
    the places of every 256th one among them.
    """

    def __init__(self, data: bytes):
        self.count, self.width, top = (int(x) for x in np.frombuffer(data[:24], dtype="<i8"))
        low = 24 + (self.count * self.width + 7) // 8
        high = low + ((top >> self.width) + self.count + 8) // 8
        self.low = np.frombuffer(data[24:low], dtype=np.uint8)
        self.high = np.frombuffer(data[low:high], dtype=np.uint8)
        self.places = np.frombuffer(data[high:], dtype="<u4")

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, dtype=np.int64)
        top = int(values[-1]) if len(values) else 0
        width = max(0, (top // max(1, len(values))).bit_length() - 1)
        low = (values[:, None] >> np.arange(width) & 1).astype(np.uint8).ravel()
        ones = (values >> width) + np.arange(len(values))
        high = np.zeros(((top >> width) + len(values) + 8) // 8 * 8, dtype=np.uint8)
        high[ones] = 1
        head = np.array([len(values), width, top], dtype="<i8").tobytes()
        return head + b"".join(np.packbits(x, bitorder="little").tobytes() for x in (low, high)) + ones[::SAMPLE].astype("<u4").tobytes()

    def stretch(self, number: int) -> np.ndarray:
        """The values from one sampled place to the next, without unpacking any others."""
        first, start = number * SAMPLE, int(self.places[number])
        last = number + 1 == len(self.places)
        ones = np.unpackbits(self.high[start // 8 : None if last else int(self.places[number + 1]) // 8 + 1], bitorder="little")
        ones = np.flatnonzero(ones[start % 8 :])[: min(SAMPLE, self.count - first)] + start
        # A stretch's low bits start at a whole byte, as it has a multiple of eight values.
        low = np.unpackbits(self.low[first * self.width // 8 :][: SAMPLE * self.width // 8], bitorder="little")
        low = low[: len(ones) * self.width].reshape(len(ones), self.width)
        return (ones - np.arange(first, first + len(ones)) << self.width) + low @ (1 << np.arange(self.width))

    def select(self, i: int) -> int:
        """The value at place ``i``."""
        return int(self.stretch(i // SAMPLE)[i % SAMPLE])

    def stretches(self) -> Iterator[np.ndarray]:
        """All values in order, some at a time."""
        return map(self.stretch, range(len(self.places)))


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encodes every text, adds ``end_id`` and writes the ids in ascending ``doc_id`` order.

    ``definition`` is the JSON text of a ``tokenizers`` file. A NULL text counts as empty,
    a NULL ``doc_id`` comes first, and rows that share one follow each other.
    """
    # A smaller vocabulary than 65,536 fits into two bytes an id.
    from tokenizers import Tokenizer

    kind = "<u2" if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = byte_level_words(definition)
        first = TaskContext.get().partitionId() << 32
        docs_, parts, size, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum([len(p) for p in parts]))
            row = [[first + number], [size], [docs_], [np.concatenate(parts).tobytes()], [ends], [np.dtype(kind).itemsize]]
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds, strict=True)], ["shard", "n_ids", "doc_ids", "ids", "ends", "id_bytes"])

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1)), strict=True):
                docs_.append(doc)
                parts.append(np.append(ids, np.uint32(end_id)).astype(kind))
                size += len(parts[-1])
                if size >= SHARD_IDS:
                    yield close()
                    docs_, parts, size, number = [], [], 0, number + 1
        if parts:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, "shard long, n_ids long, doc_ids array<long>, ids binary, ends binary, id_bytes int").write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32[, ids]) of each document in a store.

    ``start`` counts the ids of all documents before it. The checksum is of the ids as
    little-endian 32-bit numbers.
    """
    stored = spark.read.parquet(path)
    # One row per shard of millions of ids, so one task adds them up.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_base"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], dtype=f"<u{row['id_bytes']}").astype("<u4")
                docs_, start = iter(row["doc_ids"]), 0
                for ends in EliasFano(row["ends"]).stretches():
                    starts, own = np.concatenate(([start], ends[:-1])), list(islice(docs_, len(ends)))
                    parts = [ids[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                    columns = [pa.array([row["shard"]] * len(ends), pa.int64()), pa.array(own, pa.int64()), pa.array(starts, pa.int64()), pa.array(ends - starts, pa.int64())]
                    columns.append(pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64()))
                    names = ["shard", "doc_id", "start", "n_tokens", "ids_crc32"]
                    if with_ids:
                        columns.append(pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())))
                        names.append("ids")
                    yield pa.RecordBatch.from_arrays(columns, names)
                    start = int(ends[-1])

    kinds = "shard long, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    found = stored.drop("n_ids").mapInArrow(unpack, kinds).join(bases, "shard")
    return found.withColumn("start", F.col("start") + F.col("_base")).drop("shard", "_base")
