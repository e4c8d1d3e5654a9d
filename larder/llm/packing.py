"""Packing of tokenised documents into sequences of a fixed size with as few sequences as possible.

Minimum bin slack: a sequence starts with the longest piece left, and subset sums over the
lengths still available, held as bits of one integer, find the fullest combination that
goes with it. Only the number of pieces of each length matters for that, so the packing is
computed once over a histogram of at most ``capacity`` entries, whatever the corpus holds,
and every combination is used as often as its scarcest length allows. Pieces then take
their places by their rank among those of the same length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.word_ids import byte_level_words
from larder.sources.lakehouse import use_checkpoint_dir


def fullest(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """Available lengths, with how often each is used, whose sum comes closest to ``room`` from below."""
    reach, steps, mask = 1, [], (2 << room) - 1
    for length in sorted((x for x, n in counts.items() if n and x <= room), reverse=True):
        left, some = min(counts[length], room // length), 1
        while left:  # multiples 1, 2, 4, ... and a rest make every number up to the count
            some = min(some, left)
            steps.append((length, some, reach))
            reach |= reach << length * some & mask
            left -= some
            some *= 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, {}
    for length, some, before in reversed(steps):
        if not before >> total & 1:
            total -= length * some
            used[length] = used.get(length, 0) + some
    return list(used.items())


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences are filled with each."""
    left, plan = {k: n for k, n in counts.items() if n}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        used = dict(fullest(left, capacity - longest))
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(left[k] // n for k, n in used.items())
        for k, n in used.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
        plan.append(([k for k, n in sorted(used.items(), reverse=True) for _ in range(n)], times))
    return plan


def _slots(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where the pieces from a rank on go."""
    rows, ranks, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, offset))
            ranks[length] = rank + times
            offset += length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int, key: tuple[str, ...] = ("doc_id", "piece", "start")) -> DataFrame:
    """``pieces`` (``key`` columns, ``length`` from 1 to ``capacity``, any others) with ``sequence_id`` and ``offset``.

    Pieces in a sequence follow one another without gaps. Equal rows are packed each.
    The input is evaluated once and kept in the session's checkpoint folder.
    """
    spark = pieces.sparkSession
    use_checkpoint_dir(spark)
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = pieces.columns
    # Ranks within a length are counted in groups of rows, so that a frequent length is no single task.
    kept = pieces.withColumn("_group", F.pmod(F.xxhash64(*key), F.lit(groups))).checkpoint()
    sizes = kept.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = _slots(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = Window.partitionBy("length", "_group").orderBy(*names)
    ranked = kept.withColumn("_rank", F.row_number().over(place)).join(before, ["length", "_group"])
    ranked = ranked.select(*names, (F.col("_rank") - 1 + F.col("_before")).alias("_rank"))
    lengths, ranks = slots[:, 0].copy(), slots[:, 1].copy()

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = lengths << 44 | ranks
        for batch in batches:
            rank = batch.column(len(names)).to_numpy()
            at = np.searchsorted(order, batch.column(names.index("length")).to_numpy() << 44 | rank, side="right") - 1
            columns = [*batch.columns[:-1], pa.array(slots[at, 2] + rank - slots[at, 1]), pa.array(slots[at, 3])]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    return ranked.mapInArrow(put, kept.select(*names, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema)


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and its end id, cut to ``capacity``.

    Only documents longer than that are cut; all their pieces but the first are full.
    ``definition`` is the JSON text of a ``tokenizers`` file. A NULL text counts as empty
    and leaves the end id alone. The checksum is of the ids as little-endian 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = byte_level_words(definition)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1)), strict=True):
                data = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                size = len(data) // 4
                start, end = 0, size % capacity or min(size, capacity)
                while start < size:
                    rows.append((doc, len(rows) and rows[-1][1] + 1 if start else 0, start, end - start, zlib.crc32(data[4 * start : 4 * end])))
                    start, end = end, end + capacity
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "piece", "start", "length", "ids_crc32"])

    pieces = docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece long, start long, length long, ids_crc32 long")
    return pieces.withColumn("piece", F.col("piece").cast("int"))


def pack_documents(docs: DataFrame, definition: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Every document's pieces with the sequence and the place there that they take."""
    return pack(token_pieces(docs, definition, end_id, capacity), capacity)
