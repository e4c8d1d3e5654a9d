"""Removal of long passages that an earlier document already holds, by prefix-partitioned suffix trees.

A passage of ``width`` words or more that stands in two documents is an internal node of
the corpus's suffix tree at least that deep. The tree is never built whole:

1. Of the 8-word prefixes of the suffixes in each ``width`` words, the one with the smallest
   hash stands for them. Equal passages choose equal prefixes, so only suffixes whose prefix
   occurs in several documents go on; they are a small part of a corpus.
2. Those suffixes are parted by that prefix. Neighbouring suffixes mostly share it, so they
   travel as one segment of words. Equal segments are merged before they are moved, with the
   smallest id among their documents.
3. Each task takes as many prefixes at a time as fit in memory and builds their subtree. Every
   deep node names the first document among its leaves.
4. Where too many different segments share a prefix, it is lengthened to ``width`` words. All
   suffixes of such a group lie in one node, whose first document is an aggregate.

Exact copies are set aside before, as all their suffixes are repeats. Words are compared by
64-bit hashes, each word by its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.stored import stored
from larder.llm.text_stats import words_of
from larder.llm.word_hashes import run_hashes, word_hashes
from larder.sources.lakehouse import use_checkpoint_dir

PREFIX = 8

#: Suffixes in a segment at most, segments in a subtree about, and segments from which a prefix is lengthened.
LONGEST, SUBTREE, CROWDED = 64, 10_000, 20_000


def _standing(words: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` neighbouring words, the smallest hash of a prefix among them."""
    least, size, span = run_hashes(words, PREFIX), 1, width - PREFIX + 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[: len(least) - span + size], least[span - size :])


def _prefixes(width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts = word_hashes(batch.column(2))
            found = []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                own = np.unique(_standing(words[a:b], width)) if b - a >= width else words[:0]
                found.append((b - a, hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest(), own.view(np.int64)))
            columns = list(zip(*found, strict=True)) or [[], [], []]
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, columns, kinds)], ["_row", "doc_id", "n_words", "_words", "_prefixes"])

    return find


def _segments(width: int):
    """Stretches of suffixes with the same standing prefix: where the first starts, and the words of all down to ``width``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts = word_hashes(batch.column(2))
            for i in range(batch.num_rows):
                own = words[starts[i] : starts[i + 1]]
                standing = _standing(own, width)
                cuts = np.flatnonzero(standing[1:] != standing[:-1]) + 1
                at = np.unique(np.concatenate([np.arange(a, b, LONGEST) for a, b in zip([0, *cuts], [*cuts, len(standing)], strict=True)]))
                ends = np.append(at[1:], len(standing))
                real = np.isin(standing[at], batch.column(3)[i].values.to_numpy().view(np.uint64))
                at, ends = at[real], ends[real]
                parts = [own[a : b + width - 1].tobytes() for a, b in zip(at.tolist(), ends.tolist(), strict=True)]
                names = [hashlib.blake2b(p, digest_size=16).digest() for p in parts]
                same = lambda c, n=len(at): pa.array([batch.column(c)[i].as_py()] * n, pa.int64())
                columns = [same(0), same(1), pa.array(standing[at].view(np.int64)), pa.array(at.astype(np.int32)), pa.array(names, pa.binary()), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["_row", "doc_id", "_prefix", "_start", "_segment", "_words"])

    return find


def deep_nodes(segments: list[np.ndarray], width: int) -> np.ndarray:
    """The suffix tree's node at depth ``width`` above each suffix of the segments that is so long, in tree order.

    Suffixes are sorted by their first 1, 2, 4, ... words, each time from the order before; those that agree in
    ``width`` words lie side by side and get the same number.
    """
    words = np.concatenate(segments)
    sizes = np.array([len(s) for s in segments])
    part = np.unique(words, return_inverse=True)[1].astype(np.int64)
    size = 1
    while size < width:
        step = min(size, width - size)
        # The first `size` words from here and from `step` on make `size + step` words.
        part = np.unique(part[:-step] * (part.max() + 1) + part[step:], return_inverse=True)[1].astype(np.int64)
        size += step
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))
    return part[left[: len(part)] >= width]


def _subtrees(width: int):
    """For each segment, the first document that holds each of its suffixes down to ``width`` words."""

    def grow(table: pa.Table) -> pa.RecordBatch:
        segments = [np.frombuffer(w, dtype=np.uint64) for w in table.column(2).to_pylist()]
        counts = np.array([len(s) - width + 1 for s in segments])
        node = deep_nodes(segments, width)
        first = np.full(node.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, node, np.repeat(table.column(3).to_numpy(), counts))
        ends = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
        return pa.RecordBatch.from_arrays([table.column(1).combine_chunks(), pa.ListArray.from_arrays(ends, pa.array(first[node]))], ["_segment", "_firsts"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            more = pa.Table.from_batches([batch])
            held = more if held is None else pa.concat_tables([held, more])
            if held.num_rows >= SUBTREE:
                prefixes = held.column(0).to_numpy()
                whole = int(np.argmax(prefixes == prefixes[-1]))
                if whole:
                    yield grow(held.slice(0, whole))
                    held = held.slice(whole)
        if held is not None and held.num_rows:
            yield grow(held)

    return build


def _paths(width: int):
    """The single suffixes of segments, each with a digest of its first ``width`` words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                rows = []
                for name, words, first in zip(*(batch.column(c).slice(i, 500).to_pylist() for c in (1, 2, 3)), strict=True):
                    rows += [(name, k, hashlib.blake2b(words[8 * k : 8 * (k + width)], digest_size=16).digest(), first) for k in range(len(words) // 8 - width + 1)]
                kinds = (pa.binary(), pa.int32(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["_segment", "_at", "_path", "_first"])

    return find


def _first_holders(segments: DataFrame, width: int) -> DataFrame:
    """(_segment, _firsts): for each suffix of a segment, the smallest id of a document that holds its first ``width`` words."""
    leaves = stored(segments.groupBy("_prefix", "_segment", "_words").agg(F.min("doc_id").alias("_first")))
    crowded = leaves.groupBy("_prefix").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > CROWDED).select("_prefix")
    usual = leaves.join(crowded, "_prefix", "left_anti").repartition("_prefix").sortWithinPartitions("_prefix")
    found = usual.mapInArrow(_subtrees(width), "_segment binary, _firsts array<long>")

    paths = leaves.join(crowded, "_prefix", "left_semi").mapInArrow(_paths(width), "_segment binary, _at int, _path binary, _first long")
    nodes = paths.groupBy("_path").agg(F.min("_first").alias("_least"))
    ordered = F.sort_array(F.collect_list(F.struct("_at", "_least")))
    return found.unionByName(paths.join(nodes, "_path").groupBy("_segment").agg(ordered["_least"].alias("_firsts")))


def _cut(text: str, starts: list[int], width: int) -> tuple[str, int]:
    """The text without the words of these windows, and how many those are. White space before kept words stays."""
    import re

    spans = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    covered = np.zeros(len(spans) + 1, dtype=np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, np.array(starts) + width, -1)
    gone = covered.cumsum()[:-1] > 0
    kept, last = [], 0
    for (_, end), out in zip(spans, gone.tolist(), strict=True):
        if not out:
            kept.append(text[last:end])
        last = end
    return "".join(kept) + text[last:], int(gone.sum())


def drop_repeats(docs: DataFrame, width: int = 50, counts: bool = True) -> DataFrame:
    """``docs`` with ``text`` rid of repeated passages, and ``n_words`` and ``n_removed`` (before and cut).

    A word goes if it lies in ``width`` neighbouring words that also stand, in this order,
    in a document with a smaller ``doc_id``; all texts are judged as they came in. Rows that
    share an id do not count as earlier than each other, and a row without an id neither
    loses words nor makes others lose them. A NULL text stays NULL and has no words.
    Columns called ``n_words`` and ``n_removed`` are replaced; without ``counts``, all
    columns stay and none are added.
    """
    use_checkpoint_dir(docs.sparkSession)
    added = ["n_words", "n_removed"] if counts else []
    names = [c for c in docs.columns if c not in added]
    # The caller's columns travel in one struct, where their names cannot meet those used here.
    rows = docs.select(F.struct(*names).alias("_document"), F.xxhash64("doc_id", "text").alias("_row"))
    texts = rows.select("_row", "_document.doc_id", "_document.text")
    found = texts.mapInArrow(_prefixes(width), "_row long, doc_id long, n_words long, _words binary, _prefixes array<long>").checkpoint()

    long = found.filter(F.col("doc_id").isNotNull() & (F.col("n_words") >= width))
    first = long.groupBy("_words").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).filter("_first < _last").drop("_last")
    known = long.select("_row", "doc_id", "_words").join(first, "_words").filter("doc_id > _first").select("_row").distinct()
    single = long.join(known, "_row", "left_anti").select("_row", "doc_id", F.explode("_prefixes").alias("_prefix"))
    shared = single.groupBy("_prefix").agg(F.min("doc_id").alias("_a"), F.max("doc_id").alias("_b")).filter("_a < _b").select("_prefix")
    wanted = single.join(shared, "_prefix").groupBy("_row").agg(F.collect_set("_prefix").alias("_shared"))

    candidates = texts.join(wanted, "_row").select("_row", "doc_id", "text", "_shared")
    segments = stored(candidates.mapInArrow(_segments(width), "_row long, doc_id long, _prefix long, _start int, _segment binary, _words binary"))
    held = segments.select("_row", "doc_id", "_start", "_segment").join(_first_holders(segments, width), "_segment").filter(F.array_min("_firsts") < F.col("doc_id"))
    starts = F.array_compact(F.transform("_firsts", lambda x, k: F.when(x < F.col("doc_id"), F.col("_start") + k)))
    later = held.select("_row", starts.alias("_starts")).groupBy("_row").agg(F.flatten(F.collect_set("_starts")).alias("_starts"))
    marks = later.unionByName(known.select("_row", F.lit(None).cast("array<int>").alias("_starts"))).withColumn("_marked", F.lit(True))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, at = batch.column(0).flatten(), names.index("text")
            texts_, sizes, gone = columns[at].to_pylist(), [], []
            words = np.diff(word_hashes(columns[at])[1]).tolist()
            for i, (text, marked, starts) in enumerate(zip(texts_, batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                removed = 0
                if starts:
                    texts_[i], removed = _cut(text, starts, width)
                elif marked:
                    texts_[i], removed = "", words[i]
                sizes.append(words[i])
                gone.append(removed)
            columns[at] = pa.array(texts_, pa.string())
            columns += [pa.array(sizes, pa.int64()), pa.array(gone, pa.int64())][: len(added)]
            yield pa.RecordBatch.from_arrays(columns, [*names, *added])

    out = docs.select(*names, *(F.lit(0).cast("long").alias(c) for c in added)).schema
    return rows.join(marks, "_row", "left").select("_document", "_marked", "_starts").mapInArrow(cut, out)


def repeat_digests(docs: DataFrame, width: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256): the digest is of the words left, joined by one space."""
    kept = F.array_join(words_of(F.coalesce("text", F.lit(""))), " ")
    return drop_repeats(docs.select("doc_id", "text"), width).select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
