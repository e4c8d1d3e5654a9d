"""Jaccard join of documents on their word n-grams by chosen paths.

Sets are embedded into tokens (place, smallest hash under that place's permutation), so two
sets share a token with their Jaccard similarity. Each run walks every set down a tree: a
node picks one place at random, and sets part by their token there. Nodes are split until
few sets are left, which are then compared by brute force; the whole walk is repeated with
new choices until a similar pair is missed with a probability below the target. Sets whose
nodes stay crowded are only compared further down, where a pair is more often apart, so
they walk more often.

What is found only groups sets that may be similar. Inside a group every pair is then
judged exactly, so links and their numbers do not depend on chance twice. Sets that all
differ little from what most of a large group shares are surely similar to each other, and
are only counted; all other pairs are compared in blocks.
Texts with equal sets count as one until the end, and no list of pairs is ever written.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.columns import free_name
from larder.llm.components import components
from larder.llm.word_hashes import run_hashes, word_hashes
from larder.llm.stored import stored

#: Tokens of a set's embedding, and the tree levels at which a node may be small enough.
PLACES = 64
LEVELS = (2, 3, 4, 5, 6)

#: Sets compared at once, at most.
SMALL, BLOCK = 64, 512


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted set of n-gram hashes; a shorter text is one n-gram, a text without words has none."""
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def _grams(texts: pa.ChunkedArray, size: int) -> list[np.ndarray]:
    words, starts = word_hashes(texts.combine_chunks())
    return [shingles(words[a:b], size) for a, b in zip(starts[:-1], starts[1:], strict=True)]


def _factors(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)


def _embed(size: int):
    """(row, doc_id, set id, tokens) of each text; the set id is NULL without words."""
    factors = _factors(PLACES, 11)

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                words, starts = word_hashes(part.column(2))
                sets = [shingles(words[a:b], size) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                ids = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if len(s) else None for s in sets]
                full = [s for s in sets if len(s)]
                tokens = np.zeros((len(full), PLACES), dtype=np.uint32)
                if full:
                    every, at = _mix(np.concatenate(full)), np.cumsum([0, *map(len, full[:-1])])
                    for k, factor in enumerate(factors):
                        tokens[:, k] = np.minimum.reduceat(every * factor >> np.uint64(32), at)
                rows = iter(tokens)
                packed = [None if x is None else next(rows).tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["_row", "doc_id", "_set", "_tokens"])

    return embed


def _runs(level: int, threshold: float, missed: float) -> int:
    """Runs after which a pair at the threshold has stayed together down to ``level`` in none with a chance of ``missed`` at most.

    The share of a pair's places that agree varies around its similarity.
    """
    same = np.arange(PLACES + 1)
    chance = np.array([math.comb(PLACES, k) * threshold**k * (1 - threshold) ** (PLACES - k) for k in same.tolist()])
    if missed <= chance[0]:
        raise ValueError("No number of runs finds that share of the similar pairs.")
    parted, runs = 1 - (same / PLACES) ** level, 1
    while chance @ parted**runs > missed:
        runs += 1
    return runs


def _walk(seeds: np.ndarray):
    """The nodes that each set passes, one row per run."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint32).reshape(-1, PLACES)
            for seed in seeds:
                node, passed = np.full(len(tokens), seed), []
                for level in range(1, max(LEVELS) + 1):
                    place = (_mix(node) >> np.uint64(40)) % np.uint64(PLACES)
                    token = tokens[np.arange(len(tokens)), place.astype(np.int64)]
                    node = _mix(node * np.uint64(31) + (place << np.uint64(32) | token))
                    if level in LEVELS:
                        passed.append(pa.array(node.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0), *passed], ["_set", *(f"_n{k}" for k in LEVELS)])

    return walk


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with the same first column, of a partition sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)] if len(keys) else [0]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[0].column(0)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _forest(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected to."""
    label = np.arange(len(links))
    near = links | np.eye(len(links), dtype=bool)
    while True:
        new = np.where(near, label, len(links)).min(axis=1)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _likely(least: float):
    """Edges that join the sets of a small node whose tokens agree often enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[np.ndarray] = []
        for group in _groups(batches):
            sets = group.column(1).to_numpy()
            tokens = np.frombuffer(b"".join(group.column(2).to_pylist()), dtype=np.uint32).reshape(-1, PLACES)
            root = _forest((tokens[:, None] == tokens[None]).mean(axis=2) >= least)
            moved = root != np.arange(len(root))
            out.append(np.stack((sets[root[moved]], sets[moved])))
        a, b = np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return compare


def _shared(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets."""
    found, codes = np.unique(np.concatenate([*one, *other]), return_inverse=True)
    rows = np.repeat(np.arange(len(one) + len(other)), [len(s) for s in [*one, *other]])
    order = np.argsort(codes, kind="stable")
    rows, codes = rows[order], codes[order]
    counts = np.zeros((len(one), len(other)), dtype=np.float32)
    for first in range(0, len(found), 4096):
        a, b = np.searchsorted(codes, (first, first + 4096))
        held = np.zeros((len(one) + len(other), 4096), dtype=np.float32)
        held[rows[a:b], codes[a:b] - first] = 1
        counts += held[: len(one)] @ held[len(one) :].T
    return counts


def _exact(size: int, threshold: float):
    """Per set of a block pair: how many documents it links to there, and an edge to the first set it is connected to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            sets, copies, side = (group.column(k).to_numpy() for k in (1, 2, 3))
            grams = _grams(group.column(4), size)
            sizes = np.array([len(g) for g in grams], dtype=np.float64)
            left = np.flatnonzero(side == 0)
            right = np.flatnonzero(side == 1) if side.any() else left
            if not len(left) or not len(right):
                continue
            both = _shared([grams[i] for i in left], [grams[i] for i in right])
            # Similar means both >= threshold * union; the small allowance is for rounding.
            near = both >= threshold * (sizes[left][:, None] + sizes[right] - both) - 1e-6
            links = np.zeros((len(sets), len(sets)), dtype=bool)
            links[np.ix_(left, right)] = near
            links |= links.T
            np.fill_diagonal(links, False)
            some = links.any(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (sets, sets[_forest(links)], links @ copies)], ["a", "b", "links"])

    return compare


def _centre(size: int):
    """The n-grams that more than half of a group's texts hold."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            grams, held = np.unique(np.concatenate(_grams(group.column(1), size)), return_counts=True)
            centre = grams[2 * held > group.num_rows]
            yield pa.RecordBatch.from_arrays([pa.array([group.column(0)[0].as_py()], pa.int64()), pa.array([centre.tobytes()], pa.binary())], ["root", "_centre"])

    return find


def _close(size: int, threshold: float):
    """The sets so close to their group's centre that any two of them are similar.

    Two sets that lack x and y n-grams of a centre of n, and hold v and w others, share at
    least n - x - y of at most n + v + w.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            centre = np.frombuffer(next((c for c in group.column(3).to_pylist() if c is not None), b""), dtype=np.uint64)
            group = group.filter(group.column(3).is_null())
            if not len(centre) or not group.num_rows:
                continue
            grams = _grams(group.column(2), size)
            shared = np.array([np.isin(g, centre, assume_unique=True).sum() for g in grams])
            apart = len(centre) - shared + threshold * (np.array([len(g) for g in grams]) - shared)
            yield pa.RecordBatch.from_arrays([group.column(1).combine_chunks().filter(pa.array(2 * apart <= (1 - threshold) * len(centre)))], ["_set"])

    return choose


def _surely_similar(members: DataFrame, size: int, threshold: float) -> DataFrame:
    """(_set) of the ``members`` of large groups that are all similar to each other, in each group."""
    large = members.filter("_blocks > 1")
    part = F.xxhash64("root", "_block").alias("_part")
    first = large.filter("_block = 0").select("root", "text").repartition("root").sortWithinPartitions("root")
    centres = first.mapInArrow(_centre(size), "root long, _centre binary").join(large.select("root", "_block").distinct(), "root")
    centres = centres.select(part, F.lit(None).cast("long").alias("_set"), F.lit(None).cast("string").alias("text"), "_centre")
    texts = large.select(part, "_set", "text", F.lit(None).cast("binary").alias("_centre"))
    return texts.unionByName(centres).repartition("_part").sortWithinPartitions("_part").mapInArrow(_close(size, threshold), "_set long")


def similar_documents(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """(doc_id, class_id, n_links, row_key) for each row of ``docs``.

    ``n_links`` counts the other rows whose sets of ``size``-word n-grams have a Jaccard
    similarity of ``threshold`` or more, copies included; ``class_id`` is the smallest id
    among all rows reached over such links. A text without words, or NULL, is similar to
    none. NULL ids count as rows but never name a class unless alone. ``row_key`` is a hash
    of id and text. ``recall`` is the least chance to find a pair right at the threshold,
    however many other sets share its nodes.
    """
    # A pair is missed if it is parted early in all first runs, or before the last level in all runs: half of the misses for each.
    first, every = (_runs(level, threshold, (1 - recall) / 2) for level in (LEVELS[1], LEVELS[-1]))
    seeds = _factors(every, 23)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    rows = stored(texts.mapInArrow(_embed(size), "_row long, doc_id long, _set long, _tokens binary"))
    named = rows.filter("_set is not null")
    sets = named.groupBy("_set").agg(F.count(F.lit(1)).alias("_copies"), F.min("doc_id").alias("_first"), F.min("_row").alias("_sample"))
    tokens = named.groupBy("_set").agg(F.first("_tokens").alias("_tokens"))

    kinds = "_set long, " + ", ".join(f"_n{k} long" for k in LEVELS)
    active = tokens.mapInArrow(_walk(seeds[:first]), kinds)
    small, large = [], None
    for level in LEVELS:
        node = f"_n{level}"
        crowded = active.groupBy(node).agg(F.count(F.lit(1)).alias("_size")).filter("_size > 1")
        split = stored(active.join(crowded, node))
        small.append(split.filter(F.col("_size") <= SMALL).select(F.col(node).alias("_node"), "_set"))
        large = split.filter(F.col("_size") > SMALL)
        active = large.drop("_size", node)
        if level == LEVELS[1]:
            crowded_sets = tokens.join(active.select("_set").distinct(), "_set", "left_semi")
            active = active.unionByName(crowded_sets.mapInArrow(_walk(seeds[first:]), kinds).select(active.columns))
    leaves = small[0]
    for more in small[1:]:
        leaves = leaves.unionByName(more)
    compared = leaves.join(tokens, "_set").select("_node", "_set", "_tokens").repartition("_node").sortWithinPartitions("_node")
    maybe = compared.mapInArrow(_likely(threshold - 0.25), "a long, b long")
    # Sets still together at the last level agree in all tokens on the way: one group, compared in blocks below.
    last = f"_n{LEVELS[-1]}"
    crowds = large.groupBy(last).agg(F.min("_set").alias("a"))
    groups = components(maybe.unionByName(large.join(crowds, last).select("a", F.col("_set").alias("b"))))

    sizes = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_blocks"))
    grouped = groups.join(sizes, "root").join(sets, groups["node"] == sets["_set"])
    grouped = grouped.select("root", "_set", "_copies", "_sample", "_blocks", F.pmod(F.xxhash64("_set"), F.col("_blocks")).cast("int").alias("_block"))
    chosen = texts.select(F.col("row_key").alias("_sample"), "text").join(grouped.select("_sample").distinct(), "_sample").dropDuplicates(["_sample"])
    members = stored(grouped.join(chosen, "_sample").drop("_sample"))
    close = stored(_surely_similar(members, size, threshold)).withColumn("_close", F.lit(True))
    members = members.drop("_blocks", "_block").join(close, "_set", "left").withColumn("_close", F.col("_close").isNotNull())

    # Close sets are numbered in blocks after the others, and meet only those.
    blocks = lambda which: F.ceil(F.count_if(which) / BLOCK).cast("int")
    dealt = members.groupBy("root").agg(blocks(~F.col("_close")).alias("_others"), blocks(F.col("_close")).alias("_closes"))
    place = lambda count: F.pmod(F.xxhash64("_set"), F.greatest(count, F.lit(1))).cast("int")
    placed = members.join(dealt, "root").filter("_others > 0")
    placed = placed.withColumn("_block", F.when(F.col("_close"), F.col("_others") + place("_closes")).otherwise(place("_others")))
    met = F.col("_others") + F.when(F.col("_close"), 0).otherwise(F.col("_closes"))
    placed = placed.select("root", "_set", "_copies", "text", "_block", F.explode(F.sequence(F.lit(0), met - 1)).alias("_other"))
    pair = F.xxhash64("root", F.least("_block", "_other"), F.greatest("_block", "_other"))
    paired = placed.select(pair.alias("_pair"), "_set", "_copies", (F.col("_block") > F.col("_other")).cast("int").alias("_side"), "text")
    compared = paired.repartition("_pair").sortWithinPartitions("_pair").mapInArrow(_exact(size, threshold), "a long, b long, links long")
    counted = members.filter("_close").select("root", "_set", "_copies")
    totals = counted.groupBy("root").agg(F.min("_set").alias("b"), F.sum("_copies").alias("_all"))
    counted = counted.join(totals, "root").select(F.col("_set").alias("a"), "b", (F.col("_all") - F.col("_copies")).alias("links"))
    linked = stored(compared.unionByName(counted))

    degree = linked.groupBy(F.col("a").alias("_set")).agg(F.sum("links").alias("_links"))
    roots = components(linked).withColumnsRenamed({"node": "_set"})
    found = sets.join(degree, "_set", "left").join(roots, "_set", "left").withColumn("root", F.coalesce("root", "_set"))
    classes = found.groupBy("root").agg(F.min("_first").alias("class_id"))
    found = found.join(classes, "root").select("_set", "class_id", (F.coalesce("_links", F.lit(0)) + F.col("_copies") - 1).alias("n_links"))
    joined = rows.select("_row", "doc_id", "_set").join(found, "_set", "left")
    alone = F.col("_set").isNull()
    return joined.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.col("_row").alias("row_key"))


def keep_one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one row of each class of similar documents, the one with the smallest id.

    Texts without words stay, but equal rows are kept once.
    """
    found = similar_documents(docs, **settings)
    lone = F.when(F.col("class_id").isNull() | (F.col("n_links") == 0), F.col("row_key"))
    best = found.groupBy("class_id", lone.alias("_lone")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("_best"))
    row = free_name(docs, "_row")
    keys = best.select(F.col("_best.row_key").alias(row)).distinct()
    return docs.withColumn(row, F.xxhash64("doc_id", "text")).join(keys, row).dropDuplicates([row]).drop(row)
