"""A Merkle manifest of a dataset: proof that any row belongs to it, unchanged.

Each row's digest is a leaf. The leaves of a group (a language, say) form a binary tree,
the groups' roots form another, and its root stands for the whole dataset. A row's proof
is the list of digests that its own has to be hashed with to arrive at that root.

Trees are evaluated by time-forward processing. Nodes are labelled so that children come
before their parents; a node takes its children's digests from a priority queue and sends
its own to its parent. A second sweep, in reverse, sends every node's proof to its
children. Within a block of neighbouring nodes the queue is a heap. What goes to other
blocks is written to storage, and Spark's shuffle sorts it to where it is due, so no task
ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.stored import stored

#: Levels of a tree in one block, which has two to this power nodes at most.
HEIGHT = 10

#: Steps of a proof: where the other digest stands in the hashed text, then the digest.
#: An empty step hashes a node without a sibling.
BEFORE, AFTER = "<", ">"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values as text, each with its length in bytes before it, so no two rows are written alike; ``-`` is NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def sweep(digests: Sequence[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """What each node above the given ones receives from its children, by level and place; the last node comes last."""
    received: dict[tuple[int, int], list[str]] = {}
    queue: list[tuple[int, int, int, str]] = []
    for place, digest in enumerate(digests):
        heappush(queue, (1, place // 2, place, digest))
    while queue and queue[0][0] <= levels:
        level, place, _, digest = heappop(queue)
        got = received.setdefault((level, place), [])
        got.append(digest)
        if not queue or queue[0][:2] != (level, place):
            heappush(queue, (level + 1, place // 2, place, _digest("".join(got))))
    return received


def proofs(digests: Sequence[str], levels: int, proof: list[str]) -> list[list[str]]:
    """The proof of each given node, when ``proof`` is that of the node ``levels`` above them."""
    received = sweep(digests, levels)
    queue = [(-levels, 0, proof)]
    out: list[list[str]] = [[] for _ in digests]
    while queue:
        level, place, rest = heappop(queue)
        if not level:
            out[-place] = rest
            continue
        children = received[-level, -place]
        steps = [AFTER + children[1], BEFORE + children[0]] if len(children) == 2 else [""]
        for i, step in enumerate(steps):
            heappush(queue, (level + 1, 2 * place - i, [step, *rest]))
    return out


def _levels(size: int) -> int:
    """Levels that a block climbs in a tree of so many nodes."""
    return min(HEIGHT, (size - 1).bit_length())


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``_place``, counted from 0 in each ``_tree``, and ``_size``, the rows of the tree.

    Rows are sorted into ranges, and each range starts where those before it end, so a large tree is spread out.
    """
    ranges = rows.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order)
    # The position within a partition is in the lower 33 bits.
    spot = F.monotonically_increasing_id()
    placed = stored(ranges.withColumn("_spot", spot).withColumns({"_range": F.shiftright("_spot", 33), "_spot": F.col("_spot").bitwiseAND((1 << 33) - 1)}))
    tree = Window.partitionBy("_tree")
    before = F.sum("_count").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    parts = placed.groupBy("_tree", "_range").agg(F.min("_spot").alias("_first"), F.count(F.lit(1)).alias("_count"))
    parts = parts.select("_tree", "_range", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_count").over(tree).alias("_size"))
    return placed.join(parts, ["_tree", "_range"]).withColumn("_place", F.col("_spot") + F.col("_shift")).drop("_spot", "_range", "_shift")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """(_tree, _place, _size, _digest) of the nodes at the foot of every block, from the leaves up; the last ones are the roots."""

    def up(key: tuple, block: pa.Table) -> pa.Table:
        block, size = block.sort_by("_place"), block.column("_size")[0].as_py()
        found, levels = block.column("_digest").to_pylist(), _levels(size)
        top = _digest("".join(list(sweep(found, levels).values())[-1])) if levels else found[0]
        return pa.table([[key[0].as_py()], [key[1].as_py()], [-(-size >> HEIGHT)], [top]], schema=kinds)

    kinds = pa.schema([("_tree", pa.string()), ("_place", pa.int64()), ("_size", pa.int64()), ("_digest", pa.string())])
    found = [nodes.select(kinds.names)]
    while found[-1].filter("_size > 1").head(1):
        blocks = found[-1].groupBy("_tree", F.shiftright("_place", HEIGHT).alias("_block"))
        found.append(stored(blocks.applyInArrow(up, "_tree string, _place long, _size long, _digest string")))
    return found


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with ``proof`` and the other columns of ``tops``, which has a row (_tree, _place, proof, ...) for each root."""
    given = [c for c in tops.columns if c not in ("_tree", "_place", "proof")]
    for nodes in reversed(levels[:-1]):
        extra = [f"{c} string" for c in given]

        def down(block: pa.Table, top: pa.Table) -> pa.Table:
            block = block.sort_by("_place")
            found = proofs(block.column("_digest").to_pylist(), _levels(block.column("_size")[0].as_py()), top.column("proof")[0].as_py())
            columns = [block.column("_tree"), block.column("_place"), pa.array(found, pa.list_(pa.string()))]
            columns += [pa.array([top.column(c)[0].as_py()] * len(found), pa.string()) for c in given]
            return pa.table(columns, names=["_tree", "_place", "proof", *given])

        blocks = nodes.groupBy("_tree", F.shiftright("_place", HEIGHT).alias("_block"))
        schema = ", ".join(["_tree string, _place long, proof array<string>", *extra])
        tops = blocks.cogroup(tops.groupBy("_tree", F.col("_place").alias("_block"))).applyInArrow(down, schema)
    return tops


def build_manifest(docs: DataFrame, fields: Sequence[str], group: str = "lang", order: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: ``order``, the ``keep`` columns, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the digest of the ``fields``. Every two neighbours have a parent, the hash of
    both digests; a last node without a neighbour is hashed alone. ``subroot`` is what
    remains of each ``group``, whose leaves are in ascending ``order``, and ``root`` what
    remains of the subroots, in the groups' order. NULL comes first in both. Rows that
    share an ``order`` follow each other by digest. An empty table has no root.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = docs.select(name.alias("_tree"), F.col(order).alias("_order"), row_digest([F.col(c) for c in fields]).alias("_digest"), F.struct(order, *keep).alias("_row"))
    leaves = _numbered(stored(rows), "_order", "_digest")
    trees = _climb(leaves)
    groups = _numbered(trees[-1].select(F.lit("").alias("_tree"), F.col("_tree").alias("_group"), "_digest"), "_group")
    top = _climb(groups)
    start = top[-1].select("_tree", "_place", F.array().cast("array<string>").alias("proof"), F.col("_digest").alias("root"))
    tops = _descend(top, start).join(groups.select("_place", "_group", F.col("_digest").alias("subroot")), "_place")
    proved = _descend(trees, stored(tops.select(F.col("_group").alias("_tree"), F.lit(0).cast("long").alias("_place"), "proof", "subroot", "root")))
    return leaves.join(proved, ["_tree", "_place"]).select("_row.*", F.col("_digest").alias("leaf"), "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to: the manifest's, if the row is unchanged."""

    def step(digest: Column, other: Column) -> Column:
        sibling = F.substring(other, 2, 64)
        return F.sha2(F.when(other.startswith(BEFORE), F.concat(sibling, digest)).otherwise(F.concat(digest, sibling)).cast("binary"), 256)

    return F.aggregate(proof, leaf, step)


def siblings_digest(proof: Column) -> Column:
    """One digest of all the digests in a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.substring(s, 2, 64)), "").cast("binary"), 256)
