"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.stored import stored



def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the root is the smallest node it is connected to.

    Every round, each node points to its smallest neighbour, and pointers are followed to
    their ends. Nodes with the same end then become one, so that only edges between
    different ends are left for the next round. Each round's tables are stored.
    """
    between = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    edges = stored(edges.filter("a <> b").select(*between("a", "b")).distinct())
    roots = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")))
        while True:
            further = ends.select(F.col("node").alias("_at"), F.col("root").alias("_further"))
            moved = stored(ends.join(further, F.col("root") == F.col("_at")).select("node", F.col("root").alias("_old"), F.col("_further").alias("root")))
            ends = moved.select("node", "root")
            if not moved.filter("root <> _old").head(1):
                break
        for end in ("a", "b"):
            edges = edges.join(ends.withColumnsRenamed({"node": end, "root": "_end"}), end).drop(end).withColumnRenamed("_end", end)
        edges = stored(edges.filter("a <> b").select(*between("a", "b")).distinct())
        if roots is None:
            roots = ends
        else:
            later = ends.withColumnsRenamed({"node": "_at", "root": "_end"})
            roots = stored(roots.join(later, F.col("root") == F.col("_at"), "left").select("node", F.coalesce("_end", "root").alias("root")))
        if not edges.head(1):
            return roots
