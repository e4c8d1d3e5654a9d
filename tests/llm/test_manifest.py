"""The manifest's trees and proofs against a plain evaluation level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from larder.llm import manifest

FIELDS = ["doc_id", "source", "lang", "score", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def written(value):
    text = None if value is None else str(value)
    return "-" if text is None else f"{len(text.encode())}:{text}"


def tree(nodes):
    """The root, and for each node its siblings from the lowest level up."""
    owners, found = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for i, own in enumerate(owners):
            other = i ^ 1
            for leaf in own if other < len(nodes) else []:
                found[leaf].append(nodes[other])
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        owners = [sum(owners[i : i + 2], []) for i in range(0, len(owners), 2)]
    return nodes[0], found


@pytest.mark.parametrize("height", [1, 2, 10])
def test_manifest_equals_plain_trees(spark, odd_docs, no_docs, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    docs = odd_docs.unionByName(odd_docs.withColumns({"doc_id": F.lit(7).cast("long"), "lang": F.lit("ünï"), "text": F.lit("one")}).limit(1))
    rows, groups = docs.collect(), {}
    for r in rows:
        groups.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, digest("".join(written(r[c]) for c in FIELDS))))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: tree([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    wanted = sorted(
        (doc if known else -1, leaf, trees[name][0], root, digest("".join(siblings + above[at])))
        for at, name in enumerate(names)
        for (known, doc, leaf), siblings in zip(sorted(groups[name]), trees[name][1], strict=True)
    )
    # A changed row leads to another root.
    built = manifest.build_manifest(docs.withColumn("now", F.when(F.col("doc_id") == 8, "changed").otherwise(manifest.row_digest([F.col(c) for c in FIELDS]))), FIELDS, keep=["now"])
    out = built.select("*", manifest.siblings_digest(F.col("proof")).alias("others"), manifest.folded(F.col("now"), F.col("proof")).alias("folded")).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, r.others) for r in out) == wanted
    assert {r.doc_id for r in out if r.folded != root} == {8}
    assert manifest.build_manifest(no_docs, FIELDS).count() == 0


def test_large_trees_are_spread_over_blocks(spark):
    docs = spark.range(5001).selectExpr("id * 3 AS doc_id", "IF(id % 5 = 0, 'b', 'a') AS lang", "string(id) AS text")
    out = manifest.build_manifest(docs.repartition(7), ["text"], keep=["lang"]).collect()
    groups = {name: sorted((r.doc_id, r.leaf) for r in out if r.lang == name) for name in "ab"}
    roots = [tree([leaf for _, leaf in groups[name]])[0] for name in "ab"]
    assert {(r.lang, r.subroot) for r in out} == set(zip("ab", roots, strict=True))
    assert {r.root for r in out} == {digest("".join(roots))}
