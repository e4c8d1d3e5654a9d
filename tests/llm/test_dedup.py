"""Near duplicates, repeated passages and fingerprints against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from larder.llm import components as components_module
from larder.llm import fingerprints, jaccard_join, substring_dedup
from larder.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text):
    words = WORD.findall(text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_and_classes_equal_brute_force(odd_docs, no_docs):
    rows = odd_docs.collect()
    sets = [grams(r.text) for r in rows]
    near = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    wanted = Counter()
    for i, row in enumerate(rows):
        reached, queue = {i}, [i]
        while queue:
            for j in set(near[queue.pop()]) - reached:
                reached.add(j)
                queue.append(j)
        ids = [rows[j].doc_id for j in reached if rows[j].doc_id is not None]
        wanted[row.doc_id, min(ids, default=None), len(near[i])] += 1
    assert Counter(tuple(r)[:3] for r in jaccard_join.similar_documents(odd_docs).collect()) == wanted
    assert jaccard_join.similar_documents(no_docs).count() == 0
    kept = jaccard_join.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(x for x in ids if x is not None) == [0, *range(3, 13)] and ids.count(None) == 1


def test_a_large_group_is_compared_in_blocks(spark):
    base = [f"w{i}" for i in range(200)]
    rows = [(n, " ".join([*base[: n % 190], f"new{n}", *base[n % 190 + 1 :]])) for n in range(1300)]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 1299)}


def edited(count, most):
    """Made-up texts: one text with up to ``most`` words changed, so that some pairs are similar and some are not."""
    pick, rows = random.Random(3), []
    for n in range(count):
        words = [f"w{i}" for i in range(150)]
        for k in pick.sample(range(150), pick.randint(1, most)):
            words[k] = f"new{n}"
        rows.append((n, " ".join(words)))
    return rows


def test_blocks_of_a_large_group_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    rows = edited(120, 5)
    rows += [(200 + n, text) for n, text in rows[:20]]
    sets = [grams(text) for _, text in rows]
    links = {rows[i][0]: sum(j != i and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    assert len(set(links.values())) > 20
    assert {r.doc_id: r.n_links for r in jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == links


def test_sets_close_to_a_centre_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    linked, stored = [], jaccard_join.stored

    def watched(df):
        out = stored(df)
        linked.extend([out.count()] if "links" in out.columns else [])
        return out

    monkeypatch.setattr(jaccard_join, "stored", watched)
    found = jaccard_join.similar_documents(spark.createDataFrame(edited(120, 1), "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 119)}
    assert linked == [120]


def test_pairs_in_crowded_nodes_are_found(spark, monkeypatch):
    # Nodes count as crowded from two sets on, so that few texts do for a case that else takes thousands.
    monkeypatch.setattr(jaccard_join, "SMALL", 1)
    # Made-up texts: the two of a pair share 40 of 50 runs of five words.
    rows = [(2 * n + k, " ".join(f"w{n}x{i if i < 44 else i + 9 * k}" for i in range(49))) for n in range(3000) for k in (0, 1)]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), recall=0.999)
    assert found.filter("n_links = 0").count() <= 2 * 3


def test_components_of_a_long_chain(spark):
    edges = spark.range(30).selectExpr("(id * 7) % 31 AS a", "((id + 1) * 7) % 31 AS b")
    assert {r.root for r in components(edges).collect()} == {0}


def test_components_of_scattered_edges(spark):
    pick = random.Random(4)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)]
    root = list(range(300))
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    wanted = {(x, root[x]) for a, b in edges if a != b for x in (a, b)}
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_settled_edges_are_not_read_again(spark, monkeypatch):
    kept, stored = [], components_module.stored

    def watched(df):
        out = stored(df)
        kept.extend([out.count()] if out.columns == ["a", "b"] else [])
        return out

    monkeypatch.setattr(components_module, "stored", watched)
    edges = spark.range(40).selectExpr("id AS a").crossJoin(spark.range(40).selectExpr("id AS b"))
    assert {r.root for r in components(edges).collect()} == {0}
    assert kept == [40 * 39 // 2, 0]


def test_deep_nodes_of_a_suffix_tree():
    pick = random.Random(8)
    # Few different words, so that suffixes agree often and at every depth.
    segments = [np.array([pick.randrange(2) for _ in range(pick.randrange(7, 40))], dtype=np.uint64) for _ in range(60)]
    suffixes = [tuple(s[i : i + 7].tolist()) for s in segments for i in range(len(s) - 6)]
    nodes = substring_dedup.deep_nodes(segments, 7).tolist()
    assert len(nodes) == len(suffixes) and len(set(zip(nodes, suffixes, strict=True))) == len(set(nodes)) == len(set(suffixes))
    assert [s for _, s in sorted(zip(nodes, suffixes, strict=True))] == sorted(suffixes)


@pytest.mark.parametrize("crowded", [substring_dedup.CROWDED, 1])
def test_repeated_passages_equal_brute_force(spark, odd_docs, no_docs, monkeypatch, crowded):
    # With a low limit, every prefix is lengthened, as else only very common ones are.
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    # Made-up texts that repeat themselves, so that a standing prefix occurs many times in a row.
    drone = [(100 + n, " ".join(["la"] * (70 + 90 * n) + [f"end{n}"] + ["do re mi fa so la ti"] * 20), None, None, None, None) for n in range(3)]
    odd_docs = odd_docs.unionByName(spark.createDataFrame(drone, odd_docs.schema))
    rows, first, wanted = odd_docs.collect(), {}, Counter()
    words = [WORD.findall(r.text or "") for r in rows]
    for row, own in zip(rows, words, strict=True):
        for i in range(len(own) - 49 if row.doc_id is not None else 0):
            key = tuple(own[i : i + 50])
            first[key] = min(first.get(key, row.doc_id), row.doc_id)
    for row, own in zip(rows, words, strict=True):
        gone = set()
        for i in range(len(own) - 49 if row.doc_id is not None else 0):
            if first[tuple(own[i : i + 50])] < row.doc_id:
                gone.update(range(i, i + 50))
        left = " ".join(w for i, w in enumerate(own) if i not in gone)
        wanted[row.doc_id, len(own), len(gone), hashlib.sha256(left.encode()).hexdigest()] += 1
    assert Counter(tuple(r) for r in substring_dedup.repeat_digests(odd_docs).collect()) == wanted
    assert sum(n for _, _, n, _ in wanted) > 150
    assert substring_dedup.drop_repeats(no_docs).count() == 0
    assert Counter(substring_dedup.drop_repeats(odd_docs).columns) == Counter([*odd_docs.columns, "n_removed"])
    clashing = odd_docs.withColumnsRenamed({"lang": "_row", "source": "_starts"})
    kept = substring_dedup.drop_repeats(clashing, counts=False)
    assert kept.columns == clashing.columns
    own = lambda df: Counter(tuple(r) for r in df.drop("text").collect())
    assert own(kept) == own(clashing)


def test_fingerprints_meet_the_winnowing_guarantee(odd_docs, no_docs):
    rows = {(r.doc_id, r.text): r for r in fingerprints.with_next(odd_docs).selectExpr("doc_id", "text", "kept", "next_text").collect()}
    hashes = lambda kept: {(x & 0xFFFFFFFFFFFFFFFF) >> 26 for x in kept}
    assert hashes(rows[3, [t for d, t in rows if d == 3][0]].kept) & hashes(rows[4, [t for d, t in rows if d == 4][0]].kept)
    for (_, text), row in rows.items():
        at = [fingerprints.PLACES - (x & fingerprints.PLACES) for x in row.kept]
        n = len(WORD.findall(text))
        assert at == sorted(at) and (bool(at) == bool(n)) and all(b - a <= fingerprints.WINDOW for a, b in zip(at, at[1:], strict=False))
    order = sorted(((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in odd_docs.collect()), reverse=True)
    for (doc, text), after in zip(order, [*order[1:], order[0]], strict=True):
        if [d for d, _ in order].count(doc) == 1:
            assert rows[doc, text].next_text == after[1]
    same = fingerprints.compare_edited(odd_docs).filter("doc_id in (0, 1)").select("fingerprint").distinct().count()
    assert same == 1 and fingerprints.compare_edited(no_docs).count() == 0


def test_next_document_across_distant_blocks(spark):
    ids = [0, 5, 1023, 1024, 5000, 2_000_000, 2_000_001, 3_000_000_000, 3_000_001_024]
    found = fingerprints.with_next(spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string"))
    assert {r.doc_id: r.next_text for r in found.collect()} == {i: f"text {j}" for i, j in zip(ids, [ids[-1], *ids[:-1]], strict=True)}
