"""Quality scores from gradient-boosted trees over document statistics.

Trees are grown on histograms: every statistic is cut into a few dozen bins, and a split
is chosen from the bins' sums of gradients. A fitted forest is a handful of arrays, and
numpy walks all documents of a batch down all trees level by level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.labelled import held_out, training_rows

_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:?",
    "shout": b"!",
    "quote": b"\"'()-",
    "symbol": b"#*$%&|<>@_=+/\\^~[]{}",
    "blank": b" \t\r\f\v",
    "line": b"\n",
}
_MEMBER = np.array([[b in kind for kind in _KINDS.values()] for b in range(256)], dtype=np.float64)


def statistics(texts: list[str]) -> np.ndarray:
    """One row per text: log sizes, shares of character kinds, and how often words and lines repeat."""
    rows = np.zeros((len(texts), len(_KINDS) + 6))
    for row, text in zip(rows, texts, strict=True):
        data = text.encode()
        words, lines = text.split(), text.split("\n")
        distinct = len(set(words))
        row[: len(_KINDS)] = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) @ _MEMBER / max(1, len(data))
        row[len(_KINDS) :] = (
            np.log1p(len(text)),
            np.log1p(len(words)),
            len(text) / (len(words) + 1),
            distinct / (len(words) + 1),
            np.log1p(len(words)) - np.log1p(distinct),
            1 - len(set(lines)) / len(lines),
        )
    return rows


class BoostedTrees:
    """Complete binary trees of one depth: ``feature`` and ``cut`` by inner node, ``leaf`` by end."""

    def __init__(self, base: float, feature: np.ndarray, cut: np.ndarray, leaf: np.ndarray):
        self.base, self.feature, self.cut, self.leaf = base, feature, cut, leaf

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 3, bins: int = 48, rate: float = 0.15, ridge: float = 5.0) -> BoostedTrees:
        y = np.asarray(y, dtype=np.float64)
        share = (y.sum() + 1) / (len(y) + 2)
        base, inner = float(np.log(share / (1 - share))), (1 << depth) - 1
        feature, cut, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
        if not 0 < y.sum() < len(y):
            return cls(base, feature, cut, leaf)
        edges = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in x.T]
        codes = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)])
        margin = np.full(len(y), base)
        for t in range(trees):
            p = 1 / (1 + np.exp(-margin))
            slope, weight = y - p, p * (1 - p)
            node = np.zeros(len(y), dtype=np.int64)
            for level in range(depth):
                first, best = (1 << level) - 1, np.full(1 << level, 1e-6)
                at = node - first
                for f, code in enumerate(codes):
                    flat = at * bins + code
                    g, h = (np.bincount(flat, v, bins << level).reshape(-1, bins).cumsum(1) for v in (slope, weight))
                    gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                    gain = gain[:, : len(edges[f])]
                    if not gain.shape[1]:
                        continue
                    place = gain.argmax(1)
                    top = gain[np.arange(len(gain)), place]
                    for k in np.flatnonzero(top > best):
                        best[k], feature[t, first + k], cut[t, first + k] = top[k], f, edges[f][place[k]]
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > cut[t, node])
            g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, weight))
            leaf[t] = rate * g / (h + ridge)
            margin += leaf[t, node - inner]
        return cls(base, feature, cut, leaf)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        inner = self.feature.shape[1]
        while len(x) and node[0, 0] < inner:
            node = 2 * node + 1 + (np.take_along_axis(x, self.feature[trees, node], axis=1) > self.cut[trees, node])
        return 1 / (1 + np.exp(-(self.base + self.leaf[trees, node - inner].sum(axis=1)))) if len(x) else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = 4000) -> BoostedTrees:
    """Learns from at most ``limit`` labelled documents of each class, none of them held out."""
    texts, marks = training_rows(docs, labels, "quality", limit)
    return BoostedTrees.fit(statistics(texts), np.array(marks))


def score_quality(docs: DataFrame, model: BoostedTrees, step: int = 1000) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, in place of a column so named.

    A NULL text counts as empty.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, step):
                part = batch.slice(i, step)
                scores = model.predict(statistics([t or "" for t in part.column("text").to_pylist()]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, "score"])

    plain = docs.drop("score")
    return plain.mapInArrow(score, plain.withColumn("score", F.lit(0.0)).schema)


def quality_verdicts(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; ``predicted`` is 1 from ``threshold`` on."""
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
