"""Toxicity scores from a linear classifier over character n-grams.

Every n-gram that a text holds counts once, scaled by the naive Bayes log-ratio of its
frequency in toxic and in other texts; logistic regression then weighs the scaled
features. The weights become one table indexed by n-gram hash, so scoring a text is a few
numpy passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.labelled import held_out, training_rows

SIZES = (4, 6, 8)
BITS = 22


def grams(text: str) -> np.ndarray:
    """Hashes of the text's character n-grams (over lower-cased UTF-8 bytes, padded by a space)."""
    data = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8).astype(np.uint32)
    rolled, out = data, []
    for size in range(2, max(SIZES) + 1):
        rolled = rolled[:-1] * np.uint32(0x01000193) ^ data[size - 1 :]
        if size in SIZES:
            out.append((rolled * np.uint32(0x9E3779B1) + np.uint32(size * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(32 - BITS))
        if not len(rolled):
            break
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


class ToxicityModel:
    """``weights`` by n-gram hash, most of them zero, and a bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def fit(cls, texts: list[str], marks: list[int], least_texts: int = 4, least_ratio: float = 1.5, penalty: float = 1e-4, steps: int = 300, block: int = 250) -> ToxicityModel:
        """Features in fewer than ``least_texts`` texts or with a log-ratio under ``least_ratio`` are left out."""
        weights = np.zeros(1 << BITS, dtype=np.float32)
        y = np.array(marks, dtype=np.float64)
        if not 0 < y.sum() < len(y):
            return cls(weights, -20.0 if not y.sum() else 20.0)
        # The n-grams are made twice, as holding them for all texts would take far more memory.
        other, toxic = np.zeros((2, 1 << BITS), dtype=np.float32)
        for text, mark in zip(texts, marks, strict=True):
            (toxic if mark else other)[np.unique(grams(text))] += 1
        ratio = np.log((toxic + 1) / np.float32(y.sum() + 2)) - np.log((other + 1) / np.float32(len(y) - y.sum() + 2))
        ratio[(toxic + other < least_texts) | (np.abs(ratio) < least_ratio)] = 0
        del other, toxic
        used = np.flatnonzero(ratio)
        place = np.zeros(1 << BITS, dtype=np.int32)
        place[used] = np.arange(len(used))
        scale = ratio[used].astype(np.float64)
        # Blocks of texts: where each one's features end, and the features.
        blocks = []
        for first in range(0, len(texts), block):
            sets = [np.unique(place[g[ratio[g] != 0]]) for g in map(grams, texts[first : first + block])]
            blocks.append((slice(first, first + len(sets)), np.array([len(s) for s in sets]), np.concatenate(sets)))

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.concatenate([np.bincount(np.repeat(np.arange(len(n)), n), values[found], len(n)) for _, n, found in blocks])

        def by_feature(values: np.ndarray) -> np.ndarray:
            return sum(np.bincount(found, np.repeat(values[part], n), len(used)) for part, n, found in blocks)

        # Weighted so that both classes count alike; Nesterov's gradient descent.
        share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
        w, bias = np.zeros(len(used)), 0.0
        ahead, ahead_bias = w, bias
        rate = 4 / ((share * (by_text(scale**2) + 1)).sum() + penalty)
        for step in range(steps):
            margin = by_text(ahead * scale) + ahead_bias
            slope = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) * share
            new = ahead - rate * (by_feature(slope) * scale + penalty * ahead)
            new_bias = ahead_bias - rate * slope.sum()
            push = step / (step + 3)
            ahead, ahead_bias = new + push * (new - w), new_bias + push * (new_bias - bias)
            w, bias = new, new_bias
        weights[used] = w * scale
        return cls(weights, float(bias))

    def score(self, text: str) -> float:
        found = grams(text)
        found = found[self.weights[found] != 0]
        return float(1 / (1 + np.exp(-np.clip(self.weights[np.unique(found)].sum(dtype=np.float64) + self.bias, -30, 30))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = 2000) -> ToxicityModel:
    """Learns from at most ``limit`` labelled documents of each class, none of them held out."""
    return ToxicityModel.fit(*training_rows(docs, labels, "toxic", limit))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) in place of columns so named.

    A NULL text counts as empty and gets the score of a text without any known n-gram.
    """
    used = np.flatnonzero(model.weights)
    values, bias = model.weights[used], model.bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS, dtype=np.float32)
        weights[used] = values
        local = ToxicityModel(weights, bias)
        for batch in batches:
            scores = [local.score(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    plain = docs.drop("score", "predicted")
    scored = plain.mapInArrow(score, plain.withColumn("score", F.lit(0.0)).schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_harmless(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that the model does not find toxic, with all their columns, whatever these are called."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("_others")
    kept = score_toxicity(docs.select("text", others), model).filter("predicted = 0")
    return kept.select(*(F.col("text") if c == "text" else F.col("_others")[c].alias(c) for c in docs.columns))


def toxicity_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document."""
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
