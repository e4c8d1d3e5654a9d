"""Language of documents by error-correcting output codes.

Every language gets a codeword of bits, and each bit splits the languages into two sides
that one binary classifier tells apart. It is a linear one over hashed character n-grams,
weighted by how much more frequent they are on one side. A text's margins are compared
with all codewords: what a bit says counts as much as its classifier has proved right for
that language (loss-weighted decoding), so a few wrong bits do not change the answer. A
text almost as close to a second codeword is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.stored import stored

SIZES = (2, 3, 4)
BITS = 16

#: Bytes weighed at a time, which bounds the memory for a very long text.
BLOCK = 1 << 20

UNKNOWN = "und"

#: Letters in lower case, other ASCII characters as a space; longer characters keep their bytes.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)


def grams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the character n-grams (2 to 4 bytes) of a text, in blocks."""
    marks = _LETTERS[np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8)]
    marks = marks[np.append(True, (marks[1:] != 32) | (marks[:-1] != 32))].astype(np.uint32)
    for start in range(0, max(1, len(marks) - 1), BLOCK):
        rolled = data = marks[start : start + BLOCK + max(SIZES) - 1]
        for size in range(2, max(SIZES) + 1):
            rolled = rolled[:-1] * np.uint32(0x01000193) ^ data[size - 1 :]
            if size in SIZES:
                mixed = (rolled + np.uint32(size)) * np.uint32(0x9E3779B1)
                yield mixed[:BLOCK] >> np.uint32(32 - BITS)


def codewords(count: int, seed: int = 0, draws: int = 200) -> np.ndarray:
    """One row of -1 and 1 for each language; every column is a different split.

    Up to five languages get all splits there are. More get about ten bits for each
    doubling, the best of ``draws`` random codes by the least distance between two rows.
    """
    if count < 2:
        return np.zeros((count, 0))
    if count <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=count - 1) if -1 in rest]
        return np.array(splits, dtype=np.float64).T
    pick, best, width = np.random.default_rng(seed), (-1, None), int(np.ceil(10 * np.log2(count)))
    for _ in range(draws):
        code = pick.choice([-1.0, 1.0], (count, width))
        alike = code @ code.T - np.diag(np.full(count, 3.0 * width))
        least = (width - alike.max()) / 2 if (np.abs(code.sum(0)) < count).all() else -1
        best = max(best, (least, code), key=lambda x: x[0])
    return best[1]


class LanguageCodes:
    """``names`` of languages, their ``code``, ``weights`` by n-gram and bit, and ``trust`` by language and bit."""

    def __init__(self, names: list[str], counts: np.ndarray):
        """``counts`` has the n-gram counts of each language in its rows."""
        self.names, self.code = names, codewords(len(names))
        shares = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * counts.shape[1])
        sides = [np.log(np.maximum(self.code.T * sign, 0) @ shares / np.maximum((self.code * sign > 0).sum(0), 1)[:, None]) for sign in (1, -1)]
        self.weights = np.ascontiguousarray((sides[0] - sides[1]).T, dtype=np.float32)
        self.trust = np.full(self.code.shape, 1 / max(1, self.code.shape[1]))

    def margins(self, text: str) -> np.ndarray:
        """How far each bit's classifier leans to 1 (above zero) or -1, surer for longer texts."""
        total, count = np.zeros(self.weights.shape[1]), 0
        for found in grams(text):
            total += self.weights[found].sum(axis=0, dtype=np.float64)
            count += len(found)
        return total / np.sqrt(count + 1)

    def learn_trust(self, right: np.ndarray) -> None:
        """``right`` is the share of each language's texts for which each bit was right."""
        edge = np.maximum(right - 0.5, 1e-3)
        self.trust = edge / edge.sum(1, keepdims=True)

    def decode(self, text: str) -> tuple[str, float, float]:
        """The nearest language, its share among all (0 to 1), and that of the second one."""
        if len(self.names) < 2:
            return (self.names or [UNKNOWN])[0], float(len(self.names)), 0.0
        loss = (self.trust * np.logaddexp(0, -self.code * self.margins(text))).sum(1)
        near = np.exp(loss.min() - loss)
        order = np.argsort(-near, kind="stable")
        return self.names[order[0]], float(near[order[0]] / near.sum()), float(near[order[1]] / near.sum())


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents never learned from: their id's checksum leaves 2 when divided by four. A NULL id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def fit_languages(docs: DataFrame, limit: int = 2000) -> LanguageCodes:
    """Learns from the text and ``lang`` of at most ``limit`` documents of each language, none of them held out.

    They are drawn by a hash of their text, so copies count once. Their n-grams are
    counted on the executors; the driver gets sums per language only.
    """
    same = ["lang", "_text"]
    texts = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out()).select("lang", F.xxhash64("text").alias("_text"), "text")
    order = F.row_number().over(Window.partitionBy("lang").orderBy("_text"))
    drawn = texts.select(same).distinct().withColumn("_n", order).filter(F.col("_n") <= limit).drop("_n")
    # Short rows, at most the limit for each language.
    chosen = texts.join(F.broadcast(drawn), same).dropDuplicates(same)
    sample = stored(chosen.select("lang", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = totals.setdefault(lang, np.zeros(1 << BITS, dtype=np.int64))
                for found in grams(text):
                    total += np.bincount(found, minlength=1 << BITS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "gram", "n"])

    found = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names, at = np.unique(found.column("lang").to_numpy().astype(str), return_inverse=True)
    counts = np.zeros((len(names), 1 << BITS))
    counts[at, found.column("gram").to_numpy()] = found.column("n").to_numpy()
    model = LanguageCodes(names.tolist(), counts)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts_ = (c.to_pylist() for c in batch.columns)
            right = [(model.margins(t) * model.code[model.names.index(lang)] > 0).tolist() for lang, t in zip(langs, texts_, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(right, pa.list_(pa.bool_()))], ["lang", "right"])

    if len(names) > 1:
        bits = sample.mapInArrow(check, "lang string, right array<boolean>").select("lang", F.posexplode("right"))
        right = np.zeros(model.code.shape)
        for row in bits.groupBy("lang", "pos").agg(F.avg(F.col("col").cast("int")).alias("share")).collect():
            right[model.names.index(row["lang"]), row["pos"]] = row["share"]
        model.learn_trust(right)
    return model


def detect_languages(docs: DataFrame, model: LanguageCodes, clear: float = 1.2) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` in place of columns so named.

    A NULL text, or one without a letter, is ``und`` with score 0. A text is ambiguous if
    its language's score is under ``clear`` times that of the next one.
    """

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, lettered in zip(batch.column("text").to_pylist(), batch.column("_lettered").to_pylist(), strict=True):
                name, best, second = model.decode(text) if lettered else (UNKNOWN, 0.0, 0.0)
                out.append((name, best, best < clear * second))
            columns = zip(*out, strict=True) if out else ([], [], [])
            found = [pa.array(list(c), kind) for c, kind in zip(columns, (pa.string(), pa.float64(), pa.bool_()), strict=True)]
            rest = batch.drop_columns(["_lettered"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *found], [*rest.schema.names, "lang_pred", "score", "ambiguous"])

    plain = docs.drop("lang_pred", "score", "ambiguous", "_lettered")
    schema = plain.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "ambiguous": F.lit(False)}).schema
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return plain.withColumn("_lettered", lettered).mapInArrow(detect, schema)


def language_verdicts(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, ambiguous) for every document."""
    found = detect_languages(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
