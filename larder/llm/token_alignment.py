"""Which tokens of two tokenizers stand for the same bytes of a text.

Both token sequences tile the same bytes, so they can be cut wherever a token of each ends
at the same byte. These cuts are found by divide and conquer: a shared end near the middle
is located by bisection, both halves go on alone, and an interval without an inner cut is a
group of tokens that belong together.

Two tokens are linked where they end together. One of two linked tokens ends with the
other, so the number of different linked pairs is bounded by the vocabularies, however
large the corpus: a table of their counts fits into every task.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.piece_encoding import SPACE, PieceEncoder, piece_encoder
from larder.llm.stored import stored
from larder.llm.word_ids import byte_level_bytes, byte_level_words

#: Documents aligned at a time, so that the ends of their tokens fit into a processor's cache.
STEP = 128

#: Bytes of texts that are encoded, or of links that are looked up, at a time; a longer one stands alone.
BYTES = 6 << 20


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``BYTES`` in this column, however long its values are."""
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64) // BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:], strict=False) if j > i)


def shared_ends(a: np.ndarray, b: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Places in ``a`` whose value ``b`` holds too, where both are ascending ends of tokens.

    Both may hold several texts, one after another; ``texts`` are the places in ``a`` where
    each ends, as an end in ``b`` does. All open intervals are halved at the same time.
    """
    a, b = np.append(0, a), np.append(0, b)
    found = [texts]
    # Intervals from one shared end (left out) to another (included).
    low, high = np.append(0, texts + 1)[:-1], texts + 1
    while len(low):
        open_ = high - low > 1
        low, high = low[open_], high[open_]
        middle = (low + high) // 2
        after = _nearest(a, b, middle, "left", 0)
        inner = after < high
        # Nothing shared from the middle on: the nearest end before it closes a group.
        before = _nearest(a, b, middle[~inner], "right", 1)
        left = before > low[~inner]
        found += after[inner] - 1, before[left] - 1
        # Both halves side by side, as ascending places are looked up faster.
        halves = (np.column_stack(x).ravel() for x in ((low[inner], after[inner]), (after[inner], high[inner])))
        low, high = (np.append(*x) for x in zip(halves, (low[~inner][left], before[left]), strict=True))
    return np.sort(np.concatenate(found))


def _nearest(a: np.ndarray, b: np.ndarray, at: np.ndarray, side: str, back: int) -> np.ndarray:
    """The place in ``a`` of the next value from ``at`` on, or the last one up to there, that ``b`` holds."""
    at = at.copy()
    missing = np.arange(len(at))
    while len(missing):
        other = b[np.searchsorted(b, a[at[missing]], side) - back]
        unequal = other != a[at[missing]]
        missing = missing[unequal]
        at[missing] = np.searchsorted(a, other[unequal], side) - back
    return at


def _joined(table: pa.Array, places: np.ndarray) -> bytes:
    """The table's entries at these places, one after another."""
    data = table.take(pa.array(places)).buffers()[2] if len(places) else None
    return data.to_pybytes() if data else b""


def _lists(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(flat, pa.int32()))


class _Aligner:
    """Aligns the texts of Arrow columns; made by the driver, used by tasks."""

    def __init__(self, definition: str, model: bytes):
        # Without its special tokens, the vocabulary takes their names in a text as plain text.
        self.definition, self.model = json.dumps(json.loads(definition) | {"added_tokens": []}), model
        library = PieceEncoder(model).full
        pieces = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(map(library.id_to_piece, range(library.get_piece_size())))]
        self.entries = [pa.array(x, pa.large_binary()) for x in (byte_level_bytes(self.definition), pieces)]

    def parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """For some rows (doc_id, text) at a time: the ids, flat and by text, the ends of groups in both, and the groups by text."""
        words, pieces = byte_level_words(self.definition), piece_encoder(self.model)
        widths = [pc.binary_length(x).to_numpy() for x in self.entries]
        none = np.zeros(0, dtype=np.uint32)
        for batch in _slices(batches, "text"):
            texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            spaced = pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type))
            # One after the other, as encoding takes far more memory than the ids.
            a_ids = list(words.encode(spaced))
            # What the tokenizers freed would otherwise stay with the process.
            pa.system_memory_pool().release_unused()
            both = zip(a_ids, pieces.ids(texts), strict=True)
            for first in range(0, batch.num_rows, STEP):
                part = texts.slice(first, STEP).to_pylist()
                ids = [next(both) for _ in part]
                for i, text in enumerate(part):
                    data = f" {text}".encode()
                    if not text or any(_joined(t, x) != data for t, x in zip(self.entries, ids[i], strict=True)):
                        ids[i] = none, none
                flat = [np.concatenate(x) for x in zip(*ids, strict=True)]
                counts = [np.array([len(x) for x in side]) for side in zip(*ids, strict=True)]
                ends = [np.cumsum(w[x]) for w, x in zip(widths, flat, strict=True)]
                texts_end = np.cumsum(counts[0])
                cuts = shared_ends(*ends, texts_end[counts[0] > 0] - 1)
                groups = np.diff(np.searchsorted(cuts, texts_end), prepend=0)
                yield batch.column(0).slice(first, STEP), flat, counts, (cuts, np.searchsorted(ends[1], ends[0][cuts])), groups


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """(doc_id, a_ids, b_ids, a_sizes, b_sizes) for each row: the ids of both tokenizers and the tokens in each group.

    ``definition`` is the JSON text of a byte-level ``tokenizers`` file and ``model`` a
    serialised SentencePiece model that puts a space before each text; the first one gets
    that space too. Names of special tokens in a text are plain text. A text has no tokens
    if it is NULL or empty, or if a tokenizer does not give back its bytes. Repeated rows
    are aligned each, and other columns are not carried along.
    """
    aligner = _Aligner(definition, model)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, flat, counts, cuts, groups in aligner.parts(batches):
            sizes = (_lists(np.diff(side, prepend=-1), groups) for side in cuts)
            yield pa.RecordBatch.from_arrays([doc, *map(_lists, flat, counts), *sizes], ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    return docs.select("doc_id", "text").mapInArrow(align, "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>")


def count_links(linked: DataFrame) -> DataFrame:
    """(pair, links): how often each pair of tokens ends together, from the packed pairs in ``_links``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "_links"):
            pairs, times = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<u8"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(times, pa.int64())], ["pair", "links"])

    return linked.select("_links").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def alignment_digests(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Figures of each row's alignment, as ``align_tokens`` makes it, and of how usual it is among all rows.

    (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256): ``count_sum``
    adds up how often the linked pairs are linked in all rows; ``n_best`` counts the links whose
    second token has no more frequent partner. The digest is of the groups written as
    ``a1,a2|b1;a3|b2,b3``, and empty for a text without tokens.
    """
    aligner, names = _Aligner(definition, model), ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "_links"]
    size_a, size_b = map(len, aligner.entries)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every id of both sides, followed by what stands after it: inside a group, then at its end.
        signs = pa.array([f"{i}{sign}" for size, ends in ((size_a, ",|"), (size_b, ",;")) for sign in ends for i in range(size)], pa.large_string())
        for doc, (a, b), counts, (last_a, last_b), groups in aligner.parts(batches):
            pairs = a[last_a].astype("<u8") * size_b + b[last_b]
            order = np.empty(len(a) + len(b), dtype=np.int64)
            shown_a, shown_b = a.astype(np.int64), b.astype(np.int64) + 2 * size_a
            shown_a[last_a] += size_a
            shown_b[last_b] += size_b
            # Each group's tokens of the first kind stand before those of the second.
            order[np.arange(len(a)) + np.repeat(np.append(0, last_b + 1)[:-1], np.diff(last_a, prepend=-1))] = shown_a
            order[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = shown_b
            ends, links = (np.append(0, np.cumsum(x)).tolist() for x in (counts[0] + counts[1], groups))
            shas = [hashlib.sha256(_joined(signs, order[s:e])[:-1]).hexdigest() if e > s else "" for s, e in zip(ends, ends[1:], strict=False)]
            packed = [pairs[s:e].tobytes() for s, e in zip(links, links[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([doc, *(pa.array(x, pa.int64()) for x in (*counts, groups)), pa.array(shas), pa.array(packed, pa.binary())], names)

    linked = stored(docs.select("doc_id", "text").mapInArrow(link, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, _links binary"))
    # Bounded by the vocabularies, as the module's text explains.
    counted = count_links(linked).toArrow().sort_by("pair")
    pairs, times = (counted.column(n).to_numpy() for n in ("pair", "links"))
    most = np.zeros(size_b, dtype=np.int64)
    np.maximum.at(most, pairs % size_b, times)
    best = (times == most[pairs % size_b]).astype(np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "_links"):
            packed = batch.column("_links").to_pylist()
            at = np.searchsorted(pairs, np.frombuffer(b"".join(packed), dtype="<u8").astype(np.int64))
            ends = np.append(0, np.cumsum([len(x) // 8 for x in packed])).astype(np.int64)
            sums = [pa.array(np.diff(np.append(0, np.cumsum(v[at]))[ends]), pa.int64()) for v in (best, times)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], batch.column(3), *sums, batch.column(4)], [*names[:4], "n_links", "n_best", "count_sum", names[4]])

    return linked.mapInArrow(weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
