"""SentencePiece encoding that keeps, for every piece, the bytes of the source it stands for.

A text is normalised by the model's compiled character map: at each position the longest
prefix in the map's double-array trie is replaced, and every byte written remembers the
source byte it came from. Pieces are found on the normalised text, and the alignment
projects each of them back to a span of the original UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.word_ids import WordIds, packed

SPACE = "▁"


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 bytes and the texts it points to."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4 : 4 + size], dtype="<u4").tolist()
        self.targets = blob[4 + size :]

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of ``data[start:]`` and its replacement."""
        units, best = self.units, None
        step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node = step(units[0])
        for i in range(start, len(data)):
            node ^= data[i]
            if node >= len(units) or units[node] & 0x800000FF != data[i]:
                break
            leaf = units[node] >> 8 & 1
            node ^= step(units[node])
            if leaf:
                best = i + 1 - start, units[node] & 0x7FFFFFFF
        if best is None:
            return None
        return best[0], self.targets[best[1] : self.targets.index(0, best[1])]

    def apply(self, text: str) -> tuple[bytes, np.ndarray]:
        """The mapped UTF-8 bytes and, for each, the source offset it comes from (one more for the end)."""
        data = text.encode()
        if not self.units:
            return data, np.arange(len(data) + 1)
        out, origin, i = bytearray(), [], 0
        while i < len(data):
            found = self.longest(data, i)
            if found is None:
                width = 1 + (data[i] >= 0xC0) + (data[i] >= 0xE0) + (data[i] >= 0xF0)
                found = width, data[i : i + width]
                origin += range(i, i + width)
            else:
                origin += [i] * len(found[1])
            out += found[1]
            i += found[0]
        return bytes(out), np.array([*origin, len(data)])


class PieceEncoder:
    """Encodes texts with a SentencePiece BPE model (its serialised bytes).

    ``ids`` yields the ids of whole texts; ``spans`` projects them to source bytes.
    """

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as format_

        spec = format_.ModelProto.FromString(model)
        if any(p.type == p.USER_DEFINED for p in spec.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        rules = spec.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.trims = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.full = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The same pieces over text that is normalised already.
        rules.precompiled_charsmap, rules.name = b"", "identity"
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        byte = format_.ModelProto.SentencePiece.BYTE
        self.widths = np.array([1 if p.type == byte else len(p.piece.encode()) for p in spec.pieces])
        # A space can be merged with what stands before it only if some piece says so.
        whole_words = self.prefix and not self.trims and not any(SPACE in p.piece.lstrip(SPACE) for p in spec.pieces)
        self.words = WordIds(self._encode_texts, rf"  |^ |^$|{SPACE}" if whole_words and not self.map.units else "(?s).*", encode_words=self._encode_words)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text with visible spaces, and the source offset of each of its bytes.

        One more offset marks the end of what was kept.
        """
        data, origin = self.map.apply(text)
        marks = np.frombuffer(data, dtype=np.uint8)
        blank = marks == 32
        keep = np.ones(len(marks), dtype=bool)
        if self.trims:
            keep = ~(blank & np.concatenate(([True], blank[:-1])))
        kept = data if keep.all() else marks[keep].tobytes()
        sources = np.append(np.repeat(origin[:-1][keep], np.where(blank[keep], 3, 1)), origin[-1])
        if self.prefix and (kept if self.trims else text):
            kept, sources = b" " + kept, np.concatenate((np.repeat(sources[:1], 3), sources))
        shown = kept.decode().replace(" ", SPACE)
        if self.trims:
            full, shown = shown, shown.rstrip(SPACE)
            sources = sources[: len(sources) - 3 * (len(full) - len(shown))]
        return shown, sources

    def _encode_texts(self, texts: list[str]) -> list[bytes]:
        return [packed(x) for x in self.merger.encode([self.normalise(t)[0] for t in texts], num_threads=1)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [packed(x) for x in self.merger.encode([SPACE + w for w in words], num_threads=1)]

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return self.words.encode(texts)

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of each piece in the source's UTF-8 bytes.

        The space put before a text has no bytes of its own there; neighbouring pieces
        made from one replaced passage share its bytes' start.
        """
        _, origin = self.normalise(text)
        ends = np.cumsum(self.widths[ids]) if len(ids) else np.zeros(0, dtype=np.int64)
        return origin[ends - self.widths[ids]] if len(ids) else ends, origin[ends]

    def decode(self, ids: list[int]) -> str:
        return self.full.decode(ids)


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder for a model, which a process keeps for its next tasks."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes, end_id: bool = True, spans: bool = True) -> DataFrame:
    """(doc_id, ids, span_starts, span_ends, text) for each row: its ids and their source bytes.

    ``text`` is what the ids decode to. With ``end_id`` the model's end id closes every
    document and stands on the empty span after its last byte. A NULL text counts as
    empty; repeated rows are encoded each; other columns are not carried along.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch, rows in _encoded(batches, encoder, end_id):
            columns: list[list] = [[], [], [], []]
            for text, ids in rows:
                first, last = encoder.spans(text, ids[: len(ids) - end_id])
                if end_id:
                    size = len(text.encode())
                    first, last = np.append(first, size), np.append(last, size)
                for column, value in zip(columns, (ids, first, last, encoder.decode(ids.tolist())), strict=True):
                    column.append(value)
            kinds = (pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], ["doc_id", "ids", "span_starts", "span_ends", "text"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, span_starts array<long>, span_ends array<long>, text string")


#: Rows handed on at a time, so that a batch of ids stays small.
STEP = 512


def _encoded(batches: Iterator[pa.RecordBatch], encoder: PieceEncoder, end_id: bool):
    end = np.array([encoder.full.eos_id()] if end_id else [], dtype=np.uint32)
    for batch in batches:
        ids = encoder.ids(batch.column(1))
        for i in range(0, batch.num_rows, STEP):
            part = batch.slice(i, STEP)
            yield part, ((text or "", np.append(next(ids), end)) for text in part.column(1).to_pylist())


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, aligned_bytes): a compact proof of an encoding.

    The digests are of the decimal ids joined by spaces and of the text that the ids
    decode to. ``aligned_bytes`` sums the source bytes that the pieces' spans cover.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        names = [str(i) for i in range(encoder.full.get_piece_size())]
        for batch, rows in _encoded(batches, encoder, end_id=True):
            out: list[list] = [[], [], [], []]
            for text, ids in rows:
                first, last = encoder.spans(text, ids[:-1])
                plain = ids.tolist()
                out[0].append(len(plain))
                out[1].append(hashlib.sha256(" ".join([names[i] for i in plain]).encode()).hexdigest())
                out[2].append(hashlib.sha256(encoder.decode(plain).encode()).hexdigest())
                out[3].append(int((last - first).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out, (pa.int64(), pa.string(), pa.string(), pa.int64()))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "aligned_bytes"])

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, aligned_bytes long")
