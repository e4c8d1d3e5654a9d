"""Encoders, packing and the token store against the tokenizer libraries."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as format_
from tokenizers import Tokenizer

from larder.llm import packing, piece_encoding, token_store, word_ids
from larder.llm.queries import tokenizer_file
from larder.llm.word_ids import byte_level_words
from larder.sources.lakehouse import scratch_root

# Made-up fragments that tokenizers treat in special ways.
PARTS = [*"abZé's ,.!?\n\t 12\x1c\x85Σς½ñ中́İ…<|>ﬁ①Ａ　", "  ", "▁", "\n\n", "'ll", "<|endoftext|>", "<0x0A>", "</s>", " the"]


def fragments(count):
    pick = random.Random(5)
    return ["", " ", *("".join(pick.choices(PARTS, k=pick.randint(0, 25))) for _ in range(count))]


def packed_ids(ids, end):
    return np.array([*ids, end], dtype="<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_ids_equal_the_library(name):
    definition, texts = tokenizer_file(name).decode(), fragments(5000)
    wanted = [e.ids for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in byte_level_words(definition).encode(pa.array(texts))] == wanted


def test_long_texts_are_encoded_some_at_a_time(monkeypatch):
    definition, texts, seen = tokenizer_file("word_bpe_49k.json").decode(), [*fragments(40), None, "long " * 100], []
    words = byte_level_words(definition)
    wanted = [x.tolist() for x in words.encode(pa.array(texts))]
    monkeypatch.setattr(word_ids, "TEXT_BYTES", 200)
    monkeypatch.setattr(words, "_encode_part", lambda part, f=words._encode_part: seen.append(part.to_pylist()) or f(part))
    assert [x.tolist() for x in words.encode(pa.array(texts))] == wanted
    assert len(seen) > 3 and all(len(part) == 1 or len("".join(part).encode()) <= 400 for part in seen)


def test_tasks_of_one_process_share_a_tokenizer():
    definition, model = tokenizer_file("word_bpe_49k.json"), tokenizer_file("piece_bpe_32k.model")
    # Each task gets its own copy of the definition.
    assert byte_level_words(definition.decode()) is byte_level_words(definition.decode())
    assert piece_encoding.piece_encoder(model) is piece_encoding.piece_encoder(bytes(bytearray(model)))


@pytest.mark.parametrize("rule,trims", [(None, False), ("nmt_nfkc", True), ("nfkc_cf", False)])
def test_piece_ids_and_spans(rule, trims):
    spec = format_.ModelProto.FromString(tokenizer_file("piece_bpe_32k.model"))
    if rule:
        source = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        spec.normalizer_spec.precompiled_charsmap = format_.ModelProto.FromString(source).normalizer_spec.precompiled_charsmap
    spec.normalizer_spec.remove_extra_whitespaces = trims
    encoder, texts = piece_encoding.PieceEncoder(spec.SerializeToString()), fragments(2000)
    found = list(encoder.ids(pa.array(texts)))
    assert [x.tolist() for x in found] == encoder.full.encode(texts)
    for text, ids in zip(texts, found, strict=True):
        first, last = encoder.spans(text, ids)
        assert (first <= last).all() and (np.diff(first) >= 0).all()
        if not rule:  # without a map the spans tile the text
            assert b"".join(text.encode()[a:b] for a, b in zip(first, last, strict=True)) == text.encode()


def test_piece_digests(odd_docs, no_docs):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    wanted = []
    for row in odd_docs.collect():
        ids = library.encode(row.text or "") + [library.eos_id()]
        wanted.append((row.doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids))))
    found = [tuple(r)[:4] for r in piece_encoding.piece_digests(odd_docs, model).collect()]
    assert Counter(found) == Counter(wanted)
    assert piece_encoding.encode_pieces(odd_docs, model).count() == len(wanted)
    assert piece_encoding.piece_digests(no_docs, model).count() == 0


def test_packing_fills_sequences_without_gaps(odd_docs, no_docs):
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    library, size = Tokenizer.from_str(definition), 512
    rows = packing.pack_documents(odd_docs, definition, end_id=0, capacity=size).collect()
    wanted = Counter()
    for row in odd_docs.collect():
        data = packed_ids(library.encode(row.text or "", add_special_tokens=False).ids, 0)
        total, start, piece = len(data) // 4, 0, 0
        while start < total:
            end = start + ((total - start) % size or size)
            wanted[row.doc_id, piece, start, end - start, zlib.crc32(data[4 * start : 4 * end])] += 1
            start, piece = end, piece + 1
    assert Counter(tuple(r)[:5] for r in rows) == wanted
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for spans in places.values():
        spans.sort()
        assert [a for a, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]] and sum(spans[-1]) <= size
    assert len(places) <= -(-sum(r.length for r in rows) // size) + 1
    assert packing.pack_documents(no_docs, definition).count() == 0


def test_fullest_combination_is_the_best():
    pick = random.Random(1)
    for _ in range(200):
        counts = {pick.randint(1, 30): pick.randint(1, 3) for _ in range(5)}
        room, sums = pick.randint(1, 60), {0}
        for length, n in counts.items():
            sums |= {s + k * length for s in sums for k in range(n + 1) if s + k * length <= room}
        used = dict(packing.fullest(counts, room))
        assert sum(k * n for k, n in used.items()) == max(sums) and all(n <= counts[k] for k, n in used.items())


def test_elias_fano_returns_every_value():
    pick = np.random.default_rng(2)
    for count, top in ((0, 1), (1, 0), (1, 10**9), (1000, 10), (3000, 10**8)):
        values = np.sort(pick.integers(0, top + 1, count))
        stored = token_store.EliasFano(token_store.EliasFano.encode(values))
        assert [v for part in stored.stretches() for v in part.tolist()] == values.tolist()
        assert [stored.select(i) for i in range(0, count, 7)] == values[::7].tolist()


def test_token_store_round_trip(spark, odd_docs, no_docs):
    definition = tokenizer_file("word_bpe_49k.json").decode()
    library, path = Tokenizer.from_str(definition), f"{scratch_root(spark)}/tokens"
    token_store.write_tokens(odd_docs, path, definition, end_id=1)
    rows = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    wanted = Counter((r.doc_id, packed_ids(library.encode(r.text or "", add_special_tokens=False).ids, 1)) for r in odd_docs.collect())
    assert Counter((r.doc_id, np.array(r.ids, dtype="<u4").tobytes()) for r in rows) == wanted
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) for r in rows)
    token_store.write_tokens(no_docs, path + "-none", definition, end_id=1)
    assert token_store.read_tokens(spark, path + "-none").count() == 0
