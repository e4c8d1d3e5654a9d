"""Token alignment against a plain search for shared ends."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from larder.llm import token_alignment
from larder.llm.queries import tokenizer_file
from larder.llm.word_ids import DISTINCT_WORDS, WordIds, packed


def test_every_shared_end_is_found():
    pick = random.Random(3)
    for _ in range(500):
        a, b, texts, start = [], [], [], 0
        for _ in range(pick.randint(0, 4)):
            size = pick.randint(1, 60)
            for side in (a, b):
                inner = range(start + 1, start + size)
                side += sorted({start + size, *pick.sample(inner, pick.randint(0, len(inner)) // pick.randint(1, 9))})
            texts.append(len(a) - 1)
            start += size
        found = token_alignment.shared_ends(*(np.array(x, dtype=np.int64) for x in (a, b, texts)))
        assert found.tolist() == [i for i, x in enumerate(a) if x in b]


def byte_signs():
    """How byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def test_alignment_equals_brute_force(spark, odd_docs, no_docs):
    definition, model = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    a_side, b_side, signs = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model), byte_signs()
    a_side.encode_special_tokens = True
    # Made-up texts with what tokenizers treat in special ways.
    extra = ["<|endoftext|> and </s> <0x41>", "visible ▁ space", " two  spaces ", "\x00\n\n", "日本語 text", "a"]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(extra)], "doc_id long, text string"))
    found, links, rows = [], Counter(), docs.collect()
    for row in rows:
        text, a, b = row.text or "", [], []
        if text:
            a, b = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)
        a_bytes = [bytes(signs[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if {b"".join(a_bytes), b"".join(b_bytes)} != {f" {text}".encode()}:
            a = b = []
        groups, i, j, end_a, end_b = [], 0, 0, 0, 0
        first = [0, 0]
        while i < len(a) or j < len(b):
            if end_a <= end_b:
                end_a, i = end_a + len(a_bytes[i]), i + 1
            else:
                end_b, j = end_b + len(b_bytes[j]), j + 1
            if end_a == end_b:
                groups.append((a[first[0] : i], b[first[1] : j]))
                first = [i, j]
        found.append((row.doc_id, a, b, groups))
        links.update((x[-1], y[-1]) for x, y in groups)
    best = {}
    for (_, y), n in links.items():
        best[y] = max(n, best.get(y, 0))
    wanted = Counter()
    for doc, a, b, groups in found:
        own = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        wanted[doc, len(a), len(b), len(groups), len(own), sum(links[p] == best[p[1]] for p in own), sum(links[p] for p in own), digest] += 1
    assert Counter(tuple(r) for r in token_alignment.alignment_digests(docs, definition, model).collect()) == wanted
    assert [sum(n == 0 for _, n, *_ in wanted) > 3, wanted[101, 0, 0, 0, 0, 0, 0, ""]] == [True, 1]
    lists = Counter((doc, *map(tuple, (a, b, (len(x) for x, _ in groups), (len(y) for _, y in groups)))) for doc, a, b, groups in found)
    assert Counter((r.doc_id, *map(tuple, r[1:])) for r in token_alignment.align_tokens(docs, definition, model).collect()) == lists
    assert token_alignment.alignment_digests(no_docs, definition, model).count() == 0


def test_long_texts_are_aligned_few_at_a_time():
    # Made-up lengths: a row beyond the limit, NULL and empty rows, and many that share a part.
    texts = ["x" * (9 << 20), None, "", *(["y" * (1 << 20)] * 20)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    parts = [p.column("text").to_pylist() for p in token_alignment._slices([batch, batch.slice(0, 0)], "text")]
    assert sum(parts, []) == texts
    assert all(sum(len(t or "") for t in p[1:]) <= token_alignment.BYTES for p in parts)


def test_distinct_words_are_encoded_in_blocks():
    sizes = []

    def encode(words):
        sizes.append(len(words))
        return [packed([int(w)] * (int(w) % 3)) for w in words]

    count = 2 * DISTINCT_WORDS + 10
    texts = [" ".join(map(str, range(i, count, 2))) for i in range(2)]
    found = [x.tolist() for x in WordIds(encode, None, encode_words=encode).encode(pa.array(texts))]
    assert found == [[n for n in range(i, count, 2) for _ in range(n % 3)] for i in range(2)]
    assert sum(sizes) == count and max(sizes) <= DISTINCT_WORDS
