"""Token ids of whole texts, with every distinct word of a batch encoded only once.

Subword tokenizers cut a text at its spaces before they merge anything, so a text's ids
are those of its words, in order. An Arrow batch is split at spaces and dictionary-encoded;
only the dictionary goes through the tokenizer, and the ids are then laid out by numpy.
Texts in which a space does not start a new word (runs of white space) are encoded whole.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of texts that are cut into words at a time; a longer text stands alone.
TEXT_BYTES = 32 << 20

#: Words laid out at a time, which bounds the memory for ids.
BLOCK_WORDS = 200_000

#: Distinct words that are Python objects at a time, as these take many times the memory of their text.
DISTINCT_WORDS = 50_000

#: A run of these after a letter or digit is a word of its own for every supported tokenizer.
#: The apostrophe is left out because it can start a contraction.
_TAIL = string.punctuation.replace("'", "")

#: Words that the pre-tokenizers leave in one piece: Latin letters, or punctuation.
_ONE_PIECE = re.compile(f" ?(?:[A-Za-zµß-öø-ÿ]+|[{re.escape(_TAIL)}]+)")

#: How byte-level vocabularies write the bytes that are no printable Latin-1 characters.
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}

#: The ids of each text as 32-bit numbers in the machine's byte order, which numpy reads back.
EncodeMany = Callable[[list[str]], list[bytes]]


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class WordIds:
    """Encodes columns of text.

    ``encode_many`` gives the ids of each of a list of texts. ``irregular`` is a pattern
    (RE2) of texts that cannot be cut at spaces. ``spaced`` says that a word keeps the
    space before it, ``drops_space`` that white space only parts words; with neither,
    ``encode_words`` puts the spaces back.
    """

    def __init__(self, encode_many: EncodeMany, irregular: str | None, spaced: bool = False, drops_space: bool = False, encode_words: EncodeMany | None = None):
        self.encode_many = encode_many
        self.encode_words = encode_words or self._by_parts
        self.irregular = irregular
        self.spaced = spaced
        self.drops_space = drops_space

    def _by_parts(self, words: list[str]) -> list[bytes]:
        """Ids of each word, with its closing punctuation encoded apart, as many words share both."""
        place: dict[str, int] = {}
        cuts = []
        for word in words:
            body = word.rstrip(_TAIL)
            if len(body) == len(word) or not body[-1:].lower()[-1:].isalnum():
                cuts.append((place.setdefault(word, len(place)), -1))
            else:
                cuts.append((place.setdefault(body, len(place)), place.setdefault(word[len(body) :], len(place))))
        ids = self.encode_many(list(place))
        return [ids[a] if b < 0 else ids[a] + ids[b] for a, b in cuts]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids (uint32) of each text, in order; a NULL text counts as an empty one."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        part = np.cumsum(pc.binary_length(texts).to_numpy()) // TEXT_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for i, j in zip(cuts, cuts[1:], strict=False):
            yield from self._encode_part(texts.slice(i, j - i))

    def _encode_part(self, texts: pa.Array) -> Iterator[np.ndarray]:
        whole: dict[int, np.ndarray] = {}
        if self.irregular:
            odd = np.flatnonzero(pc.match_substring_regex(texts, self.irregular).to_numpy(zero_copy_only=False))
            if len(odd):
                for i in odd.tolist():
                    whole[i] = np.frombuffer(self.encode_many([texts[i].as_py()])[0], dtype=np.uint32)
                mask = np.zeros(len(texts), dtype=bool)
                mask[odd] = True
                texts = pc.if_else(pa.array(mask), pa.scalar("", pa.large_string()), texts)
        if self.drops_space:
            texts = pc.replace_substring(texts, "\n", " ")
        words = pc.split_pattern(texts, " ")
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))))
        coded = words.flatten().dictionary_encode()
        del words
        codes = coded.indices.to_numpy(zero_copy_only=False).copy()
        names = coded.dictionary
        del coded
        if self.spaced and len(texts):
            # The first word of a text has no space before it.
            firsts, at = np.unique(codes[ends[:-1]], return_inverse=True)
            codes[ends[:-1]] = at + len(names)
            nothing, space = (pa.scalar(x, names.type) for x in ("", " "))
            names = pa.concat_arrays([pc.binary_join_element_wise(nothing, names, space), names.take(pa.array(firsts))])
        sizes, packed_ids = np.zeros(len(names), dtype=np.int64), bytearray()
        for i in range(0, len(names), DISTINCT_WORDS):
            table = self.encode_words(names.slice(i, DISTINCT_WORDS).to_pylist())
            sizes[i : i + len(table)] = [len(x) // 4 for x in table]
            packed_ids += b"".join(table)
            del table
        del names
        starts = np.cumsum(sizes) - sizes
        flat = np.frombuffer(packed_ids, dtype=np.uint32)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_WORDS, side="right")) - 1)
            part = codes[ends[first] : ends[last]]
            counts = sizes[part]
            before = np.concatenate(([0], np.cumsum(counts)))
            ids = flat[np.repeat(starts[part] - before[:-1], counts) + np.arange(before[-1])]
            cuts = before[ends[first : last + 1] - ends[first]]
            for i in range(first, last):
                yield whole[i] if i in whole else ids[cuts[i - first] : cuts[i - first + 1]]
            first = last


@lru_cache(maxsize=1)
def byte_level_words(definition: str, batch: int = 4096) -> WordIds:
    """For a tokenizer definition (JSON text) of the ``tokenizers`` library.

    A process keeps the last one for its next tasks: one made anew for each task leaves
    memory behind that adds up over many small tasks.

    Supported are byte-level BPE without a normaliser, where a word keeps its leading
    space, and BPE over lower-cased words from which white space is dropped. Other
    definitions are still encoded right, but text by text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import json

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    spec = json.loads(definition)
    before = spec.get("pre_tokenizer") or {}
    steps = before.get("pretokenizers", [before])
    keeps_space = before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space") and not spec.get("normalizer")
    drops_space = steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert") and "\\s" in str(steps[0]["pattern"])
    spaced_tokens = any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in spec.get("added_tokens", []))

    merge = tokenizer.model.tokenize

    def encode_many(texts: list[str]) -> list[bytes]:
        """Merges words of one piece directly, which spares the bookkeeping of a full encoding."""
        out: list = [None] * len(texts)
        rest = []
        for i, text in enumerate(texts):
            if one_piece(text):
                word = text if keeps_space else text.lower()
                signs = word if word.isascii() and not keeps_space else word.encode().decode("latin-1").translate(_BYTE_SIGNS)
                out[i] = packed([t.id for t in merge(signs)])
            else:
                rest.append(i)
        for k in range(0, len(rest), batch):
            part = rest[k : k + batch]
            for i, e in zip(part, tokenizer.encode_batch([texts[i] for i in part], add_special_tokens=False)):
                out[i] = packed(e.ids)
        return out

    one_piece = _ONE_PIECE.fullmatch if keeps_space or drops_space else lambda text: None
    if spaced_tokens or not (keeps_space or drops_space):
        return WordIds(encode_many, "(?s).*")
    special = "|".join("".join("\\" + c if c in string.punctuation else c for c in t["content"]) for t in spec.get("added_tokens", []))
    runs = r"[\s\v\x{85}\p{Z}] [\s\v\x{85}\p{Z}]|[\s\v\x{85}\p{Z}] \z" if keeps_space else ""
    return WordIds(encode_many, "|".join(x for x in (runs, special) if x) or None, spaced=bool(keeps_space), drops_space=not keeps_space)


def byte_level_bytes(definition: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary (JSON text of a ``tokenizers`` file) stands for."""
    from tokenizers import Tokenizer

    byte_of = {chr(sign): byte for byte, sign in ({b: b for b in range(256)} | _BYTE_SIGNS).items()}
    vocabulary = Tokenizer.from_str(definition).get_vocab()
    out = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(map(byte_of.__getitem__, token)) if all(c in byte_of for c in token) else token.encode()
    return out
