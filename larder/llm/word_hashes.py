"""Hashes of the words of a whole Arrow batch of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

BASE = 0x9E3779B97F4A7C15


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash (uint64) of every word in order, and where each text's words start (one more for the end).

    Words are runs of anything but space, tab, line feed, vertical tab, form feed and
    carriage return. NULL counts as an empty text. Every distinct word is hashed once.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    for blank in "\t\n\v\f\r":
        texts = pc.replace_substring(texts, blank, " ")
    words = pc.split_pattern(texts, " ")
    sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    coded = words.flatten().dictionary_encode()
    names = coded.dictionary.to_pylist()
    table = np.fromiter((xxh3_64_intdigest(w) for w in names), dtype=np.uint64, count=len(names))
    codes = coded.indices.to_numpy(zero_copy_only=False)
    real = np.array([w != "" for w in names], dtype=bool)[codes] if names else np.zeros(0, dtype=bool)
    before = np.concatenate(([0], np.cumsum(real)))
    starts = before[np.concatenate(([0], np.cumsum(sizes)))]
    return table[codes[real]], starts


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring words (for each start that has so many), by doubling."""
    if len(words) < width:
        return words[:0]
    out, done, part, size = None, 0, words, 1
    rest = width
    while rest:
        if rest & 1:
            out = part if out is None else out[: len(words) - done - size + 1] * np.uint64(pow(BASE, size, 1 << 64)) + part[done:]
            done += size
        rest >>= 1
        if rest:
            part = part[: len(part) - size] * np.uint64(pow(BASE, size, 1 << 64)) + part[size:]
            size *= 2
    return out
