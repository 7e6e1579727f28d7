"""Words of whole Arrow batches as NumPy arrays of hashes.

A word is a longest run of bytes other than the white space ``[\\x20\\x09-\\x0D]``,
with A-Z read as a-z; other letters stay as they are. Reading a batch at once
costs a few array passes instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_VALUES = _rng.integers(1, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of several texts in order: ``hashes[first[i]:first[i + 1]]`` are those of text i."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray
    text_at: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch | pa.Table, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text each, to bound the arrays made from them."""
    at = np.cumsum(np.diff(text_bytes(batch.column(column))[1])) // limit
    cuts = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), len(at)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def read_words(texts: pa.Array) -> Words:
    """Split all texts into words and hash each word to 64 bits."""
    data, text_at = text_bytes(texts)
    n = len(data)
    solid = ~_SPACE[data]
    opens = np.zeros(n + 1, bool)
    opens[text_at] = True
    begin = solid.copy()
    begin[1:] &= ~solid[:-1] | opens[1:n]
    begin = np.flatnonzero(begin)
    if not len(begin):
        return Words(np.zeros(0, np.uint64), np.zeros(len(text_at), np.int64), begin, begin, data, text_at)
    kept = np.flatnonzero(solid)
    at = np.searchsorted(kept, begin)
    size = np.diff(np.append(at, len(kept)))
    powers = np.cumprod(np.full(max(int(size.max()), 2), _BASE)) if len(size) else None
    place = np.arange(len(kept)) - np.repeat(at, size)
    values = _BYTE_VALUES[LOWER[data[kept]]] * powers[place]
    hashes = mix(np.add.reduceat(values, at) + size.astype(np.uint64))
    return Words(hashes, np.searchsorted(begin, text_at), begin, begin + size, data, text_at)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and where each text's runs begin.

    A text of fewer words gives one run of all of them; a text without words gives none.
    """
    h, first = words.hashes, words.first
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    out = np.zeros(int(runs.sum()), np.uint64)
    begins = np.concatenate([[0], np.cumsum(runs)])
    long = count >= size
    if long.any():
        rolled = np.zeros(len(h) - size + 1, np.uint64)
        for k in range(size):
            rolled += h[k : len(h) - size + 1 + k] * _PLACE_VALUES[k]
        runs_long = runs[long]
        place = np.arange(int(runs_long.sum())) - np.repeat(np.cumsum(runs_long) - runs_long, runs_long)
        out[np.repeat(begins[:-1][long], runs_long) + place] = rolled[np.repeat(first[:-1][long], runs_long) + place]
    for length in range(1, size):
        short = np.flatnonzero(count == length)
        if len(short):
            total = np.full(len(short), length, np.uint64)
            for k in range(length):
                total += h[first[short] + k] * _PLACE_VALUES[k]
            out[begins[short]] = total * _PLACE_VALUES[-1]
    return mix(out), begins


def distinct_sets(values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's values and drop repeats; returns the values and where each text's begin."""
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], np.concatenate([[0], np.cumsum(np.bincount(owner[keep], minlength=len(begins) - 1))]).astype(np.int64)
