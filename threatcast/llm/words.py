"""Words and word shingles of whole texts as 64-bit hashes, computed over Arrow batches.

A word is a run of bytes other than ASCII white space (space and 0x09 to 0x0D); A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WIDTH = 5
BLOCK_BYTES = 1 << 18  # text hashed at once, unless a single text is longer
_rng = np.random.default_rng(20240229)
_odd = lambda n: _rng.integers(1 << 62, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_CODES = _odd(256)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
BYTE_CODES[[9, 10, 11, 12, 13, 32]] = 0
# The same codes with every ASCII byte but letters as a separator.
LETTER_CODES = BYTE_CODES.copy()
LETTER_CODES[[b for b in range(128) if not chr(b).isalpha()]] = 0
PLACE, SHORT, ORDER = _odd(1), _odd(1)[0], _odd(WIDTH * 4)


class Block(NamedTuple):
    """Consecutive texts: row of the first, their hashes, and where each text's hashes begin and end."""

    first: int
    hashes: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = BYTE_CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of UTF-8 ``data``, where each text's words begin and end, and each word's first byte.

    Bytes whose code is 0 separate words.
    """
    codes = codes[data]
    solid = codes != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < data.size]
    begins[edges] = solid[edges]
    at = np.flatnonzero(begins)
    if not at.size:
        return np.empty(0, np.uint64), np.zeros(offsets.size, np.int64), at
    lengths = np.diff(at, append=data.size)
    powers = np.multiply.accumulate(np.repeat(PLACE, lengths.max()))
    codes = codes[at[0]:] * powers[np.arange(at[0], data.size) - np.repeat(at, lengths)]
    return mix(np.add.reduceat(codes, at - at[0])), np.searchsorted(at, offsets), at


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row of the first text, bytes and offsets for runs of texts; null counts as empty."""
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_blocks(column: pa.Array, codes: np.ndarray = BYTE_CODES) -> Iterator[Block]:
    """The words of every text, in order."""
    for first, data, offsets in text_blocks(column):
        words, ends, _ = hash_words(data, offsets, codes)
        yield Block(first, words, ends)


def shingle(words: np.ndarray, ends: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words; a shorter text with any words gives one for all of them."""
    counts = np.diff(ends)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    runs = np.zeros(words.size, np.uint64)
    for k in range(width):
        runs[:words.size - k] += words[k:] * ORDER[k]
    keep = np.ones(words.size, bool)
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        a, b = ends[text], ends[text + 1]
        runs[a] = (words[a:b] * ORDER[:b - a]).sum() ^ SHORT ^ np.uint64(b - a)
        keep[a + 1:b] = False
    long = np.flatnonzero(counts >= width)
    tails = (ends[long + 1][:, None] - np.arange(1, width)).ravel()
    keep[tails] = False
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(sizes)])


def shingle_blocks(column: pa.Array, width: int = WIDTH) -> Iterator[Block]:
    """The word shingles of every text, in order, repeats included."""
    for block in word_blocks(column):
        yield Block(block.first, *shingle(block.hashes, block.ends, width))


def shingle_sets(column: pa.Array, width: int = WIDTH) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of every text."""
    for block in shingle_blocks(column, width):
        for i in range(block.ends.size - 1):
            yield block.first + i, np.unique(block.hashes[block.ends[i]:block.ends[i + 1]])
