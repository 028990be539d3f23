"""Vectorised word scanning over Arrow string columns.

Texts stay UTF-8 bytes: separators are ASCII, so byte positions and character
classes decide word borders without decoding.  Work is done in blocks of a few
megabytes of text, so memory does not follow the size of an Arrow batch; only a
single longer text makes a longer block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_BYTES = np.arange(256)
WHITE_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
NOT_WHITE_SPACE = ~WHITE_SPACE
# ASCII letters, digits and every non-ASCII character
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)
NOT_NEWLINE = _BYTES != 0x0A
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v = v * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def _power_table(size: int) -> np.ndarray:
    global _powers
    if len(_powers) < size:
        grown = np.full(max(size, 2 * len(_powers)), _BASE, dtype=np.uint64)
        grown[0] = 1
        _powers = np.cumprod(grown, dtype=np.uint64)
    return _powers


@dataclass
class Block:
    """Consecutive texts of one column: `bounds[i]:bounds[i+1]` are the bytes of text `first + i`."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a block: byte range of each, and the word range of each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of at most `limit` bytes (or one text); null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        yield Block(lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def find_words(block: Block, is_word: np.ndarray) -> Words:
    """Maximal runs of word bytes; a run never crosses from one text into the next."""
    inside = is_word[block.data]
    if not len(inside):
        empty = np.empty(0, dtype=np.int64)
        return Words(empty, empty, np.zeros(block.size + 1, dtype=np.int64))
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    filled = block.bounds[1:] > block.bounds[:-1]
    before[block.bounds[:-1][filled]] = False
    after[block.bounds[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, block.bounds))


def hash_words(block: Block, words: Words, is_word: np.ndarray, lower: bool) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z folded when `lower`."""
    if not len(words.starts):
        return np.empty(0, dtype=np.uint64)
    letters = block.data[is_word[block.data]]
    if lower:
        letters = LOWER[letters]
    lengths = words.ends - words.starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    values = _BYTE_VALUES[letters] * _power_table(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive word hashes (runs crossing texts included)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total = total * _STEP + hashes[k : k + n]
    return mix(total)


def shingle_sets(block: Block, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text of a block.

    A text of fewer words than `size`, but not none, has one shingle: all its words.
    """
    words = find_words(block, NOT_WHITE_SPACE)
    hashes = hash_words(block, words, NOT_WHITE_SPACE, lower=True)
    windows = hash_windows(hashes, size)
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if b - a >= size:
            yield np.unique(windows[a : b - size + 1])
        else:
            yield hash_windows(hashes[a:b], b - a) if b > a else np.empty(0, dtype=np.uint64)


def binary_column(values: list[np.ndarray]) -> pa.Array:
    """Each array's bytes as one binary value."""
    return pa.array([v.tobytes() for v in values], type=pa.binary())
