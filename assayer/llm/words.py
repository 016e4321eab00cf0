"""Words of many texts at once, as NumPy arrays over Arrow's string buffers.

A word is a run of bytes other than the ASCII white space characters (space, tab, line
feed, vertical tab, form feed, carriage return). Working on the buffers keeps the cost per
byte at a few nanoseconds, so whole texts can be hashed without a Python loop over words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

CHUNK_BYTES = 1 << 20
LONG_BYTES = 8 << 20
_GAP = re.compile(rb"[ \t-\r]")

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_MIX = np.uint64(0x9E3779B97F4A7C15)
_factors = np.empty(0, np.uint64)


def filled(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The texts of an Arrow column as one plain array, null texts as empty ones."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.string()).fill_null("")


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts joined, and the n + 1 offsets that separate the texts."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Consecutive row ranges of about ``max_bytes`` of text each; one longer text stands alone."""
    _, offsets = buffers(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield slice(start, stop)
        start = stop


def chunks(data: bytes, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive byte ranges of about ``size`` each that cut no word; a longer word makes a longer one."""
    start = 0
    while start < len(data):
        gap = _GAP.search(data, min(start + size, len(data)))
        end = gap.start() if gap else len(data)
        yield start, end
        start = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so different values stay different)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _position_factors(count: int) -> np.ndarray:
    """An odd 64-bit factor for each byte position of a word; the table grows as needed."""
    global _factors
    if count > len(_factors):
        _factors = mixed(np.arange(1, 2 * count + 1, dtype=np.uint64) * _MIX) | np.uint64(1)
    return _factors


def _long_hashes(data: np.ndarray, lower: bool) -> np.ndarray:
    """Word hashes of one long text, taken range by range; a word that crosses a border is summed up over both."""
    sums, open_bytes = [], 0  # bytes so far of the word that reaches the border
    for start in range(0, len(data), CHUNK_BYTES):
        part = data[start:start + CHUNK_BYTES]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ~SPACE[part], [False]]).astype(np.int8)))
        first, last = edges[::2], edges[1::2]
        if not len(first):
            open_bytes = 0
            continue
        lengths = last - first
        goes_on = open_bytes > 0 and first[0] == 0
        position = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        values = (LOWER[part] if lower else part)[~SPACE[part]].astype(np.uint64) + np.uint64(1)
        values *= _factors_from(position, open_bytes if goes_on else 0, int(lengths[0]))
        found = np.add.reduceat(values, np.cumsum(lengths) - lengths)
        if goes_on:
            sums[-1][-1:] += found[:1]
            found = found[1:]
        if len(found):
            sums.append(found)
        open_bytes = 0 if last[-1] < len(part) else int(lengths[-1]) + (open_bytes if goes_on and len(lengths) == 1 else 0)
    return mixed(np.concatenate(sums)) if sums else np.empty(0, np.uint64)


def _factors_from(position: np.ndarray, shift: int, first: int) -> np.ndarray:
    """Factors of the bytes at ``position`` of their words; the first word's ``first`` bytes start at ``shift``."""
    position = position.astype(np.uint64)
    position[:first] += np.uint64(shift)
    return mixed((position + np.uint64(1)) * _MIX) | np.uint64(1)


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and the n + 1 offsets of the texts' words.

    ``lower`` folds A-Z to a-z first; other letters keep their case.
    """
    data, offsets = buffers(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    if len(texts) == 1 and len(data) > LONG_BYTES:
        hashes = _long_hashes(data, lower)
        return hashes, np.array([0, len(hashes)])
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    per_text = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), per_text
    at = np.flatnonzero(inside)
    word_first = np.searchsorted(at, starts)
    lengths = np.diff(np.append(word_first, len(at)))
    position = np.arange(len(at)) - np.repeat(word_first, lengths)
    values = (LOWER[data] if lower else data)[at].astype(np.uint64) + np.uint64(1)
    values *= _position_factors(int(lengths.max()))[position]
    return mixed(np.add.reduceat(values, word_first)), per_text


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each text, repeats included, and their offsets.

    A text with fewer words has its whole word sequence as one shingle; one without words
    has none.
    """
    words, offsets = word_hashes(texts)
    n_words = np.diff(offsets)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    ends = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(offsets[:-1] - ends[:-1], counts) + np.arange(ends[-1])
    length = np.repeat(np.minimum(n_words, width), counts)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(ends[-1], np.uint64)
    for k in range(width):
        total += np.where(k < length, padded[first + k] * mixed(np.array([k + 1], np.uint64) * _MIX), np.uint64(0))
    return mixed(total + length.astype(np.uint64)), ends
