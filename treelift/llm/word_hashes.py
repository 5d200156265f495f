"""64-bit hashes of the words and word shingles of whole Arrow batches, without a loop over documents.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Bytes hashed at once: bounds the arrays that are held beside the text.
SLICE = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes behind one another, and where each begins (with the end); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def parts(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """The texts in slices of about ``size`` bytes, a longer text alone: bounds what is held per slice."""
    _, begins = utf8(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(begins, begins[low] + size, "right")) - 1)
        yield texts.slice(low, high - low)
        low = high


def word_hashes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (with the end)."""
    data, begins = utf8(column)
    hashes, starts, low = [], [], 0
    while low < len(data):
        high = min(len(data), low + SLICE)
        while high < len(data):  # end a slice behind a space or a text, so that no word is cut
            gaps = np.flatnonzero(_SPACE[data[low:high]])
            text = begins[np.searchsorted(begins, high, "right") - 1]
            cut = max(low + gaps[-1] + 1 if len(gaps) else low, text)
            if cut > low:
                high = int(cut)
                break
            high = min(len(data), high + SLICE)
        part = data[low:high]
        space = _SPACE[part]
        first = ~space
        opens = begins[np.searchsorted(begins, low):np.searchsorted(begins, high)] - low
        after = np.concatenate(([True], space[:-1]))
        after[opens] = True
        at = np.flatnonzero(first & after)
        if len(at):
            length = np.diff(np.append(at, len(part)))
            powers = np.ones(int(length.max()), np.uint64)
            powers[1:] = _BASE
            powers = np.multiply.accumulate(powers)
            place = np.arange(at[0], len(part)) - np.repeat(at, length)
            hashes.append(mix(np.add.reduceat(_BYTE[part[at[0]:]] * powers[place], at - at[0])))
            starts.append(at + low)
        low = high
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(begins), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words, and each text's first one (with the end).

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    count = np.diff(first)
    end = np.repeat(first[1:], count)
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    factors = np.multiply.accumulate(np.full(size, _BASE))
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    for step in range(size):
        total += np.where(at + step < end, padded[step:step + len(words)], np.uint64(0)) * factors[step]
    kept = (at + size <= end) | (at == np.repeat(first[:-1], count))
    return mix(total[kept]), np.concatenate(([0], np.cumsum(kept)))[first]


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words, whichever texts they belong to."""
    count = len(words) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    powers, back = np.full(len(words), _BASE), np.full(count, inverse)
    powers[0] = back[0] = 1
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * np.multiply.accumulate(powers))))
    return mix((total[size:] - total[:-size]) * np.multiply.accumulate(back))
