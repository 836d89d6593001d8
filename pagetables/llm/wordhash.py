"""Word hashing over Arrow string columns, vectorised with numpy.

Texts stay UTF-8 bytes in one buffer; a word is a maximal run of bytes that a 256-entry
table maps to something other than 0. Equal words get equal 64-bit hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time: bounds the working arrays to a few dozen MB.
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 16


def _letters_and_digits() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[low : high + 1] = np.arange(low, high + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


#: Lower-cases A-Z; keeps digits, letters and all bytes beyond ASCII; 0 separates words.
WORD_BYTES = _letters_and_digits()


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and the n + 1 offsets of the texts; null is empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_slices(offsets: np.ndarray, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about slice_bytes and at most SLICE_TEXTS texts; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, n)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Mapped bytes, word starts, word ends, and the n + 1 positions of the texts in the word list."""
    mapped = table[data]
    inside = mapped != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    edges = np.unique(offsets[1:-1])
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]  # a word ends with its text
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return mapped, starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def seeded(x: np.ndarray, seed: int) -> np.ndarray:
    """Another hash of the same values for every seed."""
    return mix(x + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))


BASE = 0x9E3779B97F4A7C15 | 1
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base & (2**64 - 1), np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(BASE), powers(pow(BASE, -1, 2**64))


def hash_spans(mapped: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes, by differences of one running polynomial sum."""
    up, down = _powers(max(SLICE_BYTES, 1 << len(mapped).bit_length()))
    sums = np.zeros(len(mapped) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[mapped] * up[: len(mapped)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hashed_words(column: pa.Array, table: np.ndarray = WORD_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of texts: its range, the hashes of its words, and the texts' offsets into them."""
    data, offsets = utf8_buffer(column)
    for first, last in text_slices(offsets):
        own = offsets[first : last + 1]
        mapped, starts, ends, at = word_spans(data[own[0] : own[-1]], own - own[0], table)
        yield first, last, hash_spans(mapped, starts, ends), at
