"""Columns of text as flat numpy arrays: words, and 64-bit hashes of any run of symbols.

A chunk of texts is one byte array with offsets, as Arrow stores it, so splitting and hashing
cost a few array passes per chunk and no Python step per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; arrays of eight bytes per text byte follow from it.
CHUNK_BYTES = 2_000_000

#: The same for scans that hold dozens of such arrays at a time.
SMALL_CHUNK_BYTES = 500_000

#: Most texts handled at once, so that two bytes can number them.
CHUNK_TEXTS = 1 << 15

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {_STEP: np.ones(1, np.uint64), _BACK: np.ones(1, np.uint64)}


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of text and CHUNK_TEXTS texts at most; a
    longer text is a slice alone. The column may also hold lists of 64-bit numbers."""
    for batch in batches:
        values = batch.column(column)
        lengths = pc.multiply(pc.list_value_length(values), 8) if pa.types.is_list(values.type) else pc.binary_length(values)
        ends = np.cumsum(lengths.fill_null(0).to_numpy(False), dtype=np.int64)
        start = 0
        while start < len(ends):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size, "right")))
            stop = min(stop, start + CHUNK_TEXTS)
            yield batch.slice(start, stop - start)
            start = stop


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim is not None:
        trim(0)


def frees_memory(scan: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``scan`` with the memory that is kept for reuse, by Arrow and by numpy's allocator, given back
    at its end. Spark's Python processes stay for later tasks, and what idle ones keep is missing
    to those that work."""

    @wraps(scan)
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from scan(batches)
        _release_memory()

    return run


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one more entry than texts).
    A null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None:
        return np.empty(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte as it is."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each text's first word (one more
    entry than texts). No word reaches over the end of its text."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    begins, stops = offsets[:-1][full], offsets[1:][full] - 1
    first[begins], last[stops] = inside[begins], inside[stops]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(1 << n.bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them is even."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Spans:
    """Hashes of any spans of a symbol array, each in constant time from running sums."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _power(_STEP, len(symbols)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _power(_BACK, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def byte_spans(data: np.ndarray) -> Spans:
    return Spans(_BYTE_VALUES[data])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word; equal words have equal hashes in every task."""
    return byte_spans(data).hashes(starts, ends)


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs flat[start : start + length] one after another."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
