"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Used inside Arrow functions: a batch is cut into slices of bounded size, and
each slice's words are found and hashed without a Python loop over them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; arrays over them take a few tens of times as much memory.
SLICE_BYTES = 2 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 2**64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=np.uint64)


def byte_class(*excluded: tuple[int, int]) -> np.ndarray:
    """True for bytes that belong to words: all but the excluded ranges, ends included."""
    table = np.ones(256, bool)
    for low, high in excluded:
        table[low : high + 1] = False
    return table


#: Words as runs without ASCII white space.
NOT_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text_col: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each part holds about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other characters are left alone."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


@dataclass
class Words:
    """Byte ranges of the words of several texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: a polynomial in its bytes, from sums over the whole slice."""
        n = len(self.data)
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _powers(_FACTOR, n), out=sums[1:])
        # dividing by the power at its start makes a word's value independent of its place
        return mix((sums[self.ends] - sums[self.starts]) * _powers(_INVERSE, n)[self.starts])


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1), modulo 2 ** 64."""
    powers = np.full(count, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def mix(value: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of word bytes; a text's end also ends its last word."""
    inside = in_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    starts[filled] = inside[filled]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(starts)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` words inside one text; also the number of each run's first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.full(n, np.uint64(length))
    for k in range(length):
        value = (value ^ hashes[k : k + n]) * _FACTOR
        value ^= value >> np.uint64(32)
    ends = np.repeat(first[1:], np.diff(first))[:n]
    whole = np.flatnonzero(np.arange(n) + length <= ends)
    return value[whole], whole


def word_hashes(data: np.ndarray, offsets: np.ndarray, step: int = SLICE_BYTES // 2) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of each text's first word.

    The bytes are worked through in pieces that end after white space, within a
    text if need be, so that only the hashes of a long text are held as a whole.
    """
    counts = np.zeros(len(offsets) - 1, np.int64)
    found, start = [np.zeros(0, np.uint64)], 0
    while start < len(data):
        stop = start + step
        while stop < len(data) and NOT_SPACE[data[stop - 1]]:
            spaces = np.flatnonzero(~NOT_SPACE[data[start:stop]])
            stop = start + int(spaces[-1]) + 1 if len(spaces) else stop + step
        stop = min(stop, len(data))
        first = int(np.searchsorted(offsets, start, side="right")) - 1
        last = int(np.searchsorted(offsets, stop, side="left"))
        words = find_words(data[start:stop], np.clip(offsets[first : last + 1], start, stop) - start)
        counts[first:last] += words.counts
        found.append(words.hashes())
        start = stop
    return np.concatenate(found), np.concatenate([[0], np.cumsum(counts)])
