"""Whole texts to word hashes, vectorised over Arrow string buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Its 64-bit hash ignores the case of A-Z. All functions work on one chunk of rows; ``chunks``
cuts Arrow batches so that a chunk holds a few megabytes of text, or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    h = h.astype(np.uint64)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BASE = 0xD1342543DE82EF95
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below 2**bits."""
    out = np.ones(1, np.uint64)
    for i in range(bits):
        out = np.concatenate([out, out * np.uint64(pow(base, 1 << i, 1 << 64))])
    return out


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of ``column``, at least one row each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and the offset of each text (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of a chunk in order: byte ranges, hashes, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # words bounds[i]:bounds[i + 1] belong to text i


def words(texts: pa.Array, between: np.ndarray = WHITE_SPACE) -> Words:
    """The words of ``texts``; ``between`` marks, of the 256 byte values, those that part words."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = ~between[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:]
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    starts, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
    bits = max(21, int(n).bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(BASE, bits)[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(INVERSE, bits)[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; one for the whole sequence if it is shorter."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        total += hashes[i:len(hashes) - width + 1 + i] * np.uint64(pow(BASE, i + 1, 1 << 64))
    return mix(total)
