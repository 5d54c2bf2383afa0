"""Word boundaries and 64-bit word hashes of whole Arrow text columns, without per-word Python objects.

A word is a run of bytes other than space and 0x09-0x0D. Texts are handled in blocks of a few
megabytes, so memory stays flat however many rows a batch holds; one longer text is one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of codes[start:end] for every run, from one running sum."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(codes)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers_of(_INVERSE, len(codes) + 1)[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Texts `rows` of a column: text i has data[bounds[i]:bounds[i + 1]] and words first[i]:first[i + 1]."""

    rows: range
    bounds: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def windows(self, size: int) -> np.ndarray:
        """Hash of the `size` words from each word on; the last size - 1 words of the block get none."""
        n = max(0, len(self.hash) - size + 1)
        starts = np.arange(n)
        return _run_hashes(self.hash, starts, starts + size)

    def text_of(self) -> np.ndarray:
        """Number of the text (within the block) that each word belongs to."""
        return np.repeat(np.arange(len(self.rows)), np.diff(self.first))


def blocks(texts: pa.Array, lower: bool, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split every text into hashed words, about `size` bytes at a time; null texts have none. `lower` folds A-Z only."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        part, bounds = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        edge = np.zeros(len(part) + 1, bool)
        edge[bounds] = True
        space = _IS_SPACE[part]
        start, end = ~space, ~space
        start[1:] &= space[:-1] | edge[1:-1]
        end[:-1] &= space[1:] | edge[1:-1]
        start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
        part = _LOWER[part] if lower else part
        yield Block(range(lo, hi), bounds, part, start, end, np.searchsorted(start, bounds), _run_hashes(_BYTE_CODES[part], start, end))
        lo = hi


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i + 1]] for every i; 0 where that is empty."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[bounds])
