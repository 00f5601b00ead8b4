"""Rolling fingerprints of whole batches of texts in numpy.

A sequence's fingerprint is a polynomial of its elements' hashes modulo 2**64; with running sums
the fingerprint of any stretch takes one subtraction, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
#: Texts in one run at most, so that a text's place in it fits in 16 bits.
MOST_TEXTS = 1 << 16
_INVERSE = pow(BASE, -1, 1 << 64)
_BYTE_HASHES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        steps = np.full((2, size), [[BASE], [_INVERSE]], np.uint64)
        steps[:, 0] = 1
        _powers = tuple(np.multiply.accumulate(steps, axis=1))
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Sequence:
    """Running sums over elements, for fingerprints of any stretch of them."""

    def __init__(self, elements: np.ndarray):
        self.sums = np.zeros(len(elements) + 1, np.uint64)
        np.cumsum(elements * powers(len(elements) + 1)[0][:-1], out=self.sums[1:])

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the stretches from ``start`` to before ``end``."""
        return (self.sums[end] - self.sums[start]) * powers(len(self.sums))[1][start]

    def windows(self, width: int) -> np.ndarray:
        """Fingerprints of all windows of ``width`` elements, by first element."""
        n = max(0, len(self.sums) - width)
        return (self.sums[width:] - self.sums[:n]) * powers(len(self.sums))[1][:n]


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of all stretches of ``width`` bytes."""
    return mix(Sequence(_BYTE_HASHES[data]).windows(width))


def text_slices(column: pa.Array, most: int = 1 << 19) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts with about ``most`` bytes together, so that work arrays stay in cache.

    Yields first row, end row, the bytes, and the offset of each text in them (one more than rows).
    A null text is empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
        end = min(end, start + MOST_TEXTS)
        yield start, end, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a run of texts: their hashes, first bytes, end bytes, and each text's first word.

    The last array has one entry more than there are texts. Words are stretches without white space.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64)
    filled = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first = filled.copy()
    first[1:] &= ~filled[:-1] | cut[1:-1]
    last = filled.copy()
    last[:-1] &= ~filled[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = mix(Sequence(_BYTE_HASHES[data]).stretch(starts, ends) ^ (ends - starts).astype(np.uint64))
    return hashes, starts, ends, np.searchsorted(starts, offsets)
