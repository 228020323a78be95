"""Words of many texts at once, as numpy arrays.

A block of UTF-8 texts is split and hashed with array operations only, so the cost is a few
nanoseconds per byte. Hashes are the same in every process and at every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split and hashed together.
BLOCK_BYTES = 2 << 20
_SEGMENT = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _byte_class(outside: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for first, last in outside:
        table[first : last + 1] = False
    return table


#: Everything but the ASCII spaces: ``[^\x20\x09-\x0D]+``.
SPACED = _byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Digits, lower-case letters and all that is not ASCII: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``.
ALPHANUMERIC = _byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one to one)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of an odd base modulo 2**64, and their inverses; the tables grow on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 2**64))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, dtype=np.uint64)])) for b in (self.base, self.inverse))
        return self.up, self.down


_powers = _Powers(_BASE)


class SequenceHash:
    """Hashes of runs ``[start, end)`` of a value array, each in constant time from prefix sums."""

    def __init__(self, values: np.ndarray):
        up, self._down = _powers.to(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a block of texts: byte positions in ``data``, 64-bit hashes, and the first word
    of each text (with a closing entry)."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all runs of ``size`` words within one text, and their hashes."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))
        starts = np.flatnonzero(left >= size)
        return starts, SequenceHash(self.hashes).of(starts, starts + size)


def covered(n: int, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in any of the runs of ``size`` that begin at ``starts``."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + size, minlength=n + 1)
    return np.cumsum(steps)[:n] > 0


def split_words(texts: list[bytes | None], word_bytes: np.ndarray) -> Words:
    """Split texts into maximal runs of ``word_bytes``; a null text has no words."""
    texts = [t or b"" for t in texts]
    data = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(word_bytes[raw], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, a + _SEGMENT, side="right")))
        hashes[i:j] = SequenceHash(_BYTE_VALUES[raw[a : ends[j - 1]]]).of(starts[i:j] - a, ends[i:j] - a)
        i = j
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut Arrow batches into slices of about ``size`` bytes of text, with their UTF-8 texts.
    A text longer than that is a slice of its own."""
    for batch in batches:
        column = batch.column(text).cast(pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        a = 0
        while a < len(column):
            b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + size, side="right")))
            yield batch.slice(a, b - a), column.slice(a, b - a).to_pylist()
            a = b
