"""Shuffles of large numpy columns, packed into one row per block of texts and bucket.

Operators that compare every word or shingle of a corpus with all others would move one row
per item. Here a task sorts its items by bucket and sends each bucket's part as a few
compressed binary columns, so Spark moves thousands of rows instead of billions of tiny ones.
The number of buckets follows the number of items, so that a bucket always fits in a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Items that one bucket holds on average.
BUCKET_ITEMS = 2_000_000


def bucket_count(items: int, rows: DataFrame, most: int = BUCKET_ITEMS) -> int:
    """Buckets for so many items: enough to bound each one, and to keep all tasks busy."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(items / most))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket by the upper 32 bits of a hash, so that the lower bytes tell items of one apart."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def low_bytes(hashes: np.ndarray, width: int) -> bytes:
    """The lower ``width`` bytes of each hash."""
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def from_low_bytes(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), dtype=np.uint8)
    out[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(-1, width)
    return out.view(np.uint64).ravel()


def squeeze(values: np.ndarray) -> bytes:
    """An array compressed, for columns with runs or small values."""
    return pa.compress(np.ascontiguousarray(values).tobytes(), codec="zstd", asbytes=True)


def unsqueeze(data: bytes, n: int, dtype: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, decompressed_size=n * np.dtype(dtype).itemsize, codec="zstd", asbytes=True), dtype=dtype)


def parts(buckets: np.ndarray, n: int) -> tuple[np.ndarray, Iterator[tuple[int, slice]]]:
    """An order that sorts items by bucket and keeps their order within it, and the slice of
    that order for every bucket that has items."""
    order = np.argsort(buckets.astype(np.uint16 if n <= 1 << 16 else np.uint32), kind="stable")
    edges = np.searchsorted(buckets[order], np.arange(n + 1))
    return order, ((int(b), slice(edges[b], edges[b + 1])) for b in np.flatnonzero(np.diff(edges)))
