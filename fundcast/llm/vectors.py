"""Vectors of whole numbers: exact sums and products of what a column of embeddings holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """The vector is there, and so are all its components, as finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(False))


def scaled(vector: str, factor: int) -> Column:
    """floor(factor * x) of every component x, computed as double."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(factor)) * x.cast("double")))


def matrices(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors, one row each, of blocks of at most ``rows`` rows (columns: id, vector).
    All vectors have the same length."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part.column(0), part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of whole numbers without rounding: in doubles, which is fast, where every sum fits in
    their 53 bits, else in 64-bit or longer integers."""
    if not a.size or not b.size:
        return np.zeros((len(a), b.shape[1]), dtype=np.int64)
    most = a.shape[1] * max(abs(int(a.min())), abs(int(a.max()))) * max(abs(int(b.min())), abs(int(b.max())))
    if most < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b if most < 1 << 63 else a.astype(object) @ b.astype(object)


def lengths(rows: DataFrame, vector: str) -> list[int]:
    """The lengths of the vectors, the most frequent first: one number for each that occurs."""
    found = rows.groupBy(F.size(vector).alias("d")).count().where("d > 0").orderBy(F.desc("count"), "d").collect()
    return [r.d for r in found]
