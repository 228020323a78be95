"""Whitening of embeddings: principal components of their covariance, each scaled to variance 1.

The covariance is summed over all partitions in whole numbers, around the rounded mean, so it has no
rounding error however large the table is. Its eigenvectors are first computed in single precision.
Ogita-Aishima steps, which are plain matrix products in extended precision, then square their error
each time. Where eigenvalues lie so close together that these steps can't tell their vectors apart,
the covariance is solved anew within the small space that these vectors span.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.vectors import exact_product, lengths, matrices

_STEPS = 12


def whiten(rows: DataFrame, components: int = 4) -> DataFrame:
    """Every row's first whitened components, as (vec_id, component, n, deviation, whitened, explained, identity_error).

    ``rows`` has ``vec_id`` and ``vector``, an array of whole numbers; other columns are ignored.
    Mean and covariance count each distinct vector once: ``n`` is their number. ``deviation`` is the
    exact sum of (n * x - sum)² over the dimensions and must fit in 64 bits. ``explained`` is the
    component's share of the variance. ``identity_error`` is the largest entry by which the
    covariance of the whitened distinct vectors, measured on them, differs from the identity.

    Vectors of the most frequent length take part; others and empty ones give no rows. A component
    without variance, as of a single distinct vector, has ``whitened`` NULL and explains 0.
    """
    length = next(iter(lengths(rows, "vector")), 0)
    rows = rows.where(F.size("vector") == length).select("vec_id", "vector")
    if not length:
        return rows.sparkSession.createDataFrame([], _COLUMNS)
    fit = rows.select("vector").distinct().select(F.lit(0).alias("vec_id"), "vector").checkpoint(eager=True)
    n = fit.count()
    total = [int(v) for v in _sums(fit, np.zeros(length, dtype=np.int64), square=False)[0]]
    centre = np.array([(2 * s + n) // (2 * n) for s in total], dtype=np.int64)
    products = _sums(fit, centre, square=True)
    rest = [s - n * int(m) for s, m in zip(total, centre)]
    exact = [[Fraction(int(products[i][j]) * n - rest[i] * rest[j], n * n) for j in range(length)] for i in range(length)]
    values, vectors = principal_components(extended(exact), min(components, length))
    trace = float(sum(exact[i][i] for i in range(length)))
    flat = values <= trace * 1e-15
    scale = np.where(flat, 0.0, 1 / np.sqrt(np.where(flat, 1.0, values)))
    project = _project(np.array(total, dtype=object), n, vectors * scale)
    share = [float(v) / trace if trace and not none else 0.0 for v, none in zip(values, flat)]
    error = _identity_error(fit, project, n, ~flat)
    of = lambda items: F.element_at(F.array(*[F.lit(v) for v in items]), F.col("component"))
    return rows.mapInArrow(_rows_of(project), "vec_id long, component int, deviation long, whitened double").select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", F.when(~of(flat.tolist()), F.col("whitened")).alias("whitened"),
        of(share).alias("explained"), F.lit(error).alias("identity_error"),
    )


_COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _sums(fit: DataFrame, centre: np.ndarray, square: bool) -> np.ndarray:
    """Sums over all vectors x of x - centre, or of its products with itself: one number per
    dimension or pair of them. Each partition gives one row, and groups of partitions are summed
    before the driver sees them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (x - centre for _, x in matrices(batches))
        yield from one_row(exact_product(x.T if square else np.ones((1, len(x)), dtype=np.int64), x).astype(object).ravel() for x in blocks)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from one_row(np.array([int(v) for v in row], dtype=object) for batch in batches for row in batch.column(0).to_pylist())

    def one_row(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(parts)
        if not isinstance(total, int):  # some partitions are empty
            yield pa.RecordBatch.from_arrays([pa.array([[str(v) for v in total]])], ["v"])

    groups = math.isqrt(fit.rdd.getNumPartitions()) + 1
    found = fit.mapInArrow(add, "v array<string>").repartition(groups).mapInArrow(merge, "v array<string>").collect()
    return sum(np.array([int(v) for v in r.v], dtype=object) for r in found).reshape(-1, len(centre))


def extended(exact: list[list[Fraction]]) -> np.ndarray:
    """Fractions in extended precision: the nearest double plus what it leaves."""
    near = np.array([[float(v) for v in row] for row in exact])
    left = np.array([[float(v - Fraction(float(v))) for v in row] for row in exact])
    return near.astype(np.longdouble) + left.astype(np.longdouble)


def principal_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size = np.abs(a).max() or np.longdouble(1)
    a = a / size
    one = np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(_STEPS):
        r, s = one - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(np.diag(s))
        noise = 8 * len(a) * np.finfo(np.longdouble).eps
        close = 2 * np.sqrt((off**2).sum()) + np.abs(values).max() * (2 * np.sqrt((r**2).sum()) + noise)
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > close
        step = np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
        x = x + x @ step
        order = np.argsort(values, kind="stable")
        x, values = x[:, order], values[order]
        for group in np.split(np.arange(len(a)), np.flatnonzero(np.diff(values) > close) + 1):
            if len(group) > 1:
                x[:, group] = _solve_within(a, x[:, group])
        if np.abs(step).max() < 1e-17:
            break
    x = x + x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    first = np.argsort(-values, kind="stable")[:count]
    return (values[first] * size).astype(np.float64), (x[:, first] / np.sqrt((x[:, first] ** 2).sum(axis=0))).astype(np.float64)


def _solve_within(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Turn vectors of close eigenvalues so that the matrix is diagonal within the space they span.

    The common part of the eigenvalues is taken off first, so that double precision shows how they differ.
    """
    inner = x.T @ a @ x
    inner = inner - (np.trace(inner) / len(inner)) * (x.T @ x)
    return x @ np.linalg.eigh(((inner + inner.T) / 2).astype(np.float64))[1].astype(np.longdouble)


def _project(total: np.ndarray, n: int, axes: np.ndarray):
    """The function that gives n * x - sum for rows x, and their scaled components."""

    def project(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        small = n * max(abs(int(x.min())), abs(int(x.max())), 1) < 1 << 62
        away = x * n - total.astype(np.int64) if small else x.astype(object) * n - total
        return away, (away.astype(np.float64) / n) @ axes

    return project


def _identity_error(fit: DataFrame, project, n: int, varies: np.ndarray) -> float:
    """Largest entry of the whitened distinct vectors' covariance minus the identity."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum((y := project(x)[1]).T @ y for _, x in matrices(batches))
        if not isinstance(found, int):
            i, j = np.indices(found.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(found.ravel())], ["i", "j", "v"])

    sums = fit.mapInArrow(add, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    return max((abs(r.v / n - (r.i == r.j)) for r in sums if varies[r.i] and varies[r.j]), default=0.0)


def _rows_of(project):
    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in matrices(batches):
            away, parts = project(x)
            exact = away.dtype == object or x.shape[1] * int(np.abs(away).max()) ** 2 >= 1 << 63
            deviation = (away.astype(object) ** 2 if exact else away**2).sum(axis=1)
            k = parts.shape[1]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.repeat(deviation, k), pa.int64()), pa.array(parts.ravel())],
                ["vec_id", "component", "deviation", "whitened"],
            )

    return whitened
