"""Search and whitening of embeddings against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundcast.llm import jobs, top_k, whitening

ROWS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(5)
    out = [(i, [float(np.float32(x)) for x in draw.normal(size=6)]) for i in range(350)]
    out += [(i, out[3][1]) for i in range(400, 460)]  # copies: ties, and one vector that weighs once
    out += [(500, None), (600, [float("nan")] * 6), (601, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (700, [float("inf")] + [0.0] * 5), (800, [1.0, 2.0]), (900, [])]
    return out


@pytest.fixture(scope="module")
def folder(spark, vectors, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame([(*v, 0) for v in vectors], ROWS).repartition(7).write.parquet(f"{path}/embeddings.parquet")
    return path


def whole(vectors, factor):
    good = [(i, v) for i, v in vectors if v and len(v) == 6 and all(x is not None and np.isfinite(x) for x in v)]
    return {i: np.floor(factor * np.array(v, dtype=np.float64)).astype(np.int64) for i, v in good}


@pytest.mark.parametrize("block", [2048, 2])
def test_search_matches_sorting_all_scores(spark, folder, vectors, monkeypatch, block):
    monkeypatch.setattr(top_k, "BLOCK", block)
    known = whole(vectors, 1024)
    want = set()
    for q in (i for i in known if i % 100 == 0):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:10]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = jobs.find_nearest(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_search_with_few_rows_and_large_numbers(spark):
    rows = spark.createDataFrame([(0, [3 << 28, -5]), (1, [1 << 28, 7]), (2, [-(1 << 28), 1]), (None, [1, 1])], "vec_id long, vector array<long>")
    got = {tuple(r) for r in top_k.top_k(rows, rows.where("vec_id = 0")).collect()}
    assert got == {(0, 1, 1, (3 << 56) - 35), (0, 2, 2, -(3 << 56) - 5)}
    assert top_k.top_k(rows.limit(0), rows.limit(0)).count() == 0


def test_whitening_matches_plain_version(spark, folder, vectors):
    known = whole(vectors, 256)
    fit = np.unique(np.array(list(known.values())), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    away = fit - total / n
    values, axes = np.linalg.eigh(away.T @ away / n)
    values, axes = values[::-1], axes[:, ::-1]
    got = jobs.whiten_embeddings(spark, folder).collect()
    assert len(got) == 4 * len(known)
    signs = {}
    for r in got:
        c = r.component - 1
        want = float((known[r.vec_id] - total / n) @ axes[:, c] / np.sqrt(values[c]))
        sign = signs.setdefault(c, np.sign(want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-9)
        assert r.n == n and r.deviation == int(((n * known[r.vec_id] - total) ** 2).sum())
        assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_eigenvectors_of_close_and_equal_eigenvalues():
    draw = np.random.default_rng(2)
    basis = np.linalg.qr(draw.normal(size=(12, 12)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal to extended precision
        basis = basis @ (np.eye(12) * 1.5 - basis.T @ basis / 2)
    values = np.array([5, 5 - 1e-9, 5 - 2e-9, 3, 3, 3, 1, 1e-3, 1e-3, 1e-6, 0, 0], dtype=np.longdouble)
    a = basis @ np.diag(values) @ basis.T
    found, x = whitening.principal_components(a, 12)
    assert np.allclose(found, values.astype(float), rtol=1e-14, atol=1e-15)
    assert np.abs(x.T @ x - np.eye(12)).max() < 1e-15
    assert np.abs(np.abs((basis[:, :3].T @ x[:, :3]).astype(float)) - np.eye(3)).max() < 1e-8  # told apart though 1e-9 away


def test_one_vector_or_none(spark):
    rows = spark.createDataFrame([(1, [4, 2]), (2, [4, 2]), (None, [4, 2])], "vec_id long, vector array<long>")
    got = whitening.whiten(rows).collect()
    assert len(got) == 6 and all((r.n, r.deviation, r.whitened, r.explained) == (1, 0, None, 0.0) for r in got)
    assert whitening.whiten(rows.limit(0)).count() == 0
    assert whitening.whiten(rows.select("vec_id", F.lit(1).alias("label"), "vector")).columns == whitening.whiten(rows.limit(0)).columns
