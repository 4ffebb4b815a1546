"""Singular values and directions against numpy, and whitening against one made from all rows at once."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyspark.llm import bidiagonal, whitening


def _matrices():
    rng = np.random.default_rng(3)
    turn = lambda n: np.linalg.qr(rng.normal(size=(n, n)))[0]
    yield from (rng.normal(size=(n, n)) for n in (1, 2, 3, 17, 64))
    yield from (np.eye(9), np.zeros((4, 4)), np.diag([3.0, 0, 3, 0, 1]))
    yield rng.normal(size=(40, 40)) * np.logspace(0, -8, 40)
    yield turn(32) @ np.diag(np.repeat(np.arange(16.0, 0, -1), 2)) @ turn(32)
    yield turn(32) @ np.diag(1 + 1e-9 * np.arange(32)) @ turn(32)
    yield np.pad(rng.normal(size=(5, 30)), ((0, 25), (0, 0)))


@pytest.mark.parametrize("r", list(_matrices()), ids=lambda r: str(len(r)))
def test_directions_equal_numpy(r):
    values, vectors = bidiagonal.principal_directions(r)
    want = np.linalg.svd(r, compute_uv=False)
    want = want[want > want.max() * 1e-13]
    assert len(values) == len(want)
    np.testing.assert_allclose(np.sqrt(values), want, rtol=1e-7 if len(want) and want[-1] < 1e-6 else 1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-11)
    np.testing.assert_allclose(r.T @ (r @ vectors), vectors * values, atol=1e-12 * max(want.max(initial=0), 1) ** 2)


def _embeddings(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(7).write.parquet(f"{folder}/embeddings.parquet")
    return whitening.whiten_embeddings(spark, folder).collect()


def test_whitening_equals_direct_computation(spark, tmp_path):
    rng = np.random.default_rng(8)
    m = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    m[:, 7] = 0.5
    rows = [(i, [float(c) for c in v], "a") for i, v in enumerate(m)] + [(3, m[3].tolist(), "b"), (None, m[4].tolist(), None)] * 20
    odd = [(900, None, ""), (901, [None] + [1.0] * 19, ""), (902, [math.nan] * 20, ""), (903, [math.inf] + [0.0] * 19, "")]
    got = _embeddings(spark, str(tmp_path), rows + odd)
    x = np.floor(64 * m.astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    c = (fit * n - sums) / n
    values, vectors = np.linalg.eigh(c.T @ c / n)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    assert len(got) == len(rows) * 16 and {r.vec_id for r in got} == {r[0] for r in rows}
    signs = {r.component: np.sign(r.whitened * ((x[0] * n - sums) / n @ vectors[:, r.component - 1])) for r in got if r.vec_id == 0}
    for r in got:
        v = (x[4 if r.vec_id is None else r.vec_id] * n - sums).tolist()
        j = r.component - 1
        assert r.n == n and r.deviation == sum(a * a for a in v)
        assert r.whitened == pytest.approx(signs[r.component] * (np.array(v) / n @ vectors[:, j]) / math.sqrt(values[j]), abs=1e-8)
        assert r.explained == pytest.approx(values[j] / (c * c).sum() * n, rel=1e-9)
        assert r.identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], [(1, [], "")]])
def test_no_variance_gives_no_rows(spark, tmp_path, rows):
    assert _embeddings(spark, str(tmp_path), rows) == []


def test_huge_and_short_vectors(spark, tmp_path):
    got = _embeddings(spark, str(tmp_path), [(1, [3e38, 1.0], ""), (2, [-3e38], ""), (3, [0.0, 5.0], "")])
    assert {(r.vec_id, r.component) for r in got} == {(i, k) for i in (1, 2, 3) for k in (1, 2)}
    assert all(r.deviation is None for r in got if r.vec_id < 3) and all(math.isfinite(r.whitened) for r in got)
