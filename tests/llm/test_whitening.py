"""Whitening against numpy's eigenvectors and exact whole-number sums."""

from __future__ import annotations

import numpy as np
import pytest

from batchguard.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 7, 40])
@pytest.mark.parametrize("values", [
    lambda n: np.arange(1, n + 1), lambda n: np.ones(n), lambda n: np.zeros(n),
    lambda n: 10.0 ** -np.arange(n), lambda n: np.arange(n) % 3 - 1.0])
def test_components_are_eigenvectors(size, values):
    axes, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    a = (axes * values(size)) @ axes.T
    a = (a + a.T) / 2
    found, vectors = whitening.components(a)
    scale = max(np.linalg.norm(a), 1)
    assert np.allclose(np.sort(found), np.linalg.eigvalsh(a), atol=1e-13 * scale)
    assert np.linalg.norm(a @ vectors - vectors * found) < 1e-12 * scale
    assert np.linalg.norm(vectors.T @ vectors - np.eye(size)) < 1e-12


def write(spark, tmp_path, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened int").repartition(5) \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, str(tmp_path))


def test_embeddings_equal_a_direct_calculation(spark, tmp_path):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((300, 40)) * np.linspace(0.2, 4, 40) + 5).astype(np.float32)
    good[100:200] = good[0]  # a third of all vectors are copies
    odd = [None, [], [1.0] * 39, [float("nan")] * 40, [float("inf")] + [0.0] * 39, [None] * 40]
    out = write(spark, tmp_path, [*good, *odd]).toPandas()
    x = np.floor(64 * good.astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    away = x - sums / n
    values, axes = np.linalg.eigh(away.T @ away / n)
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    assert set(out.vec_id) == set(range(n)) and len(out) == 32 * n and set(out.n) == {n}
    out = out.sort_values(["vec_id", "component"])
    got, want = out.whitened.to_numpy().reshape(n, 32), away @ axes / np.sqrt(values)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-7)
    deviation = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]
    assert out.deviation.to_numpy().reshape(n, 32)[:, 0].tolist() == deviation
    assert np.allclose(out.explained[:32], values / (away ** 2).sum() * n, rtol=1e-9)
    assert out.identity_error.nunique() == 1 and out.identity_error.iloc[0] < 1e-9


def test_vectors_without_variance_have_no_whitened_value(spark, tmp_path):
    same = write(spark, tmp_path / "same", [[1, 2], [1, 2], [1, 2]]).collect()
    assert len(same) == 6 and all(r.whitened is None and r.deviation == 0 and r.identity_error is None for r in same)
    line = write(spark, tmp_path / "line", [[0, 5], [1, 5], [2, 5]]).collect()
    assert {r.component for r in line if r.whitened is not None} == {1}
    assert write(spark, tmp_path / "none", [None, []]).count() == 0
