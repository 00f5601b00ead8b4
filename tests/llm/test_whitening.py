"""Whitening against a decomposition of the whole covariance at once."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import whitening


def check_spectrum(spectrum: whitening.Spectrum, vectors: np.ndarray) -> None:
    centred = vectors - vectors.mean(axis=0)
    scatter = centred.T @ centred
    basis = spectrum.vectors
    size = max(1.0, np.abs(scatter).max())
    assert np.allclose(spectrum.mean, vectors.mean(axis=0))
    assert np.allclose(basis.T @ basis, np.eye(len(basis)), atol=1e-10)
    assert np.allclose(basis @ np.diag(spectrum.values) @ basis.T, scatter, atol=1e-9 * size)


@pytest.mark.parametrize("kind", ["full", "flat", "few", "repeated", "axes", "one column", "tiny and huge"])
def test_spectrum_of_added_and_merged_vectors(kind):
    rng = np.random.default_rng(7)
    vectors = {
        "full": rng.standard_normal((200, 12)),
        "flat": rng.standard_normal((200, 3)) @ rng.standard_normal((3, 12)),
        "few": rng.standard_normal((5, 12)),
        "repeated": np.repeat(rng.integers(-3, 3, (4, 12)), 25, axis=0).astype(float),
        "axes": np.tile(np.eye(12), (5, 1)),
        "one column": rng.standard_normal((50, 1)),
        "tiny and huge": rng.standard_normal((100, 12)) * 10.0 ** np.arange(-6, 6),
    }[kind]
    whole, left, right = (whitening.Spectrum(vectors.shape[1]) for _ in range(3))
    for i, vector in enumerate(vectors):
        whole.add(vector)
        (left if i % 3 else right).add(vector)
    check_spectrum(whole, vectors)
    left.merge(right)
    check_spectrum(left, vectors)


def test_whitening_against_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 3)
    rng = np.random.default_rng(3)
    points = rng.standard_normal((700, 20)) * np.linspace(1, 3, 20)
    points[600:] = points[0]
    rows = [(i, x.tolist()) for i, x in enumerate(points)]
    odd = [(2000, None), (2001, []), (2002, [None] + [1.0] * 19), (2003, [math.nan] * 20), (2004, [math.inf] * 20), (None, [1.0] * 20), (2005, [1.0])]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").repartition(11)
    frame = frame.where(whitening.usable(F.col("embedding"))).withColumn("size", F.lit("x"))
    vectors = frame.withColumn("vector", whitening.fixed_point(F.col("embedding"), 64, 1_000_000))
    found = whitening.whiten(vectors, whitening.fit_whitening(vectors)).collect()

    x = np.floor(64 * np.vstack([points, np.ones((1, 20))])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit - 1_000_000) - (fit - 1_000_000).mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis[:, ::-1]
    # The vector with a single entry is the only one of its length and differs from nothing.
    assert len(found) == 701 * 16
    table = {(-1 if r.vec_id is None else r.vec_id, r.component): r for r in found}
    for component in range(1, 17):
        own = [table[i, component] for i in [*range(700), -1]]
        expected = ((x - 1_000_000) - (fit - 1_000_000).mean(axis=0)) @ basis[:, component - 1] / math.sqrt(values[component - 1])
        got = np.array([r.whitened for r in own])
        assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-9)
        assert [r.deviation for r in own] == [sum((n * int(a) - int(b)) ** 2 for a, b in zip(row, sums, strict=True)) for row in x]
        assert {r.n for r in own} == {n}
        assert np.isclose(own[0].explained, values[component - 1] / values.sum())
        assert own[0].identity_error < 1e-9


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert whitening.whiten(none, whitening.fit_whitening(none)).count() == 0
    one = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id long, vector array<long>")
    assert whitening.whiten(one, whitening.fit_whitening(one)).count() == 0
