"""Whitened embeddings against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from triptych.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_whitened_vectors_equal_numpy(spark):
    draw = np.random.Generator(np.random.PCG64(1))
    vectors = (draw.standard_normal((400, 6)) @ draw.standard_normal((6, 6)) + [0, 1, 2, -300, 4, 5]).astype(np.float32)
    vectors[50:60] = vectors[50]  # copies
    odd = [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (903, [float("inf")] + [0.0] * 5), (904, []), (905, [1.0])]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(*r, "x") for r in odd]
    out = whitening.whiten(spark.createDataFrame(rows, SCHEMA), 4).collect()
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    centred = x - x.mean(0)
    variance, directions = np.linalg.eigh(centred.T @ centred / 400)
    variance, directions = variance[::-1], directions[:, ::-1]
    want = centred @ directions / np.sqrt(variance)
    assert len(out) == 1600 and {r.vec_id for r in out} == set(range(400))
    signs = {}
    for r in out:
        i, c = r.vec_id, r.component - 1
        sign = signs.setdefault(c, np.sign(want[0, c] * next(s.whitened for s in out if s.vec_id == 0 and s.component == r.component)))
        assert r.whitened == pytest.approx(sign * want[i, c], abs=1e-7) and r.explained == pytest.approx(variance[c] / variance.sum())
        assert (r.n, int(r.deviation)) == (400, int(((400 * x[i] - x.sum(0)) ** 2).sum())) and r.identity_error < 1e-4


def test_covariance_is_exact_where_64_bits_overflow(spark):
    rows = [(i, [2.0**29 * (-1) ** i, float(i)], "") for i in range(6)]
    moments = whitening.Moments(spark.createDataFrame(rows, SCHEMA).selectExpr("cast(embedding AS array<double>) AS embedding"), whitening._steps)
    big = 2**35
    assert moments.covariance.tolist() == [[float(big**2), -big * 64 / 2], [-big * 64 / 2, 64**2 * 35 / 12]]


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_without_variance_there_are_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_a_flat_dimension_makes_no_component(spark):
    rows = [(i, [float(i), 7.0, float(i * i)], "") for i in range(9)]
    assert {r.component for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {1, 2}
