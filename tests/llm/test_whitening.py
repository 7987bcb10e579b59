"""Contour components against a dense solver, and whitening against plain numpy over all rows."""

import math

import numpy as np
import pytest

from fermata.llm.whitening import contour, slices, whitened

SCHEMA = "vec_id long, embedding array<float>, key string, vector int"


@pytest.mark.parametrize("spectrum", [
    np.linspace(1, 2, 40), np.logspace(-6, 3, 40), [5.0] * 12 + [1.0] * 28, [900.0, 1e-9, 2e-9] + [0.0] * 37,
    np.concatenate([np.full(20, 3.0) + np.arange(20) * 1e-8, np.ones(20)]),
])
def test_slices_hold_every_eigenvector(spectrum):
    q = np.linalg.qr(np.random.default_rng(5).standard_normal((40, 40)))[0]
    matrix = q * np.asarray(spectrum, float) @ q.T
    matrix = (matrix + matrix.T) / 2
    expected = np.sort(spectrum)[::-1]
    expected = expected[expected > expected[0] * 1e-12]
    found = []
    for part in slices(matrix, 32):
        values, vectors = contour(matrix, *part)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * expected[0])
        found += values.tolist()
    assert len(found) >= min(32, len(expected))
    assert np.allclose(sorted(found, reverse=True), expected[:len(found)], atol=1e-12 * expected[0])


def check(frame, rows, k):
    used = [(i, np.array(v, np.float32).astype(float)) for i, v in rows
            if v and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)]
    x = np.floor(64 * np.array([v for _, v in used])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    scores = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    got = whitened(frame([(i, v, "clash", 0) for i, v in rows], SCHEMA), "vec_id", "embedding").collect()
    assert len(got) == n * k
    by = {}
    for r in got:
        by.setdefault((r["vec_id"], r["component"]), []).append(r)
    for row, (i, _) in enumerate(used):
        for c in range(k):
            for r in by[i, c + 1]:
                assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[row], sums))
                assert abs(abs(r["whitened"]) - abs(scores[row, c])) < 1e-8
                assert abs(r["explained"] - values[c] / np.var(x, axis=0).sum()) < 1e-10
                assert r["identity_error"] < 1e-9


def test_equals_numpy_and_drops_odd_vectors(frame):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 6)) * [9, 5, 3, 2, 1, 0.5]).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf, 0.0, 0.0, 0.0, 0.0, 0.0], [1.0] * 5]
    check(frame, list(enumerate(vectors + odd + [vectors[0]] * 150)), 6)


def test_no_variance_and_no_rows(frame):
    assert whitened(frame([(i, [1.0, 2.0], "", 0) for i in range(4)], SCHEMA), "vec_id", "embedding").count() == 0
    assert whitened(frame([], SCHEMA), "vec_id", "embedding").count() == 0
