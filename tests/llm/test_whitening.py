"""Whitening against numpy's eigenvectors and sums of unbounded whole numbers."""

import math

import numpy as np
import pytest

from tandem.llm import whitening

NAN, INF = math.nan, math.inf


@pytest.mark.parametrize("kind", ["random", "equal", "clusters", "split", "low rank"])
@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_leading_components_solve_the_matrix(kind, size):
    rng = np.random.default_rng(size)
    matrix = np.cov(rng.normal(size=(size, 3 * size)) * 100).reshape(size, size)
    turned = np.linalg.qr(rng.normal(size=(size, size)))[0]
    if kind == "equal":
        matrix = 7.0 * np.eye(size)
    elif kind == "clusters":
        matrix = turned @ np.diag([9 + 1e-13 * i if i < 6 else 1 / (i + 1) for i in range(size)]) @ turned.T
    elif kind == "split":
        matrix[: size // 2, size // 2 :] = matrix[size // 2 :, : size // 2] = 0
    elif kind == "low rank":
        matrix = np.outer(turned[0], turned[0]) * 5
    matrix = (matrix + matrix.T) / 2
    k = 1 if kind == "low rank" else 8
    values, vectors = whitening.leading_components(matrix, k)
    norm = np.linalg.norm(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-13 * norm)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * norm)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=6) * [5, 3, 1, 1, 0.5, 0.1]).tolist()) for i in range(300)]
    rows += [(400 + i, rows[0][1]) for i in range(100)]  # copies
    odd = [(500, None), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (502, [NAN] * 6), (503, [INF] * 6), (504, []), (505, [1.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, x int")
    vectors = whitening.whole_vectors(table)
    model = whitening.fit(vectors, components=4)
    found = sorted(whitening.whiten(vectors, model).collect())
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in rows])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1][:4], components[:, ::-1][:, :4]
    white = (centred @ components / np.sqrt(values)).ravel()
    got = np.array([r["whitened"] for r in found])
    signs = np.tile(np.sign(white[:4] * got[:4]), n)
    assert np.allclose(got, white * signs, atol=1e-9)
    assert [(r["vec_id"], r["component"]) for r in found] == [(i, c) for i, _ in rows for c in (1, 2, 3, 4)]
    assert [r["deviation"] for r in found[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert {r["n"] for r in found} == {n} and max(r["identity_error"] for r in found) < 1e-10
    assert np.allclose([r["explained"] for r in found[:4]], values / np.trace(centred.T @ centred / n))


def test_deviation_beyond_a_long_is_null():
    model = whitening.Whitening(2, np.array([2**61, 0], dtype=object), np.zeros((2, 1)), np.zeros(1))
    assert whitening._deviations(np.array([[2**60, 3], [0, 0]]), model) == [36, None]


def test_tables_without_variance_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<double>")
    for rows in (table, table.limit(0)):
        vectors = whitening.whole_vectors(rows)
        assert whitening.whiten(vectors, whitening.fit(vectors)).count() == 0
