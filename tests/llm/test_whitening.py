"""Whitened components against a dense eigensolver and exact sums in plain Python."""

import math

import numpy as np
import pytest

from eventfeed.llm.whitening import principal_components, whiten


def test_components_of_random_matrices():
    rng = np.random.default_rng(2)
    for size in (1, 2, 3, 8, 40):
        for rank in (size, size + 3, max(1, size // 2)):
            x = rng.standard_normal((rank, size)) * rng.uniform(0.1, 100, size)
            matrix = x.T @ x
            values, vectors = principal_components(matrix)
            want = np.linalg.eigvalsh(matrix)[::-1][:min(8, rank)]
            assert np.allclose(values, want, rtol=1e-11, atol=1e-11 * want[0])
            assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
            assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * want[0])


def test_equal_and_close_eigenvalues():
    q, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((12, 12)))
    spectrum = np.array([5, 5, 5, 5 - 1e-13, 3, 3, 3 - 1e-9, 1, 1, 0, 0, 0])
    matrix = (q * spectrum) @ q.T
    values, vectors = principal_components((matrix + matrix.T) / 2)
    assert np.allclose(values, spectrum[:8]) and np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    assert np.allclose(principal_components(np.diag([2.0, 7.0, 4.0]))[0], [7, 4, 2])


def test_whitened_rows(spark):
    rng = np.random.default_rng(4)
    clean = (rng.standard_normal((300, 10)) @ rng.standard_normal((10, 10))).astype(np.float32)
    rows = [(i, [float(v) for v in x], "a") for i, x in enumerate(clean)] + [(7, [float(v) for v in clean[7]], "b")]
    odd = [None, [], [math.nan] * 10, [None] + [0.0] * 9, [math.inf] + [0.0] * 9, [1.0, 2.0]]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>, component string").repartition(5)
    got = whiten(table.select("vec_id", "vector")).collect()
    x = [[math.floor(1024 * v) + 100_000 for v in r[1]] for r in rows[:301]]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    assert {(r.vec_id, r.deviation) for r in got} == {
        (row[0], sum((n * v - s) ** 2 for v, s in zip(values, sums))) for row, values in zip(rows, x)}
    centred = np.array(x) - np.array(sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    place = {row[0]: i for i, row in enumerate(rows[:300])}
    white = centred @ vectors / np.sqrt(values)
    for k in range(1, 9):
        mine = np.array([r.whitened for r in sorted(got, key=lambda r: r.vec_id) if r.component == k])
        want = np.array([white[place[i], k - 1] for i in sorted(row[0] for row in rows[:301])])
        assert np.allclose(mine * np.sign(mine @ want), want, atol=1e-9)
    assert all(r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) for r in got)
    assert {r.identity_error for r in got}.pop() < 1e-9


def test_tables_without_variance(spark):
    schema = "vec_id long, vector array<double>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0
    # Two rows differ in one direction only.
    got = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (None, [3.0, 2.0])], schema)).collect()
    assert sorted(round(r.whitened, 9) for r in got) == [-1, 1] and {r.component for r in got} == {1}
