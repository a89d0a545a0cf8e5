"""Whitening against numpy's eigenvectors on made-up vectors."""

import numpy as np
import pytest

from txwatch.llm import whitening

SCHEMA = "vec_id bigint, embedding array<double>, out string"


def test_factor_and_rotations_give_eigenvalues():
    rnd = np.random.default_rng(1)
    for width, rank in ((1, 1), (2, 1), (7, 7), (33, 33), (40, 12)):
        rows = rnd.normal(size=(200, rank)) @ rnd.normal(size=(rank, width)) * 10.0 ** rnd.integers(-3, 3, width)
        scatter = rows.T @ rows
        factor = whitening.pivoted_cholesky(scatter)
        assert factor.shape == (width, rank)
        assert np.allclose(factor @ factor.T, scatter, atol=1e-12 * scatter.max())
        values = (whitening.one_sided_jacobi(factor) ** 2).sum(0)
        assert np.allclose(values, np.linalg.eigvalsh(scatter)[::-1][:rank], rtol=1e-9, atol=1e-12 * values[0])


def test_rows_are_whitened(spark):
    rnd = np.random.default_rng(2)
    vectors = (rnd.normal(size=(300, 9)) @ rnd.normal(size=(9, 9)) + 40).tolist()
    rows = [(i, v, "own") for i, v in enumerate([*vectors, vectors[0]])]
    odd = [(900, None, "own"), (901, [1.0] * 8 + [float("nan")], "own"), (902, [None] + [1.0] * 8, "own"),
           (903, [float("inf")] * 9, "own"), (None, vectors[1], "own")]
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    model = whitening.fit(frame)
    whole = np.floor(np.array([*vectors, vectors[0], vectors[1]]) * 64)
    assert model.n == 302 and model.sums == whole.sum(0).astype(int).tolist()
    spread = np.cov(whole.T, bias=True)
    assert np.allclose(model.values, np.linalg.eigvalsh(spread)[::-1]) and model.trace == pytest.approx(np.trace(spread))
    assert whitening.identity_error(frame, model, 32) < 1e-9
    got = whitening.whitened(frame, model, 4).collect()
    assert len(got) == 302 and all(r.doc.out == "own" for r in got)
    made = np.array([r.out.whitened for r in got])
    assert made.shape == (302, 4) and np.allclose(np.cov(made.T, bias=True), np.eye(4))
    first = next(r for r in got if r.doc.vec_id == 5)
    assert first.out.deviation == sum((302 * int(x) - s) ** 2 for x, s in zip(whole[5], model.sums))


def test_large_entries_are_added_up_exactly():
    rows = np.array([[2.0 ** 49, 1], [2.0 ** 49 - 1, -3], [5, 7]])
    exact = [[int(a) for a in r] for r in rows]
    want = [[sum(r[i] * r[j] for r in exact) for j in range(2)] for i in range(2)]
    assert whitening.whole_products(rows).tolist() == want


def test_tables_without_variance(spark):
    assert whitening.fit(spark.createDataFrame([], SCHEMA)) is None
    assert whitening.whitened(spark.createDataFrame([], SCHEMA), None).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    model = whitening.fit(same)
    assert whitening.identity_error(same, model, 32) == 0
    assert [(r.out.whitened, r.out.deviation) for r in whitening.whitened(same, model).collect()] == [([], 0), ([], 0)]
