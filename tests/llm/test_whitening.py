"""Whitening against NumPy on small vectors, and the refinement on clustered eigenvalues."""

import numpy as np
import pytest

from threadmill.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


@pytest.fixture
def vectors(spark):
    return lambda rows: spark.createDataFrame([(i, v, "own", 1) for i, v in rows], SCHEMA)


def test_whitened_rows_match_numpy(vectors):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(200, 6)) * [5, 4, 3, 2, 1, 0.5] + 10).astype(np.float32)
    rows = list(enumerate(data.tolist())) + [(200, data[0].tolist()), (0, data[0].tolist())]
    odd = [(300, None), (301, [1.0] * 5 + [None]), (302, [1.0] * 5 + [float("nan")]), (303, [float("inf")] * 6)]
    odd += [(304, [3e38] * 6), (305, []), (306, [1.0, 2.0])]
    found = whitening.whiten(vectors(rows + odd)).toPandas()
    x = np.floor(data.astype(float) * 64) + 1_000_000
    assert sorted(found["vec_id"]) == sorted(i for i, _ in rows for _ in range(6))
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(0)) @ basis / np.sqrt(values))[:, ::-1]
    wide = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()[:200]
    assert np.allclose(wide * np.sign(wide[0]), want * np.sign(want[0]), atol=1e-8)
    assert np.allclose(found.groupby("component")["explained"].first(), values[::-1] / values.sum())
    exact = {i: sum(int(v) ** 2 for v in 200 * x[i] - x.sum(0)) for i in range(200)}
    assert all(exact[r.vec_id % 200] == r.deviation and r.n == 200 for r in found.itertuples())
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9


def test_directions_without_variance_are_left_out(vectors):
    flat = [(i, [float(i), 2.0 * i, 1.0]) for i in range(5)]
    found = whitening.whiten(vectors(flat)).collect()
    assert [(r.component, round(r.explained, 9)) for r in found] == [(1, 1.0)] * 5
    for rows in ([], flat[:1], flat[:1] * 3):
        assert whitening.whiten(vectors(rows)).count() == 0


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 1, 1], [3, 3 + 1e-9, 3 + 2e-9, 1, 1e-6, 0], [1, 2, 3, 4, 5, 6], [0] * 6])
def test_refinement_reaches_double_precision(values):
    basis = np.linalg.qr(np.random.default_rng(4).normal(size=(6, 6)))[0].astype(np.longdouble)
    basis = basis + basis @ (np.eye(6) - basis.T @ basis) / 2
    a = basis @ np.diag(np.array(values, np.longdouble)) @ basis.T
    found, x = whitening.eigenvectors((a + a.T) / 2)
    assert np.allclose(found.astype(float), sorted(values, reverse=True), atol=1e-15)
    assert np.abs(x.T @ x - np.eye(6)).max() < 1e-15
    assert np.abs(a @ x - x * found).max() < 1e-15
