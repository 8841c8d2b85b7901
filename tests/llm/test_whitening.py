import numpy as np
import pytest

from retainly.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, component string, n string, steps int"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1, "x", "x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("spectrum", [[9, 4, 2, 1, 0.5], [5, 5, 5, 1, 1], [1, 1 - 1e-9, 0.3, 0, 0], [1e9, 1, 1e-3, 1e-3, 0], [0, 0, 0, 0, 0]])
def test_components_equal_a_full_decomposition(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((40, 40)))[0]
    full = np.array([*spectrum, *np.zeros(35)])
    v = (turn * full) @ turn.T
    values, axes = leading_components((v + v.T) / 2, 4)
    expected = full[:4][full[:4] > 0]
    assert len(values) == len(expected)
    assert np.allclose(values, expected, rtol=1e-9, atol=1e-12 * full.max())
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
    assert np.abs(v @ axes - axes * values).max(initial=0) <= 1e-12 * full.max()


def test_components_of_a_diagonal_and_a_small_matrix():
    values, axes = leading_components(np.diag([1.0, 3.0, 3.0, 2.0]), 3)
    assert np.allclose(values, [3, 3, 2]) and np.allclose(np.abs(axes[3]), [0, 0, 1])
    assert leading_components(np.array([[2.0]]), 16)[0].tolist() == [2.0]


def test_rows_equal_plain_whitening(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((900, 24)) * np.linspace(3, 0.2, 24) + 5).astype(np.float32)
    vectors = np.concatenate((vectors, np.repeat(vectors[:1], 400, 0)))  # copies must not pull the components
    found = whiten(table(spark, vectors)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert len(found) == 1300 * 16 and set(found["n"]) == {n}
    assert found["deviation"].tolist() == np.repeat(((n * x - total) ** 2).sum(1), 16).tolist()
    whitened = found["whitened"].to_numpy().reshape(-1, 16)
    expected = (x - total / n) @ axes / np.sqrt(values)
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-8)
    assert np.allclose(found["explained"].to_numpy()[:16], values / np.cov(fit.T, bias=True).trace())
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [nan, 1], [inf, 1], [None, 1], [1e30, 1], [1, 2], [1, 2], [3, 1], [5], [], [2, 7]]
    found = whiten(table(spark, vectors)).toPandas()
    assert sorted(set(found["vec_id"])) == [5, 6, 7, 8, 9, 10] and set(found["component"]) == {1, 2} and set(found["n"]) == {5}
    assert whiten(table(spark, [])).collect() == [] and whiten(table(spark, [None, []])).collect() == []
    assert whiten(table(spark, [[1, 2], [1, 2]])).collect() == []
    far = whiten(table(spark, [[1e12, 0], [-1e12, 0], [0, 1]])).toPandas()
    assert far["deviation"].isna().any() and np.allclose(far["whitened"].abs().max(), 1.5**0.5)
