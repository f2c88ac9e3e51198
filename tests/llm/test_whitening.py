import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mercalake.llm.vectors import whole_vectors
from mercalake.llm.whitening import Whitening, fit, identity_error, jacobi, pivoted_cholesky, whiten, whitened_embeddings


@given(size=st.integers(1, 12), rank=st.integers(0, 12), seed=st.integers(0, 10**6), scale=st.sampled_from([1e-6, 1.0, 1e6]))
@settings(max_examples=80, deadline=None)
def test_components_of_any_rank(size, rank, seed, scale):
    rows = np.random.default_rng(seed).normal(size=(min(rank, size), size)) * scale
    matrix = rows.T @ rows
    factor = pivoted_cholesky(matrix)
    assert np.allclose(factor @ factor.T, matrix, atol=1e-9 * scale**2)
    values, vectors = jacobi(factor)
    assert len(values) == min(rank, size) and (np.diff(values) <= 0).all()
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
    assert np.allclose(vectors * values @ vectors.T, matrix, atol=1e-9 * scale**2)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][: len(values)], rtol=1e-6, atol=1e-9 * scale**2)


def test_small_eigenvalues_keep_their_digits():
    scales = np.diag([1.0, 1e-5, 1e-7])
    correlated = scales @ (np.eye(3) + 0.5) @ scales
    values, _ = jacobi(pivoted_cholesky(correlated))
    assert np.isclose(np.prod(values), np.linalg.det(np.eye(3) + 0.5) * 1e-24, rtol=1e-12, atol=0)


def test_embeddings_against_a_plain_eigendecomposition(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    x = np.floor(np.stack(stored["embedding"]).astype(float) * 256).astype(int)
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(different.T, bias=True))
    rows = whitened_embeddings(spark, folder).toPandas()
    assert len(rows) == 4 * len(x) and (rows["n"] == n).all()
    assert (rows["identity_error"] < 1e-9).all() and rows["identity_error"].nunique() == 1
    for component, part in rows.groupby("component"):
        part = part.set_index("vec_id").loc[stored["vec_id"]]
        assert part["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
        plain = (x - sums / n) @ vectors[:, -component] / np.sqrt(values[-component])
        sign = np.sign(plain @ part["whitened"].to_numpy())
        assert np.allclose(part["whitened"], sign * plain, atol=1e-8)
        assert np.allclose(part["explained"], values[-component] / values.sum())


def test_odd_vectors(spark):
    usable = [(1, [0.5, 1.0, -0.001], "a"), (2, [0.5, 1.0, -0.001], None), (None, [1e30, 0.0, 0.0], "a"), (3, [0.0, 2.0, 0.0], "b")]
    others = [(4, None, "a"), (5, [1.0, None, 0.0], "a"), (6, [1.0, float("nan"), 0.0], "a"), (7, [float("-inf"), 1.0, 0.0], "a"), (8, [1.0], "a"), (9, [], "a")]
    table = spark.createDataFrame(usable + others, "vec_id long, embedding array<float>, whitened string")
    rows = whole_vectors(table)
    assert {tuple(r["x"]) for r in rows.collect()} == {(128, 256, -1), (2**63 - 1, 0, 0), (0, 512, 0)}
    model = fit(rows)
    assert model.count == 4 and model.sums == [256 + 2**63 - 1, 1024, -2]
    found = whiten(rows.drop("whitened"), model).collect()
    assert len(found) == 4 and all(len(r["whitened"]) == 4 and r["deviation"] is None for r in found)


def test_vectors_without_spread_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    rows = whole_vectors(table)
    model = fit(rows)
    assert identity_error(rows, model, 4) is None
    assert [tuple(r) for r in whiten(rows, model, 2).select("whitened", "deviation").collect()] == [([None, None], 0)] * 2
    nothing = whole_vectors(table.limit(0))
    assert fit(nothing).count == 0 and whiten(nothing, fit(nothing)).collect() == []


@pytest.mark.parametrize("count", [3, 2**40])
def test_deviations_are_exact_or_missing(count):
    model = Whitening(count, [7, -2], np.ones(0), np.ones((2, 0)), 0.0)
    x = np.array([[5, 1], [0, 0], [2**20, 3]])
    exact = [(count * int(a) - 7) ** 2 + (count * int(b) + 2) ** 2 for a, b in x]
    assert model.deviations(x) == [d if d < 2**63 else None for d in exact]
