"""Whitening of embeddings: their principal components, each scaled to unit variance.

The centred scatter of all different vectors is summed on the executors. Its pivoted Cholesky
factor takes the place of the vectors: one-sided Jacobi turns pairs of the factor's columns
until all are at right angles. The squared lengths of the columns are then the eigenvalues, and
the columns scaled to length one the components. The scatter is never squared again, so small
eigenvalues keep their digits. Only sums leave the executors; their size depends on the
vectors' length alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.llm.documents import write_once
from mercalake.llm.vectors import as_matrix, exact_sums, read_embeddings, whole_vectors

COMPONENTS = 4
MAX_SWEEPS = 60


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix`` for a positive semidefinite matrix, one column per rank.

    Each step takes the largest diagonal entry left. In pivot order the rows are triangular;
    they are returned in the order of the matrix.
    """
    left = matrix.astype(float)
    least = np.finfo(float).eps * len(matrix) * max(left.diagonal().max(initial=0), 0)
    columns = []
    for _ in range(len(matrix)):
        pivot = int(np.argmax(left.diagonal()))
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(matrix)).T


def _rounds(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of columns, in rounds whose pairs share no column: a round-robin tournament."""
    players = np.arange(size + size % 2)
    for _ in range(len(players) - 1):
        half = len(players) // 2
        a, b = players[:half], players[half:][::-1]
        real = (a < size) & (b < size)
        yield a[real], b[real]
        players = np.concatenate([players[:1], players[-1:], players[1:-1]])


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T``, falling, and its unit eigenvectors as columns."""
    columns = factor.copy()
    least = np.finfo(float).eps * len(columns)
    for _ in range(MAX_SWEEPS):
        turned = False
        for a, b in _rounds(columns.shape[1]):
            left, right = columns[:, a], columns[:, b]
            p, q, r = (left**2).sum(axis=0), (right**2).sum(axis=0), (left * right).sum(axis=0)
            skewed = np.abs(r) > least * np.sqrt(p * q)
            if not skewed.any():
                continue
            turned = True
            zeta = (q - p) / (2 * np.where(skewed, r, 1))
            t = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta))
            t = np.where(skewed, t, 0)
            cosine = 1 / np.hypot(1, t)
            columns[:, a], columns[:, b] = cosine * (left - t * right), cosine * (t * left + right)
        if not turned:
            break
    values = (columns**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], columns[:, order] / np.sqrt(values[order])


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into its whitened components; ``sums`` are exact."""

    count: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / max(1, self.count) for s in self.sums])

    def project(self, x: np.ndarray, size: int) -> np.ndarray:
        """The first ``size`` whitened components of each row."""
        return (x - self.mean) @ self.components[:, :size] / np.sqrt(self.variances[:size])

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distance of ``count * row`` from ``sums``, exact; None where a long can't hold it."""
        reach = self.count * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        fits = len(self.sums) * reach**2 < 2**63
        x, sums = (x, np.array(self.sums, np.int64)) if fits else (x.astype(object), np.array(self.sums, object))
        return [int(d) if d < 2**63 else None for d in ((self.count * x - sums) ** 2).sum(axis=1)]


def _scatter(vectors: DataFrame, centred) -> np.ndarray:
    """The sum of ``centred(x).T @ centred(x)`` over all vectors; a task sends one matrix at most."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            rows = centred(as_matrix(batch["x"]))
            total = total + rows.T @ rows
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"a": np.repeat(range(len(total)), len(total)), "b": [*range(len(total))] * len(total), "value": total.ravel()})

    summed = vectors.mapInPandas(partial, "a int, b int, value double").groupBy("a", "b").agg(F.sum("value").alias("value")).toPandas()
    size = int(summed["a"].max()) + 1 if len(summed) else 0
    matrix = np.zeros((size, size))
    matrix[summed["a"], summed["b"]] = summed["value"]
    return matrix


def fit(vectors: DataFrame) -> Whitening:
    """Fit on the column ``x`` of ``vectors``, whole numbers; every row counts, copies too."""
    count, *sums = exact_sums(vectors.select("x"), lambda batch: (as_matrix(batch["x"]), np.zeros(len(batch), int))).get(0, [0])
    mean = np.array([s / count for s in sums])
    covariance = _scatter(vectors.select("x"), lambda x: x - mean) / max(1, count)
    variances, components = jacobi(pivoted_cholesky(covariance))
    return Whitening(count, sums, variances, components, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening, size: int) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    size = min(size, len(model.variances))
    if not size:
        return None
    covariance = _scatter(vectors.select("x"), lambda x: model.project(x, size)) / model.count
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(rows: DataFrame, model: Whitening, size: int = COMPONENTS) -> DataFrame:
    """Add ``whitened``, an array of ``size`` components, and ``deviation`` to rows with a column ``x``.

    Components beyond the vectors' rank have no variance and are null.
    """

    @F.pandas_udf("whitened array<double>, deviation long")
    def projected(x: pd.Series) -> pd.DataFrame:
        matrix = as_matrix(x)
        found = model.project(matrix, size)
        missing = [None] * (size - found.shape[1])
        return pd.DataFrame({
            "whitened": pd.Series([[*row, *missing] for row in found.tolist()], dtype=object),
            "deviation": pd.array(model.deviations(matrix), dtype="Int64"),
        })

    return rows.withColumn("_projected", projected("x")).select(*[F.col(f"`{c}`") for c in rows.columns], "_projected.*")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of every usable embedding, whitened over all different ones.

    Each vector counts once in the fit, however often it is repeated. Of vectors that can't be
    used (see ``whole_vectors``) there are no rows; if all are equal, ``whitened`` is null.
    """
    vectors = whole_vectors(read_embeddings(spark, data_dir).select("vec_id", "embedding")).select("vec_id", "x")
    different = write_once(vectors.select("x").distinct(), "different-vectors")
    model = fit(different)
    shares = [float(v / model.total) for v in model.variances[:COMPONENTS]]
    explained = F.array(*[F.lit(share).cast("double") for share in shares + [None] * (COMPONENTS - len(shares))])
    return whiten(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(different, model, COMPONENTS)).cast("double").alias("identity_error"),
    )
