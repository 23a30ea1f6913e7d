"""Whitening of embeddings: their strongest directions, scaled to variance one and without correlation.

Spark sums up the vectors and the products of their centred entries. What is left is a square matrix as
wide as a vector. A pivoted Cholesky factorisation turns it into a triangular factor, and one-sided
Jacobi rotations make the factor's columns orthogonal: their squared lengths are the eigenvalues, and
the columns scaled to length one are the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtables.session import ship_by_value, stored

#: Steps to which an entry is rounded down, for each unit.
STEPS = 256
#: Entries beyond this have no exact whole number of steps.
_LARGEST = float(1 << 53)


class Whitening(NamedTuple):
    """What whitening needs to know of the fitted vectors. Components are rows, the strongest first."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def steps(vector: Column) -> Column:
    """A vector's entries as whole numbers of steps; null if it is null or an entry has no such number."""
    scaled = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))
    return F.when(F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * STEPS) <= _LARGEST, F.lit(False))), scaled)


def cholesky_factor(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a positive semidefinite matrix; the largest remainder is pivot.

    ``L`` has a column for each pivot, so as many as the matrix has rank, up to rounding.
    """
    rest = matrix.astype(float)
    columns: list[np.ndarray] = []
    least = rest.diagonal().max(initial=0.0) * len(rest) * np.finfo(float).eps
    while len(columns) < len(rest):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(rest)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal. Each round takes every column once."""
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    order = np.arange(len(columns))
    half = len(columns) // 2
    for _ in range(60):
        largest = 0.0
        for _ in range(max(1, len(columns) - 1)):
            a, b = order[:half], order[half:][::-1]
            left, right = columns[a], columns[b]
            alpha, beta, gamma = (left**2).sum(1), (right**2).sum(1), (left * right).sum(1)
            size = np.sqrt(alpha * beta)
            turn = np.abs(gamma) > np.finfo(float).eps * size
            largest = max(largest, float((np.abs(gamma[turn]) / size[turn]).max(initial=0.0)))
            zeta = (beta - alpha) / np.where(turn, 2 * gamma, 1.0)
            tangent = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta))
            tangent = np.where(turn, tangent, 0.0)[:, None]
            cosine = 1 / np.hypot(1.0, tangent)
            columns[a], columns[b] = cosine * (left - tangent * right), cosine * (tangent * left + right)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if largest < 1e-15 * len(columns):
            break
    return columns.T


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors of a scatter matrix as rows, and their eigenvalues, the largest first.

    Eigenvalues that rounding cannot tell from zero are left out.
    """
    columns = orthogonal_columns(cholesky_factor(scatter))
    values = (columns**2).sum(axis=0)
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > 0]
    return (columns[:, order] / np.sqrt(values[order])).T, values[order]


def _entries(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, filled up with zeros."""
    ends = vectors.offsets.to_numpy()
    filled = np.zeros((len(vectors), width), np.int64)
    filled[np.arange(width) < np.diff(ends)[:, None]] = vectors.values.to_numpy()[ends[0] : ends[-1]]
    return filled


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """Fit on a table whose ``column`` holds entries in steps, each row once.

    The driver gets one row for each dimension and each pair of dimensions, however many vectors there are.
    """
    sums = dict(vectors.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(F.sum("x")).collect())
    count, width = vectors.count(), len(sums)
    totals = np.array([sums[i] for i in range(width)], np.int64)
    mean = totals / max(count, 1)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((width, width))
        for batch in batches:
            centred = _entries(batch.column(0), width) - mean
            scatter += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(scatter))], ["row", "products"])

    scatter = np.zeros((width, width))
    parts = vectors.select(column).mapInArrow(products, "row int, products array<double>")
    for row, at, value in parts.select("row", F.posexplode("products")).groupBy("row", "pos").agg(F.sum("col")).collect():
        scatter[row, at] = value
    scatter /= max(count, 1)
    found, variances = principal_components((scatter + scatter.T) / 2)
    return Whitening(count, totals, found[:components], variances[:components], float(np.trace(scatter)))


def whitened(vector: Column, fitted: Whitening) -> Column:
    """``struct<deviation, values>`` of a column of entries in steps.

    ``values`` are the vector's whitened coordinates. ``deviation`` is the squared distance from the mean
    times the squared count, as a whole number; null if it does not fit in 64 bits.
    """
    width, mean = len(fitted.sums), fitted.sums / max(fitted.count, 1)
    scaled = fitted.components.T / np.sqrt(fitted.variances)

    @F.arrow_udf("struct<deviation:bigint,values:array<double>>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            entries = _entries(batch, width)
            apart = fitted.count * entries - fitted.sums  # sums of squares wrap around, so they are exact if they fit
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-12)
            values = (entries - mean) @ scaled
            yield pa.StructArray.from_arrays(
                [pa.array((apart**2).sum(axis=1), pa.int64(), mask=~fits), pa.array(list(values), pa.list_(pa.float64()))],
                ["deviation", "values"],
            )

    return project(vector)


def whiten_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """``(id_col, component, n, deviation, whitened, explained, identity_error)``: a row per vector and component.

    Entries are rounded down to whole steps of 1/256. Each distinct vector counts once in the fit, ``n``
    of them. ``explained`` is the component's share of the variance, and ``identity_error`` the largest
    entry by which the whitened vectors' covariance differs from the identity matrix.

    Vectors that are null or hold null, non-finite or enormous entries (2^45 and more) are left out.
    Shorter vectors are filled up with zeros. Rows with the same or no id are kept. There are fewer components
    where the vectors vary in fewer directions, and so no row at all if all vectors are equal.
    """
    usable = rows.select(F.col(id_col).alias("id"), steps(F.col(vector_col)).alias("x")).where("x IS NOT NULL")
    distinct = stored(usable.select("x").distinct(), "vectors")
    fitted = fit_whitening(distinct, "x", components)
    found = range(len(fitted.variances))
    values = distinct.select(whitened(F.col("x"), fitted)["values"].alias("v")).select(*(F.col("v")[i].alias(f"v{i}") for i in found))
    pairs = [(i, j) for i in found for j in found if i <= j]
    covariances = values.agg(*(F.covar_pop(f"v{i}", f"v{j}") for i, j in pairs)).first() if pairs else []
    error = max((abs(value - (i == j)) for value, (i, j) in zip(covariances, pairs)), default=0.0)
    share = F.array(*(F.lit(float(v / fitted.total)) for v in fitted.variances)).cast("array<double>")
    placed = usable.select("id", whitened(F.col("x"), fitted).alias("w")).select("id", "w.deviation", F.posexplode("w.values").alias("at", "whitened"))
    return placed.select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"),
        "deviation", "whitened", share[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


ship_by_value(__name__)
