"""Whitening of vectors: uncorrelated components of unit variance, the strongest first.

The covariance is added up over all tasks from centred vectors. Its leading
eigenvectors are found on the driver, as the matrix is only as wide as a vector is long:
Householder reflections make it tridiagonal, bisection on Sturm counts finds the
eigenvalues, and inverse iteration the vectors, which are kept at right angles where
eigenvalues lie close together. The components are then sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from salesloom.llm.common import bound_batches, saved

COMPONENTS = 16
# As shares of the largest eigenvalue: gaps inside a cluster, and values that count as zero.
CLUSTER, NOTHING = 1e-3, 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of T, and the rotation R, for a symmetric matrix = R T Rᵀ."""
    t, rotation = matrix.astype(np.float64), np.eye(len(matrix))
    for k in range(len(matrix) - 2):
        mirror = t[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if length := np.linalg.norm(mirror):
            mirror /= length
            t[k + 1:] -= 2 * np.outer(mirror, mirror @ t[k + 1:])
            t[:, k + 1:] -= 2 * np.outer(t[:, k + 1:] @ mirror, mirror)
            rotation[:, k + 1:] -= 2 * np.outer(rotation[:, k + 1:] @ mirror, mirror)
    return t.diagonal().copy(), t.diagonal(-1).copy(), rotation


def count_below(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sturm counts: how many eigenvalues of a tridiagonal matrix lie below each of ``values``."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot, found = np.ones(len(values)), np.zeros(len(values), int)
    for own, left in zip(diagonal, np.r_[0, side]):
        pivot = own - values - left * (left / pivot)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot < 0
    return found


def leading_values(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, in falling order, by bisection."""
    around = np.abs(np.r_[0, side]) + np.abs(np.r_[side, 0])
    smaller = len(diagonal) - 1 - np.arange(count)  # how many eigenvalues lie below each one looked for
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max())
    while (((middle := (low + high) / 2) > low) & (middle < high)).any():
        over = count_below(diagonal, side, middle) > smaller
        low, high = np.where(over, low, middle), np.where(over, middle, high)
    return high


def solve_tridiagonal(diagonal: np.ndarray, side: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a symmetric tridiagonal system by elimination with row exchange; pivots are at least ``least``."""
    size, right = len(diagonal), right.tolist()
    side, upper = [*side.tolist(), 0.0], []
    row = [float(diagonal[0]), side[0], 0.0]
    for i in range(size):
        below = [side[i], float(diagonal[i + 1]), side[i + 1]] if i + 1 < size else [0.0] * 3
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            right[i], right[i + 1] = right[i + 1], right[i]
        if abs(row[0]) < least:
            row[0] = least
        factor = below[0] / row[0]
        upper.append(row)
        if i + 1 < size:
            right[i + 1] -= factor * right[i]
        row = [below[1] - factor * row[1], below[2] - factor * row[2], 0.0]
    found = [0.0] * (size + 2)
    for i in reversed(range(size)):
        found[i] = (right[i] - upper[i][1] * found[i + 1] - upper[i][2] * found[i + 2]) / upper[i][0]
    return np.array(found[:size])


def leading_components(covariance: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above zero, at most ``count``, in falling order, and unit eigenvectors as columns."""
    diagonal, side, rotation = tridiagonal(covariance)
    values = leading_values(diagonal, side, min(count, len(diagonal)))
    values = values[values > max(values.max(initial=0) * NOTHING, 0)]
    least, start = np.finfo(float).eps * values.max(initial=0), np.random.default_rng(0)
    found: list[np.ndarray] = []
    cluster = 0  # the first vector whose eigenvalue is joined to this one's by small gaps
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER * values[0]:
            cluster = i
        vector = start.standard_normal(len(diagonal))
        for _ in range(4):
            vector = solve_tridiagonal(diagonal - value, side, vector / np.linalg.norm(vector), least)
            vector /= np.linalg.norm(vector)
            for _ in range(2):  # the second pass removes what rounding left
                for other in found[cluster:]:
                    vector -= (other @ vector) * other
        found.append(vector / np.linalg.norm(vector))
    return values, rotation @ np.column_stack(found) if found else np.empty((len(diagonal), 0))


def matrix_of(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def added_up(vectors: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all batches of ``vectors`` of the small matrix ``rows_of(batch)``.

    Every task adds up its own, and the rows of these matrices are then added up
    by their number, each in one place. Only the total comes to the driver.
    """
    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(rows_of(matrix_of(b.column(0))) for b in batches if b.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"row": range(len(total)), "own": list(total)})

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, own in zip(batch["row"].to_pylist(), matrix_of(batch["own"])):
                totals[row] = totals[row] + own if row in totals else own
        if totals:
            yield pa.RecordBatch.from_pydict({"row": list(totals), "own": list(totals.values())})

    schema = f"row long, own array<{kind}>"
    rows = vectors.mapInArrow(inside, schema).repartition("row").mapInArrow(across, schema).collect()
    return np.array([r["own"] for r in sorted(rows)])


def complete(vector: str | Column) -> Column:
    """Whether a vector is there, has entries, and all of them are finite numbers."""
    largest = F.lit(float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < largest, F.lit(False))), F.lit(False))


@dataclass
class Whitening:
    """What was learned from a set of distinct vectors."""

    count: int
    sums: np.ndarray  # of each dimension
    variance: float  # of all dimensions together
    values: np.ndarray  # variance of each component, in falling order
    components: np.ndarray  # unit vectors, as columns
    identity_error: float = 0.0

    def known(self, vector: str) -> Column:
        """Whether a vector is complete and has the length of those learned from."""
        return complete(vector) & (F.size(vector) == len(self.sums))

    def whiten(self, vector: str) -> Column:
        """The vector's components, each scaled to unit variance. Only for vectors that are ``known``."""
        mean, scaled = self.sums / max(self.count, 1), self.components / np.sqrt(self.values)

        def project(vectors: pa.Array) -> pa.Array:
            if not len(vectors):
                return pa.array([], pa.list_(pa.float64()))
            return pa.array(list((matrix_of(vectors) - mean) @ scaled), pa.list_(pa.float64()))

        return arrow_udf(project, "array<double>")(vector)


def fit_whitening(vectors: DataFrame, vector: str = "vector", count: int = COMPONENTS) -> Whitening:
    """Learn at most ``count`` components from the distinct vectors in a column of ``vectors``.

    Entries are whole or floating numbers. Vectors that are null or empty, or hold null
    or non-finite entries, are left out, and so are those of another length than
    most (the longer one in a tie). Dimensions without variance give no component. Sums
    of whole numbers are exact. ``identity_error`` says how far the whitened
    vectors' measured covariance is from the identity at most.
    """
    bound_batches(vectors.sparkSession)
    fitted = saved(vectors.where(complete(vector)).select(F.col(vector).alias("vector")).distinct(), "vectors")
    lengths = fitted.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if not lengths:
        return Whitening(0, np.empty(0), 0.0, np.empty(0), np.empty((0, 0)))
    length, rows = lengths
    fitted = fitted.where(F.size("vector") == length)
    kind = "bigint" if fitted.schema["vector"].dataType.elementType.typeName() in ("byte", "short", "integer", "long") else "double"
    sums = added_up(fitted, lambda x: x.sum(0, keepdims=True, dtype=np.int64 if kind == "bigint" else np.float64), kind)[0]
    mean = sums / rows

    def squares(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = added_up(fitted, squares, "double") / rows
    found = Whitening(rows, sums, float(covariance.trace()), *leading_components((covariance + covariance.T) / 2, count))
    if len(found.values):  # whitened vectors are centred already
        white = added_up(fitted.select(found.whiten("vector")), lambda x: x.T @ x, "double") / rows
        found.identity_error = float(np.abs(white - np.eye(len(white))).max())
    return found
