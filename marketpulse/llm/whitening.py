"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred table of vectors X is never squared or gathered.  Starting from a few
orthonormal directions V, tasks multiply their rows with V (the left vectors U)
and back with the transposed rows; the driver removes from both what earlier
steps have covered.  X then acts on the directions found like a small
(block-)bidiagonal matrix, whose singular values and vectors are those of X.

Working on several directions at once takes a fraction of the passes over the
data.  A left vector is as long as the table, so it is kept as the combination of
columns that gives it; its inner products follow from those combinations and from
what the tasks send back.  Per pass, what reaches the driver is one number per
dimension and direction.

Rows whose vector is null, holds null or non-finite numbers or is shorter than the
longest one are left out; repeated rows count each time.  Directions in which the
vectors do not differ have no component, so equal vectors, a single row or an
empty table give none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from marketpulse.llm.vectors import blocks, whole_vectors
from marketpulse.session import stored

#: Directions multiplied in one pass, at least.
DIRECTIONS = 8
#: A component is final when its residual is below this share of the largest singular value.
PRECISION = 1e-13
#: Singular values below this share of the largest are rounding errors.
NO_SPREAD = 1e-7


class Whitening(NamedTuple):
    """What is needed to whiten a vector, and how well it works on the vectors fitted."""

    n: int
    sums: list[int] | list[float]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def sum_over_rows(rows: DataFrame, vector_col: str, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of what ``part`` gives for blocks of vectors; one number per place reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, vectors in blocks(batches, vector_col):
            found = part(vectors)
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    summed = rows.select(vector_col).mapInArrow(run, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(summed.collect())])


def _orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Directions of ``vectors`` that ``against`` does not cover, orthogonalised in full."""
    size = np.linalg.norm(vectors, axis=0).max(initial=0)
    for _ in range(2):
        vectors = vectors - against @ (against.T @ vectors)
    left, spread, _ = np.linalg.svd(vectors, full_matrices=False)
    left = left[:, spread > 1e-12 * size]
    return np.linalg.qr(left - against @ (against.T @ left))[0]


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], dimensions: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (in columns) and singular values of X, largest first.

    ``product`` gives Xᵀ(X v) for directions v.  The left vectors are X w; for
    each, w and Xᵀ(X w) are kept.
    """
    random = np.random.Generator(np.random.PCG64(5))
    at_once = max(DIRECTIONS, components)  # equal singular values need as many directions as there are of them
    right = np.zeros((dimensions, 0))
    combined, back = np.zeros((2, dimensions, 0))
    new = np.zeros((dimensions, 0))
    largest = 0.0
    while right.shape[1] < dimensions:
        if not new.shape[1]:  # at the start, or when the directions so far lead to no others
            new = _orthonormal(random.standard_normal((dimensions, min(at_once, dimensions - right.shape[1]))), right)
        right = np.hstack([right, new])
        w, h = new, product(new)
        largest = max(largest, float(np.linalg.norm(h, 2)))
        for _ in range(2):
            covered = combined.T @ h
            w, h = w - combined @ covered, h - back @ covered
        squares, turn = np.linalg.eigh((w.T @ h + h.T @ w) / 2)
        kept = squares > 1e-14 * largest
        scale = turn[:, kept] / np.sqrt(squares[kept])
        combined, back = np.hstack([combined, w @ scale]), np.hstack([back, h @ scale])
        left, values, across = np.linalg.svd(back.T @ right, full_matrices=False)
        rest = back - right @ (right.T @ back)
        new = _orthonormal(rest[:, -scale.shape[1] :], right)[:, : dimensions - right.shape[1]] if scale.shape[1] else np.zeros((dimensions, 0))
        residuals = np.linalg.norm(rest @ left[:, :components], axis=0)
        if new.shape[1] and len(values) > components and residuals.max(initial=0) <= PRECISION * values[0]:
            break
    return right @ across.T, values


def fit_whitening(rows: DataFrame, vector_col: str = "vector", components: int = 8) -> Whitening | None:
    """Components and variances of all vectors (equally long and finite); None for an empty table."""
    whole = dict(rows.dtypes)[vector_col] in ("array<bigint>", "array<int>", "array<smallint>", "array<tinyint>")
    sums = sum_over_rows(
        rows, vector_col, lambda x: np.append(x.sum(axis=0), len(x)), "bigint" if whole else "double"
    ).tolist()
    if not sums:
        return None
    n = int(sums.pop())
    mean = np.array([s / n for s in sums])

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return (x.T @ (x @ directions)).ravel()

        return sum_over_rows(rows, vector_col, part).reshape(directions.shape)

    vectors, values = bidiagonalise(product, len(sums), components)
    spread = values > NO_SPREAD * max(values.max(initial=0), 1e-300)
    vectors, variances = vectors[:, spread][:, :components], values[spread][:components] ** 2 / n
    count = len(variances)

    def moments(x: np.ndarray) -> np.ndarray:
        x = x - mean
        white = x @ vectors / np.sqrt(variances)
        return np.concatenate([[np.square(x).sum()], white.sum(axis=0), (white.T @ white).ravel()])

    found = sum_over_rows(rows, vector_col, moments) / n
    means = found[1 : count + 1]
    covariance = found[count + 1 :].reshape(count, count) - np.outer(means, means)
    error = float(np.abs(covariance - np.eye(count)).max(initial=0))
    return Whitening(n, sums, vectors, variances, float(found[0]), error)


def whiten(rows: DataFrame, model: Whitening, vector_col: str = "vector", output_col: str = "whitened") -> DataFrame:
    """Add each vector's coordinates on the components, with mean 0 and variance 1 over the vectors fitted."""
    mean, scaled = model.mean, model.components / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in blocks(batches, vector_col):
            white = (vectors - mean) @ scaled
            offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, output_col])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(output_col, ArrayType(DoubleType()))]))


def whitened_vectors(rows: DataFrame, vector_col: str = "vector", components: int = 8) -> tuple[DataFrame, Whitening | None]:
    """The rows with a whole vector, ``whitened`` added, and the model fitted on all of them."""
    known = stored(whole_vectors(rows, vector_col), "whole-vectors")
    model = fit_whitening(known, vector_col, components)
    if model is None:
        return known.withColumn("whitened", F.array().cast("array<double>")), None
    return whiten(known, model, vector_col), model
