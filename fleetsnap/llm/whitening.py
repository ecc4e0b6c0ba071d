"""Whitening of vectors: components without correlation, each of variance one.

1. Tasks add up their vectors and then the products of centred entries; only sums
   of one number per dimension or pair of dimensions leave them.
2. The eigenvectors of the covariance are found in single precision and corrected
   by matrix products in the highest precision at hand until they are right to
   double precision. Where eigenvalues lie too close together to be corrected
   pair by pair, a small problem is solved within their common subspace.
3. Each vector is projected on the leading eigenvectors, scaled to variance one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsnap.llm.matrices import ARRAY, matrix, summed
from fleetsnap.llm.storage import stored

COMPONENTS = 8
#: Most correction steps; the error is about squared in each, so three or four are usual.
STEPS = 10


@dataclass(frozen=True)
class Moments:
    """How many vectors there are, their sum and their covariance (divisor: their number)."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: unit eigenvectors as columns, by falling eigenvalue."""

    moments: Moments
    values: np.ndarray
    vectors: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.values / np.trace(self.moments.covariance)


def finite(vector: Column) -> Column:
    """Whether a vector exists, has entries, and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (double) of the rows that take part: finite vectors of the most frequent length."""
    found = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(finite(F.col("vector")))
    length = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("vector") == (length.length if length else 0)).withColumn(
        "vector", F.col("vector").cast("array<double>"))


def moments(vectors: DataFrame) -> Moments | None:
    """Count, sum and covariance of ``vector`` in two passes, so that entries are centred before they are multiplied.

    Sums of whole numbers are exact up to 2^53. None for an empty table.
    """
    entries = vectors.select("vector")

    def sums_and_counts(batch: pa.RecordBatch) -> np.ndarray:
        values = matrix(batch.column(0))
        return np.vstack([values.sum(axis=0), np.full(values.shape[1], float(len(values)))])

    ones = summed(entries, sums_and_counts)
    if not len(ones):
        return None
    sums, count = ones[0], int(ones[1, 0])
    whole = np.floor(sums / count)
    rest = (sums - whole * count) / count

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = matrix(batch.column(0)) - whole - rest
        return centred.T @ centred

    return Moments(count, sums, summed(entries, products) / count)


def close_groups(values: np.ndarray, distance: float) -> Iterator[np.ndarray]:
    """Positions of neighbouring values that lie no further apart than ``distance``, where there are several."""
    order = np.argsort(values)
    for group in np.split(order, np.flatnonzero(np.diff(values[order]) > distance) + 1):
        if len(group) > 1:
            yield group


def eigen(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    size = float(np.abs(symmetric).max(initial=0.0)) or 1.0
    a = (symmetric / size).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    enough = len(a) * np.finfo(np.float64).eps / 64
    for _ in range(STEPS):
        skew, inner = one - x.T @ x, x.T @ (a @ x)
        inner = (inner + inner.T) / 2  # or rounding, divided by small gaps, would cost orthogonality
        values = np.diag(inner) / (1 - np.diag(skew))
        off = inner - np.diag(values)
        if max(np.abs(skew).max(), np.abs(off).max()) <= enough:
            break
        close = 2 * float(np.sqrt((off ** 2).sum()) + np.sqrt((a ** 2).sum()) * np.sqrt((skew ** 2).sum()))
        groups = list(close_groups(values, close))
        apart = ~one.astype(bool)
        for group in groups:
            apart[np.ix_(group, group)] = False
        gaps = np.where(apart, values[None, :] - values[:, None], 1)
        x = x + x @ np.where(apart, (inner + values[None, :] * skew) / gaps, skew / 2)
        for group in groups:
            # Less their common value, the small differences between these eigenvalues fill the whole precision.
            inside = x[:, group].T @ (a @ x[:, group]) - values[group].mean() * (x[:, group].T @ x[:, group])
            widest = np.abs(inside).max() or 1
            x[:, group] = x[:, group] @ np.linalg.eigh((inside / widest).astype(np.float64))[1]
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    return (values[order] * size).astype(np.float64), x.astype(np.float64)


def fit(vectors: DataFrame) -> Whitening | None:
    """Fit on all rows of ``vector``; None without rows."""
    found = moments(vectors)
    return found and Whitening(found, *eigen(found.covariance))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """(rows, transformation): ``id``, ``vector`` and ``whitened`` of each row, fitted on all of them.

    ``whitened`` holds the leading components. Those without variance (constant or
    fewer vectors than dimensions) are left out, so it can be shorter or empty.
    Rows whose vector is NULL, empty, of another length than most, or holds NULL or
    non-finite entries take no part. Repeated rows and rows without an id count as
    rows like any other; further columns are ignored.
    """
    known = stored(usable(vectors, id_col, vector_col), "vectors")
    model = fit(known)
    if model is None:
        return known.withColumn("whitened", F.col("vector")), None
    real = model.values > len(model.values) * np.finfo(np.float64).eps * max(model.values[0], 0.0)
    kept = int(min(components, real.sum()))
    onto = model.vectors[:, :kept] / np.sqrt(model.values[:kept])
    whole = np.floor(model.moments.sums / model.moments.count)
    rest = (model.moments.sums - whole * model.moments.count) / model.moments.count

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = (matrix(batch.column(1)) - whole - rest) @ onto
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(values), ARRAY)],
                                                 ["id", "vector", "whitened"])

    kind = known.schema["id"].dataType.simpleString()
    return stored(known.mapInArrow(projected, f"id {kind}, vector array<double>, whitened array<double>"),
                  "whitened-vectors"), model


def identity_error(whitened: DataFrame) -> float:
    """The largest difference between the covariance of ``whitened``, measured over all rows, and the identity."""
    found = moments(whitened.select(F.col("whitened").alias("vector")).where(F.size("vector") > 0))
    return float(np.abs(found.covariance - np.eye(len(found.sums))).max()) if found else 0.0
