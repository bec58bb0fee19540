"""Whitening of vectors: uncorrelated components of unit variance.

Sums and products are gathered in whole numbers around a whole-number centre, so the
covariance is exact however far the vectors lie from the origin. Its eigenvectors
come from spectral divide and conquer on the driver, where the matrix has one
row for each dimension. Every task then projects its own vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.polar import components
from quarry.llm.search import quantised
from quarry.sources.tables import load

#: Centred components may be this large; products of a batch are then exact in double precision.
LARGEST = 2 ** 19
BATCH = 8192
LONG = 2 ** 63 - 1


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with ``sums``; ``axes`` has a unit eigenvector in each column, variances fall."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def centre(self) -> np.ndarray:
        """The whole number next to each dimension's mean."""
        return np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums], dtype=np.int64)

    def rest(self) -> np.ndarray:
        """``n`` times what the mean exceeds the centre by."""
        return np.array([s - self.n * int(c) for s, c in zip(self.sums, self.centre, strict=True)], dtype=object)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """The whitened components of whole-number vectors, one row each."""
        from_mean = (vectors - self.centre) - (self.rest() / self.n).astype(float)
        return from_mean @ self.axes / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """The squared distance of ``n`` times each vector to the sums, exactly; beyond a long, the largest long."""
        near, rest = vectors - self.centre, self.rest()
        longest = self.n * int(np.abs(near).max(initial=0)) + max(map(abs, rest), default=0)
        if longest ** 2 * len(rest) <= LONG:
            apart = self.n * near - rest.astype(np.int64)
            return (apart * apart).sum(axis=1)
        apart = self.n * near.astype(object) - rest
        return np.minimum((apart * apart).sum(axis=1), LONG).astype(np.int64)


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch, and its last column as a matrix of whole numbers."""
    for whole in batches:
        for i in range(0, whole.num_rows, BATCH):
            batch = whole.slice(i, BATCH)
            yield batch, batch.columns[-1].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)


def summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "long") -> list:
    """The sum over all vectors of ``measure``, which gives one array for each batch.

    Each task adds up its own batches; as many numbers as the array has reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, vectors in matrices(batches):
            part = measure(vectors).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "part"])

    cells = rows.mapInArrow(run, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("total"))
    return [r.total for r in sorted(cells.collect(), key=lambda r: r.place)]


def fit(rows: DataFrame, limit: int) -> Whitening | None:
    """Up to ``limit`` components of the vectors of ``rows`` (one column); None without rows.

    Components without variance cannot be whitened and are left out.
    """
    sums = summed(rows, lambda v: np.append(v.sum(axis=0), len(v)))
    if not sums:
        return None
    n, dims = sums.pop(), len(sums)
    empty = Whitening(n, sums, np.zeros((dims, 0)), np.zeros(0), 0.0)
    centre = empty.centre

    def products(vectors: np.ndarray) -> np.ndarray:
        near = vectors - centre
        if np.abs(near).max(initial=0) > LARGEST:
            raise ValueError(f"a vector component lies farther than {LARGEST} from the mean")
        return (near.T.astype(float) @ near.astype(float)).astype(np.int64)

    about_centre = np.array(summed(rows, products), dtype=object).reshape(dims, dims)
    rest = empty.rest()
    covariance = ((n * about_centre - np.outer(rest, rest)) / n ** 2).astype(float)
    variances, axes = components(covariance)
    total = float(np.trace(covariance))
    real = variances > dims * np.finfo(float).eps * total
    return Whitening(n, sums, axes[:, real][:, :limit], variances[real][:limit], total)


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, measured on all of them."""
    def moments(vectors: np.ndarray) -> np.ndarray:
        white = model.project(vectors)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    k = len(model.variances)
    found = np.array(summed(rows, moments, "double")).reshape(k + 1, k) / model.n
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(k)).max(initial=0))


WHITENED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, limit: int = 32, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """One row for each vector and each of the first ``limit`` components.

    ``vector`` holds whole numbers as doubles and ``key`` is a whole number. Vectors of
    another length than most are left out, as are components without variance.
    ``deviation`` is the vector's squared distance from the mean times the squared number ``n`` of
    vectors, ``explained`` the component's share of the variance, and
    ``identity_error`` how far the result is from white.
    """
    usual = vectors.groupBy(F.size(vector).alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    rows = vectors.where(F.size(vector) == (usual.dims if usual else 0)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    model = fit(rows.select("v"), limit)
    if not model or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], f"`{key}` long, {WHITENED}")
    error, k = identity_error(rows.select("v"), model), len(model.variances)
    explained = model.variances / model.total_variance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, some in matrices(batches):
            m = len(some)
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(m), k))), np.tile(np.arange(1, k + 1, dtype=np.int32), m), np.full(m * k, model.n),
                np.repeat(model.deviations(some), k), model.project(some).ravel(), np.tile(explained, m), np.full(m * k, error)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[key, *(c.split()[0] for c in WHITENED.split(", "))])

    return rows.mapInArrow(run, f"`{key}` long, {WHITENED}")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings' 32 strongest components, whitened.

    Components are taken in 64ths, as whole numbers. Vectors that are null, or hold a
    null or non-finite component, take no part.
    """
    shifted = F.transform(quantised("embedding", 64), lambda x: x + 1_000_000)
    vectors = load(spark, data_dir, "embeddings").select("vec_id", shifted.alias("vector")).where("vector is not null")
    return whiten(vectors)
