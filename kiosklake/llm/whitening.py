"""Whitening of embeddings: their leading principal components, each with variance one.

Sums and the centred covariance come from all machines; only matrices of the vectors' dimension reach the driver.  There a
Householder reduction makes the covariance tridiagonal, Sturm counts and bisection find the leading eigenvalues, and
inverse iteration finds their vectors.  The projection then travels to all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.llm.ship import ship_package
from kiosklake.session import cut_lineage
from kiosklake.sources.tables import Tables

#: Eigenvalues nearer than this share of the largest one form a cluster, whose vectors are kept orthogonal.
CLUSTER = 1e-3


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and side diagonal of a similar tridiagonal matrix, and the unit mirrors that lead to it."""
    left, mirrors = np.array(matrix, np.float64), []
    for i in range(len(left) - 2):
        mirror = left[i + 1 :, i].copy()
        length = np.linalg.norm(mirror)
        if np.any(mirror[1:]):
            turned = -np.copysign(length, mirror[0])
            mirror[0] -= turned
            mirror /= np.linalg.norm(mirror)
            block = left[i + 1 :, i + 1 :]
            across = block @ mirror
            across -= (mirror @ across) * mirror
            block -= 2 * (np.outer(mirror, across) + np.outer(across, mirror))
            left[i + 1, i] = turned
        else:
            mirror[:] = 0
        mirrors.append(mirror)
    return left.diagonal().copy(), left.diagonal(-1).copy(), mirrors


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling."""
    reach = np.abs(np.concatenate([[0], side])) + np.abs(np.concatenate([side, [0]]))
    wanted = len(diagonal) - 1 - np.arange(count)
    low, high = np.full(count, np.min(diagonal - reach)), np.full(count, np.max(diagonal + reach))
    tiny = np.finfo(float).tiny + np.finfo(float).eps ** 2 * np.max(np.abs(diagonal) + reach)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        below, pivot = np.zeros(count, np.int64), np.ones(count)
        for value, square in zip(diagonal, np.concatenate([[0], side**2]), strict=True):
            pivot = value - middle - square / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        high, low = np.where(below > wanted, middle, high), np.where(below > wanted, low, middle)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Each vector's largest entry is positive.
    """
    diagonal, side, mirrors = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, side, min(count, len(diagonal)))
    banded = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    size = np.max(np.abs(banded)) or 1.0
    random, found = np.random.default_rng(0), []
    for i, value in enumerate(values):
        near = [found[j] for j in range(i) if values[j] - value <= CLUSTER * size]
        # A step beside the eigenvalue, growing within a cluster, keeps the system solvable.
        shifted = banded - (value + (1 + len(near)) * 4 * np.finfo(float).eps * size) * np.eye(len(banded))
        vector = random.normal(size=len(banded))
        for _ in range(5):
            for other in near * 2:
                vector -= (other @ vector) * other
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
        for other in near * 2:
            vector -= (other @ vector) * other
        found.append(vector / np.linalg.norm(vector))
    vectors = np.stack(found, axis=1)
    for i in reversed(range(len(mirrors))):
        vectors[i + 1 :] -= 2 * np.outer(mirrors[i], mirrors[i] @ vectors[i + 1 :])
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _sums(fit: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum of each dimension, for the most common number of dimensions (ties: the larger)."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                part = _matrix(batch.column(0).filter(pa.array(sizes == size)), size)
                held = totals.setdefault(size, [0, np.zeros(size, np.int64)])
                held[0] += len(part)
                held[1] += part.sum(axis=0)
        for size, (count, total) in totals.items():
            columns = [np.full(size, size, np.int32), np.arange(size, dtype=np.int32), np.full(size, count), total]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["size", "place", "n", "total"])

    found = fit.mapInArrow(add, "size int, place int, n long, total long").groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    common = found.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("totals")).orderBy(F.desc("n"), F.desc("size")).first()
    return (common.n, np.array([t.total for t in common.totals], np.int64)) if common else (0, np.zeros(0, np.int64))


def _covariance(fit: DataFrame, count: int, centre: np.ndarray, projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the ``count`` vectors about ``centre``, or of their projections."""

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = _matrix(batch.column(0), len(centre)) - centre
            rows = rows if projection is None else rows @ projection
            total = total + rows.T @ rows
        if np.ndim(total):
            i, j = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c.ravel()) for c in (i, j, total)], ["i", "j", "total"])

    size = len(centre) if projection is None else projection.shape[1]
    out = np.zeros((size, size))
    for row in fit.filter(F.size("x") == len(centre)).mapInArrow(spread, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        out[row.i, row.j] = row.total / count
    return (out + out.T) / 2


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Project every vector on the leading principal components: vec_id, component (from 1), n, deviation, whitened, explained, identity_error.

    Entries become x = floor(scale * entry).  The components are fitted on the ``n`` distinct x vectors, so that copies
    weigh nothing.  ``deviation`` is the exact sum of (n * x - S) ** 2 over the dimensions, S being the sum of all
    fitted vectors (NULL beyond 64 bits); ``explained`` is the component's share of the variance; ``identity_error`` tells
    how far the covariance of the whitened fitted vectors is from the identity.

    Rows with a NULL or empty vector, or with NULL or non-finite entries, are left out, as are those that have not the
    most common number of dimensions, and components without variance.  Repeated rows repeat, a NULL vec_id stays, and
    other columns are not read.
    """
    ship_package(vectors.sparkSession)
    valid = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    rows = vectors.filter(valid & (F.size("embedding") > 0)).select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)).alias("x"))
    fit = cut_lineage(rows.select("x").distinct())
    n, total = _sums(fit)
    centre = np.array([s / n for s in total.tolist()])
    kept, values, projection, explained, error = 0, np.zeros(0), np.zeros((len(centre), 0)), np.zeros(0), 0.0
    if n:
        covariance = _covariance(fit, n, centre)
        values, axes = leading_eigenvectors(covariance, components)
        kept = int(np.sum(values > 1e-12 * max(np.trace(covariance), 1e-300)))
        projection = axes[:, :kept] / np.sqrt(values[:kept])
        explained = values[:kept] / (np.trace(covariance) or 1.0)
    if kept:
        error = float(np.abs(_covariance(fit, n, centre, projection) - np.eye(kept)).max())

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), len(centre))
            largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(total).max(initial=0))
            if len(centre) * largest**2 < 2**63:
                deviation = ((n * x - total) ** 2).sum(axis=1)
            else:
                exact = ((n * x.astype(object) - total.astype(object)) ** 2).sum(axis=1)
                deviation = [d if d < 2**63 else None for d in exact]
            row, component = np.divmod(np.arange(len(x) * kept), max(kept, 1))
            columns = [
                batch.column(0).take(pa.array(row)),
                pa.array(component + 1, pa.int32()),
                pa.array(np.full(len(row), n), pa.int64()),
                pa.array(deviation, pa.int64()).take(pa.array(row)),
                pa.array(((x - centre) @ projection).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.filter(F.size("x") == len(centre)).mapInArrow(project, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {kind}")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four leading components."""
    return whiten(Tables(spark, root).read("embeddings"))
