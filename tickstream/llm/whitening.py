"""Whitening of embeddings: the leading components of their spread, uncorrelated and of unit variance.

Entries are laid on a grid of 1/GRID, so counts, sums and products of whole numbers are exact in any
partitioning. Repeated vectors count once. Only the covariance, as large as the vector length squared,
reaches the driver, which slices its spectrum: the signs of the pivots of LDL' of a shifted matrix say how
many eigenvalues lie above the shift (the inertia). Halving isolates each leading eigenvalue, Rayleigh quotient
iteration finds it to full precision, and the same counts certify that it has the right number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.session import run_dir

GRID = 64
COMPONENTS = 16
#: Vectors with an entry of this size or more are left out, as infinite ones are: sums stay within 64 bits.
TOO_LARGE = 2.0**31
#: Directions with less than this share of the largest variance have none.
NO_VARIANCE = 1e-12

WHITENED = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)

_EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """A fitted whitening. Point is the entries of a vector on the grid, as whole numbers."""

    n: int
    """Distinct points."""
    centre: np.ndarray
    """The mean point, rounded to whole numbers."""
    rest: np.ndarray
    """What the sum of all points has beyond n times the centre."""
    axes: np.ndarray
    """One unit eigenvector for each component, over the square root of its variance."""
    explained: np.ndarray
    """Each component's share of the total variance."""
    identity_error: float
    """How far the covariance of the whitened points is from the identity, at most."""


# ---------------------------------------------------------------- spectrum slicing


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        end = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= end
        size = np.linalg.norm(v)
        if size:
            v /= size
            p = a[k + 1 :, k + 1 :] @ v
            w = p - (v @ p) * v
            a[k + 1 :, k + 1 :] -= 2 * (np.outer(v, w) + np.outer(w, v))
            a[k + 1, k] = end
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above the shift: the positive pivots of LDL' of the shifted matrix."""
    least = _EPS * (abs(shift) + np.abs(diagonal).max() + np.finfo(float).tiny)
    pivot, count = diagonal[0] - shift, 0
    for k in range(len(diagonal)):
        if k:
            pivot = diagonal[k] - shift - off[k - 1] ** 2 / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return int(count)


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """The eigenvalue and unit eigenvector that iteration from this shift ends at, apart from those found."""
    y = np.random.Generator(np.random.PCG64(len(found))).standard_normal(len(matrix))
    value = shift
    for step in range(30):
        y -= found.T @ (found @ y)
        y /= np.linalg.norm(y)
        if step > 2:
            value = y @ matrix @ y
            if np.linalg.norm(matrix @ y - value * y) <= 8 * _EPS * scale:
                break
        try:
            y = np.linalg.solve(matrix - value * np.eye(len(matrix)), y)
        except np.linalg.LinAlgError:
            y = np.linalg.solve(matrix - (value + 2 * _EPS * scale) * np.eye(len(matrix)), y)
    y -= found.T @ (found @ y)
    y /= np.linalg.norm(y)
    return float(y @ matrix @ y), y


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors as rows.

    Equal eigenvalues each get an eigenvector of their own, orthogonal to the others.
    """
    diagonal, off = tridiagonal(matrix)
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    scale = float((np.abs(diagonal) + reach).max(initial=0))
    close = 64 * _EPS * scale * len(matrix)
    values, vectors = [], np.zeros((0, len(matrix)))
    for k in range(1, min(wanted, len(matrix)) + 1 if scale else 1):
        low, high, halvings = -2 * close, scale + 2 * close, 0
        while True:
            alone = count_above(diagonal, off, low) == k and count_above(diagonal, off, high) == k - 1
            if high - low <= close or (alone and halvings >= 4):
                value, vector = _rayleigh(matrix, (low + high) / 2, vectors, scale)
                right = count_above(diagonal, off, value - close) >= k > count_above(diagonal, off, value + close)
                if right or high - low <= close:
                    break
                halvings = 0
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, off, middle) >= k else (low, middle)
            halvings += 1
        if value <= NO_VARIANCE * scale:
            break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


# ---------------------------------------------------------------- points


def _points(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows with a complete, finite vector, and the points of those rows."""
    rows = np.flatnonzero(pc.fill_null(pc.greater(pc.list_value_length(column), 0), False))
    held = column.take(pa.array(rows))
    entries = held.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(held).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(sizes) - sizes
    good = np.abs(entries) < TOO_LARGE
    whole = np.logical_and.reduceat(good, first) if len(first) else np.zeros(0, bool)
    grid = np.floor(GRID * np.where(good, entries, 0)).astype(np.int64)
    return rows[whole], [grid[a : a + n] for a, n in zip(first[whole], sizes[whole], strict=True)]


def _list_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, points = _points(batch.column(0))
        if points:
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in points])])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(points)))], ["point"])


def _products(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of products of centred entries: a row for each dimension."""
    total = np.zeros((len(centre), len(centre)))
    for batch in batches:
        near = (batch.column(0).flatten().to_numpy().reshape(-1, len(centre)) - centre).astype(float)
        total += near.T @ near
    yield _rows(np.arange(len(centre)), total)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, products in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            sums[row] = sums.get(row, 0) + products.values.to_numpy()
    if sums:
        yield _rows(np.array(list(sums)), np.array(list(sums.values())))


def _rows(names: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    bounds = pa.array(np.arange(len(names) + 1) * values.shape[1], pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.ListArray.from_arrays(bounds, pa.array(values.ravel()))], ["row", "products"])


# ---------------------------------------------------------------- operator


def fit(embeddings: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit a whitening to the distinct points of all vectors; None if no vector is usable.

    If lengths differ, vectors of the most frequent length count (of several, the longest).
    """
    spark = embeddings.sparkSession
    folder = run_dir(spark, "whitening")
    embeddings.select(vector).mapInArrow(_list_points, "point array<long>").distinct().write.parquet(folder)
    points = spark.read.schema("point array<long>").parquet(folder)
    usual = points.groupBy(F.size("point").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return None
    size, n = usual
    points = points.where(F.size("point") == size)
    sums = points.select(F.posexplode("point")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(28,0)"))).collect()
    total = [int(x) for _, x in sorted(sums)]
    centre = np.array([(2 * x + n) // (2 * n) for x in total])
    rest = np.array([x - n * int(c) for x, c in zip(total, centre, strict=True)])
    parts = points.mapInArrow(partial(_products, centre=centre), "row int, products array<double>")
    rows = parts.repartition("row").mapInArrow(_add, parts.schema).collect()
    covariance = np.array([x for _, x in sorted(rows)]) / n - np.outer(rest / n, rest / n)
    values, vectors = leading_eigenpairs(covariance, components)
    axes = vectors / np.sqrt(values)[:, None]
    error = np.abs(axes @ covariance @ axes.T - np.eye(len(axes))).max(initial=0)
    return Whitening(n, centre, rest, axes, values / np.trace(covariance) if len(values) else values, float(error))


def _whiten(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    count = len(model.axes)
    for batch in batches:
        rows, points = _points(batch.column(1))
        usable = np.array([len(x) == len(model.centre) for x in points], bool)
        rows = rows[usable]
        if not len(rows) or not count:
            continue
        near = np.array([x for x, ok in zip(points, usable, strict=True) if ok]) - model.centre
        # Past 64 bits, Python's own whole numbers take over.
        large = (float(np.abs(near).max()) + 1) ** 2 * float(model.n) ** 2 * len(model.centre) >= 2.0**62
        apart = near.astype(object if large else np.int64) * model.n - model.rest
        deviation = pa.array([int(x) for x in (apart**2).sum(axis=1)], pa.decimal128(38, 0))
        whitened = (near - model.rest / model.n) @ model.axes.T
        again = pa.array(np.repeat(np.arange(len(rows)), count))
        columns = [
            batch.column(0).take(pa.array(rows)).take(again),
            pa.array(np.tile(np.arange(1, count + 1), len(rows)), pa.int32()),
            pa.array(np.full(len(again), model.n)),
            deviation.take(again),
            pa.array(whitened.ravel()),
            pa.array(np.tile(model.explained, len(rows))),
            pa.array(np.full(len(again), model.identity_error)),
        ]
        yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in WHITENED.split(", ")])


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """WHITENED: a row for each vector and component, numbered from 1 by falling variance.

    embeddings: vec_id and embedding; other columns are ignored. deviation is the squared distance of a point from the
    mean point, times n squared, exact. Vectors that are null, empty, of an unusual length, or hold a null or an entry that is not
    finite have no rows. Repeated rows each have theirs. Directions without variance are no components, so equal vectors alone
    give no rows, as an empty table does.
    """
    model = fit(embeddings, components=components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    return embeddings.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(partial(_whiten, model=model), WHITENED)
