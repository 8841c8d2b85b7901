"""Whitening of embeddings by the leading components of their covariance.

The covariance is summed on the executors over the distinct quantised vectors. The entries are
whole numbers, so its sums are exact and do not depend on how rows are dealt to tasks. Only the
covariance itself, whose size is the square of the vector length, reaches the driver.

There its spectrum is sliced: the covariance is brought to tridiagonal form, and the signs in the
LDL' factors of that form minus a shift tell how many eigenvalues lie above the shift. Bisection
on these counts isolates each leading eigenvalue, Rayleigh quotient iteration then converges on
it, and two more counts beside the result certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.sources.io import written

#: Steps to a unit of an embedding's entry.
STEPS = 64
COMPONENTS = 16
#: Larger entries have no 64-bit step number with room for the sums.
LARGEST = float(1 << 52)
EPS = np.finfo(float).eps


# ---- spectrum slicing on the driver


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a matrix with the eigenvalues of a, by reflections."""
    a = np.array(a, float)
    for i in range(len(a) - 2):
        v = a[i + 1 :, i].copy()
        norm = np.linalg.norm(v)
        if norm == 0 or not v[1:].any():
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        rest = a[i + 1 :, i + 1 :]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        column = a[i + 1 :, i]
        column -= 2 * v * (v @ column)
        a[i, i + 1 :] = column
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy()


def eigenvalues_above(diagonal: np.ndarray, side: np.ndarray, shift: float, tiny: float) -> int:
    """How many eigenvalues exceed shift: the positive pivots of the shifted matrix's LDL' factors."""
    count, pivot = 0, 1.0
    for entry, squared in zip(diagonal.tolist(), [0.0, *(side * side).tolist()]):
        pivot = entry - shift - squared / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def leading_components(v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero to working precision are left out, so fewer than k may return.
    Equal eigenvalues get orthogonal vectors of their common space.
    """
    scale = np.abs(v).sum(1).max(initial=0.0)
    values, vectors = [], np.zeros((len(v), 0))
    if not scale:
        return np.array(values), vectors
    diagonal, side = tridiagonal(v)
    slack = 8 * len(v) * EPS * scale
    tiny = EPS * EPS * scale
    above = lambda shift: eigenvalues_above(diagonal, side, shift, tiny)
    known = {scale + slack: 0, slack: above(slack)}  # no eigenvalue exceeds the largest row sum
    start = np.random.default_rng(0).standard_normal((len(v), k))
    for number in range(1, min(k, known[slack]) + 1):
        high = min(shift for shift, count in known.items() if count < number)
        low = max(shift for shift, count in known.items() if count >= number)
        # Halve until the eigenvalue is alone in three times its interval: then it is the nearest one to the middle.
        while high - low > slack:
            wide = high - low
            if known[low] == number and known[high] == number - 1 and above(high + wide) == number - 1 and above(low - wide) == number:
                break
            middle = (low + high) / 2
            known[middle] = above(middle)
            low, high = (middle, high) if known[middle] >= number else (low, middle)
        value, x = _rayleigh(v, (low + high) / 2, high - low, start[:, number - 1], vectors, scale)
        if above(value + 2 * slack) >= number or above(value - 2 * slack) < number:
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        values.append(value)
        vectors = np.column_stack((vectors, x))
    return np.array(values), vectors


def _rayleigh(v: np.ndarray, middle: float, wide: float, x: np.ndarray, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """The eigenvalue isolated around middle and its vector, orthogonal to those found before."""
    eye, shift = np.eye(len(v)), middle
    for _ in range(100):
        try:
            y = np.linalg.solve(v - shift * eye, x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            y = np.linalg.solve(v - (shift + EPS * scale) * eye, x)
        for _ in range(2):
            y -= found @ (found.T @ y)
        x = y / np.linalg.norm(y)
        value = float(x @ v @ x)
        residual = np.linalg.norm(v @ x - value * x)
        if residual <= 4 * EPS * scale:
            break
        # An eigenvalue lies within the residual. Once that can only be the isolated one, the quotient is the better shift.
        shift = value if abs(value - middle) + residual < 1.5 * wide else middle
    return value, x


# ---- exact sums on the executors


def _steps(column: pa.Array, width: int) -> np.ndarray:
    """floor(64 c) of every entry as whole doubles, one row per vector; shorter vectors end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    entries = np.floor(STEPS * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if (lengths == width).all():
        return entries.reshape(-1, width)
    found = np.zeros((len(lengths), width))
    found[np.arange(width) < lengths[:, None]] = entries
    return found


def _packed(width: int) -> Callable:
    """The steps of a vector as bytes, two an entry where that suffices."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _steps(batch.column(0), width)
            small = (np.abs(x) < 1 << 15).all(1)
            yield pa.RecordBatch.from_arrays([pa.array([row.astype("<i2" if few else "<i8").tobytes() for row, few in zip(x, small)], pa.binary())], ["steps"])

    return pack


def _unpacked(column: pa.Array, width: int) -> np.ndarray:
    found = np.zeros((len(column), width))
    for i, steps in enumerate(column.to_pylist()):
        found[i] = np.frombuffer(steps, "<i2" if len(steps) == 2 * width else "<i8")
    return found


def _sums(fit: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each entry's steps."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = 0, np.zeros(width, np.int64)
        for batch in batches:
            rows += len(batch)
            sums += _unpacked(batch.column(0), width).astype(np.int64).sum(0)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1, dtype=np.int32)), pa.array(np.append(sums, rows))], ["entry", "total"])

    totals = dict(fit.mapInArrow(add, "entry int, total long").groupBy("entry").agg(F.sum("total")).collect())
    return totals.get(width, 0), [totals.get(i, 0) for i in range(width)]


def _products(fit: DataFrame, width: int, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the outer product of transform(steps) with itself.

    Tasks emit their sum row by row, and each row is added up apart, so no task holds more than
    one matrix. The products of whole numbers are exact up to 2**53.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            y = transform(_unpacked(batch.column(0), width))
            total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))], ["row", "products"])

    def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, total = None, 0.0
        for batch in tables:
            if len(batch):
                row = batch.column(0)[0]
                total = total + batch.column(1).flatten().to_numpy().reshape(len(batch), -1).sum(0)
        if row is not None:
            yield pa.RecordBatch.from_arrays([pa.array([row.as_py()], pa.int32()), pa.array([total], pa.list_(pa.float64()))], ["row", "products"])

    schema = "row int, products array<double>"
    found = fit.mapInArrow(multiply, schema).groupBy("row").applyInArrow(add, schema).collect()
    return np.array([row.products for row in sorted(found)]).reshape(len(found), -1)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per vector and component.

    Entries are rounded down to steps of 1/64. Means and covariance are taken over the n distinct
    vectors of steps, so that copies do not pull the components. whitened is the vector's centred
    projection on a component in units of its standard deviation; components count from 1 by falling
    variance, and explained is their share of all variance. deviation is the exact squared distance
    from the mean, times n squared; null if no 64-bit number holds it. identity_error is measured on
    the whitened vectors: the largest entry by which their covariance differs from the identity.

    Vectors that are null, hold null, NaN or infinite entries, or entries beyond 2**46, are left out.
    Shorter vectors count as ending in zeros. Repeated rows return as often as they occur. Where the
    vectors span fewer dimensions than components are asked for, only those return, so a table
    that is empty or holds one vector only gives an empty result. Other columns are ignored.
    """
    usable = f"embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < {LARGEST / STEPS!r}D)"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(usable)
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    fit = written(rows.select("embedding").mapInArrow(_packed(width), "steps binary").distinct(), "distinct_steps")
    n, sums = _sums(fit, width)
    # Centred at the nearest whole steps, products stay exact; what the rounding leaves is taken off exactly.
    centre = [round(total / n) for total in sums]
    rest = [total - n * middle for total, middle in zip(sums, centre)]
    middle, left = np.array(centre, float), np.array(rest, float) / n
    covariance = _products(fit, width, lambda x: x - middle) / n - np.outer(left, left)
    values, axes = leading_components(covariance, min(components, width))
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    weights, explained = axes / np.sqrt(values), values / np.trace(covariance)
    project = lambda x: (x - middle - left) @ weights
    error = float(np.abs(_products(fit, width, project) / n - np.eye(len(values))).max())

    def output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = _steps(batch.column(1), width)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(batch.column(0).to_numpy(), k)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * k, n)),
                    pa.array(_deviations(x, n, centre, rest), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(project(x).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(x) * k, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(output, schema)


def _deviations(x: np.ndarray, n: int, centre: list[int], rest: list[int]) -> list[int | None]:
    """Sum over entries of (n x - total)^2 in whole numbers; None beyond 64 bits."""
    away = x.astype(np.int64) - np.array(centre, np.int64)
    reach = n * (int(np.abs(away).max(initial=0)) + 1)
    if reach * reach * x.shape[1] < 1 << 63:
        return ((n * away - np.array(rest, np.int64)) ** 2).sum(1).tolist()
    found = ((n * away.astype(object) - np.array(rest, object)) ** 2).sum(1).tolist()
    return [value if value < 1 << 63 else None for value in found]


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
