"""Whitening of embeddings: uncorrelated components of unit variance, from exact covariances.

Entries are read as fixed-point numbers, so sums over all vectors are whole numbers without rounding. No
product of two dimensions is ever summed: the variance of every dimension and of the sum of every two
dimensions is, and var(x + y) - var(x) - var(y) = 2 cov(x, y) gives the covariances (polarisation).
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps of a fixed-point number in 1, and what is added to make it positive.
STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: Entries have to be below this: 38 digits then hold the squares of 10^12 vectors.
TOO_LARGE = float(1 << 34)
#: Variances of less than this share of the largest one are rounding errors of a direction without any.
NO_VARIANCE = 1e-13


def usable(vector: Column) -> Column:
    """Whether a vector is there, and all of its entries are and are finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE)), F.lit(False))


def fixed_point(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * values).astype(np.int64).reshape(len(column), -1) + OFFSET


def pair_squares(x: np.ndarray) -> np.ndarray:
    """The sums over all rows of (x_i + x_j)^2 for every i <= j, exactly; 0 below the diagonal."""
    if len(x) and 4 * int(np.abs(x).max()) ** 2 * len(x) >= 1 << 63:
        x = x.astype(object)
    sums = np.zeros((x.shape[1], x.shape[1]), dtype=object)
    for i in range(x.shape[1]):
        both = x[:, i : i + 1] + x[:, i:]
        sums[i, i:] = (both * both).sum(axis=0)
    return sums


def _total(vectors: DataFrame, sums_of, kind: str) -> dict[tuple[int, int], int | float]:
    """Sums over all vectors of the matrix that `sums_of` gives for some of them; zeros are left out."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(sums_of(batch.column(0)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            i, j = np.nonzero(total)
            values = total[i, j].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(values if kind == "double" else map(Decimal, values), types[kind])], names=["i", "j", "sum"])

    types = {"double": pa.float64(), "decimal(38,0)": pa.decimal128(38)}
    sums = vectors.mapInArrow(add, f"i long, j long, sum {kind}").groupBy("i", "j").agg(F.sum("sum").alias("sum"))
    cast = float if kind == "double" else int
    return {(i, j): cast(total) for i, j, total in sums.collect()}  # as many as the vector's length squared at most


def covariance(n: int, off: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """Covariances from the sums `off` and `pair_squares` of vectors counted from a point near their mean."""
    size = len(off)
    # n^2 times the variance of the sum of two dimensions; of a dimension's double on the diagonal.
    spread = [[n * squares.get((i, j), 0) - (off[i] + off[j]) ** 2 for j in range(size)] for i in range(size)]
    result = np.empty((size, size))
    for i in range(size):
        for j in range(i, size):
            result[i, j] = result[j, i] = (4 * spread[i][j] - spread[i][i] - spread[j][j]) / (8 * n * n)
    return result


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every vector's first `components` whitened components: the id, `n`, `deviation`, `whitened` (array), and, the
    same for all rows, `explained` (array: each component's share of all variance) and `identity_error`.

    Components are numbered by falling variance. `deviation` is the exact squared distance from the mean, times n^2,
    in fixed-point steps. `identity_error` is the largest difference between the covariance of all `whitened`
    and the identity matrix, measured on the result.

    Left out are vectors that are null or empty, hold null, non-finite or huge (2^34 and more) entries, or differ in
    length from the most frequent one (the longest of several). Repeated rows count as often as they are there.
    Directions without variance have no component, so a single vector, or equal ones, get empty arrays. An
    empty table gives an empty result.
    """
    rows = vectors.select(F.col(id), F.col(vector).alias("vector")).where(usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = sizes or (0, 0)
    rows = rows.where(F.size("vector") == size)
    just_vectors = rows.select("vector")

    sums = _total(just_vectors, lambda column: fixed_point(column).astype(object).sum(axis=0, keepdims=True), "decimal(38,0)")
    sums = [sums.get((0, i), 0) for i in range(size)]
    # Counted from the whole number nearest to the mean, entries are small and still exact.
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], dtype=np.int64)
    off = [s - n * int(m) for s, m in zip(sums, middle)]
    squares = _total(just_vectors, lambda column: pair_squares(fixed_point(column) - middle), "decimal(38,0)")
    spread = covariance(n, off, squares)
    variances, directions = np.linalg.eigh(spread) if size else (np.empty(0), np.empty((0, 0)))
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > NO_VARIANCE * variances.max()]
    explained = [float(variances[i] / np.trace(spread)) for i in kept]
    scaled = directions[:, kept] / np.sqrt(variances[kept])
    mean = np.array([o / n for o in off])

    def project(column: pa.ListArray) -> np.ndarray:
        return (fixed_point(column) - middle - mean) @ scaled

    def products(column: pa.ListArray) -> np.ndarray:
        z = project(column)
        return np.concatenate([z.T @ z, z.sum(axis=0, keepdims=True)])

    k = len(kept)
    found = _total(just_vectors, products, "double") if k else {}
    means = np.array([found.get((k, i), 0.0) / n for i in range(k)])
    measured = np.array([[found.get((i, j), 0.0) / n for j in range(k)] for i in range(k)]).reshape(k, k) - np.outer(means, means)
    error = float(np.abs(measured - np.eye(k)).max()) if k else 0.0

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def place(column: pa.Array) -> pa.Array:
        x = (fixed_point(column) - middle).astype(object)
        deviation = ((n * x - np.array(off, dtype=object)) ** 2).sum(axis=1)
        z = project(column)
        lists = pa.ListArray.from_arrays(np.arange(len(z) + 1, dtype=np.int32) * k, z.reshape(-1))
        return pa.StructArray.from_arrays([pa.array(map(Decimal, deviation.tolist()), pa.decimal128(38)), lists], names=["deviation", "whitened"])

    placed = rows.select(id, place("vector").alias("place"))
    constants = F.lit(n).cast("long").alias("n"), F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error")
    return placed.select(id, "place.*", *constants)
