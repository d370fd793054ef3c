"""Whitening of embeddings: principal components with unit variance.

Tasks add up the vectors, then the products of the centred vectors; the driver
gets one number a dimension, and then one covariance matrix, whatever the number of rows.
Its leading eigenvectors are found in four steps:

1. Householder reflections bring the matrix to tridiagonal form.
2. Bisection narrows down each leading eigenvalue; a Sturm sequence counts how
   many eigenvalues lie below a value.
3. Inverse iteration gives the eigenvectors; those of close eigenvalues are made
   orthogonal to each other in every step.
4. The reflections turn them back.

Every task then projects its rows on the components, which are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.staging import staged
from eventfeed.tables import read_table

#: A component's value is taken on a grid of 1/1024, shifted to be positive.
SCALE, SHIFT = 1024, 100_000
#: Larger entries have no exact place on the grid; their rows count as non-finite.
_LARGEST = 2.0**40
#: Rows that are worked on together.
_ROWS = 4096
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """(place in the block, ids, grid vectors) of the usable vectors, in blocks of one length."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            block = batch.slice(start, _ROWS)
            column = block.column("vector")
            sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes[sizes > 0]).tolist():
                at = np.flatnonzero(sizes == size)
                values = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                usable = (np.abs(values) < _LARGEST).all(axis=1)  # neither NaN nor null, which reads as NaN, is
                if usable.any():
                    yield block.column("vec_id").take(pa.array(at[usable])), np.floor(SCALE * values[usable]).astype(np.int64) + SHIFT


def column_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of usable vectors and their sum by dimension.

    Where lengths differ, only the vectors of the most frequent length count, the longest of several such.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for _, x in _vectors(batches):
            size = x.shape[1]
            sums[size] = sums.get(size, 0) + np.append(x.sum(axis=0), len(x))
        for size, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size + 1, size)), pa.array(np.arange(size + 1)), pa.array(total)], ["size", "place", "total"])

    totals = staged(vectors.mapInArrow(run, "size long, place long, total long").groupBy("size", "place").agg(
        F.sum("total").alias("total")), "vector_sums")
    chosen = totals.where("place = size").orderBy(F.desc("total"), F.desc("size")).first()
    if chosen is None:
        return 0, np.zeros(0, np.int64)
    rows = totals.where((F.col("size") == chosen["size"]) & (F.col("place") < F.col("size"))).orderBy("place").collect()
    return chosen["total"], np.array([r["total"] for r in rows], np.int64)


def covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance matrix of the usable vectors, each centred before it is multiplied."""
    size, mean = len(sums), sums / n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, x in _vectors(batches):
            if x.shape[1] == size:
                centred = x - mean
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "value"])

    out = np.zeros(size * size)
    for place, value in vectors.mapInArrow(run, "place long, value double").groupBy("place").agg(
            F.sum("value").alias("value")).toLocalIterator():
        out[place] = value
    return out.reshape(size, size) / n


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and reflections of a symmetric matrix in tridiagonal form."""
    a, reflections = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        side = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= side
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflections.append(v)
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k] = side
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, side: np.ndarray, value: float) -> int:
    """Eigenvalues of a tridiagonal matrix below ``value``: the negative terms of its Sturm sequence."""
    least = float(np.finfo(float).tiny)
    below, term = 0, 1.0
    for d, e in zip(diagonal.tolist(), [0.0, *side.tolist()]):
        term = d - value - e * e / term
        if abs(term) < least:
            term = -least
        below += term < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, number: int) -> np.ndarray:
    """The ``number`` largest eigenvalues, largest first, each halved down to neighbouring doubles."""
    reach = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    bottom, top, found = (diagonal - reach).min(), (diagonal + reach).max(), []
    for k in range(number):
        low, high = bottom, np.nextafter(top, np.inf)
        while low < (middle := low + (high - low) / 2) < high:
            if count_below(diagonal, side, middle) > len(diagonal) - 1 - k:
                high = middle
            else:
                low = middle
        found.append(low)
    return np.array(found)


def principal_components(matrix: np.ndarray, number: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``number`` leading eigenvalues of a covariance matrix and their unit vectors, one a column.

    Directions without variance, beyond rounding, are left out.
    """
    diagonal, side, reflections = tridiagonal(matrix)
    size, scale = len(diagonal), max(np.abs(diagonal).max(), np.abs(np.append(side, 0)).max())
    values = leading_eigenvalues(diagonal, side, min(number, size))
    values = values[values > scale * size * 1e-13]
    vectors, form = np.zeros((size, len(values))), np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    draw = np.random.default_rng(0)
    for k, value in enumerate(values):
        close = [i for i in range(k) if values[i] - value < 1e-3 * scale]
        # A little off the eigenvalue, and off its like, so that the system can be solved.
        shifted = form - (value + (1 + k) * 4e-16 * scale) * np.eye(size)
        v = draw.standard_normal(size)
        for _ in range(5):
            v = np.linalg.solve(shifted, v)
            for _ in range(2):
                v -= vectors[:, close] @ (vectors[:, close].T @ v)
            v /= np.linalg.norm(v)
        vectors[:, k] = v
    for k in reversed(range(len(reflections))):
        v = reflections[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values, vectors


def whiten(vectors: DataFrame, number: int = 8) -> DataFrame:
    """Whitened components of the usable rows of ``vectors`` (vec_id, vector), one row a component.

    ``whitened`` is the centred vector's projection on a component over its standard deviation,
    ``explained`` the component's share of all variance, and ``deviation`` the sum over
    dimensions of (n * x - sum)**2, null beyond 64 bits.  ``identity_error`` is the same in all
    rows: the largest difference of the whitened columns' covariance from the identity matrix.

    Rows whose vector is null, empty, or holds a null or non-finite entry take no part, and nor do
    vectors of an unusual length (see ``column_sums``).  Repeated rows count, and are returned, each by
    itself.  Directions in which no vector differs from the rest give no component, so equal vectors, or a
    single one, give no rows.
    """
    spark = vectors.sparkSession
    n, sums = column_sums(vectors)
    matrix = covariance(vectors, n, sums) if n else np.zeros((0, 0))
    if not matrix.any():
        return spark.createDataFrame([], SCHEMA)
    values, components = principal_components(matrix, number)
    shared = spark.sparkContext.broadcast(components / np.sqrt(values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _vectors(batches):
            if x.shape[1] != len(sums):
                continue
            apart = n * x - sums
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 9.2e18
            white = (x - sums / n) @ shared.value
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array((apart**2).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(
                    np.arange(0, white.size + 1, white.shape[1], dtype=np.int32), pa.array(white.ravel()))],
                ["vec_id", "deviation", "white"])

    white = staged(vectors.mapInArrow(run, "vec_id long, deviation long, white array<double>"), "whitened_vectors")
    pairs = list(combinations_with_replacement(range(len(values)), 2))
    found = white.agg(*(F.covar_pop(F.col("white")[i], F.col("white")[j]).alias(f"c{i}_{j}") for i, j in pairs)).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
    shares = F.array(*(F.lit(float(v)) for v in values / np.trace(matrix)))
    return white.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The eight leading whitened components of all embeddings."""
    return whiten(read_table(spark, base, "embeddings").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")))
