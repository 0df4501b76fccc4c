"""Whitening of embeddings: projections on the main components, scaled to unit variance.

The components come from a shifted Cholesky QR of the centred table:

1. A pass over all rows sums the products of their entries. Their triangular factor R, shifted a little so that it always
   exists, makes the rows nearly orthogonal: each row is solved against R.
2. Further passes do the same with the solved rows, until their products are the unit matrix but for rounding.
3. The product of all factors is the R of the whole table. Its singular vectors are the table's main components.

Each pass sends one small matrix per task to a distributed sum, so only matrices as wide as a vector reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casafeed.llm.vectors import finite, matrix

#: Entries are counted in steps of 1 / SCALE, from -OFFSET on.
SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Most passes that make rows orthogonal. They end when products differ from the unit matrix by less than CLOSE, since the
#: last factor takes even that out.
PASSES, CLOSE = 6, 1e-8
ROUNDING = float(np.finfo(float).eps)
LONG = 1 << 63
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def steps(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Entries of each vector as whole numbers, at most 2**62; a shorter vector goes on with zeros."""
    found = np.clip(np.floor(SCALE * matrix(vectors, width)), -(2.0**62), 2.0**62)
    return found.astype(np.int64) + OFFSET


def whole(x: np.ndarray, most: int) -> np.ndarray:
    """x for sums and products up to ``most`` times its largest entry: Python's own integers where 64 bits are too few."""
    return x if int(np.abs(x).max(initial=0)) * most < LONG else x.astype(object)


def deviations(vectors: pa.Array | pa.ChunkedArray, n: int, sums: list[int]) -> np.ndarray:
    """n times each entry less the sum of its column, exact."""
    x = steps(vectors, len(sums))
    large = max(2 * n, *(2 * abs(s) // OFFSET + 1 for s in sums))
    return whole(x, large) * n - np.array(sums, object if any(abs(s) >= LONG for s in sums) else np.int64)


def _column_sums(rows: DataFrame, width: int) -> list[int]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = whole(steps(batch["vector"], width), batch.num_rows).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array([Decimal(int(s)) for s in sums], pa.decimal128(38, 0))], ["at", "value"])

    found = rows.mapInArrow(run, "at long, value decimal(38, 0)").groupBy("at").agg(F.sum("value").alias("value"))
    return [int(r.value) for r in found.orderBy("at").collect()]


def _sum_matrices(rows: DataFrame, matrix_of: Callable, width: int) -> np.ndarray:
    """Add up matrix_of(vectors), of ``width`` columns, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((matrix_of(batch["vector"]) for batch in batches), np.zeros(()))
        if total.ndim:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    found = rows.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in found.orderBy("at").collect()]).reshape(-1, width)


def _factor(products: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with R'R = products + shift; the shift grows until there is one."""
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(len(products))).T
        except np.linalg.LinAlgError:
            shift = max(shift * 10, ROUNDING * np.trace(products))


def triangular_factor(rows: DataFrame, centred: Callable, width: int, n: int) -> np.ndarray:
    """R of the QR decomposition of all centred rows, composed of one factor for each pass."""
    total = np.eye(width)
    for nth in range(PASSES):

        def products(vectors: pa.Array, r: np.ndarray = total) -> np.ndarray:
            solved = np.linalg.solve(r.T, centred(vectors).T)
            return solved @ solved.T

        found = _sum_matrices(rows, products, width)
        if not found.any():
            return np.zeros((width, width))
        shift = 0 if nth else 11 * (n * width + width * (width + 1)) * ROUNDING * np.linalg.norm(found, 2)
        # For a very long table the usual shift would outgrow the products themselves.
        total = _factor(found, min(shift, 1e-3 * np.trace(found) / width)) @ total
        if nth and np.abs(found - np.diag(found.diagonal() > 0.5)).max() < CLOSE:  # columns that never differ stay 0
            break
    return total


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every vector of ``embeddings`` (vec_id, embedding) on the table's main components, scaled to unit variance.

    Entries count as whole steps of 1 / 1024. Returns for each row and component, numbered from the largest variance on:
    vec_id, component, the number n of vectors, deviation (exact sum of squares of n times each entry less its column's
    sum; null beyond 64 bits), whitened, explained (the component's share of all variance) and identity_error (how far the
    covariance of all whitened values is from the unit matrix, measured over all rows).

    Vectors that are null or hold null or non-finite entries are left out; shorter ones go on with zeros. Each repeated row
    counts, as do rows without vec_id. Components without variance are left out, so a table of equal vectors gives no
    rows, like an empty one. Other columns are ignored.
    """
    rows = embeddings.where(finite("embedding")).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    vectors = rows.select("vector")
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n or not width:
        return embeddings.sparkSession.createDataFrame([], SCHEMA)
    sums = _column_sums(vectors, width)

    def centred(vectors: pa.Array) -> np.ndarray:
        return deviations(vectors, n, sums).astype(float) / n

    _, size, axes = np.linalg.svd(triangular_factor(vectors, centred, width, n))
    variance = size**2 / n
    used = np.flatnonzero(size[:components] > 1e3 * ROUNDING * size[0])
    project = axes[used].T / np.sqrt(variance[used])
    explained = variance[used] / variance.sum() if len(used) else variance[used]

    def covariance(vectors: pa.Array) -> np.ndarray:
        found = centred(vectors) @ project
        found = np.hstack([found, np.ones((len(found), 1))])
        return found.T @ found / n

    error = 0.0
    if len(used):
        products = _sum_matrices(vectors, covariance, len(used) + 1)
        error = float(np.abs(products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1]) - np.eye(len(used))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = deviations(batch["vector"], n, sums)
            squares = whole(apart, int(np.abs(apart).max(initial=0)) * width)
            total = pa.array([s if s < LONG else None for s in (squares * squares).sum(1).tolist()], pa.int64())
            each, nth = np.repeat(np.arange(len(apart)), len(used)), np.tile(np.arange(len(used)), len(apart))
            columns = [batch["vec_id"].take(pa.array(each)), pa.array(used[nth] + 1, pa.int32()), pa.array(np.full(len(each), n)), total.take(pa.array(each))]
            columns += map(pa.array, ((apart.astype(float) / n @ project).ravel(), explained[nth], np.full(len(each), error)))
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCHEMA.split(", ")])

    return rows.mapInArrow(run, SCHEMA)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight main components, with unit variance."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
