"""Whitening of embeddings by their leading principal components.

The components come from Chebyshev-filtered subspace iteration. A small block
of directions is multiplied by the covariance in distributed passes over the
vectors, and the covariance itself is never formed. A polynomial recurrence over those
passes damps the part of the spectrum that lies below the block, QR
makes the directions orthogonal again, and a Rayleigh-Ritz step turns them
into estimates of eigenvectors. The iteration stops when their residuals
certify them.

Entries are rounded down to multiples of 1/256 and every distinct vector counts
once, so copies don't pull the components towards themselves and sums are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.llm.near import flat_lists
from commonground.session import run_folder
from commonground.sources.tables import table_path

COMPONENTS = 4
GUARD = 28  # further directions in the block; the more, the fewer passes
STEPS_PER_UNIT = 256
RESIDUAL = 1e-12  # of the largest eigenvalue
NO_VARIANCE = 1e-12  # of the largest eigenvalue
MAX_DEGREE = 12
MAX_GROWTH = 1e7  # a filter that lets one direction grow further would drown the others in rounding errors
MAX_SWEEPS = 500
SEED = 13


def grid_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """``vectors`` with ``x``, their entries as whole numbers of 1/256; rows with missing or non-finite entries are left out."""
    entry = F.col(vector).cast("array<double>")
    bad = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == math.inf))
    return vectors.where(F.col(vector).isNotNull() & ~bad).withColumn("x", F.transform(entry, lambda c: F.floor(c * STEPS_PER_UNIT)))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The lists as rows of a matrix; shorter ones are filled up with zeros."""
    flat, starts = flat_lists(column)
    sizes = np.diff(starts)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(starts[:-1], sizes)] = flat
    return rows


def total(fit: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum of ``measure`` over blocks of rows of ``fit``, cell by cell. Tasks add up their own blocks first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = sum(measure(matrix(batch.column("x"), width)) for batch in batches if batch.num_rows)
        if isinstance(cells, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells.size), pa.int32()), pa.array(cells.ravel())], ["cell", "value"])

    sums = fit.select("x").mapInArrow(add, f"cell int, value {kind}").groupBy("cell")
    exact = F.col("value").cast("decimal(38,0)") if kind == "bigint" else F.col("value")
    return [r.total for r in sorted(sums.agg(F.sum(exact).alias("total")).collect())]


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], width: int, count: int = COMPONENTS, guard: int = GUARD) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors) of a positive semi-definite matrix that is known by ``multiply`` alone, largest first."""
    random = np.random.default_rng(SEED)
    q, _ = np.linalg.qr(random.standard_normal((width, min(width, count + guard))))
    for _ in range(MAX_SWEEPS):
        vq = multiply(q)
        values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        values, q, vq = values[::-1], q @ turn[:, ::-1], vq @ turn[:, ::-1]
        residual = np.linalg.norm(vq - q * values, axis=0)[:count]
        if residual.max() <= RESIDUAL * max(values[0], 0):
            return values[:count], q[:, :count]
        # Chebyshev polynomials stay within 1 from 0 to ``high`` and grow quickly above.
        high = max(values[-1], 1e-3 * values[0])
        centre = half = high / 2
        growth = math.acosh(max(values[0] / half - 1, 1 + 1e-9))
        before, now = q, (vq - centre * q) / half
        for _ in range(1, max(1, min(MAX_DEGREE, int(math.acosh(MAX_GROWTH) / growth)))):
            before, now = now, 2 * (multiply(now) - centre * now) / half - before
        q, _ = np.linalg.qr(now)
    raise ArithmeticError(f"no certified eigenvectors after {MAX_SWEEPS} sweeps")


class Whitening(NamedTuple):
    """Projection of centred vectors on components of unit variance; ``error`` is its distance from perfect whitening."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: list[float]
    error: float


def fit_whitening(fit: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Learns the whitening from ``fit``, which has every distinct ``x`` once."""
    counts = total(fit, width, lambda x: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]), "bigint")
    if not counts or not width:
        return Whitening(0, [], np.zeros((width, 0)), [], 0.0)
    n, sums, squares = int(counts[0]), [int(s) for s in counts[1 : width + 1]], counts[width + 1 :]
    trace = sum(n * int(s2) - s * s for s, s2 in zip(sums, squares, strict=True)) / n**2
    if not trace:
        return Whitening(n, sums, np.zeros((width, 0)), [], 0.0)
    mean = np.array([s / n for s in sums])

    def multiply(q: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)

        return np.array(total(fit, width, product, "double")).reshape(q.shape) / n

    values, vectors = leading_eigenvectors(multiply, width, components)
    real = values > NO_VARIANCE * values[0]
    projection = vectors[:, real] / np.sqrt(values[real])

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ projection
        return white.T @ white

    covariance = np.array(total(fit, width, spread, "double")).reshape(real.sum(), -1) / n
    return Whitening(n, sums, projection, (values[real] / trace).tolist(), float(np.abs(covariance - np.eye(len(covariance))).max()))


def whitened_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, components numbered from 1 by falling variance.

    Columns: vec_id, component, n (distinct vectors), deviation (squared
    distance from the mean, times n squared, exact; null beyond a long), whitened, explained (the
    component's share of all variance) and identity_error (how far the
    whitened vectors' covariance is from the identity, at most).

    Vectors that are null or hold null or non-finite entries are left out.
    Shorter vectors are filled up with zeros. Directions without variance are
    no components, so equal vectors alone give no rows. Rows that repeat an
    id or have none are kept; other columns are ignored.
    """
    spark = vectors.sparkSession
    grid = grid_vectors(vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")), "vector").select("vec_id", "x")
    path = f"{run_folder(spark, 'whitening')}/distinct"
    grid.select("x").distinct().write.parquet(path)
    fit = spark.read.schema("x array<bigint>").parquet(path)
    width = fit.agg(F.max(F.size("x"))).first()[0] or 0
    model = fit_whitening(fit, width, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(model.sums, np.int64)
        mean = np.array([s / model.n for s in model.sums])
        for batch in batches:
            x = matrix(batch.column("x"), width)
            away = model.n * x - sums
            fits = (away.astype(float) ** 2).sum(1) < 2.0**63
            white = (x - mean) @ model.projection
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array((away * away).sum(1), mask=~fits), lists], ["vec_id", "deviation", "white"])

    kind = grid.schema["vec_id"].dataType.simpleString()
    projected = grid.mapInArrow(project, f"vec_id {kind}, deviation bigint, white array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, model.explained or [0.0])), "at").alias("explained"),
        F.lit(model.error).alias("identity_error"),
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table of embeddings, whitened."""
    return whitened_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
