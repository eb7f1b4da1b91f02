"""Whiten embeddings along their leading principal components.

The covariance is never formed.  Every step multiplies it by a block of directions, in one pass
over the vectors: each task adds up its centred rows' share.  A Chebyshev polynomial of the
covariance, built by its recurrence, damps the unwanted part of the spectrum; QR and a
Rayleigh-Ritz step then turn the block into estimates, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.workspace import Workspace

COMPONENTS = 4
# Directions iterated with beyond the wanted ones; the spectrum is damped below the last of them.
GUARDS = 8
# A step amplifies no direction more than this, so that the block keeps its weaker ones.
AMPLIFICATION = 1e8
HIGHEST_DEGREE = 12
# Certified once the residuals are this small against the largest eigenvalue.
RESIDUAL = 1e-13
MOST_STEPS = 60

WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


class Fit(NamedTuple):
    """Leading components of the distinct vectors: number and sums of these, directions as columns, eigenvalues."""

    n: int
    sums: list[int]
    directions: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``x``, the whole numbers ``floor(scale * c)`` of every component.

    Vectors that are null or hold a null or non-finite component are left out; a component that no
    64-bit number can hold is an error.
    """
    c = F.col("embedding")
    usable = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    scaled = F.transform(c, lambda v: F.floor(v.cast("double") * scale))
    fits = F.forall(c, lambda v: F.abs(v.cast("double") * scale) < 2.0**62)
    return vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(fits, scaled).otherwise(F.raise_error(F.lit("a component is too large for whole numbers"))).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row for each vector; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _product(rows: DataFrame, mean: np.ndarray, n: int, block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance times a block of directions, and the covariance's trace, in one pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, squares = np.zeros(block.shape), 0.0
        for batch in batches:
            centred = _matrix(batch.column("x"), len(mean)) - mean
            total += centred.T @ (centred @ block)
            squares += float((centred * centred).sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size + 1)), pa.array(np.append(total, squares))],
                                         names=["place", "part"])

    found = rows.mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).toPandas()
    out = np.zeros(block.size + 1)
    out[found["place"]] = found["part"] / n
    return out[:-1].reshape(block.shape), float(out[-1])


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Fit | None:
    """Principal components of the distinct vectors ``x``, certified by their residuals; None without vectors.

    Directions in which the vectors do not vary are left out, so there may be fewer components.
    """
    rows = Workspace(vectors.sparkSession, "whitening").keep(vectors.select("x").distinct())
    sums = {r.place: int(r.total) for r in rows.select(F.posexplode_outer("x").alias("place", "c")).groupBy("place")
            .agg(F.sum(F.col("c").cast("decimal(20,0)")).alias("total")).where("place is not null").collect()}
    n, width = rows.count(), len(sums)
    if not width:
        return None
    sums = [sums[i] for i in range(width)]
    mean = np.array([s / n for s in sums])
    wanted, size = min(components, width), min(components + GUARDS, width)
    block = np.linalg.qr(np.random.default_rng(5).standard_normal((width, size)))[0]
    for _ in range(MOST_STEPS):
        image, trace = _product(rows, mean, n, block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * values, axis=0)[:wanted]
        if residuals.max() <= RESIDUAL * max(values[0], 0) * width**0.5 or values[0] <= 0:
            break
        # The recurrence of Chebyshev polynomials that stay within 1 from 0 to the block's least eigenvalue.
        half = max(values[-1], 1e-9 * values[0]) / 2
        degree = int(np.clip(np.arccosh(AMPLIFICATION) / np.arccosh(values[0] / half - 1), 1, HIGHEST_DEGREE))
        before, now = block, image / half - block
        for _ in range(degree - 1):
            before, now = now, 2 * (_product(rows, mean, n, now)[0] / half - now) - before
        block = np.linalg.qr(now)[0]
    else:
        raise ArithmeticError(f"no certified components after {MOST_STEPS} steps; residuals {residuals}")
    real = np.flatnonzero(values[:wanted] > 1e-12 * max(trace, 1e-300))
    block, image, values = block[:, real], image[:, real], values[real]
    scaled = (block.T @ image) / np.sqrt(np.outer(values, values))
    return Fit(n, sums, block, values, trace, float(np.abs(scaled - np.eye(len(real))).max(initial=0.0)))


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Sum over all components of (n x - S) squared, exact; an error beyond 64 bits."""
    widest = max(n * int(np.abs(x).max(initial=0)), max(map(abs, sums))) * 2
    apart = x.astype(object if widest**2 * x.shape[1] >= 2**63 else np.int64) * n - np.array(sums, object if widest >= 2**63 else np.int64)
    return pa.array((apart * apart).sum(axis=1).tolist(), pa.int64())


def whiten(vectors: DataFrame, found: Fit | None) -> DataFrame:
    """Every vector's place along each component, centred and scaled to variance 1.

    ``vectors`` come from :func:`whole_vectors`.  Returns one row for each vector and component:
    ``vec_id``, ``component`` (from 1, by falling eigenvalue), ``n`` (distinct vectors fitted on),
    ``deviation`` (sum over all components c of ``(n x_c - S_c)**2``), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error``, how far the whitened vectors' covariance
    is from the identity.  Repeated rows give repeated results; without variance there are none.
    """
    if found is None or not len(found.eigenvalues):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    n, sums, directions, values, trace, error = found
    k, mean = len(values), np.array([s / n for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), len(sums))
            scores = (x - mean) @ (directions / np.sqrt(values))
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(k * len(x), n)), _deviations(x, n, sums).take(each), pa.array(scores.reshape(-1)),
                pa.array(np.tile(values / trace, len(x))), pa.array(np.full(k * len(x), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, WHITENED)
