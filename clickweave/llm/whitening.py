"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The directions in which the vectors vary most are the leading eigenvectors of their
covariance V, which is never built: a pass over the vectors gives V times a thin block of
directions. A Chebyshev polynomial of V, a few passes long, shrinks whatever the block holds
of the unwanted part of the spectrum. The block is then made orthonormal (QR), and the small
eigenproblem within it (Rayleigh-Ritz) gives the estimates. This repeats until the residuals
certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.batches import BATCH_BYTES
from clickweave.llm.storage import stored

BLOCK_BYTES = 4 << 20  # of vectors that are multiplied at once
SPARE = 28  # directions beyond the wanted ones; the more, the fewer passes
DEGREE = 10  # of the polynomial, in passes
TOLERANCE = 1e-13  # of a residual, relative to the largest variance
ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


class Whitening(NamedTuple):
    """What turns a vector x into whitened components: (x - sums / count) @ directions / sqrt(variances)."""
    count: int  # distinct vectors
    sums: list[int]  # of each dimension over them
    directions: np.ndarray  # one column for each component, of unit length
    variances: np.ndarray  # along the directions, falling
    total: float  # variance over all dimensions
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Entries times `scale`, rounded down; null if the vector or an entry is missing or not finite."""
    numbers = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(numbers, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(numbers, lambda c: F.floor(c * scale)))


def _packed(vectors: DataFrame, width: int) -> DataFrame:
    """Vectors as blocks of a few MB with their sums, so that a pass reads them without parsing."""
    vectors.sparkSession.conf.set(BATCH_BYTES, str(64 << 20))
    step = max(1, BLOCK_BYTES // (8 * max(1, width)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)
            parts = [values[at: at + step] for at in range(0, len(values), step)]
            yield pa.RecordBatch.from_pydict({
                "n": pa.array([len(p) for p in parts], pa.int64()),
                "sums": pa.array([p.sum(axis=0) for p in parts], pa.list_(pa.int64())),
                "block": pa.array([p.tobytes() for p in parts], pa.binary())})

    return vectors.mapInArrow(pack, "n long, sums array<long>, block binary")


def _covariance_product(blocks: DataFrame, mean: np.ndarray, count: int) -> Product:
    """The product of the covariance with a block of directions, as one pass over the vectors.

    Each task adds up its own part; of the parts, Spark adds up the equal rows.
    """
    width = len(mean)

    def product(directions: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = np.zeros(directions.shape)
            for batch in batches:
                for block in batch.column(0):
                    centred = np.frombuffer(block.as_py(), dtype=np.int64).reshape(-1, width) - mean
                    part += centred.T @ (centred @ directions)
            yield pa.RecordBatch.from_pydict({"dimension": pa.array(range(width), pa.int32()),
                                              "part": pa.array(list(part), pa.list_(pa.float64()))})

        parts = blocks.select("block").mapInArrow(multiply, "dimension int, part array<double>")
        added = [F.sum(F.col("part")[j]) for j in range(directions.shape[1])]
        rows = parts.groupBy("dimension").agg(*added).collect()
        result = np.zeros(directions.shape)
        for row in rows:
            result[row[0]] = row[1:]
        return result / count

    return product


def _filtered(product: Product, block: np.ndarray, image: np.ndarray, damped: float, top: float) -> np.ndarray:
    """The Chebyshev polynomial of the covariance, times `block`; `image` is the covariance times it.

    Eigenvalues from 0 to `damped` are mapped to where the polynomial stays small. Dividing by
    its value at `top` in every step keeps the numbers in range.
    """
    half = damped / 2
    ratio = first = half / (top - half)
    before, now = block, (image - half * block) * (first / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - ratio)
        before, now = now, (product(now) - half * now) * (2 * following / half) - ratio * following * before
        ratio = following
    return now


def leading_directions(product: Product, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading eigenvectors and eigenvalues of a covariance that is only known by its products.

    Directions without variance are left out, so there may be fewer than wanted.
    """
    size = min(width, wanted + SPARE)
    block = np.linalg.qr(np.random.default_rng(11).standard_normal((width, size)))[0]
    for _ in range(ROUNDS):
        image = product(block)
        within = block.T @ image
        values, turn = np.linalg.eigh((within + within.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = values[0]
        real = values[:wanted] > max(top, 0) * 1e-12
        residuals = np.linalg.norm(image - block * values, axis=0)[:wanted][real]
        if not real.any() or residuals.max() <= TOLERANCE * top * max(1.0, np.sqrt(width) / 8):
            return block[:, :wanted][:, real], values[:wanted][real]
        damped = min(max(values[-1], top * 1e-9), top * 0.999999)
        block = np.linalg.qr(_filtered(product, block, image, damped, top))[0]
    raise ArithmeticError("the leading directions could not be certified")


def fit_whitening(vectors: DataFrame, vector_col: str, components: int = 4) -> Whitening:
    """Learn the whitening of whole-number vectors; each distinct vector counts once.

    Missing vectors are ignored. All others must have one length. Without any variance there
    are no components.
    """
    column = F.col(vector_col)
    present = vectors.where(column.isNotNull())
    shortest, width = present.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if shortest != width:
        raise ValueError(f"vectors have from {shortest} to {width} entries")
    if not width:
        return Whitening(present.select(column).distinct().count(), [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    blocks = stored(_packed(present.select(column).distinct(), width), "whitening-blocks")
    count = blocks.agg(F.sum("n")).first()[0]
    by_dimension = blocks.select(F.posexplode("sums").alias("dimension", "part")).groupBy("dimension").agg(
        F.sum(F.col("part").cast("decimal(20,0)")).alias("total")).collect()
    sums = [int(row["total"]) for row in sorted(by_dimension)]
    mean = np.array([s / count for s in sums])
    product = _covariance_product(blocks, mean, count)
    directions, variances = leading_directions(product, width, components)
    error = 0.0
    if len(variances):
        white = directions / np.sqrt(variances)
        error = float(np.abs(white.T @ product(white) - np.eye(len(variances))).max())
    return Whitening(count, sums, directions, variances, _total_variance(blocks, mean, count), error)


def _total_variance(blocks: DataFrame, mean: np.ndarray, count: int) -> float:
    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = [np.frombuffer(b.as_py(), dtype=np.int64).reshape(-1, len(mean)) - mean for b in batch.column(0)]
            yield pa.RecordBatch.from_pydict({"part": pa.array([float((c * c).sum()) for c in centred], pa.float64())})

    return blocks.select("block").mapInArrow(squares, "part double").agg(F.sum("part")).first()[0] / count


def whitened(vector: Column, fit: Whitening) -> Column:
    """The whitened components of a whole-number vector of the fitted length, as an array."""
    mean = np.array([s / fit.count for s in fit.sums])
    white = fit.directions / np.sqrt(fit.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        known = vectors.is_valid().to_numpy(zero_copy_only=False)
        values = vectors.drop_null().flatten().to_numpy(zero_copy_only=False).reshape(-1, max(1, len(mean)))
        result = ((values - mean) @ white).ravel() if len(mean) else np.zeros(0)
        ends = np.concatenate([[0], np.cumsum(known * white.shape[1])]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(result, pa.float64()), mask=pa.array(~known))

    return project(vector)
