"""Whitened embeddings: their strongest principal components, scaled to variance one.

The components are found by subspace iteration.  A block of orthonormal vectors Q is multiplied
with the covariance by passes over the data: each task centres its vectors X and returns Xᵀ(XQ),
so the covariance itself is never formed.  Chebyshev polynomials of the covariance damp the part of
the spectrum below the block and leave the wanted directions, far faster than plain powers.  A
Rayleigh-Ritz step then gives components and eigenvalues together with their residuals, and the
iteration ends when these certify the wanted components.

Vectors are turned into fixed-point numbers first, so that sums and counts are exact and equal
vectors are recognised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorpulse.sources.staging import staged

#: Steps of a fixed-point number between two whole ones.
SCALE = 256
COMPONENTS = 4
#: Vectors of the block beyond the wanted components, which widen the gap that the filter works on.
GUARDS = 28
#: Results of so many tasks go straight to the driver; more are added up by other tasks first.
FEW_TASKS = 256
#: Passes between two Rayleigh-Ritz steps.  With many more, a dominant component drowns the others.
DEGREE = 8
#: Largest residual of a certified component, relative to the largest eigenvalue ...
TOLERANCE = 1e-13
#: ... or what is left when so many Rayleigh-Ritz steps in a row bring no better one.
PATIENCE = 2


class Components(NamedTuple):
    """Sums and eigenvectors of the distinct vectors; ``vectors`` has a column for each component."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def fixed_point(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(vec_id, x) with the entries of each vector as whole multiples of 1 / ``scale``, rounded down.

    Vectors that are null or hold a null, infinite or undefined entry are left out, and so are those
    of another length than most have (the longer length, if two are equally frequent).
    """
    vector = F.col(vector_col).cast("array<double>")
    unfit = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = embeddings.select(F.col(id_col).alias("vec_id"), vector.alias("vector")).where(F.col("vector").isNotNull() & ~unfit)
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.agg(F.max(F.struct("n", "length"))["length"]).scalar()
    return rows.where(F.size("vector") == usual).select("vec_id", F.transform("vector", lambda c: F.floor(c * scale)).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("x")
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)


def _added(vectors: DataFrame, many_tasks: bool, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part(matrix)`` over all batches of vectors; None if there are none.

    Each task adds up its own batches.  With ``many_tasks``, what they return is dealt to as few
    tasks as its size needs, which add it up for the driver.
    """

    def total(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = None
        for array in arrays:
            held = array if held is None else held + array
        if held is not None:
            yield pa.RecordBatch.from_pydict({"sum": [held.tobytes()], "kind": [f"{held.dtype.str} {' '.join(map(str, held.shape))}"]})

    def loaded(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for row in batch.to_pylist():
                kind, *shape = row["kind"].split()
                yield np.frombuffer(row["sum"], kind).reshape([int(s) for s in shape])

    schema = "sum binary, kind string"
    parts = vectors.select("x").mapInArrow(lambda batches: total(part(_matrix(b)) for b in batches if len(b)), schema)
    if many_tasks:
        parts = parts.hint("rebalance").mapInArrow(lambda batches: total(loaded(batches)), schema)
    arrays = list(loaded(iter(parts.toArrow().to_batches())))
    return np.sum(arrays, axis=0) if arrays else None


def _wanted(block: np.ndarray, image: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(vectors, their images, eigenvalues, residuals) by Rayleigh-Ritz, the largest first."""
    inner = block.T @ image
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    values, turn = values[::-1], turn[:, ::-1]
    block, image = block @ turn, image @ turn
    return block, image, values, np.linalg.norm(image - block * values, axis=0)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Components | None:
    """The strongest components of the distinct vectors ``x``; None if there are no vectors.

    Components without variance are left out.
    """
    distinct = staged(vectors.select("x").distinct(), "vectors")
    added = partial(_added, distinct, distinct.rdd.getNumPartitions() > FEW_TASKS)
    sums = added(lambda x: np.append(x.sum(axis=0), len(x)))
    if sums is None:
        return None
    n, sums = int(sums[-1]), sums[:-1]
    mean, size = sums / n, len(sums)

    def times(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)

        return added(part) / n

    total = float(added(lambda x: np.square(x - mean).sum(axis=0)).sum() / n)
    width = min(size, components + GUARDS)
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    block, image, values, residuals = _wanted(block, times(block))
    best, stale = np.inf, 0
    while width < size and stale < PATIENCE and (worst := residuals[:components].max()) > TOLERANCE * values[0]:
        stale = 0 if worst < best / 2 else stale + 1
        best = min(best, worst)
        # Chebyshev polynomials stay within 1 on [0, bound], where the unwanted eigenvalues are, and grow beyond.
        half = max(values[-1], TOLERANCE * values[0]) / 2
        scale = half / (half - values[0])
        before, now, ratio = block, (image - half * block) * (scale / half), scale
        for _ in range(DEGREE - 1):
            next_ratio = 1 / (2 / scale - ratio)
            before, now = now, 2 * next_ratio / half * (times(now) - half * now) - ratio * next_ratio * before
            ratio = next_ratio
        block = np.linalg.qr(now)[0]
        block, image, values, residuals = _wanted(block, times(block))
    real = min(components, int((values > TOLERANCE * max(total, 1e-300)).sum()))
    found, values = block[:, :real], values[:real]
    covariance = (found.T @ times(found)) / np.sqrt(np.outer(values, values)) if real else np.zeros((0, 0))
    return Components(n, [int(s) for s in sums], found, values, total, float(np.abs(covariance - np.eye(real)).max(initial=0)))


def whiten(vectors: DataFrame, fitted: Components | None) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for every vector and component.

    ``deviation`` is the exact sum over all dimensions of (n x - sum)², null where it takes more than
    64 bits; ``explained`` the component's share of the total variance; ``identity_error`` how far
    the covariance of the whitened distinct vectors is from the identity.  An empty table gives an
    empty result.
    """
    out = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.variances):
        return vectors.sparkSession.createDataFrame([], out)
    n, sums, k = fitted.n, fitted.sums, len(fitted.variances)
    mean, scaled = np.array(sums) / n, fitted.vectors / np.sqrt(fitted.variances)
    explained, error = fitted.variances / fitted.total_variance, fitted.identity_error

    def deviations(x: np.ndarray) -> list[int | None]:
        largest = n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, sums))
        if largest**2 * len(sums) < 1 << 63:
            return np.square(n * x - np.array(sums)).sum(axis=1).tolist()
        exact = (((x.astype(object) * n) - np.array(sums, object)) ** 2).sum(axis=1)
        return [d if d < 1 << 63 else None for d in exact]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, rows = _matrix(batch), len(batch)
            each = np.repeat(np.arange(rows), k)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(each)),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    "n": pa.array(np.full(rows * k, n)),
                    "deviation": pa.array(deviations(x), pa.int64()).take(pa.array(each)),
                    "whitened": pa.array(((x - mean) @ scaled).ravel()),
                    "explained": pa.array(np.tile(explained, rows)),
                    "identity_error": pa.array(np.full(rows * k, error)),
                }
            )

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(run, out)
