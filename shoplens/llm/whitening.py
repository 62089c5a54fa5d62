"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that only exists as a table.  Each step multiplies it
by a direction v, then its transpose by the result u, and makes both orthogonal to all earlier
ones.  In these bases X is a small bidiagonal matrix, whose singular
values and vectors give the principal components and the deviation along each.

A vector u has one entry per row, so it is never stored: every u equals X times a
short vector, which is all that is kept.  Both products of a step therefore take one pass over the table,
and the inner products between two u follow from what the pass returns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import stored

COMPONENTS = 32
# A component has settled when its residual is this small against the largest singular value.
TOLERANCE = 1e-13
# Directions in which the vectors vary less than this, against the widest one, carry rounding errors only.
FLAT = 1e-7
SEED = 11


@dataclass
class Whitening:
    """Mean, principal components and their variances of ``count`` vectors.

    The sum over the vectors is ``count * origin + rest``, kept in two parts so that nothing is rounded
    away where the mean is large.  ``components`` has one unit row per component, by falling variance.
    """

    count: int
    origin: np.ndarray
    rest: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin) - self.rest / max(self.count, 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.variances)[:, None]).T


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is there, has finite entries only, and has the length that most such vectors have."""
    entry_is_fine = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    fine = vectors.filter((F.size(column) > 0) & F.forall(column, entry_is_fine))
    length = fine.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return fine.filter(F.size(column) == (length["length"] if length else 0))


def matrix(batch: pa.ListArray) -> np.ndarray:
    """Vectors of one length, none of them null, as the rows of a matrix."""
    return batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def summed(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``partial``, an array of fixed length, over batches of the only column of ``vectors``."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = partial(matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"place": np.arange(len(total), dtype=np.int32), "value": total})

    parts = vectors.mapInArrow(totals, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(parts, key=lambda r: r["place"])])


def without(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``vector`` made orthogonal to the unit vectors in ``basis``; the second round removes what rounding left."""
    for _ in range(2 if basis else 0):
        known = np.array(basis)
        vector = vector - known.T @ (known @ vector)
    return vector


def bidiagonalise(multiply: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest singular values, falling, and their right vectors (rows) of a matrix X with ``size`` columns.

    ``multiply(t)`` returns the products X'(Xt) and |Xt| squared.
    """
    rng = np.random.default_rng(SEED)
    rights, shorts, images = [], [], []  # v, w with u = Xw, and X'u
    diagonal, above = [], []
    v = rng.standard_normal(size)
    v, beta = v / np.linalg.norm(v), 0.0
    while True:
        short = v - beta * shorts[-1] if shorts else v
        image, squared = multiply(short)
        if shorts:
            overlaps = np.array(shorts) @ image
            short, image = short - overlaps @ np.array(shorts), image - overlaps @ np.array(images)
            squared -= overlaps @ overlaps
        alpha = np.sqrt(max(squared, 0.0))
        rights.append(v)
        diagonal.append(alpha)
        if alpha <= FLAT * max(diagonal):
            # v lies where X is flat: u counts as 0, and the search goes on from elsewhere.
            diagonal[-1], alpha = 0.0, 1.0
            short, image = np.zeros(size), np.zeros(size)
        shorts.append(short / alpha)
        images.append(image / alpha)
        step = without(images[-1], rights)
        beta = np.linalg.norm(step)
        small = np.diag(diagonal) + np.diag(above, 1)
        left, values, right = np.linalg.svd(small)
        k = min(wanted, len(values))
        done = len(rights) == size
        if not done and beta <= FLAT * values[0]:
            step, beta = without(rng.standard_normal(size), rights), 0.0
        elif k == wanted and (beta * np.abs(left[-1, :k]) <= TOLERANCE * values[0]).all():
            done = True
        if done:
            return values[:k], right[:k] @ np.array(rights)
        v = step / np.linalg.norm(step)
        above.append(beta)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Mean and principal components of all usable vectors, by distributed passes over them.

    Rows that ``usable_vectors`` leaves out play no part; repeated rows count as often as they occur.
    Directions in which the vectors do not vary are no components, so there may be fewer than
    ``components``: none for an empty table, a single vector, or copies of one vector.
    """
    rows = stored(usable_vectors(vectors.select(column), column).select(F.col(column).cast("array<double>").alias("vector")), "vectors")
    first = rows.first()
    if first is None:
        return Whitening(0, np.zeros(0), np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)))
    origin = np.array(first["vector"])
    *rest, count = summed(rows, lambda x: np.append((x - origin).sum(0), len(x)))
    found = Whitening(int(count), origin, np.array(rest), 0.0, np.zeros(0), np.zeros((0, len(origin))))
    found.total_variance = float(summed(rows, lambda x: np.array([np.square(found.centred(x)).sum()]))[0] / count)
    if found.total_variance == 0:
        return found

    def multiply(short: np.ndarray) -> tuple[np.ndarray, float]:
        def products(x: np.ndarray) -> np.ndarray:
            centred = found.centred(x)
            long = centred @ short
            return np.append(long @ centred, long @ long)

        *image, squared = summed(rows, products)
        return np.array(image), float(squared)

    values, directions = bidiagonalise(multiply, len(origin), min(components, len(origin)))
    varied = values > FLAT * values[0]
    found.variances, found.components = np.square(values[varied]) / count, directions[varied]
    return found


def whitened(vectors: DataFrame, model: Whitening, column: str = "embedding") -> Column:
    """Each vector's coordinates along the components, over the deviations there.

    Every row of ``vectors`` must be usable, as ``usable_vectors`` returns them.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def coordinates(batch: pa.Array) -> pa.Array:
        model = shared.value
        if not len(batch):
            return pa.array([], pa.list_(pa.float64()))
        found = model.apply(matrix(batch))
        ends = np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(ends, found.ravel())

    return coordinates(F.col(column).cast("array<double>"))


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """Largest difference between the whitened vectors' covariance and the identity matrix."""
    k = len(model.variances)
    if not k:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        found = model.apply(x)
        return np.concatenate(((found.T @ found).ravel(), found.sum(0)))

    sums = summed(vectors.select(F.col(column).cast("array<double>")), moments) / model.count
    return float(np.abs(sums[: k * k].reshape(k, k) - np.outer(sums[k * k :], sums[k * k :]) - np.eye(k)).max())
