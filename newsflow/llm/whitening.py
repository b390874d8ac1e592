"""Whiten vectors along their strongest directions of variation.

The directions come from a Golub-Kahan-Lanczos bidiagonalisation of the centred table X.
Each step multiplies by X and by its transpose in one pass over the rows; only sums as wide as
a vector return to the driver.  A left vector is as long as the table, so it is never stored:
it is X times a short vector, which the driver keeps.  All left and all right vectors are
orthogonalised anew at each step.  The singular vectors of the small bidiagonal matrix turn the
right vectors into the directions.  Steps go on until no direction outside those found can vary
more than the ones returned, at the latest until there are as many as a vector has entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.common import map_arrow, materialize

SCALE, SHIFT = 1024, 100_000
# Entries beyond this size are no longer exact once scaled.
LARGEST = 2.0 ** 40
# Coefficients below this share of the whole table's norm count as zero.
TINY = 1e-12
SCORES = ("vec_id {id}, component int, n long, deviation decimal(38,0), whitened double, "
          "explained double")


def scaled_rows(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id`` and ``x``: the vector as 64-bit whole numbers floor(1024 c) + 100000, packed.

    Vectors that are null, or hold null, infinite or undefined entries, are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(batch.column(1).flatten().to_numpy(zero_copy_only=False) * SCALE).astype("<i8") + SHIFT
            ends = 8 * np.concatenate([[0], np.cumsum(np.diff(batch.column(1).offsets.to_numpy()))])
            packed = pa.Array.from_buffers(pa.large_binary(), len(batch), [
                None, pa.py_buffer(ends.astype("<i8")), pa.py_buffer(whole)])
            yield pa.RecordBatch.from_arrays([batch.column(0), packed.cast(pa.binary())], ["vec_id", "x"])

    entries = F.col(vector_column).cast("array<double>")
    usable = vectors.select(F.col(id_column).alias("vec_id"), entries.alias("c")) \
        .where(F.expr(f"size(c) > 0 and forall(c, e -> coalesce(abs(e) < {LARGEST}, false))"))
    kind = usable.schema["vec_id"].dataType.simpleString()
    return map_arrow(usable, pack, f"vec_id {kind}, x binary")


def _matrix(column: pa.Array) -> np.ndarray:
    """The packed vectors of a batch, one in each row."""
    ends = np.frombuffer(column.buffers()[1], "<i4")[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], "<i8", (ends[-1] - ends[0]) // 8, ends[0]).reshape(len(column), -1)


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all batches of ``of(batch)``, a short vector, added up by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + of(_matrix(batch.column(0)))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                             ["place", "total"])

    parts = map_arrow(rows.select("x"), run, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([r.total for r in sorted(parts.collect())])


class Components:
    """Directions of variation (in rows), the variance along each and in all, and the exact sums."""

    def __init__(self, n: int, sums: list[int], directions: np.ndarray, variances: np.ndarray, total: float):
        self.n, self.sums = n, sums
        self.directions, self.variances, self.total = directions, variances, total

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less their mean.  Its whole part is taken off exactly."""
        whole = np.array([s // self.n for s in self.sums])
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions.T / np.sqrt(self.variances)


def fit(spark: SparkSession, rows: DataFrame, components: int = 8, seed: int = 1) -> Components | None:
    """The strongest ``components`` directions of ``rows``, those of :func:`scaled_rows`.

    There are fewer if the vectors span fewer, and none if all are equal.  Returns None for an
    empty table.
    """
    # Sums of halves stay within 64 bits for any number of rows.
    first = _summed(rows, lambda x: np.concatenate([[len(x)], (x >> 26).sum(0), (x & (2 ** 26 - 1)).sum(0)]), "long")
    if not len(first):
        return None
    n, width = int(first[0]), len(first) // 2
    sums = [(int(high) << 26) + int(low) for high, low in zip(first[1:width + 1], first[width + 1:])]
    found = Components(n, sums, np.zeros((0, width)), np.zeros(0), 0.0)
    energy = _summed(rows, lambda x: (found.centred(x) ** 2).sum(0)).sum()
    if energy == 0:
        return found

    rng = np.random.default_rng(seed)
    right, left, images = np.zeros((0, width)), np.zeros((0, width)), np.zeros((0, width))
    small = np.zeros((width, width))

    def orthogonal(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - right.T @ (right @ v)
        return v

    v, beta = orthogonal(rng.normal(size=width)), 0.0
    v /= np.linalg.norm(v)
    while True:
        k = len(right)
        right = np.vstack([right, v])
        # The next left vector is X w.  One pass gives its products with X and itself; those with the
        # earlier left vectors follow, as they are X times vectors held here.
        w = v - beta * left[-1] if k else v

        def products(x: np.ndarray) -> np.ndarray:
            centred = found.centred(x)
            u = centred @ w
            return np.concatenate([centred.T @ u, [u @ u]])

        out = _summed(rows, products)
        image, square = out[:-1], out[-1]
        overlap = left @ image
        w, image = w - left.T @ overlap, image - images.T @ overlap
        alpha = np.sqrt(max(square - overlap @ overlap, 0.0))
        small[k, k] = alpha
        if k:
            small[k - 1, k] = beta
        if alpha <= TINY * np.sqrt(energy):  # X is zero along v and what is left of its image
            alpha = small[k, k] = 0.0
            w, image = np.zeros(width), np.zeros(width)
        else:
            w, image = w / alpha, image / alpha
        left, images = np.vstack([left, w]), np.vstack([images, image])
        inner, values, outer = np.linalg.svd(small[:k + 1, :k + 1])
        if k + 1 == width:
            break
        after = orthogonal(image)
        beta = float(np.linalg.norm(after))
        if beta <= TINY * np.sqrt(energy):  # this start is exhausted; go on from another
            after, beta = orthogonal(rng.normal(size=width)), 0.0
        v = after / np.linalg.norm(after)
        # What the steps have not seen can add no more than this to any direction.
        unseen = max(energy - (small[:k + 1, :k + 1] ** 2).sum(), 0.0)
        if k + 1 > components and values[components - 1] > 0:
            settled = beta * np.abs(inner[k, :components]).max() <= TINY * values[0]
            if settled and values[components] ** 2 + unseen < values[components - 1] ** 2:
                break
    kept = min(components, int((values > 1e-9 * values[0]).sum()))
    directions = outer[:kept] @ right
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return Components(n, sums, directions, values[:kept] ** 2 / n, energy / n)


def identity_error(rows: DataFrame, found: Components) -> float:
    """The largest difference between the covariance of all whitened ``rows`` and the identity."""
    k = len(found.variances)

    def products(x: np.ndarray) -> np.ndarray:
        white = found.whitened(x)
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    out = _summed(rows, products) / found.n
    mean, square = out[:k], out[k:].reshape(k, k)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(k)).max())


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 8, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Every vector along the strongest directions of variation, each with variance one.

    Vectors count as whole numbers floor(1024 c) + 100000 of their entries c.  One row per vector
    and direction: ``vec_id``, ``component`` (1 is the strongest), ``n`` (vectors used),
    ``deviation`` (squared distance from the mean, times n squared, exact), ``whitened`` and
    ``explained`` (the direction's share of all variance); ``identity_error`` tells how far
    the covariance of ``whitened`` over all vectors is from the identity.

    Null vectors, vectors with null, infinite or undefined entries or entries beyond 2**40, and
    vectors that are shorter than the longest (they lack entries) take no part.  Repeated rows
    count each time, and null ids are kept.  Vectors that vary in fewer directions have fewer rows;
    an empty table, or one of equal vectors, gives none.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    schema = SCORES.format(id=kind)
    rows = materialize(spark, scaled_rows(vectors, id_column, vector_column), "scaled_vectors")
    widest = rows.agg(F.max(F.length("x"))).first()[0]
    rows = rows.where(F.length("x") == (widest or 0))
    found = fit(spark, rows, components)
    if found is None or not len(found.variances):
        return spark.createDataFrame([], schema + ", identity_error double")
    error = identity_error(rows, found)
    k = len(found.variances)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = found.variances / found.total
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            far = [Decimal(int(d)) for d in _squares(found.n, x, found.sums)]
            at = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(at), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, found.n)), pa.array(far, pa.decimal128(38, 0)).take(at),
                pa.array(found.whitened(x).ravel()), pa.array(np.tile(share, len(x)))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return map_arrow(rows, score, schema).withColumn("identity_error", F.lit(error))


def _squares(n: int, x: np.ndarray, sums: list[int]) -> np.ndarray:
    """The sum over entries of (n x - S)**2, in whole numbers of any size."""
    whole = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums])
    near = x - whole
    if float(n) * n * x.shape[1] * (float(np.abs(near).max()) + 1) ** 2 < 2.0 ** 62:
        return ((n * near - rest) ** 2).sum(1)
    return ((n * near.astype(object) - rest.astype(object)) ** 2).sum(1)
