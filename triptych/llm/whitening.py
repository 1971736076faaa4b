"""Whitening of embeddings, with covariances from exact sums of squares alone.

The covariance of two dimensions is half of what the variance of their sum exceeds their
own variances by. So every task adds up squares of single dimensions and of sums of two,
in whole numbers that don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.sources.storage import read_table

#: Components that are returned, at most.
COMPONENTS = 32
#: Steps to a unit of an entry, and what is added to make entries positive.
STEPS, SHIFT = 64, 1_000_000
#: Steps to a unit of a whitened value when its covariance is measured.
FINE_STEPS = 1 << 16

#: An entry that is as good as infinite: its whole number would not fit.
_HUGE = 2.0**30


def _exact(rows: np.ndarray, most: int) -> np.ndarray:
    """``rows`` as Python's integers if sums up to ``most`` would not fit into 64 bits."""
    return rows if most < 1 << 63 else rows.astype(object)


def _largest(rows: np.ndarray) -> int:
    return int(np.abs(rows).max(initial=0))


def _squares(rows: np.ndarray) -> np.ndarray:
    """Sums of the squares of each dimension, then of each sum of two dimensions."""
    rows = _exact(rows, 4 * _largest(rows) ** 2 * len(rows))
    return np.concatenate([(rows**2).sum(0), *(((rows[:, i + 1:] + rows[:, i:i + 1]) ** 2).sum(0) for i in range(rows.shape[1] - 1))])


def _totals(vectors: DataFrame, of: Callable[[pa.RecordBatch], np.ndarray]) -> list[int]:
    """Add up the arrays of whole numbers that ``of`` makes of all batches."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + of(batch).astype(object)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(map(Decimal, total), pa.decimal128(38, 0))], names=["place", "total"])

    sums = vectors.mapInArrow(add, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    return [int(total) for _, total in sorted(zip(sums["place"].to_pylist(), sums["total"].to_pylist(), strict=True))]


class Moments:
    """Means and covariances of the whole numbers that ``rows_of`` makes of each batch.

    ``centre`` holds the whole numbers next to the means and ``rest`` what is left of the sums.
    """

    def __init__(self, vectors: DataFrame, rows_of: Callable[[pa.RecordBatch], np.ndarray]):
        def sums(batch: pa.RecordBatch) -> np.ndarray:
            rows = rows_of(batch)
            return np.append(_exact(rows, _largest(rows) * len(rows)).sum(0), len(rows))

        *totals, self.n = _totals(vectors, sums)
        centre = self.centre = np.array([(2 * s + self.n) // (2 * self.n) for s in totals], np.int64)
        self.rest = [s - self.n * int(c) for s, c in zip(totals, centre, strict=True)]
        squares = _totals(vectors, lambda batch: _squares(rows_of(batch) - centre))
        d = len(centre)
        # n times the sum of squares around the mean
        around = [self.n * q - r**2 for q, r in zip(squares[:d], self.rest, strict=True)]
        self.covariance = np.diag([a / self.n**2 for a in around])
        pairs = ((i, j) for i in range(d) for j in range(i + 1, d))
        for (i, j), q in zip(pairs, squares[d:], strict=True):
            both = self.n * q - (self.rest[i] + self.rest[j]) ** 2
            self.covariance[i, j] = self.covariance[j, i] = (both - around[i] - around[j]) / (2 * self.n**2)


def _steps(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("embedding")
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(STEPS * flat).astype(np.int64).reshape(len(column), -1) + SHIFT


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project each row of ``vectors(vec_id, embedding)`` on the principal components, with variance 1 in each.

    Entries count in whole steps of 1/64. Left out are vectors that are null or empty or hold
    null or non-finite entries (or any of 2**30 or more), and those of another size than most.
    Repeated rows count each; vec_id may be null. A component without variance can't be
    whitened and is left out, so vectors that are all equal, and empty tables, give no rows.
    Other columns are ignored.

    Returns for each vector and component, numbered from 1 by falling variance, ``vec_id,
    component, n, deviation, whitened, explained, identity_error``. ``n`` is the number of
    vectors. ``deviation`` is the sum over dimensions of the squares of n times the vector
    less the sum of all vectors, exact, a decimal. ``explained`` is the component's part of
    the variance. ``identity_error`` says how far the covariance of the whitened values is
    from the identity at most.
    """
    kind = dict(vectors.dtypes)["vec_id"]
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    sound = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        f"size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < {_HUGE}D)")
    size = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], schema)
    sound = sound.where(F.size("embedding") == size["size"])

    moments = Moments(sound, _steps)
    variance, directions = np.linalg.eigh(moments.covariance)
    variance, directions = variance[::-1], directions[:, ::-1]
    kept = int((variance > max(variance[0], 0) * len(variance) * np.finfo(float).eps).sum())
    kept = min(kept, components)
    if not kept:
        return vectors.sparkSession.createDataFrame([], schema)
    explained = variance[:kept] / np.trace(moments.covariance)
    directions = directions[:, :kept] / np.sqrt(variance[:kept])
    n, centre, rest = moments.n, moments.centre, moments.rest
    left = np.array([r / n for r in rest])

    def whitened(batch: pa.RecordBatch) -> np.ndarray:
        return (_steps(batch) - centre - left) @ directions

    fine = Moments(sound, lambda batch: np.rint(whitened(batch) * FINE_STEPS).astype(np.int64))
    error = float(np.abs(fine.covariance / FINE_STEPS**2 - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                rows = _steps(part) - centre
                far = n * _largest(rows) + max(map(abs, rest))
                rows = _exact(rows, far**2 * rows.shape[1])
                deviation = ((n * rows - np.array(rest, rows.dtype)) ** 2).sum(1)
                each = np.repeat(np.arange(len(part)), kept)
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(part))), pa.array(np.full(len(each), n)),
                    pa.array([Decimal(int(x)) for x in deviation], pa.decimal128(38, 0)).take(pa.array(each)), pa.array(whitened(part).ravel()),
                    pa.array(np.tile(explained, len(part))), pa.array(np.full(len(each), error))], names=names)

    return sound.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten the ``embeddings`` table."""
    return whiten(read_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
