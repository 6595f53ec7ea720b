"""Whiten embedding vectors by their covariance, from exact integer sums.

Covariances come by polarisation: the variance of the sum of two dimensions,
less the variances of both, is twice their covariance.  So the corpus is only
asked for sums of squares, one for each dimension and one for each sum of two.
Entries are whole numbers, taken from a centre near the mean before they are
squared; what the centre lacks to the mean is corrected exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.llm.tables import corpus_table

#: Steps per unit in which entries are counted.
STEPS = 256
#: Vectors taken at once.
ROWS = 2048


def whole_steps(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of all usable vectors one after another, in whole steps
    rounded down; the length of each vector; and the rows that they stand in.
    A vector is unusable if it or an entry is null or not finite."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null entries become NaN
    bad = np.bincount(np.repeat(np.arange(len(column)), lengths)[~np.isfinite(values)], minlength=len(column)) > 0
    rows = np.flatnonzero((lengths > 0) & ~bad)
    values = values[np.repeat((lengths > 0) & ~bad, lengths)]
    return np.floor(values * STEPS).astype(np.int64), lengths[rows], rows


def vectors_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Usable vectors of ``size`` entries as the rows of a matrix, with the
    records that they come from."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            values, lengths, rows = whole_steps(part.column("embedding"))
            yield values[np.repeat(lengths == size, lengths)].reshape(-1, size), part.take(pa.array(rows[lengths == size]))


def entry_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every length of vectors and place in them, the number and the
    (rounded) sum of the entries."""
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        values, lengths, _ = whole_steps(batch.column("embedding"))
        for size in np.unique(lengths).tolist():
            x = values[np.repeat(lengths == size, lengths)].reshape(-1, size)
            count, total = found.get(size, (0, 0.0))
            found[size] = count + len(x), total + x.sum(0, dtype=float)
    for size, (count, total) in found.items():
        columns = np.full(size, size), np.arange(size), np.full(size, count), total
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["size", "at", "count", "total"])


def listed(x: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))


def wide_enough(values: np.ndarray, terms: int) -> np.ndarray:
    """``values`` such that ``terms`` squares of a sum of two are added
    exactly: 64-bit where that is enough, else Python's integers."""
    most = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    return values if 4 * most * most * terms < 2**63 else values.astype(object)


def square_sums(centre: list[int]):
    """A function from batches of vectors ``x`` to their number, the sum of
    each dimension and the sums of squares, all taken from ``centre``.  Rows
    are numbered by ``i`` and ``j``: the squares of ``x[i] + x[j]``, or of
    ``x[i]`` where they are equal.  Sums have ``i`` -1 and the number -2."""
    size = len(centre)
    low, high = np.triu_indices(size)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total, squares = 0, np.zeros(size, object), np.zeros((size, size), object)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                x = batch.column("x").slice(start, ROWS).flatten().to_numpy().reshape(-1, size) - np.array(centre)
                x = np.ascontiguousarray(wide_enough(x, len(x)).T)
                count += x.shape[1]
                total += x.sum(1)
                for i in range(size):
                    pair = x[i + 1 :] + x[i]
                    squares[i, i] += (x[i] * x[i]).sum()
                    squares[i, i + 1 :] += (pair * pair).sum(1)
        if count:
            values = [count, *total, *squares[low, high]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(([-2], np.full(size, -1), low)), pa.int32()),
                    pa.array(np.concatenate(([0], np.arange(size), high)), pa.int32()),
                    pa.array([int(v) for v in values], pa.decimal128(38, 0)),
                ],
                names=["i", "j", "value"],
            )

    return sums


@dataclass
class Whitening:
    """How to whiten vectors of whole steps.

    ``count`` vectors have the sums ``totals``; the columns of ``axes`` are
    unit eigenvectors of their covariance, by falling ``variances``.
    """

    count: int
    totals: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def place(self, x: np.ndarray) -> tuple[list[int], np.ndarray]:
        """The summed squares of ``count * x - totals`` of each vector, and
        its whitened components."""
        most = max(map(abs, self.totals), default=0) + self.count * int(np.abs(x).max(initial=0))
        if most >= 2**63:
            x = x.astype(object)
        centred = self.count * x - np.array(self.totals, x.dtype)
        exact = wide_enough(centred, x.shape[1])
        whitened = (centred.astype(float) / self.count) @ (self.axes / np.sqrt(self.variances))
        return (exact * exact).sum(1).tolist(), whitened


def covariances(count: int, totals: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix, from sums about any centre.  Only the last
    division rounds."""
    size = len(totals)
    single = [count * squares[i, i] - totals[i] ** 2 for i in range(size)]
    out = np.empty((size, size))
    for i in range(size):
        out[i, i] = single[i] / count**2
        for j in range(i + 1, size):
            both = count * squares[i, j] - (totals[i] + totals[j]) ** 2
            out[i, j] = out[j, i] = (both - single[i] - single[j]) / (2 * count**2)
    return out


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit to each distinct vector of ``embedding`` once; None without any.
    Only sums come to the driver, as many as there are pairs of dimensions."""
    vectors = vectors.select("embedding")
    sums = vectors.mapInArrow(entry_sums, "size long, at long, count long, total double")
    sums = sums.groupBy("size", "at").agg(F.sum("count").alias("count"), (F.sum("total") / F.sum("count")).alias("mean"))
    most = sums.where("at = 0").orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    size = most["size"]
    middle = [round(r["mean"]) for r in sums.where(F.col("size") == size).orderBy("at").collect()]

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, _ in vectors_of(batches, size):
            yield pa.RecordBatch.from_arrays([listed(x)], names=["x"])

    summed = vectors.mapInArrow(steps, "x array<long>").distinct().mapInArrow(square_sums(middle), "i int, j int, value decimal(38,0)")
    found = {(r["i"], r["j"]): int(r["value"]) for r in summed.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}
    count, moved = found[-2, 0], [found[-1, i] for i in range(size)]
    covariance = covariances(count, moved, found)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > size * np.finfo(float).eps * variances.max()]
    variances, axes = variances[order], axes[:, order]
    scaled = axes / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(order))).max(initial=0.0)
    totals = [m + count * c for m, c in zip(moved, middle, strict=True)]
    return Whitening(count, totals, axes, variances, variances / np.trace(covariance), float(error))


def whitened(vectors: DataFrame, components: int = 4) -> DataFrame:
    """The first principal components of every vector, scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read.
    Entries count in steps of 1/256.  Rows drop out whose vector is null,
    empty, holds null or infinite entries, or has another length than most.
    Covariances are taken over the distinct vectors, so copies change nothing.
    Returns a row for each vector and ``component`` (from 1, by falling
    variance; fewer where vectors do not vary that much): the number ``n`` of
    distinct vectors, ``deviation`` (summed squares of ``n`` times the vector
    less the sum of all, in steps, exact), ``whitened``, the share of variance
    ``explained`` and ``identity_error``, how far the covariance of the
    components is from the identity at most.
    """
    key = vectors.schema["vec_id"].dataType
    placed = T.StructType().add("vec_id", key).add("deviation", T.DecimalType(38, 0)).add("whitened", T.ArrayType(T.DoubleType()))
    vectors = vectors.select("vec_id", "embedding")
    model = fit(vectors, components) or Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, rows in vectors_of(batches, len(shared.value.totals)) if shared.value.count else ():
            deviation, values = shared.value.place(x)
            columns = [rows.column("vec_id"), pa.array(deviation, pa.decimal128(38, 0)), listed(values)]
            yield pa.RecordBatch.from_arrays(columns, names=placed.names)

    explained = F.array(*(F.lit(float(e)) for e in model.explained)).cast("array<double>")
    found = vectors.mapInArrow(place, placed)
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of all ``embeddings``.  A deviation
    too large for 64 bits is null."""
    rows = whitened(corpus_table(spark, data_dir, "embeddings"), components=4)
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
