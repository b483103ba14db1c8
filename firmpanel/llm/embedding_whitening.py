"""Whitening of embeddings: projections on the directions of greatest variance, each scaled to variance one.

Three passes read the vectors. The first sums every dimension, in whole numbers, so that the mean is exact. The second
sums the products of the centred entries into the covariance. Each task adds up what it reads, and only these sums are
shuffled; the covariance, whose size follows from the dimension alone, goes to the Spark driver, where ``spectrum`` finds
its largest eigenvalues. The third pass measures the covariance of the whitened values, which must be the identity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from firmpanel.llm.spectrum import largest_pairs

_FARTHEST = 1 << 40
_LONGEST = float(2 ** 63) * (1 - 1e-9)


@dataclass
class Whitening:
    """What turns a vector on the grid into whitened values."""

    count: int                # vectors it was fitted on
    sums: np.ndarray          # of each dimension
    values: np.ndarray        # variance along each component, falling
    vectors: np.ndarray       # the components, as columns
    explained: np.ndarray     # each component's share of the whole variance
    identity_error: float = float("nan")   # how far the whitened values' covariance is from the identity

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Points less the mean; the mean's whole part is taken off in whole numbers."""
        whole, rest = np.divmod(self.sums, max(1, self.count))
        return (points - whole) - rest / max(1, self.count)

    def whitened(self, points: np.ndarray) -> np.ndarray:
        return self.centred(points) @ (self.vectors / np.sqrt(self.values))


def on_grid(embedding: Column, steps: int = 64, origin: int = 1_000_000) -> Column:
    """A vector in whole numbers, ``steps`` to one and ``origin`` at zero; null if it is, or if an entry is null or not finite.

    Entries beyond about 10**12 steps count as that.
    """
    entries = F.transform(embedding, lambda c: c.cast("double"))
    usable = embedding.isNotNull() & F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    bound = F.lit(float(_FARTHEST))
    return F.when(usable, F.transform(entries, lambda c: F.floor(F.least(F.greatest(c * steps, -bound), bound)) + origin))


def _points(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def _sum(batches: Iterator[pa.RecordBatch], part: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """This task's sum of ``part`` over its batches of points, one row for each entry of it."""
    total = None
    for batch in batches:
        if len(batch):
            own = part(_points(batch.column(0))).ravel()
            total = own if total is None else total + own
    if total is not None:
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all points; its size follows from their dimension."""
    found = vectors.select("point").mapInArrow(partial(_sum, part=part), f"place long, value {kind}")
    table = found.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return table.column(1).to_numpy()[np.argsort(table.column(0).to_numpy())]


def _with_count(points: np.ndarray) -> np.ndarray:
    return np.r_[len(points), points.sum(axis=0)]


def _products(points: np.ndarray, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    centred = centre(points)
    return centred.T @ centred


def _moments(points: np.ndarray, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sums and the sums of products of the values."""
    own = values(points)
    return np.concatenate([own.sum(axis=0), (own.T @ own).ravel()])


def fit_whitening(vectors: DataFrame, most: int = 32) -> Whitening:
    """Fit up to ``most`` components on all rows of ``vectors(point)``, arrays of whole numbers of one length.

    Directions without variance give no component. The covariance has the number of vectors as its divisor.
    """
    sums = _total(vectors, _with_count, "long")
    if not len(sums):
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    fitted = Whitening(int(sums[0]), sums[1:], np.zeros(0), np.zeros((len(sums) - 1, 0)), np.zeros(0))
    covariance = _total(vectors, partial(_products, centre=fitted.centred), "double").reshape(len(sums) - 1, -1) / fitted.count
    fitted.values, fitted.vectors = largest_pairs((covariance + covariance.T) / 2, most)
    size = len(fitted.values)
    if size:
        fitted.explained = fitted.values / np.trace(covariance)
        moments = _total(vectors, partial(_moments, values=fitted.whitened), "double") / fitted.count
        products = moments[size:].reshape(size, size) - np.outer(moments[:size], moments[:size])
        fitted.identity_error = float(np.abs(products - np.eye(size)).max())
    return fitted


def _deviations(points: np.ndarray, fitted: Whitening) -> pa.Array:
    """The sum over dimensions of ``(n * x - S) ** 2``; null where it does not fit 64 bits."""
    rough = (fitted.centred(points) ** 2).sum(axis=1) * float(fitted.count) ** 2
    far = fitted.count * points - fitted.sums
    return pa.array((far * far).sum(axis=1), pa.int64(), mask=rough >= _LONGEST)


def _whiten(batches: Iterator[pa.RecordBatch], fitted: Whitening) -> Iterator[pa.RecordBatch]:
    size = len(fitted.values)
    for batch in batches:
        if len(batch):
            points = _points(batch.column(1))
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * size, pa.int32()), pa.array(fitted.whitened(points).ravel()))
            yield pa.record_batch([batch.column(0), _deviations(points, fitted), values], names=["vec_id", "deviation", "whitened"])


def whiten_embeddings(embeddings: DataFrame, most: int = 32) -> tuple[DataFrame, Whitening]:
    """``vec_id, deviation, whitened`` for each usable row of ``embeddings(vec_id, embedding)``, and what was fitted.

    ``whitened`` has one value for each of up to ``most`` components, by falling variance; fewer if the vectors vary in
    fewer directions. ``deviation`` is the squared distance from the mean times the squared number of vectors, exact,
    and null where it exceeds 64 bits. Vectors are put on a grid first, see ``on_grid``. Left out are rows whose vector is
    null or empty, has an entry that is null or not finite, or has another length than most. Rows are taken one by one,
    so equal vectors and repeated or null ids do no harm; other columns are ignored.
    """
    points = embeddings.select(F.col("vec_id").cast("long"), on_grid(F.col("embedding")).alias("point")).where("size(point) > 0")
    usual = points.groupBy(F.size("point").alias("n")).count().orderBy(F.desc("count"), "n").first()
    points = points.where(F.size("point") == (usual.n if usual else 0))
    fitted = fit_whitening(points, most)
    return points.mapInArrow(partial(_whiten, fitted=fitted), "vec_id long, deviation long, whitened array<double>"), fitted
