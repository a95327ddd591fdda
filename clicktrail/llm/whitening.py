"""Whitening of vectors: centred, turned to their principal components and scaled to unit variance.

The covariance of all distinct vectors is found as a spectrum, orthogonal directions with the scatter along each:

1. **Partitions** go through their vectors in blocks. A block is reduced to at most as many directions as there
   are dimensions, and each is added to the partition's spectrum as a centred rank-one update: the new
   eigenvalues are the roots of the secular equation, after directions that the update leaves alone and equal
   eigenvalues have been split off (deflation).
2. **Spectra are combined** in the same way: the directions of one are rank-one updates of the other, and so is the
   line between their means.
3. **Rayleigh-Ritz refinement.** One more pass over the vectors measures their covariance within the found
   directions, with the exact mean. Its eigenvectors correct the last rounding errors.

Tasks and the driver only ever exchange sums and matrices of (dimensions x dimensions), merged in at most
``GROUPS`` groups before the driver sees them.

Defined results: null vectors and those with null or non-finite components take no part, nor do vectors of
another length than most distinct ones (the longer of equally many); equal vectors count once for the fit, but each
row is whitened; directions without variance give no component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.storage import saved

GROUPS = 64
BLOCK_VECTORS = 8192
EPSILON = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)) as the nearest pole's number and the distance from it.

    ``poles`` rise and differ, ``weights`` are positive: one root lies above each pole.
    """
    count = len(poles)
    gaps = np.append(np.diff(poles), weights.sum())
    middle = poles + gaps / 2
    left = 1 + (weights / (poles[None] - middle[:, None])).sum(axis=1) >= 0
    left[-1] = True
    anchor = np.where(left, np.arange(count), np.minimum(np.arange(count) + 1, count - 1))
    # Bisection of the distance's order of magnitude: roots may lie very close to their pole.
    side = np.where(left, 1.0, -1.0)
    high = np.where(np.arange(count) < count - 1, gaps / 2, gaps)
    low = high * 1e-40
    distance = poles[None] - poles[anchor][:, None]
    for _ in range(60):
        step = np.sqrt(low) * np.sqrt(high)
        beyond = (1 + (weights / (distance - (side * step)[:, None])).sum(axis=1) >= 0) == left
        low, high = np.where(beyond, low, step), np.where(beyond, step, high)
    return anchor, side * np.sqrt(low) * np.sqrt(high)


@dataclass
class Spectrum:
    """Scatter of ``n`` vectors around their ``mean``: ``values`` (rising) along the columns of ``vectors``."""

    size: int
    n: int = 0
    mean: np.ndarray = field(init=False)
    values: np.ndarray = field(init=False)
    vectors: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.mean, self.values, self.vectors = np.zeros(self.size), np.zeros(self.size), np.eye(self.size)

    def add_direction(self, direction: np.ndarray) -> None:
        """Rank-one update: add the scatter ``direction`` x ``direction``."""
        part = self.vectors.T @ direction
        scale = self.values[-1] + part @ part
        if scale == 0:
            return
        # Deflation: turn equal eigenvalues so that only one of them is touched ...
        for group in np.split(np.arange(self.size), np.flatnonzero(np.diff(self.values) > 8 * EPSILON * scale) + 1):
            length = np.linalg.norm(part[group])
            if len(group) > 1 and length > 0:
                mirror = part[group].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                self.vectors[:, group] -= 2 * np.outer(self.vectors[:, group] @ mirror, mirror)
                part[group[:-1]], part[group[-1]] = 0, -np.copysign(length, part[group[-1]])
        # ... and leave directions alone that the update does not reach.
        moved = np.flatnonzero(np.abs(part) * np.linalg.norm(part) > 8 * EPSILON * scale)
        if not len(moved):
            return
        poles, weights = self.values[moved], part[moved] ** 2
        anchor, shift = secular_roots(poles, weights)
        apart = (poles[anchor][:, None] - poles[None]) + shift[:, None]  # root i minus pole j
        # The update that has exactly these roots (Loewner's formula) keeps the new directions orthogonal.
        between = poles[:, None] - poles[None] + np.eye(len(poles))
        reach = np.copysign(np.sqrt(np.abs((apart / between).prod(axis=0))), part[moved])
        turned = reach / apart
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        self.vectors[:, moved] = self.vectors[:, moved] @ turned.T
        self.values[moved] = poles[anchor] + shift
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, n: int, mean: np.ndarray, directions: np.ndarray) -> None:
        """Add ``n`` vectors around ``mean`` whose scatter is that of the rows of ``directions``."""
        together = self.n + n
        if self.n:
            self.add_direction((mean - self.mean) * np.sqrt(self.n * n / together))
        self.mean, self.n = self.mean + (mean - self.mean) * (n / together), together
        for direction in directions:
            self.add_direction(direction)

    def add_vectors(self, rows: np.ndarray) -> None:
        """Add the rows of a block, reduced to at most as many directions as dimensions."""
        mean = rows.mean(axis=0)
        centred = rows - mean
        self.add(len(rows), mean, centred if len(rows) <= self.size else np.linalg.qr(centred, mode="r"))

    def directions(self) -> np.ndarray:
        return (self.vectors * np.sqrt(np.maximum(self.values, 0))).T


def rows_of(column: pa.Array, size: int) -> np.ndarray:
    """A column of vectors of ``size`` numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def per_partition(vectors: DataFrame, reduce: Callable[[Iterator[pa.RecordBatch]], list[float] | None]) -> DataFrame:
    """``reduce``'s numbers for the rows of each task, as ``part`` and ``numbers``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = reduce(batches)
        if numbers is not None:
            part = TaskContext.get().partitionId() % GROUPS
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([numbers], pa.list_(pa.float64()))], ["part", "numbers"])

    return vectors.select("v").mapInArrow(run, "part long, numbers array<double>")


def spectrum_of(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all rows of ``vectors``: per task, then per group of tasks, then in the driver."""

    def packed(spectrum: Spectrum) -> list[float]:
        return [float(spectrum.n), *spectrum.mean.tolist(), *spectrum.directions().ravel().tolist()]

    def within(batches: Iterator[pa.RecordBatch]) -> list[float] | None:
        spectrum = Spectrum(size)
        for batch in batches:
            rows = rows_of(batch.column(0), size)
            for start in range(0, len(rows), BLOCK_VECTORS):
                spectrum.add_vectors(rows[start : start + BLOCK_VECTORS])
        return packed(spectrum) if spectrum.n else None

    def combined(numbers: pd.Series) -> Spectrum:
        spectrum = Spectrum(size)
        for one in numbers:
            n, mean, directions = int(one[0]), np.array(one[1 : size + 1]), np.array(one[size + 1 :]).reshape(size, size)
            spectrum.add(n, mean, directions[np.abs(directions).max(axis=1) > 0])
        return spectrum

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"numbers": [packed(combined(group["numbers"]))]})

    merged = per_partition(vectors, within).groupBy("part").applyInPandas(merge, "numbers array<double>")
    return combined(merged.toPandas()["numbers"])


def matrix_sum(vectors: DataFrame, size: int, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the matrix that ``of_rows`` makes of a block of rows."""

    def within(batches: Iterator[pa.RecordBatch]) -> list[float] | None:
        total = sum(of_rows(rows_of(batch.column(0), size)) for batch in batches if batch.num_rows)
        return None if isinstance(total, int) else total.ravel().tolist()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"numbers": [np.sum(group["numbers"].tolist(), axis=0).tolist()]})

    merged = per_partition(vectors, within).groupBy("part").applyInPandas(merge, "numbers array<double>")
    return np.sum(merged.toPandas()["numbers"].tolist(), axis=0)


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation. ``sums`` are the totals of the ``n`` distinct vectors, exact for whole numbers.

    ``axes`` holds one unit eigenvector per column, ``variances`` their eigenvalues (falling) and ``trace`` the
    total variance. ``identity_error`` is how far the whitened vectors' covariance is from the identity at most.
    """

    n: int
    sums: list
    axes: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows minus the mean. The mean's whole part goes first, which loses no digit of whole numbers."""
        whole = [total // self.n for total in self.sums]
        rest = [float(total - self.n * w) / self.n for total, w in zip(self.sums, whole, strict=True)]
        return (rows - np.array(whole, dtype=float)) - np.array(rest)

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.axes / np.sqrt(self.variances)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components."""
    number = vector.cast("array<double>")
    return F.coalesce(F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def fit_whitening(vectors: DataFrame, vector: str, components: int) -> Whitening | None:
    """Fit on each distinct usable vector once; None if there are none."""
    distinct = saved(vectors.filter(usable(F.col(vector))).select(F.col(vector).alias("v")).distinct(), "distinct-vectors")
    lengths = distinct.filter(F.size("v") > 0).groupBy(F.size("v").alias("size")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    size, n = most["size"], most["count"]
    fitted = distinct.filter(F.size("v") == size)
    sums = list(fitted.select(*(F.sum(F.col("v")[i]) for i in range(size))).first())

    found = spectrum_of(fitted, size)
    basis, _ = np.linalg.qr(found.vectors[:, ::-1])
    rough = Whitening(n, sums, basis, np.ones(size), 0.0)

    def scatter(rows: np.ndarray) -> np.ndarray:
        turned = rough.whitened(rows)
        return turned.T @ turned

    within = matrix_sum(fitted, size, scatter).reshape(size, size) / n
    values, turns = np.linalg.eigh((within + within.T) / 2)
    trace = float(np.trace(within))
    kept = [i for i in range(size - 1, -1, -1) if values[i] > size * EPSILON * trace][:components]
    if not kept:
        return None
    model = Whitening(n, sums, basis @ turns[:, kept], values[kept], trace)

    def moments(rows: np.ndarray) -> np.ndarray:
        white = np.column_stack([np.ones(len(rows)), model.whitened(rows)])
        return white.T @ white

    sums_of_products = matrix_sum(fitted, size, moments).reshape(len(kept) + 1, -1) / n
    means = sums_of_products[0, 1:]
    error = np.abs(sums_of_products[1:, 1:] - np.outer(means, means) - np.eye(len(kept))).max()
    return Whitening(n, sums, model.axes, model.variances, trace, float(error))


def whiten(vectors: DataFrame, model: Whitening, key: str, vector: str) -> DataFrame:
    """``id``, the vector ``v`` and its ``whitened`` components, for each usable row of ``vectors``."""
    rows = vectors.filter(usable(F.col(vector))).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    size, count = model.axes.shape

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = model.whitened(rows_of(batch.column(1), size))
            lists = pa.ListArray.from_arrays(np.arange(0, white.size + 1, count, dtype=np.int32), white.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["id", "v", "whitened"])

    schema = f"id long, v {rows.schema['v'].dataType.simpleString()}, whitened array<double>"
    return rows.filter(F.size("v") == size).mapInArrow(turn, schema)
