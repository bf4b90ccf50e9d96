"""Whitening of embeddings by principal components that are learned in pieces.

Each task keeps the spectrum (mean, variances and axes) of the vectors it has seen. New vectors change it
by centred rank-one updates: the new variances are the roots of a secular equation between the old ones,
and axes that an update doesn't touch are left as they are. Spectra of tasks are merged in the same way,
a few at a time. One more pass over all vectors then refines the axes within the space they span.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize, ship_package

#: Vectors are rounded down to multiples of 1 / STEPS.
STEPS = 256
COMPONENTS = 4
#: Partial results that one task merges.
MERGED = 32
#: Components with a smaller part of the total variance than this are rounding errors.
NO_VARIANCE = 1e-12


def _secular_roots(values: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(values) + z z', for rising, different values and no zero in z.

    Each root lies between two neighbouring values and is looked for as a distance from the closer one,
    so that differences between roots and values keep their precision. Each step puts a curve with the
    same two poles through the current point; where that leaves the interval, it is halved.
    """
    k, weight = len(values), (z * z)[:, None]
    gap = np.append(np.diff(values), weight.sum())
    apart = values[:, None] - values
    first_half = 1 + (weight / (apart - gap / 2)).sum(axis=0) >= 0
    first_half[-1] = True
    base = np.arange(k) + ~first_half
    apart = values[:, None] - values[base]
    low, high = np.where(first_half, 0.0, -gap / 2), np.where(first_half, gap / 2, 0.0)
    high[-1] = gap[-1]
    left_pole, right_pole = np.where(first_half, 0.0, -gap), np.where(first_half, gap, 0.0)
    below = np.arange(k)[:, None] <= np.arange(k)
    root = (low + high) / 2
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        for _ in range(100):
            terms = weight / (apart - root)
            f, slopes = 1 + terms.sum(axis=0), terms / (apart - root)
            low, high = np.where(f < 0, root, low), np.where(f < 0, high, root)
            left, right = left_pole - root, right_pole - root
            s, t = (slopes * below).sum(axis=0) * left**2, (slopes * ~below).sum(axis=0) * right**2
            c = f - s / left - t / right
            b = c * (left + right) + s + t
            way = np.sqrt(np.maximum(b * b - 4 * c * f * left * right, 0))
            step = np.where(b <= 0, (b - way) / (2 * c), 2 * f * left * right / (b + way))
            step[-1] = left[-1] + s[-1] / c[-1]  # no pole on the right
            new = root + step
            new = np.where((new > low) & (new < high), new, (low + high) / 2)
            exact = np.abs(f) <= 8 * np.finfo(float).eps * (1 + np.abs(terms).sum(axis=0))
            done = exact | (np.abs(new - root) <= 8 * np.finfo(float).eps * np.abs(root))
            root = np.where(exact, root, new)
            if done.all():
                break
        apart = apart - root  # value i minus root j
        # The vector for which these roots are exact makes the eigenvectors orthogonal.
        ratio = -apart / np.where(np.eye(k, dtype=bool), 1.0, values - values[:, None])
        exact = np.sqrt(np.abs(np.prod(ratio, axis=1))) * np.sign(z)
        vectors = exact[:, None] / apart
    vectors = np.where(np.isfinite(vectors), vectors, np.eye(k))
    return values[base] + root, vectors / np.linalg.norm(vectors, axis=0)


def rank_one_update(values: np.ndarray, axes: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``vector vector'`` to a matrix given by its own.

    Axes at a right angle to the vector stay. Of several axes with one eigenvalue, all but one can be
    turned to be at a right angle.
    """
    size = vector @ vector
    tiny = 8 * np.finfo(float).eps * max(np.abs(values).max(initial=0), size)
    if size <= np.finfo(float).tiny:
        return values, axes
    axes, z = axes.copy(), axes.T @ vector
    runs = np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > tiny) + 1)
    for run in runs:
        if len(run) > 1 and (length := np.linalg.norm(z[run])) > 0:
            mirror = z[run].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            axes[:, run] -= 2 * np.outer(axes[:, run] @ mirror, mirror)
            z[run] = 0.0
            z[run[-1]] = axes[:, run[-1]] @ vector
    moved = np.abs(z) * np.sqrt(size) > tiny
    if moved.any():
        new, turned = _secular_roots(values[moved], z[moved])
        values = values.copy()
        values[moved], axes[:, moved] = new, axes[:, moved] @ turned
        order = np.argsort(values, kind="stable")
        values, axes = values[order], axes[:, order]
    return values, axes


class Spectrum(NamedTuple):
    """Vectors seen so far: their number, exact sums, and the eigenvalues and eigenvectors of their scatter."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    def add(self, n: int, sums: np.ndarray, factors: np.ndarray) -> Spectrum:
        """Add ``n`` vectors whose centred scatter is ``factors' factors``; a shift of the mean is one more factor."""
        if self.n and n:
            shift = (sums / n - self.sums / self.n) * np.sqrt(self.n / (self.n + n) * n)
            factors = np.vstack([factors, shift])
        values, axes = self.values, self.axes
        for factor in factors:
            values, axes = rank_one_update(values, axes, factor)
        return Spectrum(self.n + n, self.sums + sums, values, axes)

    def merge(self, other: Spectrum) -> Spectrum:
        used = other.values > np.finfo(float).eps * other.values[-1]
        return self.add(other.n, other.sums, (other.axes[:, used] * np.sqrt(other.values[used])).T)


def empty_spectrum(dimensions: int) -> Spectrum:
    return Spectrum(0, np.zeros(dimensions, np.int64), np.zeros(dimensions), np.eye(dimensions))


def add_vectors(spectrum: Spectrum, x: np.ndarray) -> Spectrum:
    """Add the rows of ``x``. Many rows are first reduced to as many as there are dimensions, with the same scatter."""
    sums = x.sum(axis=0)
    factors = x - sums / max(len(x), 1)
    if len(x) > x.shape[1]:
        factors = np.linalg.qr(factors, mode="r")
    return spectrum.add(len(x), sums, factors)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, dimensions)


def _steps(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are whole and finite, and those as whole numbers of steps."""
    there = vectors.is_valid().to_numpy(zero_copy_only=False)
    held = vectors.filter(pa.array(there))
    lengths = held.value_lengths().to_numpy(zero_copy_only=False)
    values = held.flatten().to_numpy(zero_copy_only=False).astype(float)
    row = np.repeat(np.arange(len(held)), lengths)
    whole = np.bincount(row[~np.isfinite(values)], minlength=len(held)) == 0
    out = np.zeros((len(held), dimensions))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    there[there] = whole
    return there, np.clip(np.floor(out[whole] * STEPS), -(2.0**62), 2.0**62).astype(np.int64)


def _combined(parts: DataFrame, merge: Callable) -> object | None:
    """All partial results (part, state) merged into one, by tasks that take a few each."""
    left = parts.agg(F.max("part")).first()[0]

    def run(table: pa.Table) -> pa.Table:
        states = [pickle.loads(s) for s in table.column("state").to_pylist()]
        total = states[0]
        for state in states[1:]:
            total = merge(total, state)
        return pa.table({"part": [table.column("part")[0].as_py() // MERGED], "state": [pickle.dumps(total)]})

    while left:
        parts = parts.groupBy(F.expr(f"part div {MERGED}")).applyInArrow(lambda t: run(t), parts.schema)
        left //= MERGED
    row = parts.first()
    return None if row is None else pickle.loads(row.state)


def _per_task(fit_list: DataFrame, fold: Callable[[Iterator[np.ndarray]], object], dimensions: int) -> DataFrame:
    """One row (part, state) for each task: ``fold`` of its vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = []

        def matrices() -> Iterator[np.ndarray]:
            for batch in batches:
                if batch.num_rows:
                    part[:] = [batch.column("part")[0].as_py()]
                    yield _matrix(batch.column("x"), dimensions)

        state = fold(matrices())
        if part:
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array([pickle.dumps(state)])], ["part", "state"])

    rows = fit_list.select(F.spark_partition_id().cast("long").alias("part"), "x")
    return materialize(rows.mapInArrow(run, "part long, state binary"), "partial-results")


class Whitening(NamedTuple):
    """What is learned from ``n`` different vectors; a column of ``axes`` for each component, by falling variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the column ``embedding``; every different vector counts once, after rounding.

    Vectors that are NULL or hold a NULL or non-finite entry are left out; shorter ones count as filled up
    with 0. Returns None without any vector. There are fewer components where the vectors vary in fewer directions.
    """
    ship_package(vectors.sparkSession)
    dimensions = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    if dimensions <= 0:
        return None

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = _steps(batch.column("embedding"), dimensions)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x], pa.binary())], ["x"])

    fit_list = materialize(vectors.select("embedding").mapInArrow(rounded, "x binary").distinct(), "different-vectors")

    def spectrum(matrices: Iterator[np.ndarray]) -> Spectrum:
        found = empty_spectrum(dimensions)
        for x in matrices:
            found = add_vectors(found, x)
        return found

    total = _combined(_per_task(fit_list, spectrum, dimensions), lambda a, b: a.merge(b))
    if total is None:
        return None
    mean = total.sums / total.n

    def covariance(projection: np.ndarray) -> np.ndarray:
        def moments(matrices: Iterator[np.ndarray]) -> np.ndarray:
            seen = np.zeros((projection.shape[1],) * 2)
            for x in matrices:
                y = (x - mean) @ projection
                seen += y.T @ y
            return seen

        return _combined(_per_task(fit_list, moments, dimensions), lambda a, b: a + b) / total.n

    axes, _ = np.linalg.qr(total.axes)
    values, turned = np.linalg.eigh(covariance(axes))
    trace = values.sum()
    top = [i for i in range(dimensions - 1, -1, -1)[:components] if values[i] > NO_VARIANCE * trace]
    axes, variances = axes @ turned[:, top], values[top]
    error = np.abs(covariance(axes / np.sqrt(variances)) - np.eye(len(top))).max() if top else 0.0
    return Whitening(total.n, total.sums, axes, variances, variances / trace if top else variances, float(error))


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """Coordinates of every whole vector of ``vectors`` (vec_id, embedding), one row for each component.

    Returns vec_id, component (from 1), n, deviation, whitened, explained and identity_error. ``deviation``
    is the sum of (n x - sums)^2 over the dimensions, in whole numbers modulo 2^64. Vectors left out by
    :func:`learn_whitening` have no rows; repeated rows come back as often.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    ship_package(vectors.sparkSession)
    mean, scaled, k = model.sums / model.n, model.axes / np.sqrt(model.variances), len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, x = _steps(batch.column("embedding"), len(mean))
            apart = model.n * x - model.sums
            ids = batch.column("vec_id").filter(pa.array(whole)).take(pa.array(np.repeat(np.arange(len(x)), k)))
            columns = [
                ids, np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(x) * k, model.n), np.repeat((apart * apart).sum(axis=1), k),
                ((x - mean) @ scaled).ravel(), np.tile(model.explained, len(x)), np.full(len(x) * k, model.identity_error)]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                             ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "embedding").mapInArrow(run, schema)
