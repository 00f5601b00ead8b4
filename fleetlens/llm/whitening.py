"""Whitening of vectors through an incremental eigendecomposition.

Each task holds the eigenvalues and eigenvectors of the scatter of the vectors it has seen. A further
vector changes the scatter by a matrix of rank one, so the new eigenvalues are the roots of a secular
equation, which lie between the old ones. Directions that the vector does not touch, and equal
eigenvalues, are deflated: they take no part. Spectra of tasks are combined the same way, one eigenvector
of the other at a time, over a tree of tasks. A last pass over all vectors (Rayleigh-Ritz) measures
the scatter in the basis found and corrects it to double precision.

Vectors are whole numbers, so that their sums are exact and equal vectors are found exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_embeddings, stored

#: States that one task combines.
FAN_IN = 8
#: Least share of the variance at which a direction counts as one in which the vectors differ.
LEAST_SHARE = 1e-12
_TINY = 1e-14
#: Relative change at which roots are taken as found; the last pass over all vectors does the rest.
_SETTLED = 1e-12


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How far each root of 1 + sum(weights / (poles - root)) = 0 lies above its pole.

    Poles rise strictly and weights are positive, so a root lies between each pole and the next. All
    are found at once by interpolation with two poles, kept inside a bracket that halves otherwise.
    """
    n = len(poles)
    apart = poles[None, :] - poles[:, None]
    next_pole = np.append(np.diff(poles), weights.sum())
    upper = np.tri(n, dtype=bool).T & ~np.eye(n, dtype=bool)
    low, high = np.zeros(n), next_pole.copy()
    root = next_pole / 2
    for _ in range(100):
        distance = apart - root[:, None]
        term = weights / distance
        value = 1 + term.sum(axis=1)
        below = value < 0
        low, high = np.where(below, root, low), np.where(below, high, root)
        slope = term / distance
        after = np.where(upper, slope, 0).sum(axis=1)
        before = slope.sum(axis=1) - after
        near, far = -root, next_pole - root
        a = (near + far) * value - near * far * (before + after)
        b = near * far * value
        c = value - near * before - far * after
        spread = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            guess = root + np.where(a <= 0, (a - spread) / (2 * c), 2 * b / (a + spread))
        # Above the last root is no pole.
        total = before[-1] * root[-1]
        guess[-1] = total * root[-1] / (value[-1] + total)
        guess = np.where((guess >= low) & (guess <= high) & (guess > 0), guess, (low + high) / 2)
        settled = (np.abs(guess - root) <= _SETTLED * guess).all()
        root = guess
        if settled:
            break
    return root


class Spectrum:
    """Number, mean, and eigendecomposition of the scatter of some vectors."""

    def __init__(self, size: int, state: np.ndarray | None = None):
        state = np.concatenate([np.zeros(1 + 2 * size), np.eye(size).ravel()]) if state is None else state.copy()
        self.n, self.mean, self.values = state[0], state[1 : size + 1], state[size + 1 : 2 * size + 1]
        self.vectors = state[2 * size + 1 :].reshape(size, size)

    def state(self) -> np.ndarray:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()])

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector."""
        from_mean = vector - self.mean
        self.update(from_mean, self.n / (self.n + 1))
        self.n += 1
        self.mean = self.mean + from_mean / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum."""
        if self.n and other.n:
            self.update(other.mean - self.mean, self.n * other.n / (self.n + other.n))
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            self.update(vector, value)
        self.mean = (self.n * self.mean + other.n * other.mean) / max(1, self.n + other.n)
        self.n += other.n

    def update(self, vector: np.ndarray, weight: float) -> None:
        """Add ``weight`` times the outer product of ``vector`` to the scatter."""
        z = self.vectors.T @ vector * np.sqrt(weight)
        norm = float(z @ z)
        if norm == 0:
            return
        scale = max(self.values[-1], norm)
        # Of equal eigenvalues, turn the eigenvectors so that one of them takes the whole change.
        ends = np.flatnonzero(np.append(np.diff(self.values) > _TINY * scale, True)) + 1
        for begin, end in zip(np.append(0, ends[:-1]), ends, strict=True):
            length = np.sqrt(z[begin:end] @ z[begin:end])
            if end - begin > 1 and length > 0:
                mirror = z[begin:end].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                mirror /= np.sqrt(mirror @ mirror)
                self.vectors[:, begin:end] -= 2 * np.outer(self.vectors[:, begin:end] @ mirror, mirror)
                z[begin:end] -= 2 * mirror * (mirror @ z[begin:end])
                z[begin : end - 1] = 0
        moving = np.flatnonzero(z * z > _TINY**2 * norm)
        poles = self.values[moving]
        above = secular_roots(poles, z[moving] ** 2)
        # Weights for which these roots are exact keep the new eigenvectors orthogonal.
        gap = poles[:, None] - poles[None, :]
        root_gap = gap + above[:, None]
        other = np.where(np.eye(len(poles), dtype=bool), 1.0, gap)
        exact = np.sqrt(np.abs(np.prod(root_gap / other, axis=0)))
        turn = np.copysign(exact, z[moving]) / -root_gap
        turn /= np.sqrt((turn * turn).sum(axis=1, keepdims=True))
        self.vectors[:, moving] = self.vectors[:, moving] @ turn.T
        self.values[moving] = poles + above
        order = np.argsort(self.values)
        self.values, self.vectors = self.values[order], self.vectors[:, order]


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors of a batch by length: the length, their rows, and the vectors as a matrix."""
    column = batch["vector"]
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == size)
        yield size, rows, column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)


STATES = "size int, node long, state binary"


def _states(rows: list[tuple[int, int, np.ndarray]]) -> pa.Table:
    size, node, state = zip(*rows, strict=True) if rows else ((), (), ())
    columns = [pa.array(size, pa.int32()), pa.array(node, pa.int64()), pa.array([x.tobytes() for x in state], pa.binary())]
    return pa.table(columns, ["size", "node", "state"])


def _over_all(
    fit: DataFrame, start: Callable[[int], np.ndarray], add: Callable, merge: Callable, kind: type = np.float64
) -> dict[int, np.ndarray]:
    """A state for each length of vectors: built by every task, then combined over a tree of tasks.

    ``add(size, state, matrix)`` and ``merge(size, state, state)`` return the new state.
    """

    def build(batches):
        states: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, matrix in _matrices(batch):
                states[size] = add(size, states.get(size, start(size)), matrix)
        yield from _states([(size, TaskContext.get().partitionId(), x) for size, x in states.items()]).to_batches()

    def combine(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["node"])
        size, state = rows[0]["size"], np.frombuffer(rows[0]["state"], kind)
        for row in rows[1:]:
            state = merge(size, state, np.frombuffer(row["state"], kind))
        return _states([(size, rows[0]["node"] // FAN_IN, state)])

    states, nodes = fit.select("vector").mapInArrow(build, STATES), fit.rdd.getNumPartitions()
    while nodes > 1:
        states = states.groupBy("size", F.floor(F.col("node") / FAN_IN).alias("parent")).applyInArrow(combine, STATES)
        nodes = -(-nodes // FAN_IN)
    return {row["size"]: np.frombuffer(row["state"], kind) for row in states.collect()}


class Whitening:
    """Mean and scaled components of the vectors of one length.

    ``basis`` has a column per component; ``share`` is each one's share of the whole variance.
    """

    def __init__(self, n: int, sums: np.ndarray):
        self.n, self.sums = n, sums
        self.whole = sums // n
        self.rest = (sums - self.whole * n) / n
        self.basis = np.zeros((len(sums), 0))
        self.share = np.zeros(0)
        self.identity_error = 0.0

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Vectors less their mean, without loss to large common parts."""
        return (matrix - self.whole) - self.rest

    def deviation(self, matrix: np.ndarray) -> pa.Array:
        """Sum over dimensions of (n * x - sum)^2; null where it takes more than 64 bits."""
        fits = (self.n * self.centred(matrix)) ** 2 @ np.ones(matrix.shape[1]) < 2.0**62
        exact = ((matrix - self.whole) * self.n - (self.sums - self.whole * self.n)) ** 2
        return pa.array(exact.sum(axis=1), pa.int64(), mask=~fits)


def fit_whitening(vectors: DataFrame, components: int = 16) -> dict[int, Whitening]:
    """Fit on each distinct vector of ``vectors`` (vector, whole numbers) once, by length of the vectors.

    At most ``components`` are kept, those of most variance; directions in which the vectors do not
    differ are none.
    """
    fit = stored(vectors.select("vector").distinct(), "fit")
    counted = _over_all(
        fit, lambda size: np.zeros(size + 1, np.int64), lambda size, x, matrix: x + np.append(len(matrix), matrix.sum(axis=0)),
        lambda size, a, b: a + b, np.int64,
    )
    fits = {size: Whitening(int(x[0]), x[1:]) for size, x in counted.items()}

    def add(size: int, state: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        spectrum = Spectrum(size, state)
        for vector in fits[size].centred(matrix):
            spectrum.add(vector)
        return spectrum.state()

    def merge(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        spectrum = Spectrum(size, a)
        spectrum.merge(Spectrum(size, b))
        return spectrum.state()

    spectra = _over_all(fit, lambda size: Spectrum(size).state(), add, merge)

    def scatter(bases: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        """The covariance of all vectors in the given bases."""

        def measure(size: int, state: np.ndarray, matrix: np.ndarray) -> np.ndarray:
            seen = fits[size].centred(matrix) @ bases[size]
            return state + (seen.T @ seen).ravel()

        sums = _over_all(fit, lambda size: np.zeros(bases[size].shape[1] ** 2), measure, lambda size, a, b: a + b)
        return {size: x.reshape(2 * [bases[size].shape[1]]) / fits[size].n for size, x in sums.items()}

    found = {size: Spectrum(size, x).vectors for size, x in spectra.items()}
    for size, covariance in scatter(found).items():
        values, turn = np.linalg.eigh(covariance)
        best = np.argsort(-values)[:components]
        total = np.trace(covariance)
        best = best[values[best] > LEAST_SHARE * total]
        fits[size].basis = found[size] @ turn[:, best] / np.sqrt(values[best])
        fits[size].share = values[best] / total if len(best) else np.zeros(0)
    for size, covariance in scatter({size: x.basis for size, x in fits.items()}).items():
        fits[size].identity_error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
    return fits


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, fits: dict[int, Whitening]) -> DataFrame:
    """Each vector (vec_id, vector) in terms of the components, one row per component from 1.

    In these terms the fitted vectors have mean 0, variance 1 and no correlation; ``identity_error`` is how
    far this is missed at most. ``deviation`` is n^2 times the squared distance from the mean, and ``explained`` the
    component's share of the variance. Vectors whose length was not fitted, and those whose length
    has no component, give no row.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fits)

    def project(batches):
        for batch in batches:
            for size, rows, matrix in _matrices(batch):
                fit = shared.value.get(size)
                if fit is None or not len(fit.share):
                    continue
                k = len(fit.share)
                each = pa.array(np.repeat(np.arange(len(rows)), k))
                columns = [
                    batch["vec_id"].take(pa.array(rows)).take(each),
                    pa.array(np.tile(np.arange(1, k + 1), len(rows)), pa.int32()),
                    pa.array(np.full(len(each), fit.n)),
                    fit.deviation(matrix).take(each),
                    pa.array((fit.centred(matrix) @ fit.basis).ravel()),
                    pa.array(np.tile(fit.share, len(rows))),
                    pa.array(np.full(len(each), fit.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in WHITENED.split(", ")])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").mapInArrow(project, WHITENED)


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """Entries times ``scale``, rounded down, plus ``offset``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset)


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, whitened to their 16 strongest components; unusable vectors are left out."""
    embeddings = read_embeddings(spark, data_dir).where(usable(F.col("embedding")))
    vectors = embeddings.select("vec_id", fixed_point(F.col("embedding"), 64, 1_000_000).alias("vector"))
    return whiten(vectors, fit_whitening(vectors))
