"""Whitening of embedding vectors: leading principal components, each with variance one.

The covariance is summed over the executors from centred vectors. It is as large as the
dimension squared, whatever the number of vectors, so its eigenvectors are found on the
driver: Householder reflections make it tridiagonal, Sturm counts bisect the leading
eigenvalues, and inverse iteration finds their vectors, which are made orthogonal again
where eigenvalues lie close together. The projection is then broadcast to all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(float).eps
_LONG = np.iinfo(np.int64)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and side diagonal of a tridiagonal matrix similar to a symmetric one, with the reflections that lead back."""
    a, reflections = matrix.astype(float), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length > 0 else v
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def eigenvalues_below(diagonal: np.ndarray, side: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Sturm count: for each point, how many eigenvalues of the tridiagonal matrix are smaller."""
    tiny = _EPS**2 * max(1e-290, np.abs(diagonal).max(initial=0), np.abs(side).max(initial=0))
    pivot, count = np.ones_like(points), np.zeros(len(points), dtype=int)
    for i, d in enumerate(diagonal):
        pivot = d - points - (side[i - 1] ** 2 / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues in falling order, by bisection down to neighbouring numbers."""
    n = len(diagonal)
    reach = np.abs(np.r_[0, side]) + np.abs(np.r_[side, 0])
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    span = max(np.abs(low).max(), np.abs(high).max())
    low, high = low - 4 * n * _EPS * span, high + 4 * n * _EPS * span
    wanted = n - np.arange(k)  # the j-th largest is the smallest x with that many eigenvalues below or at it
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= 2 * _EPS * span)).all():
            return middle
        enough = eigenvalues_below(diagonal, side, middle) >= wanted
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)


def _solve(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` for a tridiagonal T by elimination with row exchanges."""
    n = len(diagonal)
    d, x = diagonal - shift, right.copy()
    up, up2, low = np.r_[side, 0.0], np.zeros(n), side
    for i in range(n - 1):
        below = low[i]
        if abs(below) > abs(d[i]):
            factor = d[i] / below
            d[i], up[i], d[i + 1], up2[i], up[i + 1] = below, d[i + 1], up[i] - factor * d[i + 1], up[i + 1], -factor * up[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            d[i] = d[i] if abs(d[i]) > tiny else tiny
            factor = below / d[i]
            d[i + 1] -= factor * up[i]
            x[i + 1] -= factor * x[i]
    d[-1] = d[-1] if abs(d[-1]) > tiny else tiny
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - (up[i] * x[i + 1] if i + 1 < n else 0) - (up2[i] * x[i + 2] if i + 2 < n else 0)) / d[i]
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix in falling order and their unit eigenvectors as columns."""
    n = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if n == 0 or scale == 0:
        return np.zeros(min(k, n)), np.eye(n)[:, :k]
    diagonal, side, reflections = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, side, min(k, n))
    norm = np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0)
    random, vectors = np.random.default_rng(1), np.zeros((n, len(values)))
    for j, value in enumerate(values):
        close = [i for i in range(j) if values[i] - value < 1e-3 * norm]
        # Equal eigenvalues are moved apart a little, so that they don't lead to the same vector.
        shift = value - 2 * _EPS * norm * len(close)
        x = random.normal(size=n)
        for _ in range(5):
            x = _solve(diagonal, side, shift, x, _EPS * norm)
            for _ in range(2):
                x -= vectors[:, close] @ (vectors[:, close].T @ x)
                x /= np.linalg.norm(x)
        vectors[:, j] = x
    for first, v in reversed(list(enumerate(reflections, start=1))):
        vectors[first:] -= 2 * np.outer(v, v @ vectors[first:])
    return values * scale, vectors


@dataclass
class Whitening:
    """A fitted projection. ``explained`` is each component's share of the total variance."""

    n: int
    sums: np.ndarray  # exact sums of each dimension, as whole numbers of any size
    components: np.ndarray  # dimensions x components, each column over the root of its eigenvalue
    explained: np.ndarray
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums], dtype=float)


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Rows of vectors of equal length as one array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, scale: int = 1024, offset: int = 100_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, x)``: every component c as the whole number floor(scale * c) + offset.

    Rows whose vector is null or empty, or holds a null or non-finite component, are left
    out. So are vectors of another length than most (of equally common lengths the
    longest counts), as they have no place in the covariance.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = v.isNotNull() & (F.size(v) > 0) & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    whole = vectors.where(usable).select(F.col(id_col).cast("long").alias("vec_id"), F.transform(v, lambda c: F.floor(c * scale) + offset).alias("x"))
    lengths = whole.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("x") == (lengths["length"] if lengths else 0))


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of an array that ``part`` makes of the vectors of a batch; tasks send one array each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(_matrix(batch["x"])).ravel()
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    exact = F.sum(F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")).alias("value")
    sums = rows.select("x").mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(exact).toPandas().sort_values("at")
    return np.array([int(v) for v in sums["value"]], dtype=object) if kind == "long" else sums["value"].to_numpy(dtype=float)


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fit to all ``vectors`` (``vec_id, x`` as ``whole_vectors`` makes them); repeated rows count as often as they occur.

    Components without variance are left out, as they cannot be given any. None when
    there are no vectors.
    """
    n = vectors.count()
    if n == 0:
        return None
    sums = _summed(vectors, lambda x: x.sum(axis=0), "long")
    mean = np.array([s / n for s in sums], dtype=float)
    gram = lambda x: x.T @ x
    covariance = _summed(vectors, lambda x: gram(x - mean), "double").reshape(len(mean), -1) / n
    values, found = leading_components(covariance, components)
    trace = float(np.trace(covariance))
    real = values > 1e-12 * trace
    model = Whitening(n, sums, found[:, real] / np.sqrt(values[real]), values[real] / trace if trace else values[real])
    if real.any():
        white = _summed(vectors, lambda x: gram((x - mean) @ model.components), "double").reshape(real.sum(), -1) / n
        model.identity_error = float(np.abs(white - np.eye(len(white))).max())
    return model


def _deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Sum of squares of ``n * x - S`` for each row; None beyond the range of a long."""
    if not len(x):
        return []
    furthest = max(max(abs(model.n * int(side) - s) for side, s in zip(edge, model.sums)) for edge in (x.min(axis=0), x.max(axis=0)))
    if model.n * int(np.abs(x).max()) <= _LONG.max and furthest**2 * x.shape[1] <= _LONG.max:
        return ((model.n * x - model.sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((model.n * x.astype(object) - model.sums) ** 2).sum(axis=1)
    return [v if v <= _LONG.max else None for v in exact]


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """One row per vector and component: its place along the component in units of standard deviation.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors
    fitted), ``deviation`` (the squared distance of n times the vector from the sum of all,
    exact; null if too large for a long), ``whitened``, ``explained`` and
    ``identity_error`` (how far the whitened covariance is from the identity). Without a
    model, or when no component has any variance, there are no rows.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            if m is None or not len(batch):
                continue
            x, k = _matrix(batch["x"]), m.components.shape[1]
            rows = len(x)
            each = np.repeat(np.arange(rows), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, m.n)),
                    pa.array(_deviations(x, m), pa.int64()).take(pa.array(each)), pa.array(((x - m.mean) @ m.components).ravel()),
                    pa.array(np.tile(m.explained, rows)), pa.array(np.full(rows * k, m.identity_error)),
                ],
                [field.split()[0] for field in schema.split(", ")],
            )

    return vectors.select("vec_id", "x").mapInArrow(project, schema)
