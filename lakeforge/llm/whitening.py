"""Whitening of embeddings: principal components with unit variance.

Entries are first rounded to steps of 1/64, so that all sums over the table are
whole numbers and exact, in whatever order Spark adds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 64
SHIFT = 1_000_000
#: Entries from here on are treated as infinite; below, all sums fit 38 digits.
LARGEST = float(1 << 40)
_EXACT = 1 << 53


def pivoted_cholesky(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factor a positive semidefinite ``v``: ``v[p][:, p] = L @ L.T`` for the returned order ``p`` and triangular ``L``.

    Each step takes the largest diagonal entry that is left, and stops when
    that is only rounding error, so ``L`` has one column per rank.
    """
    rest, order = v.copy(), np.arange(len(v))
    factor = np.zeros_like(v)
    least = len(v) * np.finfo(float).eps * v.diagonal().max(initial=0)
    for k in range(len(v)):
        p = k + int(rest.diagonal()[k:].argmax())
        if not rest[p, p] > least:
            return factor[:, :k], order
        swap = [p, k]
        order[[k, p]], factor[[k, p]] = order[swap], factor[swap]
        rest[[k, p]] = rest[swap]
        rest[:, [k, p]] = rest[:, swap]
        factor[k, k] = np.sqrt(rest[k, k])
        factor[k + 1 :, k] = rest[k + 1 :, k] / factor[k, k]
        rest[k + 1 :, k + 1 :] -= np.outer(factor[k + 1 :, k], factor[k + 1 :, k])
    return factor, order


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to working precision."""
    a = factor.copy()
    for _ in range(60):
        rotated = False
        for i in range(a.shape[1] - 1):
            for j in range(i + 1, a.shape[1]):
                x, y = a[:, i], a[:, j]
                xx, yy, xy = x @ x, y @ y, x @ y
                if abs(xy) <= 4 * np.finfo(float).eps * np.sqrt(xx * yy):
                    continue
                rotated = True
                zeta = (yy - xx) / (2 * xy)
                t = (1.0 if zeta >= 0 else -1.0) / (abs(zeta) + np.hypot(1, zeta))
                c = 1 / np.hypot(1, t)
                a[:, i], a[:, j] = c * (x - t * y), c * (t * x + y)
        if not rotated:
            break
    return a


def principal_components(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and their unit eigenvectors as columns."""
    factor, order = pivoted_cholesky(v)
    rotated = np.empty_like(factor)
    rotated[order] = one_sided_jacobi(factor)
    norms = np.linalg.norm(rotated, axis=0)
    down = np.argsort(-norms, kind="stable")
    return norms[down] ** 2, rotated[:, down] / norms[down]


@dataclass
class Fit:
    """What a table's vectors have in common: their number, exact sums, and components."""

    n: int
    sums: list[int]
    values: np.ndarray
    axes: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean; whole numbers go first, so nothing is lost."""
        near = np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums])
        left = np.array([(s - self.n * int(c)) / self.n for s, c in zip(self.sums, near)])
        return (x - near).astype(float) - left

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Squared distance from the mean, times the squared number of vectors, exactly."""
        largest = max(self.n * int(np.abs(x).max(initial=0)), *map(abs, self.sums))
        if 2 * largest < 1 << 62:
            apart = self.n * x - np.array(self.sums)
            if x.shape[1] * int(np.abs(apart).max(initial=0)) ** 2 < 1 << 63:
                return pa.array((apart**2).sum(1)).cast(pa.decimal128(38, 0))
        apart = [[self.n * v - s for v, s in zip(row, self.sums)] for row in x.tolist()]
        totals = [sum(v * v for v in row) for row in apart]
        return pa.array([Decimal(t) if t < 10**38 else None for t in totals], pa.decimal128(38, 0))


def _steps(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(STEPS * flat.reshape(len(vectors), -1)).astype(np.int64) + SHIFT


def _products(z: np.ndarray) -> np.ndarray:
    """Exact ``z.T @ z`` of whole numbers."""
    if len(z) * int(np.abs(z).max(initial=0)) ** 2 < _EXACT:
        return (z.astype(float).T @ z.astype(float)).astype(np.int64).astype(object)
    return z.astype(object).T @ z.astype(object)


def _totals(vectors: DataFrame, figures: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``figures`` over all vectors: added up in each task, then by Spark, place by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                found = figures(_steps(batch.column("vector").slice(first, 4096))).ravel()
                total = found if total is None else total + found
        if total is not None:
            values = pa.array([Decimal(v) for v in total.tolist()], pa.decimal128(38, 0)) if kind != "double" else pa.array(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), values], ["place", "value"])

    sums = vectors.select("vector").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").cast(kind).alias("value"))
    return np.array([int(r.value) if kind != "double" else r.value for r in sums.orderBy("place").collect()], dtype=float if kind == "double" else object)


def fit(vectors: DataFrame) -> Fit:
    """Fit the components to all vectors of the column ``vector``, which have one length.

    The products are summed for entries centred on the whole number next to
    their mean. What this leaves of the mean is taken off exactly.
    """
    n, *sums = _totals(vectors, lambda x: np.append(len(x), x.astype(object).sum(0) if int(np.abs(x).max()) > 1 << 40 else x.sum(0)).astype(object), "decimal(38,0)").tolist()
    near = np.array([(2 * s + n) // (2 * n) for s in sums])
    products = _totals(vectors, lambda x: _products(x - near), "decimal(38,0)").reshape(len(sums), -1)
    left = np.array([s - n * int(c) for s, c in zip(sums, near)], dtype=object)
    scatter = n * products - np.outer(left, left)
    v = np.array([[s / (n * n) for s in row] for row in scatter.tolist()])
    values, axes = principal_components(v)
    return Fit(n, sums, values, axes, float(v.trace()))


def _writer(model: Fit, identity_error: float, key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.values)
        for batch in batches:
            for first in range(0, batch.num_rows, 2048):
                part = batch.slice(first, 2048)
                x = _steps(part.column("vector"))
                row = pa.array(np.repeat(np.arange(len(x)), k))
                columns = {
                    key: part.column(key).take(row),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(row), model.n),
                    "deviation": model.deviations(x).take(row),
                    "whitened": model.whiten(x).ravel(),
                    "explained": np.tile(model.values / model.trace, len(x)),
                    "identity_error": np.full(len(row), identity_error),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _one_length(vectors: DataFrame, key: str, components: int) -> DataFrame:
    model = fit(vectors)
    model.values, model.axes = model.values[:components], model.axes[:, :components]
    k = len(model.values)

    def spread(x: np.ndarray) -> np.ndarray:
        w = model.whiten(x)
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    error = 0.0
    if k:
        totals = _totals(vectors, spread, "double") / model.n
        mean, products = totals[:k], totals[k:].reshape(k, k)
        error = float(np.abs(products - np.outer(mean, mean) - np.eye(k)).max())
    schema = f"{key} long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return vectors.mapInArrow(_writer(model, error, key), schema)


def whitened(vectors: DataFrame, key: str, vector: str, components: int = 32) -> DataFrame:
    """Every vector along the table's principal components, each scaled to unit variance.

    An entry c counts as ``floor(64 * c) + 1000000``. Vectors that are null or
    empty, or hold a null, non-finite or huge entry (from 2 ** 40) are left out;
    repeated keys and vectors all count. Returns one row per vector and
    component: the ``key``, ``component`` (from 1, by falling variance), ``n``
    (vectors fitted), ``deviation`` (``n`` squared times the squared distance
    from the mean, exact; null beyond 38 digits), ``whitened``, ``explained``
    (the component's part of the whole variance) and ``identity_error``, the
    largest difference between the covariance of ``whitened`` and the identity.

    Components without variance are left out, so equal vectors give no rows.
    Vectors of different lengths are separate tables.
    """
    usable = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST)) & (F.size("vector") > 0)
    rows = vectors.select(F.col(key).cast("long").alias(key), F.col(vector).cast("array<double>").alias("vector")).where(usable)
    out = None
    for width in sorted(r.width for r in rows.select(F.size("vector").alias("width")).distinct().collect()):
        same = _one_length(rows.where(F.size("vector") == width), key, components)
        out = same if out is None else out.unionByName(same)
    if out is None:
        return rows.select(key, *(F.lit(None).cast(t).alias(c) for c, t in (("component", "int"), ("n", "long"), ("deviation", "decimal(38,0)"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double"))))
    return out
