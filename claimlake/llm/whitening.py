"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that no machine holds.  Each step sends a few
directions V to the rows; they form Xv, take out what earlier steps have of it, and return the
sums Xᵀu.  Both sides are fully reorthogonalised, and the coefficients form a small block
bidiagonal matrix M with XV = UM.  Its singular values and vectors give the components and
deviations of the whole table.

The rows of U are never stored: U = XW for a small matrix W, so a step is one pass over the
table and one product per row.  Directions come in blocks at least as wide as the number of
components, which also finds components of equal deviation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Components are settled once what a further step can add is this small against the largest.
TOLERANCE = 1e-13
#: Directions shorter than this against the largest count as none.
NEGLIGIBLE = 1e-7


@dataclass
class Whitening:
    """What :func:`fit` learns: ``n`` vectors with the sums ``sums`` per dimension, the
    components as columns of unit length, their variances and the variance of all dimensions."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


def matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """A column of number lists as rows of ``dimensions`` numbers; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (lengths == dimensions).all():
        return values.reshape(-1, dimensions)
    out = np.zeros((len(vectors), dimensions))
    row = np.repeat(np.arange(len(vectors)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _summed(vectors: DataFrame, column: str, dimensions: int, measure) -> np.ndarray:
    """The sum over all vectors of ``measure``, which maps rows to a flat array of sums.

    Each task sends its sums once, and Spark adds them up cell by cell.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(matrix(batch.column(0), dimensions))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    parts = vectors.select(column).mapInArrow(run, "cell long, value double")
    sums = dict(parts.groupBy("cell").agg(F.sum("value")).collect())
    return np.array([sums[i] for i in range(len(sums))])


def _basis(block: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """An orthonormal basis Q of the columns of ``block`` and R with QR = ``block``, without
    directions shorter than ``least``."""
    q, lengths, r = np.linalg.svd(block, full_matrices=False)
    kept = lengths > least
    return q[:, kept], lengths[kept, None] * r[kept]


def fit(vectors: DataFrame, column: str, components: int, block: int | None = None) -> Whitening:
    """The ``components`` of greatest variance of the number lists in ``column``.

    There are fewer where the vectors vary in fewer directions: none for an empty table, a
    single vector or equal ones.  NULL lists must be left out before; entries that a list
    lacks count as 0.  Repeated rows count as often as they occur.
    """
    dimensions, n = vectors.agg(F.max(F.size(column)), F.count(F.lit(1))).first()
    dimensions = dimensions or 0
    if not n or not dimensions:
        return Whitening(n, np.zeros(dimensions), np.zeros((dimensions, 0)), np.zeros(0), 0.0)
    sums = _summed(vectors, column, dimensions, lambda rows: rows.sum(axis=0))
    mean = sums / n
    width = min(dimensions, max(components, block or 0))

    def step(directions: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """RᵀR and XᵀR of R = X ``directions``, and the sum of squares of X."""

        def measure(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            r = centred @ directions
            return np.r_[(r.T @ r).ravel(), (centred.T @ r).ravel(), (centred**2).sum()]

        found, k = _summed(vectors, column, dimensions, measure), directions.shape[1]
        return found[: k * k].reshape(k, k), found[k * k : -1].reshape(dimensions, k), found[-1]

    new = np.linalg.qr(np.random.default_rng(0).standard_normal((dimensions, width)))[0]
    v = np.zeros((dimensions, 0))
    w, xu, m = np.zeros((dimensions, 0)), np.zeros((dimensions, 0)), np.zeros((0, 0))
    link = np.zeros((0, width))  # what the last block of U has of X times the new directions
    last, total, largest = 0, 0.0, 0.0
    while new.shape[1]:
        ahead = new - w[:, w.shape[1] - last :] @ link
        gram, xr, total = step(ahead)
        again = w.T @ xr  # what rounding has left of earlier blocks
        ahead, xr, gram = ahead - w @ again, xr - xu @ again, gram - again.T @ again
        squares, turn = np.linalg.eigh(gram)
        largest = max(largest, squares.max(initial=0.0), total / dimensions)
        kept = squares > largest * NEGLIGIBLE**2
        lengths, turn = np.sqrt(squares[kept]), turn[:, kept]
        grown = np.zeros((m.shape[0] + len(lengths), m.shape[1] + new.shape[1]))
        grown[: m.shape[0], : m.shape[1]] = m
        grown[m.shape[0] - last : m.shape[0], m.shape[1] :] = link
        grown[m.shape[0] :, m.shape[1] :] = lengths[:, None] * turn.T
        m, v = grown, np.c_[v, new]
        w, xu, last = np.c_[w, ahead @ turn / lengths], np.c_[xu, xr @ turn / lengths], len(lengths)
        left, deviations, right = np.linalg.svd(m, full_matrices=False)
        rest = xu[:, xu.shape[1] - last :]
        for _ in range(2):
            rest = rest - v @ (v.T @ rest)
        new, link = _basis(rest, np.sqrt(largest) * NEGLIGIBLE)
        link = link.T
        if len(deviations) >= components and last:
            missing = np.linalg.norm(link.T @ left[left.shape[0] - last :, :components], axis=0)
            if missing.max(initial=0.0) <= TOLERANCE * deviations[0]:
                break
    if total <= 0:
        return Whitening(n, sums, np.zeros((dimensions, 0)), np.zeros(0), 0.0)
    found = min(components, int((deviations > deviations[0] * NEGLIGIBLE).sum()))
    return Whitening(n, sums, v @ right[:found].T, deviations[:found] ** 2 / n, total / n)


def whiten(vectors: DataFrame, column: str, whitening: Whitening, into: str = "whitened") -> DataFrame:
    """``vectors`` with ``into``: each one's value in every component, in units of its deviation.

    A column of that name is replaced; the others stay as they are.
    """
    dimensions = len(whitening.sums)
    mean, scaled = whitening.mean, whitening.components / np.sqrt(whitening.variances)
    kept = [f for f in vectors.schema.fields if f.name.lower() != into.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (matrix(batch.column(column), dimensions) - mean) @ scaled
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            lists = pa.ListArray.from_arrays(ends, values.ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), lists], names=[f.name for f in kept] + [into])

    return vectors.mapInArrow(run, T.StructType([*kept, T.StructField(into, T.ArrayType(T.DoubleType()))]))


def identity_error(vectors: DataFrame, column: str, whitening: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""
    k, dimensions = len(whitening.variances), len(whitening.sums)
    if not k:
        return 0.0
    mean, scaled = whitening.mean, whitening.components / np.sqrt(whitening.variances)

    def measure(rows: np.ndarray) -> np.ndarray:
        values = (rows - mean) @ scaled
        return np.r_[values.sum(axis=0), (values.T @ values).ravel()]

    found = _summed(vectors, column, dimensions, measure) / whitening.n
    covariance = found[k:].reshape(k, k) - np.outer(found[:k], found[:k])
    return float(np.abs(covariance - np.eye(k)).max())
