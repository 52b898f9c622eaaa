"""Whitening embeddings by shifted Cholesky QR over all rows.

The centred rows are made orthonormal in passes: each adds up the Gram matrix of the rows after
the triangular solves so far and takes its Cholesky factor, the first with a small shift so that
it exists whatever the rows are. The product of the factors is the R of the rows' QR
decomposition, and its singular value decomposition gives their principal components in full
precision, which an eigenvalue decomposition of the covariance would lose for small components.
Only matrices of the vectors' dimension leave the executors, summed as a tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors' entries count in steps of 1 / STEPS.
STEPS = 64
OFFSET = 1_000_000
#: Gram passes after the shifted one; two make the rows orthonormal to rounding errors.
PASSES = 2
#: Rows of a batch that are multiplied at once.
BLOCK = 4096
_EXACT = 1 << 62


def to_steps(vectors: np.ndarray) -> np.ndarray:
    """Entries as whole numbers of steps, moved by OFFSET; beyond 2^62 they end there."""
    steps = np.floor(np.clip(vectors * float(STEPS), -_EXACT, _EXACT - 2 * OFFSET))
    return steps.astype(np.int64) + OFFSET


@dataclass
class Whitening:
    """Exact number and sums of the rows, and the components by falling variance (columns)."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """Rows less their mean, subtracted in whole numbers first so that no digit is lost."""
        whole = np.array([s // self.count for s in self.sums], np.int64)
        rest = np.array([s % self.count / self.count for s in self.sums])
        return (steps - whole) - rest

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) @ self.components / np.sqrt(self.variances)

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """For each row the sum of squares of count * row - sums, exactly; None beyond a long."""
        most = max(1, *(abs(self.count * int(x) - s) for s, low, high in zip(self.sums, steps.min(0), steps.max(0)) for x in (low, high)))
        sums = self.sums
        if most * most * len(sums) < 1 << 63 and max(map(abs, sums)) + most < 1 << 63:
            away = self.count * steps - np.array(sums, np.int64)
            return (away * away).sum(axis=1).tolist()
        exact = [sum((self.count * x - s) ** 2 for x, s in zip(row, sums)) for row in steps.tolist()]
        return [d if d < 1 << 63 else None for d in exact]


def whole_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector holds finite numbers only and has as many as most such vectors
    (the longer, if tied)."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = df.where(F.col(vector_col).isNotNull() & finite & (F.size(vector_col) > 0))
    lengths = usable.groupBy(F.size(vector_col).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return usable.where(F.size(vector_col) == (lengths["n"] if lengths else 0))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches with their last column's vectors in steps."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            values = part.column(part.num_columns - 1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield part, to_steps(values.reshape(part.num_rows, -1))


def _tree_sum(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all rows of ``measure``, an array of ``shape`` for each block of rows."""
    def run(batches):
        total = None
        for _, steps in _blocks(batches):
            part = measure(steps)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [total.tobytes()], "kind": [total.dtype.str]})

    parts = vectors.mapInArrow(run, "part binary, kind string").rdd.map(lambda r: np.frombuffer(r["part"], r["kind"]))
    return parts.treeReduce(np.add, depth=3).reshape(shape)


def _exact_sums(steps: np.ndarray) -> np.ndarray:
    """Number of rows, and sums of the high and low 31 bits of each entry: none overflows a long."""
    return np.concatenate([[len(steps)], (steps >> 31).sum(axis=0), (steps & 0x7FFFFFFF).sum(axis=0)])


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit over a table with one column of finite vectors of one length; None without rows."""
    first = vectors.first()
    if first is None:
        return None
    size = len(first[0])
    counted = _tree_sum(vectors, _exact_sums, (-1,)).tolist()
    sums = [(high << 31) + low for high, low in zip(counted[1:size + 1], counted[size + 1:])]
    fit = Whitening(counted[0], sums, np.eye(size), np.ones(size), 0.0)

    def gram(factors: list[np.ndarray]) -> np.ndarray:
        def measure(steps: np.ndarray) -> np.ndarray:
            rows = fit.centred(steps).T
            for factor in factors:
                rows = np.linalg.solve(factor.T, rows)
            return rows @ rows.T

        return _tree_sum(vectors, measure, (size, size))

    factors: list[np.ndarray] = []
    for n in range(PASSES + 1):
        product = gram(factors)
        if n == 0:
            fit.total_variance = float(np.trace(product)) / fit.count
            if fit.total_variance == 0:
                return Whitening(fit.count, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
        factors.append(_factor(product, fit.count, shifted=n == 0))
    upper = np.eye(size)
    for factor in factors:
        upper = factor @ upper
    _, singular, components = np.linalg.svd(upper)
    held = singular > singular[0] * 1e-13
    return Whitening(fit.count, sums, components[held].T, singular[held] ** 2 / fit.count, fit.total_variance)


def _factor(product: np.ndarray, rows: int, shifted: bool) -> np.ndarray:
    """Upper Cholesky factor of a Gram matrix, with a shift above its rounding errors if asked for
    or if it has none without (rows that span fewer dimensions)."""
    size = len(product)
    shift = 11 * (min(rows, 1 << 20) * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.trace(product)
    if not shifted:
        try:
            return np.linalg.cholesky(product).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(product + shift * np.eye(size)).T


def identity_error(vectors: DataFrame, fit: Whitening, components: int) -> float:
    """How far the covariance of the whitened rows is from the identity, at most in any entry."""
    width = min(components, fit.components.shape[1])
    mean = _tree_sum(vectors, lambda steps: fit.apply(steps)[:, :width].sum(axis=0), (width,)) / fit.count

    def measure(steps: np.ndarray) -> np.ndarray:
        away = fit.apply(steps)[:, :width] - mean
        return away.T @ away

    return float(np.abs(_tree_sum(vectors, measure, (width, width)) / fit.count - np.eye(width)).max())


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> DataFrame:
    """Whitened coordinates of every vector: a row for each vector and component.

    Columns: the id, ``component`` (from 1, by falling variance), ``n`` (vectors), ``deviation``
    (exact squared distance of n times the vector from the sum of all; null beyond a long),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``
    (the same in all rows, see the function of that name).

    Vectors that are null, empty, of another length than most or hold null or non-finite entries
    have no rows; repeated rows each have theirs. Components without variance (equal or few
    vectors) are left out.
    """
    usable = whole_vectors(df, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_type = df.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    fit = fit_whitening(usable.select("vector"))
    width = min(components, fit.components.shape[1]) if fit else 0
    if width == 0:
        return df.sparkSession.createDataFrame([], schema)
    error = identity_error(usable.select("vector"), fit, components)
    explained = fit.variances[:width] / fit.total_variance

    def run(batches):
        for part, steps in _blocks(batches):
            n = len(steps)
            each = np.repeat(np.arange(n), width)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), n)),
                pa.array(np.full(n * width, fit.count)), pa.array(fit.deviations(steps), pa.int64()).take(pa.array(each)),
                pa.array(fit.apply(steps)[:, :width].ravel()), pa.array(np.tile(explained, n)), pa.array(np.full(n * width, error)),
            ], names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(run, schema)
