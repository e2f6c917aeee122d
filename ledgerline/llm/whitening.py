"""Whitening of vectors along their leading principal components.

The vectors' mean and covariance are sums over all rows.  The covariance, a
matrix as wide as one vector, is then divided by its spectrum: the polar factor
of the matrix less a shift is its sign, and gives the projector to the
components above the shift.  Each part is divided again until every part is one
component.  The polar factor comes from the QR-based dynamically weighted Halley
iteration, which needs at most seven steps.  The components go to every task,
where rows are centred, projected and scaled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerline.llm import common

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, which is its matrix sign."""
    n = len(a)
    x = a / np.linalg.norm(a)
    least = EPS  # lower bound of the singular values, which rises to 1
    while abs(1 - least) > 10 * EPS:
        square = least * least
        d = (4 * (1 - square) / (square * square)) ** (1 / 3)
        root = math.sqrt(1 + d)
        p = root + 0.5 * math.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([math.sqrt(r) * x, np.eye(n)]))[0]
        x = q / r * x + (p - q / r) / math.sqrt(r) * basis[:n] @ basis[n:].T
        x = (x + x.T) / 2
        least = min(least * (p + q * square) / (1 + r * square), 1.0)
    return x


def divide(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the components above and below the mean eigenvalue; None if all are equal."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n))
    if spread <= 4 * n * EPS * np.linalg.norm(a):
        return None
    draw = np.random.default_rng(0)
    for step in range(64):
        # The mean lies between the eigenvalues.  It may be one of them; then the shift moves a little.
        shift = mean + (-1) ** step * step * spread / (64 * n)
        projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < n and np.linalg.norm(projector @ projector - projector) < 1e-10 * n:
            basis = np.linalg.qr(projector @ draw.standard_normal((n, rank)))[0]
            basis = np.linalg.qr(projector @ basis, mode="complete")[0]
            return basis[:, :rank], basis[:, rank:]
    return None  # the eigenvalues are equal but for rounding


def leading_components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    parts = divide(a) if len(a) > 1 else None
    if parts is None:
        return np.diag(a)[:k].copy(), np.eye(len(a))[:, :k]
    values, vectors = np.zeros(0), np.zeros((len(a), 0))
    for basis in parts:
        if len(values) < k:
            inner = basis.T @ a @ basis
            own, within = leading_components((inner + inner.T) / 2, k - len(values))
            values, vectors = np.append(values, own), np.hstack([vectors, basis @ within])
    return values, vectors


@dataclass(frozen=True)
class Components:
    """What whitening takes from all rows: their number and sums, and the leading components."""

    n: int
    sums: tuple  # of each dimension; exact for whole numbers
    total: float  # variance over all dimensions
    variances: np.ndarray  # of each component, falling
    vectors: np.ndarray  # unit eigenvectors as columns

    @property
    def explained(self) -> list[float]:
        """Each component's share of the whole variance."""
        return (self.variances / self.total).tolist() if self.total else []


def _matrix(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _totals(rows: DataFrame, sums, kind: str) -> dict[int, float]:
    """Sums over all rows by place; each task adds its rows up first."""

    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                own = sums(_matrix(batch, 0)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(total))), "total": pa.array(total)})

    return {r.place: r.total for r in rows.mapInArrow(run, f"place long, total {kind}")
            .groupBy("place").agg(F.sum("total").alias("total")).collect()}  # as many numbers as a matrix has


def covariance(rows: DataFrame, n: int, sums: tuple) -> np.ndarray:
    """Covariance (divisor n) of the vectors in the only column of `rows`, centred before they are multiplied."""
    width, offset = len(sums), np.array(sums, float)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x.astype(float) - offset) / n
        return centred.T @ centred

    found = _totals(rows, products, "double")
    return np.array([found[i] for i in range(width * width)]).reshape(width, width) / n


def column_sums(rows: DataFrame) -> tuple:
    whole = isinstance(rows.schema[0].dataType.elementType, IntegralType)
    found = _totals(rows, lambda x: x.astype(np.int64 if whole else float).sum(axis=0), "long" if whole else "double")
    return tuple(found[i] for i in range(len(found)))


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, values) of the rows that whitening is defined for.

    Null vectors and those with a null or non-finite component are left out.  A
    matrix needs one width: if there are several, the most frequent one counts
    (of equally frequent ones the smallest), and other rows are left out too.
    """
    whole = (vectors.filter(common.is_whole(vector)).filter(F.size(vector) > 0)
             .select(F.col(id_column).alias("id"), F.col(vector).alias("values")))
    whole = common.materialise(whole, "whole-vectors")
    widths = (whole.groupBy(F.size("values").alias("width")).count().orderBy(F.desc("count"), "width").first())
    return whole.filter(F.size("values") == (widths.width if widths else 0))


def fit(rows: DataFrame, k: int) -> Components:
    """The k leading components of all (id, values) rows; fewer if the vectors vary in fewer directions."""
    values = rows.select("values")
    n = rows.count()
    if not n:
        return Components(0, (), 0.0, np.zeros(0), np.zeros((0, 0)))
    sums = column_sums(values)
    matrix = covariance(values, n, sums)
    variances, directions = leading_components((matrix + matrix.T) / 2, k)
    varied = variances > len(sums) * EPS * max(np.trace(matrix), 0.0)
    return Components(n, sums, float(np.trace(matrix)), variances[varied], directions[:, varied])


def whiten(rows: DataFrame, found: Components) -> DataFrame:
    """`rows` (id, values) with `whitened` array<double>: one number of unit variance for each component."""
    n, offset = found.n, np.array(found.sums, float)
    scaled = found.vectors / np.sqrt(found.variances)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            projected = (n * _matrix(batch, 1).astype(float) - offset) / n @ scaled
            ends = np.arange(0, projected.size + 1, max(projected.shape[1], 1), dtype=np.int32)
            ends = ends if projected.shape[1] else np.zeros(batch.num_rows + 1, np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(projected.ravel()))],
                ["id", "values", "whitened"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{kinds}, whitened array<double>")


def identity_error(whitened: DataFrame, found: Components) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity, measured over all rows."""
    k = len(found.variances)
    if not k:
        return 0.0
    values = whitened.select("whitened")
    return float(np.abs(covariance(values, found.n, column_sums(values)) - np.eye(k)).max())
