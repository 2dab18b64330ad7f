"""Whitening of embeddings by a spectral divide and conquer of their covariance.

The polar factor of a shifted covariance has the eigenvalue 1 for every eigenvalue above the shift, and
-1 for every one below. Half of its sum with the identity thus projects onto the invariant subspace
above the shift. Splitting on both sides again and again leads to single components. The polar factors
come from dynamically weighted Halley iterations, which need no more than six steps each.

Only sums over the vectors are gathered: one number for each pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.session import materialize

#: Entries are rounded down to whole numbers after this scaling, so that their sums are exact.
SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: Eigenvalues below this share of the largest one are rounding errors.
LEAST = 1e-12
#: The largest deviation that a decimal column holds.
MOST = 10 ** 38 - 1
EPSILON = float(np.finfo(float).eps)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QR-based weighted Halley iterations."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    least = EPSILON  # a lower bound of the smallest singular value; too low only costs a step
    for _ in range(12):
        square = least * least
        root = np.cbrt(4 * (1 - square) / square ** 2)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        change, x = np.linalg.norm(new - x), new
        least = min(1.0 - EPSILON, least * (a + b * square) / (1 + c * square))
        if change <= np.cbrt(EPSILON) and 1 - least < 1e-8:
            break
    return x


def _subspaces(matrix: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below ``shift``, if both exist."""
    size = len(matrix)
    projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
    rank = round(float(np.trace(projector)))
    if not 0 < rank < size:
        return None
    basis = np.random.default_rng(0).standard_normal((size, size))
    for _ in range(3):  # the first columns of the projected basis span the upper subspace
        basis = np.linalg.qr(np.hstack([projector @ basis[:, :rank], basis[:, rank:]]))[0]
    upper, lower = basis[:, :rank], basis[:, rank:]
    coupling = np.linalg.norm(lower.T @ matrix @ upper)
    return (upper, lower) if coupling <= 1e-12 * size * np.linalg.norm(matrix) else None


def eigen_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    vectors = np.eye(len(matrix))
    todo, done = [vectors], []
    while todo:
        basis = todo.pop()
        part = basis.T @ matrix @ basis
        part = (part + part.T) / 2
        middle = np.trace(part) / len(part)
        spread = np.linalg.norm(part - middle * np.eye(len(part)))
        if len(part) == 1 or spread <= EPSILON * np.linalg.norm(matrix):
            done.append(basis)
            continue
        diagonal = np.sort(np.diag(part))
        gaps = np.diff(diagonal)
        # The mean always has eigenvalues on both sides; the other shifts serve if one lies too close to it.
        shifts = [middle, diagonal[len(diagonal) // 2], diagonal[gaps.argmax()] + gaps.max() / 2]
        shifts += [middle + spread * step / len(part) for step in (0.1, -0.1, 0.01, -0.01, 0.001, -0.001)]
        found = next((both for shift in shifts if (both := _subspaces(part, float(shift)))), None)
        if found is None:
            raise ArithmeticError("the covariance could not be split into its components")
        todo += [basis @ one for one in found]
    vectors = np.hstack(done)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(fit: DataFrame, size: int, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of vectors of ``products``, a matrix; added up within each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = products(_matrix(batch.column(0), size))
                total = more if total is None else total + more
        if total is not None:
            flat = total.ravel()
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(flat)), "value": flat.astype(float)})

    cells = fit.select("x").mapInArrow(run, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toArrow().sort_by("cell")["value"].to_numpy()  # one row per pair of dimensions
    return found.reshape(-1, round(len(found) ** 0.5))


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """Sum over the dimensions of (n * x - sum)^2, exact up to MOST."""
    total = np.array(sums, dtype=object)
    centre = total // n
    rest = (total - centre * n).astype(np.int64)
    away = x - centre.astype(np.int64)
    largest = int(np.abs(away).max(initial=0)) * n + n
    if largest ** 2 * max(len(sums), 1) < 1 << 63:
        return ((away * n - rest) ** 2).sum(axis=1).tolist()
    return [min(MOST, sum((n * int(value) - int(part)) ** 2 for value, part in zip(row, rest))) for row in away]


def usable(vector: str) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    def finite(entry: Column) -> Column:
        return F.coalesce(~F.isnan(entry) & (F.abs(entry) < float("inf")), F.lit(False))

    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """Project every vector on the leading components of all distinct vectors, scaled to variance 1.

    Returns one row per usable vector: the id column, ``n`` (distinct vectors that were fitted),
    ``deviation`` (decimal; the exact sum of (n * x - column sum)^2 over the dimensions), ``whitened`` (an
    array with one number per component), ``explained`` (each component's share of the variance) and
    ``identity_error`` (the largest entry of the whitened vectors' covariance minus the identity).

    Entries count as x = floor(64 * entry) + 1,000,000. Vectors that are null or empty, or hold a null or
    a number that is not finite, are left out, and so are those whose length is not the most common one.
    Entries beyond 2^40 count as 2^40. Directions without variance are no components, so that equal vectors
    alone have none. Repeated rows and null ids stay.
    """
    entries = F.transform(
        vector_col, lambda c: F.floor(F.greatest(F.least(c.cast("double"), F.lit(2.0 ** 40)), F.lit(-2.0 ** 40)) * SCALE) + OFFSET
    )
    rows = vectors.filter(usable(vector_col)).select(F.col(id_col).alias("id"), entries.alias("x"))
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = "id {}, n bigint, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema.format(kind)).withColumnRenamed("id", id_col)
    size = common["size"]
    rows = rows.filter(F.size("x") == size)
    # Distinct before the shuffle too, so that a vector with many copies is no burden to one task.
    fit = materialize(rows.select("x").distinct())
    sums = [F.sum(F.col("entry").cast("decimal(38,0)")).alias("total"), F.count("*").alias("n")]
    columns = fit.select(F.posexplode("x").alias("place", "entry")).groupBy("place").agg(*sums).orderBy("place").collect()
    n, totals = columns[0]["n"], [int(row["total"]) for row in columns]
    mean = np.array([total / n for total in totals])

    def covariance(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    matrix = _summed(fit, size, covariance) / n
    values, axes = eigen_components(matrix)
    real = values[:components] > LEAST * max(values[0], 0)
    values, axes = values[:components][real], axes[:, :components][:, real]
    explained = (values / np.trace(matrix)).tolist() if len(values) else []
    scaled = axes / np.sqrt(values)

    def white_covariance(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return white.T @ white

    error = float(np.abs(_summed(fit, size, white_covariance) / n - np.eye(len(values))).max()) if len(values) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            white = (x - mean) @ scaled
            offsets = np.arange(len(x) + 1, dtype=np.int32) * len(values)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(_deviations(x, n, totals), pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(offsets, pa.array(white.ravel())),
            ], names=["id", "deviation", "whitened"])

    return rows.mapInArrow(project, f"id {kind}, deviation decimal(38,0), whitened array<double>").select(
        F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )
