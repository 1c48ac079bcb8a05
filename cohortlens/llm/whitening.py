"""Whitening of embeddings by a pivoted Cholesky factor and one-sided Jacobi rotations.

Spark adds up the centred scatter of the distinct vectors, one small matrix whatever their number. Its
pivoted Cholesky factor is rotated column against column until all columns are at right angles: their squared lengths are the
eigenvalues and their directions the principal components. Whitened coordinates then cost one pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

STEPS = 256  # steps of the grid for one unit of a vector's entries


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the fitted vectors, components as columns, their eigenvalues and the total variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """Squared distance of each row from the mean, times n squared, in whole numbers."""
        return ((self.n * rows - self.sums) ** 2).sum(axis=1)

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.n) @ self.components / np.sqrt(self.eigenvalues)


def on_grid(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """Adds `x`, each entry in whole steps rounded down. Rows whose vector is null, empty or has a null or
    non-finite entry are left out, and so are vectors of another length than most (of equals the longest)."""
    sound = vectors.where(F.expr(
        "size(embedding) > 0 and forall(embedding, c -> c is not null and abs(cast(c as double)) < double('infinity'))"))
    size = F.size("embedding")
    usual = sound.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sound.where(size == (usual["size"] if usual else 0)).withColumn("x", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * steps).cast("long")))


def _rows(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(len(column), -1)


def summed(fitted: DataFrame, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `part(x)` over all blocks of rows. Tasks add up their own; Spark adds the tasks' sums cell by cell."""

    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_rows(batch.column("x"))).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    cells = fitted.select("x").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in cells.orderBy("cell").collect()])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with matrix = L L', taking the largest remaining diagonal entry at each step, as many
    columns as the matrix has rank. Rows stay in their given order; by pivots L is triangular."""
    left, columns = np.array(np.diag(matrix), float), []
    least = left.max(initial=0) * len(left) * np.finfo(float).eps
    while len(columns) < len(left) and left.max() > least:
        pivot = int(left.argmax())
        done = np.array(columns).reshape(len(columns), len(left))
        column = (matrix[pivot] - done[:, pivot] @ done) / np.sqrt(left[pivot])
        columns.append(column)
        left = left - column**2
        left[pivot] = 0
    return np.array(columns).reshape(len(columns), len(matrix)).T


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (columns) of factor factor', by falling eigenvalue.

    In each round every column is rotated against one partner, all pairs at once, so that the two become orthogonal.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    ring = np.arange(len(columns))
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(max(len(ring) - 1, 0)):
            one, two = ring[:len(ring) // 2], ring[len(ring) // 2:][::-1]
            a, b = columns[one], columns[two]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            turns = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            worst = max(worst, np.max(np.abs(ab[turns]) / np.sqrt(aa * bb)[turns], initial=0.0))
            tau = np.where(turns, (bb - aa) / np.where(turns, 2 * ab, 1), 0)
            tangent = np.where(turns, np.where(tau >= 0, 1, -1) / (np.abs(tau) + np.sqrt(1 + tau**2)), 0)
            cosine = 1 / np.sqrt(1 + tangent**2)
            sine = cosine * tangent
            columns[one], columns[two] = (cosine[:, None] * a - sine[:, None] * b, sine[:, None] * a + cosine[:, None] * b)
            ring = np.concatenate([ring[:1], np.roll(ring[1:], 1)])
        if worst < 1e-14:
            break
    length = np.sqrt((columns * columns).sum(1))
    order = np.argsort(-length, kind="stable")[:factor.shape[1]]
    return length[order] ** 2, (columns[order] / length[order][:, None]).T


def fit_whitening(fitted: DataFrame, components: int) -> Whitening | None:
    """The whitening of the rows `x` of `fitted`, None without rows. Components without variance are left out."""
    totals = summed(fitted, "long", lambda x: np.append(x.sum(axis=0), len(x)))
    if not len(totals):
        return None
    n, sums = int(totals[-1]), totals[:-1]
    scatter = summed(fitted, "double", lambda x: (x - sums / n).T @ (x - sums / n)).reshape(len(sums), -1)
    eigenvalues, vectors = one_sided_jacobi(pivoted_cholesky(scatter / n))
    return Whitening(n, sums, vectors[:, :components], eigenvalues[:components], float(np.trace(scatter)) / n)


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Whitened coordinates of `vectors` (`vec_id`, `embedding`) on their first principal components.

    One row per sound vector (see `on_grid`) and component, numbered from 1 by falling variance: `n` distinct vectors were
    fitted, `deviation` is the squared distance from their mean times n squared, `whitened` the coordinate in standard deviations,
    `explained` the component's share of the variance, and `identity_error` the largest entry by which the fitted vectors' covariance
    after whitening differs from the identity. Repeated vectors are fitted once and returned as often as they occur, each
    with its `vec_id`, which may be null. Vectors with fewer directions of variance have fewer components; an empty
    table, or a single distinct vector, gives no rows. Other columns are not read.
    """
    rows = on_grid(vectors.select("vec_id", "embedding")).select("vec_id", "x")
    fitted = materialize(rows.groupBy("x").agg(F.lit(1).alias("one")).select("x"), "distinct_vectors")
    model = fit_whitening(fitted, components)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None or not len(model.eigenvalues):
        return vectors.sparkSession.createDataFrame([], schema)
    count = len(model.eigenvalues)
    middle = summed(fitted, "double", lambda x: model.whitened(x).sum(axis=0)) / model.n
    spread = summed(fitted, "double", lambda x: (model.whitened(x) - middle).T @ (model.whitened(x) - middle)) / model.n
    error = float(np.abs(spread.reshape(count, count) - np.eye(count)).max())

    def project(batches):
        for batch in batches:
            x = _rows(batch.column("x"))
            size = len(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(size), count))),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                 pa.array(np.full(size * count, model.n)), pa.array(np.repeat(model.deviations(x), count)),
                 pa.array(model.whitened(x).ravel()),
                 pa.array(np.tile(model.eigenvalues / model.variance, size)), pa.array(np.full(size * count, error))],
                names=[f.split()[0] for f in schema.split(", ")])

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table of embeddings on its first four principal components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
