"""Whitening of embeddings by an incremental eigendecomposition.

Each task keeps the spectrum of what it has read: orthonormal directions and
how much the vectors scatter along each. A vector, centred on the exact mean,
changes the spectrum by a rank-one update. The new eigenvalues are the roots
of a secular equation, one between each two old ones; directions that the
update hardly touches are deflated, which means left out of it. Spectra of
tasks are combined in rounds by the same update, one direction at a time. A
last pass over the vectors measures the scatter within the combined directions
exactly and rotates them onto its eigenvectors (Rayleigh-Ritz), which removes
the rounding errors of the updates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areacast.llm.shared import read_table, written

#: Numbers are counted in steps of 1 / STEPS, from -ORIGIN on, so that sums are exact.
STEPS, ORIGIN = 64, 1_000_000
#: Spectra that one round combines into one.
FAN_IN = 16
#: Scatter below this share of the largest counts as none.
NEGLIGIBLE = 1e-14
#: Relative step after which a root is taken as found; its error is about the square of this.
CLOSE = 1e-6
SPECTRUM = "run int, scatter array<double>, directions array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - root)), for rising poles and positive weights.

    There is one root above each pole. Returned: the roots, and ``poles[j] -
    roots[i]`` at [i, j], computed without cancellation. Every step replaces
    the poles on each side of a root by one pole, solves that equation and
    falls back to halving the interval if the solution lies outside.
    """
    n = len(poles)
    above = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (above - poles) / 2
    at_middle = 1 + (weights / (poles - (poles + middle)[:, None])).sum(axis=1)
    near_upper = (at_middle < 0) & (np.arange(n) < n - 1)
    origin = np.where(near_upper, above, poles)
    shifted = poles - origin[:, None]
    lower = np.where(near_upper, -middle, np.where(at_middle < 0, middle, 0))
    upper = np.where(near_upper, 0, np.where(at_middle < 0, 2 * middle, middle))
    root, left, ones = (lower + upper) / 2, np.tri(n), np.ones(n)
    for _ in range(60):
        distance = shifted - root[:, None]
        terms = weights / distance
        slopes = terms / distance
        value, slope, left_slope = 1 + terms @ ones, slopes @ ones, np.einsum("ij,ij->i", slopes, left)
        lower, upper = np.where(value < 0, root, lower), np.where(value < 0, upper, root)
        a, b = poles - origin - root, above - origin - root
        linear = (a + b) * value - a * b * slope
        constant = a * b * value
        square = value - a * left_slope - b * (slope - left_slope)
        width = np.sqrt(np.maximum(linear * linear - 4 * constant * square, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(linear > 0, 2 * constant / (linear + width), (linear - width) / (2 * square))
        new = root + step
        new = np.where((new >= lower) & (new <= upper) & (new != 0), new, (lower + upper) / 2)
        done = np.abs(new - root) <= CLOSE * np.abs(new)
        root = new
        if done.all():
            break
    return origin + root, shifted - root[:, None]


class Spectrum:
    """Eigenvalues, rising, and eigenvectors (columns) of a sum of outer products."""

    def __init__(self, dims: int):
        self.scatter, self.directions = np.zeros(0), np.zeros((dims, 0))

    def add(self, vector: np.ndarray) -> None:
        """Add the outer product of a vector with itself."""
        length = float(vector @ vector)
        if length == 0:
            return
        along = vector @ self.directions
        if len(self.scatter) < len(vector):
            rest = vector - self.directions @ along
            again = rest @ self.directions
            rest -= self.directions @ again
            size = float(np.sqrt(rest @ rest))
            if size > NEGLIGIBLE * np.sqrt(length):
                self.scatter = np.append(0.0, self.scatter)
                self.directions = np.column_stack([rest / size, self.directions])
                along = np.append(size, along + again)
        tiny = NEGLIGIBLE * (length + self.scatter[-1])
        self._part_equal(along, length, tiny)
        moved = np.flatnonzero(np.abs(along) * np.sqrt(length) > tiny)
        if not len(moved):
            return
        poles = self.scatter[moved]
        roots, distance = secular_roots(poles, along[moved] ** 2)
        # Weights for which the computed roots are exact keep the eigenvectors orthogonal.
        gaps = poles - poles[:, None]
        np.fill_diagonal(gaps, 1)
        ratios = -distance / np.where(gaps == 0, 1, gaps)
        own = np.diagonal(ratios).copy()
        np.fill_diagonal(ratios, 1)
        weights = np.abs(own * np.prod(-ratios, axis=0))
        vectors = np.copysign(np.sqrt(weights), along[moved]) / distance
        vectors /= np.sqrt((vectors * vectors).sum(axis=1))[:, None]
        self.scatter[moved] = roots
        self.directions[:, moved] = self.directions[:, moved] @ vectors.T
        order = np.argsort(self.scatter, kind="stable")
        if (np.diff(order) < 0).any():
            self.scatter, self.directions = self.scatter[order], self.directions[:, order]

    def _part_equal(self, along: np.ndarray, length: float, tiny: float) -> None:
        """Turn directions of equal scatter so that the vector lies along one of them only."""
        for i in np.flatnonzero(np.diff(self.scatter) <= tiny):
            size = np.hypot(along[i], along[i + 1])
            if size * np.sqrt(length) > tiny:
                c, s = along[i + 1] / size, along[i] / size
                first, second = self.directions[:, i].copy(), self.directions[:, i + 1].copy()
                self.directions[:, i], self.directions[:, i + 1] = c * first - s * second, s * first + c * second
                along[i], along[i + 1] = 0, size

    def row(self, run: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([run], pa.int32()), pa.array([self.scatter]), pa.array([self.directions.ravel()])],
            ["run", "scatter", "directions"])


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` found; as large as the vectors are long, squared at most."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (x * n - sums) / n


def _read_spectra(n: int, sums: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, run = Spectrum(len(sums)), None
        for batch in batches:
            if batch.num_rows:
                run = batch["run"][0].as_py()
                for vector in _centred(_matrix(batch["x"]), n, sums):
                    spectrum.add(vector)
        if run is not None:
            yield spectrum.row(run)
    return read


def _combined(dims: int) -> Callable[[pa.Table], pa.Table]:
    def combine(rows: pa.Table) -> pa.Table:
        spectrum = Spectrum(dims)
        for scatter, directions in zip(rows["scatter"].to_pylist(), rows["directions"]):
            for size, direction in zip(scatter, directions.values.to_numpy().reshape(dims, -1).T):
                spectrum.add(np.sqrt(max(size, 0)) * direction)
        return pa.Table.from_batches([spectrum.row(rows["run"][0].as_py() // FAN_IN)])
    return combine


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """Covariance of the vectors' projections, one pass; tasks send one matrix each."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((onto.shape[1], onto.shape[1]))
        for batch in batches:
            projected = _centred(_matrix(batch["x"]), n, sums) @ onto
            total += projected.T @ projected
        cells = np.arange(total.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], ["cell", "product"])

    cells = vectors.select("x").mapInArrow(products, "cell int, product double").groupBy("cell").agg(F.sum("product"))
    matrix = np.zeros(onto.shape[1] ** 2)
    for cell, product in cells.collect():  # as many cells as a covariance matrix has
        matrix[cell] = product
    return matrix.reshape(onto.shape[1], -1) / n


def stepped(vector: Column) -> Column:
    """A vector's numbers in whole steps; null if it is null or holds a null or a number that isn't finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN))


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Principal components of the distinct vectors in the column ``x``, which ``stepped`` made.

    All vectors have the same length. Components with next to no variance are
    left out, so there may be fewer than ``components``; None without vectors.
    """
    fit = written(vectors.select("x").distinct(), "distinct-vectors")
    totals = fit.select(F.posexplode("x").alias("dim", "step")).groupBy("dim").agg(
        F.count("*").alias("n"), F.sum("step").alias("total")).orderBy("dim").collect()  # one row per dimension
    if not totals:
        return None
    n, sums = totals[0]["n"], np.array([row["total"] for row in totals], np.int64)

    runs = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spectra = fit.select(F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run"), "x").mapInArrow(
        _read_spectra(n, sums), SPECTRUM)
    spectra = written(spectra, "spectra")
    while True:
        spectra = spectra.groupBy(F.floor(F.col("run") / FAN_IN)).applyInArrow(_combined(len(sums)), SPECTRUM)
        runs = -(-runs // FAN_IN)
        if runs == 1:
            break
    combined = spectra.first()
    basis, _ = np.linalg.qr(np.array(combined["directions"]).reshape(len(sums), -1))
    if not basis.shape[1]:
        return Whitening(n, sums, basis, np.zeros(0), 0.0, 0.0)

    variances, turned = np.linalg.eigh(_covariance(fit, n, sums, basis))
    chosen = np.argsort(-variances)[:components]
    chosen = chosen[variances[chosen] > NEGLIGIBLE * variances.max()]
    found, own = basis @ turned[:, chosen], variances[chosen]
    whitened = _covariance(fit, n, sums, found / np.sqrt(own))
    return Whitening(n, sums, found, own, float(variances.sum()), float(np.abs(whitened - np.eye(len(own))).max()))


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = 16) -> DataFrame:
    """Project embeddings on their principal components, each scaled to unit variance.

    Means and components are those of the distinct vectors, so copies have no
    weight, and numbers count in steps of 1/64. Vectors that are null, empty or
    hold a null or a number that isn't finite are dropped, as are those of
    another length than most have.

    Returned, one row for each remaining row and component: the id,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (sum over dimensions of (n * x - sum of x) ** 2, null if it
    exceeds a long), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error``, how far the covariance of the whitened
    vectors is from the identity. Repeated and null ids are kept as they are.
    There are no rows if all vectors are equal. Other columns are ignored.
    """
    id_type = embeddings.schema[id_col].dataType.simpleString()
    rows = embeddings.select(F.col(id_col).alias("id"), stepped(F.col(vector_col)).alias("x")).filter(F.size("x") > 0)
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    rows = rows.filter(F.size("x") == (lengths["dims"] if lengths else 0))
    model = fit_whitening(rows, components)
    schema = (f"id {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    names = [field.split()[0] for field in schema.split(", ")]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        onto, k = model.components / np.sqrt(model.variances), len(model.variances)
        explained = model.variances / model.total_variance if k else model.variances
        for batch in batches:
            x, rows = _matrix(batch["x"]), batch.num_rows
            scaled = x * model.n - model.sums
            fits = (scaled.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            deviation = pa.array((scaled * scaled).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(rows), k))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * k, model.n)), deviation.take(each),
                 pa.array((scaled / model.n @ onto).ravel()), pa.array(np.tile(explained, rows)),
                 pa.array(np.full(rows * k, model.identity_error))], names)

    return rows.mapInArrow(project, schema).withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's first 16 whitened components, with how much variance each explains."""
    return whiten(read_table(spark, tables, "embeddings"))
