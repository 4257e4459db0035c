"""Vectors whitened along the strongest components of their covariance, which contour integration finds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidecast.llm.common import written

#: Entries become whole numbers of this many steps to one, above an offset.
STEPS, OFFSET = 64, 1_000_000

#: Largest distance from the offset, in steps, so that sums over billions of vectors fit a bigint.
_FARTHEST = 2**30

#: Components with less than this share of the largest possible variance are rounding errors.
_LEAST_VARIANCE = 1e-11


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    By Sylvester's law they are the positive pivots of ``matrix - shift``. The
    largest entry left is the next pivot; off the diagonal it is one of two
    rows, with a positive and a negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        one = int(diagonal.argmax())
        row, column = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        if not rest[row, column]:
            break
        pivot = [one] if diagonal[one] >= 0.64 * abs(rest[row, column]) else [int(row), int(column)]
        positive += int(rest[one, one] > 0) if len(pivot) == 1 else 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return positive


def _clear_edge(matrix: np.ndarray, edge: float, room: float) -> tuple[float, int]:
    """A shift near ``edge`` with no eigenvalue close to it, and how many lie above."""
    for step in range(40):
        shift = edge + room * step / 40
        near = room / 1000
        above = eigenvalues_above(matrix, shift - near)
        if above == eigenvalues_above(matrix, shift + near):
            return shift, above
    return edge, eigenvalues_above(matrix, edge)


def interval_eigenvectors(matrix: np.ndarray, low: float, high: float, n: int, points: int = 8, steps: int = 60) -> np.ndarray:
    """Orthonormal eigenvectors of the ``n`` eigenvalues between ``low`` and ``high`` (Polizzi's FEAST).

    The integral of the resolvent around the interval projects vectors onto
    the space wanted. Quadrature on half a circle takes one complex solve for
    each point. The Rayleigh-Ritz method then extracts eigenvectors from that
    space, with which the next step begins.
    """
    size = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(points)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    space = np.random.default_rng(5).standard_normal((size, min(size, n + n // 2 + 4)))
    accuracy = 64 * np.finfo(float).eps * np.abs(matrix).sum(0).max()
    best, found = np.inf, None
    for _ in range(steps):
        projected = sum(w / 2 * (radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, space)).real for w, turn in zip(weights, turns, strict=True))
        basis, sizes, _ = np.linalg.svd(projected, full_matrices=False)
        basis = basis[:, sizes > 1e-14 * sizes[0]]
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ mixed
        inside = np.flatnonzero((values > low) & (values < high))
        if len(inside) == n:
            error = np.abs(matrix @ space[:, inside] - space[:, inside] * values[inside]).max()
            if error < best:
                best, found = error, space[:, inside]
            elif best <= accuracy:
                break  # it gets no better than rounding allows
    if found is None or best > 1e3 * accuracy:
        raise ArithmeticError(f"found no {n} eigenvalues between {low} and {high}")
    return found


def strongest_components(covariance: np.ndarray, most: int, at_once: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Inertia counts cut the spectrum into intervals of about ``at_once``
    eigenvalues, or one for a cluster that lies closer together, and tell how
    many each one must give. At most ``most`` components are returned, and
    none without variance.
    """
    top = float(np.abs(covariance).sum(0).max()) * 1.001
    if not top > 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    matrix = covariance / top
    least = _LEAST_VARIANCE
    wanted = min(most, eigenvalues_above(matrix, least))
    found, waiting = [], [(least, 1.0, eigenvalues_above(matrix, least), 0)]
    done = 0
    while waiting and done < wanted:  # from the top of the spectrum down
        low, high, above_low, above_high = waiting.pop()
        n = above_low - above_high
        if not n:
            continue
        if n > at_once and high - low > 1e-9 * high:
            middle = (low * high) ** 0.5 if high > 4 * low else (low + high) / 2
            middle, above = _clear_edge(matrix, middle, (high - middle) / 4)
            waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
            continue
        found.append(interval_eigenvectors(matrix, low, high, n))
        done += n
    if not found:
        return np.zeros(0), np.zeros((len(covariance), 0))
    basis, _ = np.linalg.qr(np.concatenate(found, axis=1))
    values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:wanted]
    return values[order] * top, basis @ mixed[:, order]


@dataclass
class Whitening:
    """What is learnt from the different vectors of one length."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float = 0.0

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        """One column for each component, with variance 1."""
        return (steps - self.sums / self.n) @ self.components / np.sqrt(self.variances)

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """The squared distance of each vector from the mean, times the square of ``n``; none where a bigint is too small."""
        if float((np.abs(steps * float(self.n) - self.sums) ** 2).sum(1).max(initial=0)) < 2**62:
            away = steps * self.n - self.sums
            return (away * away).sum(1).tolist()
        exact = [sum((x * self.n - s) ** 2 for x, s in zip(row, self.sums.tolist(), strict=True)) for row in steps.tolist()]
        return [value if value < 2**63 else None for value in exact]


def _matrices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of vectors in a batch: the length, its rows and their vectors."""
    vectors = batch.column(column)
    sizes = vectors.value_lengths().to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield int(size), rows, vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)


def _totals(fit: DataFrame, measure) -> dict[int, np.ndarray]:
    """The sum of ``measure(size, vectors)``, an array, over all vectors of each length; one row per task and array row is shuffled."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, vectors in _matrices(batch, 0):
                sums[size] = sums.get(size, 0) + measure(size, vectors)
        for size, values in sums.items():
            yield pa.RecordBatch.from_arrays([np.full(len(values), size), np.arange(len(values)), pa.array(values.tolist(), pa.list_(kind))], names=["size", "at", "parts"])

    kind = pa.from_numpy_dtype(measure(1, np.zeros((0, 1), np.int64)).dtype)
    parts = fit.mapInArrow(add, f"size bigint, at bigint, parts array<{'bigint' if kind == pa.int64() else 'double'}>")
    values = parts.select("size", "at", F.posexplode("parts").alias("to", "part")).groupBy("size", "at", "to").agg(F.sum("part").alias("part")).toPandas()
    return {int(size): rows.sort_values(["at", "to"])["part"].to_numpy().reshape(rows["at"].max() + 1, -1) for size, rows in values.groupby("size")}


def _covariances(fit: DataFrame, models: dict[int, Whitening], project: bool) -> dict[int, np.ndarray]:
    """The covariance of vectors, or of what they are whitened to, centred before multiplying."""

    def products(size: int, vectors: np.ndarray) -> np.ndarray:
        if size not in models:
            return np.zeros((1, 1))
        values = models[size].whiten(vectors) if project else vectors - models[size].sums / models[size].n
        return values.T @ values

    return {size: total / models[size].n for size, total in _totals(fit, products).items() if size in models}


def whiten_vectors(vectors: DataFrame, most: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: where the vector lies along it, in standard deviations.

    Entries are counted in whole steps (:data:`STEPS` to one), and the model is
    fitted on each different vector once, so copies don't weigh more. Columns:
    the id; ``component`` from 1 by falling variance, ``most`` at most; ``n``
    different vectors; ``deviation``, the squared distance from the mean times
    the square of ``n``, exact, null where a bigint can't hold it;
    ``whitened``; ``explained``, the component's share of the variance; and
    ``identity_error``, the largest difference between the covariance of the
    whitened vectors and the identity.

    Vectors that are null or hold nulls or numbers that aren't finite are left
    out. Vectors of each length have a model of their own. Directions without
    variance are no components, so a length with one different vector has no
    rows. Entries beyond 2^30 steps count as that. Repeated rows stay repeated;
    other columns are ignored.
    """
    usable = F.expr("vector is not null and forall(vector, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))")
    steps = F.transform("vector", lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(float(_FARTHEST))), F.lit(-float(_FARTHEST)))).cast("bigint") + OFFSET)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable & (F.size("vector") > 0)).select("id", steps.alias("steps"))
    fit = written(rows.select("steps").distinct(), "different-vectors")

    counts = dict(fit.groupBy(F.size("steps")).count().collect())
    sums = _totals(fit, lambda size, vectors: vectors.sum(0, keepdims=True))
    nothing = np.zeros(0)
    models = {size: Whitening(n, sums[size][0].astype(np.int64), nothing, np.zeros((size, 0)), 0.0) for size, n in counts.items()}
    for size, covariance in _covariances(fit, models, project=False).items():
        models[size].variances, models[size].components = strongest_components(covariance, most)
        models[size].trace = float(np.trace(covariance))
    models = {size: model for size, model in models.items() if len(model.variances)}
    for size, covariance in (_covariances(fit, models, project=True) if models else {}).items():
        models[size].identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())

    schema = StructType([rows.schema.fields[0], *StructType.fromDDL("component int, n bigint, deviation bigint, whitened double, explained double, identity_error double").fields])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, vectors in _matrices(batch, 1):
                if size in models:
                    model, k = models[size], len(models[size].variances)
                    each = pa.array(np.repeat(at, k))
                    columns = [
                        np.tile(np.arange(1, k + 1, dtype=np.int32), len(at)),
                        np.full(len(each), model.n),
                        pa.array(model.deviations(vectors), pa.int64()).take(pa.array(np.repeat(np.arange(len(at)), k))),
                        model.whiten(vectors).ravel(),
                        np.tile(model.variances / model.trace, len(at)),
                        np.full(len(each), model.identity_error),
                    ]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(each), *columns], names=schema.names)

    return rows.mapInArrow(whiten, schema).withColumnRenamed("id", id_col)
