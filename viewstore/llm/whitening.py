"""Whiten embeddings: uncorrelated components of variance one.

Each task keeps the eigenpairs of its own vectors up to date, one vector after
the other.  The tasks' spectra are then merged, a few at a time.  A last pass
over all vectors (Rayleigh-Ritz) turns the merged basis until it is exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spectrum import Spectrum
from .staging import stage

# Steps per unit in which entries are rounded down.
STEPS = 256
# Eigenpairs that are carried along; with more dimensions, the last step takes several passes.
RANK = 256
# Entries from this size on are taken for damage, like NaN.
LARGEST = 2.0**31

_FAN_IN = 16
_ROWS_PER_TASK = 20_000
_PASSES = 100
_PARTS = "part long, state binary"


def whiten(vectors: DataFrame, components: int = 4, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The whitened components of each vector, in one row per vector and component.

    Entries are rounded down to whole steps of 1/256 first.  Mean and covariance
    are those of the distinct rounded vectors, so copies don't pull them.

    Returns the id, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (``n^2`` times the squared distance from the mean,
    exact), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error`` (how far the whitened covariance is from the identity).

    Vectors that are null or empty, or hold a null, NaN, infinite or huge entry,
    are left out; so are those that don't have the most common length.  Repeated
    rows stay.  Directions without variance are no components, so equal vectors,
    or a single one, give no rows.
    """
    rows = _rounded(vectors, id_column, vector_column)
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    dimensions = lengths["length"] if lengths else 0
    rows = rows.filter(F.size("x") == dimensions)
    fit = stage(rows.select("x").distinct(), "distinct-vectors")

    spectrum = _spectrum(fit, dimensions)
    n, sums = spectrum.count, spectrum.sums
    basis, variances, total = _refined(fit, spectrum, components)
    scale = np.sqrt(variances)
    if len(variances):
        moved, _ = _covariance_times(fit, sums / n, basis, n)
        error = float(np.abs(basis.T @ moved / np.outer(scale, scale) - np.eye(len(scale))).max())
    square_sums = sum(int(s) ** 2 for s in sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], dimensions)
            k = len(scale)
            whitened = (x - sums / n) @ basis / scale if k else np.zeros((len(x), 0))
            reach = float(np.abs(x).max(initial=0)) * (float(np.abs(sums).sum()) + float(np.abs(x).max(initial=0)) * dimensions)
            exact = x if reach < 2**62 else x.astype(object)
            squares, along = (exact * exact).sum(axis=1).astype(object), (exact @ sums.astype(exact.dtype)).astype(object)
            deviations = [Decimal(int(d)) for d in n * n * squares - 2 * n * along + square_sums]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * k, n)),
                    pa.array([d for d in deviations for _ in range(k)], pa.decimal128(38, 0)),
                    pa.array(whitened.ravel()),
                    pa.array(np.tile(variances / total if k else variances, len(x))),
                    pa.array(np.full(len(x) * k, error if k else 0.0)),
                ],
                [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        project,
        f"`{id_column}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double",
    )


def _rounded(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and rounded vectors ``x``, for all usable rows."""
    entry: Callable[[Column], Column] = lambda c: c.cast("double")
    sound = F.forall(vector_column, lambda c: c.isNotNull() & (F.abs(entry(c)) < LARGEST))
    return vectors.filter((F.size(vector_column) > 0) & sound).select(
        F.col(id_column).alias("id"),
        F.transform(vector_column, lambda c: F.floor(entry(c) * STEPS).cast("long")).alias("x"),
    )


def _matrix(x: pa.Array, dimensions: int) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _spectrum(fit: DataFrame, dimensions: int) -> Spectrum:
    """The eigenpairs of all vectors: by task first, then merged."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(dimensions)
        for batch in batches:
            for x in _matrix(batch["x"], dimensions):
                spectrum.add(x, RANK)
        yield _part(spectrum)

    def merge(one: Spectrum, other: Spectrum) -> Spectrum:
        one.merge(other, RANK)
        return one

    # The work per vector is high, so tasks are cut by rows, not by bytes.
    tasks = max(fit.sparkSession.sparkContext.defaultParallelism, -(-fit.count() // _ROWS_PER_TASK))
    parts = fit.repartition(tasks).mapInArrow(add_up, _PARTS)
    return _folded(parts, merge, Spectrum.empty(dimensions))


def _refined(fit: DataFrame, spectrum: Spectrum, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Basis and variances of the leading components, to double precision, and the total variance.

    Each pass multiplies the covariance with the basis and solves the small
    problem within it.  A basis of all dimensions is exact after one pass; a
    smaller one is multiplied again until the leading components stand still.
    """
    n, basis = spectrum.count, np.linalg.qr(spectrum.vectors)[0]
    if not basis.shape[1]:
        return basis, np.zeros(0), 0.0
    for _ in range(_PASSES):
        moved, total = _covariance_times(fit, spectrum.sums / n, basis, n)
        within = basis.T @ moved
        values, turn = np.linalg.eigh((within + within.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, moved = basis @ turn, moved @ turn
        wanted = slice(0, min(components, int((values > 1e-12 * total).sum())))
        apart = np.abs(moved[:, wanted] - basis[:, wanted] * values[wanted]).max(initial=0.0)
        if apart <= 1e-13 * len(basis) * values[0]:
            break
        basis = np.linalg.qr(moved)[0]
    basis = np.linalg.qr(basis[:, wanted])[0]
    # Of the two directions, the one whose largest entry is positive.
    basis = basis * np.sign(basis[np.abs(basis).argmax(axis=0), np.arange(basis.shape[1])])
    return basis, values[wanted], total


def _covariance_times(fit: DataFrame, mean: np.ndarray, basis: np.ndarray, n: int) -> tuple[np.ndarray, float]:
    """The covariance matrix times ``basis``, and its trace, without forming the matrix."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, squares = np.zeros(basis.shape), 0.0
        for batch in batches:
            centred = _matrix(batch["x"], len(mean)) - mean
            product += centred.T @ (centred @ basis)
            squares += float(np.einsum("ij,ij->", centred, centred))
        yield _part((product, squares))

    add = lambda one, other: (one[0] + other[0], one[1] + other[1])
    product, squares = _folded(fit.mapInArrow(multiply, _PARTS), add, (np.zeros(basis.shape), 0.0))
    return product / n, squares / n


def _part(state: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "state": [pickle.dumps(state)]})


def _folded[State](parts: DataFrame, combine: Callable[[State, State], State], start: State) -> State:
    """All tasks' states in one, combined on the cluster until few enough remain for the driver."""

    def fold(group: pd.DataFrame) -> pd.DataFrame:
        states = [pickle.loads(state) for state in group.sort_values("part")["state"]]
        whole = states[0]
        for state in states[1:]:
            whole = combine(whole, state)
        return pd.DataFrame({"part": [group["part"].min() // _FAN_IN], "state": [pickle.dumps(whole)]})

    parts = stage(parts, "parts")
    while parts.count() > _FAN_IN:
        parts = stage(parts.groupBy(F.floor(F.col("part") / _FAN_IN)).applyInPandas(fold, _PARTS), "parts")
    for row in parts.orderBy("part").collect():
        start = combine(start, pickle.loads(row["state"]))
    return start
