"""Whiten embeddings: project them on the main components, each with variance one.

The covariance is summed up in the tasks that hold the vectors. Its size follows
the number of dimensions only, so the driver can split it into components: by
spectral divide and conquer. The polar factor of the shifted covariance (found by
the dynamically weighted Halley iteration, QDWH) gives the projectors on the
subspaces above and below the shift, and each half is split in turn until single
directions are left. The result is broadcast to all vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchguard.sources.tables import table_path

EPSILON = np.finfo(float).eps
COMPONENTS = 32


# ---- components of a symmetric matrix ----------------------------------------------

def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, with eigenvalues 1 and -1."""
    x, low = a / np.linalg.norm(a), EPSILON
    eye = np.eye(len(a))
    while True:
        # Weights that lift the smallest singular value (``low`` at least) the most.
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        low = min(1.0, low * (wa + wb * square) / (1 + wc * square))
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, eye]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:len(a)] @ q[len(a):].T
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        if moved < EPSILON ** (1 / 3) and 1 - low < 10 * EPSILON:
            return x


def split(a: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray]:
    """Bases of the invariant subspaces with eigenvalues above and below ``shift``."""
    projector = (polar_factor(a - shift * np.eye(len(a))) + np.eye(len(a))) / 2
    above = int(round(np.trace(projector)))
    start = np.random.default_rng(0).standard_normal((len(a), above))
    for _ in range(2):
        start, _ = np.linalg.qr(projector @ start)
    basis, _ = np.linalg.qr(start, mode="complete")
    return basis[:, :above], basis[:, above:]


def components(a: np.ndarray, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (as columns) of a symmetric matrix, in no order."""
    scale = np.linalg.norm(a) if scale is None else scale
    diagonal = np.diag(a)
    if np.linalg.norm(a - np.diag(diagonal)) <= EPSILON * scale:
        return diagonal, np.eye(len(a))
    # The median halves the work. The mean always lies between two eigenvalues; a
    # shift that meets an eigenvalue leaves the halves coupled and is moved.
    spread = np.linalg.norm(a - diagonal.mean() * np.eye(len(a))) / len(a)
    best = None
    for shift in (np.median(diagonal), diagonal.mean(), *(diagonal.mean() + spread * np.array([.1, -.1, .03, -.03]))):
        if np.linalg.norm(a - shift * np.eye(len(a))) == 0:
            continue
        high, low = split(a, shift)
        if high.shape[1] and low.shape[1]:
            coupling = np.linalg.norm(low.T @ a @ high)
            if best is None or coupling < best[0]:
                best = coupling, high, low
            if coupling <= 10 * len(a) * EPSILON * scale:
                break
    if best is None:  # equal to a multiple of the identity within rounding
        return diagonal, np.eye(len(a))
    parts = []
    for basis in best[1:]:
        block = basis.T @ a @ basis
        values, vectors = components((block + block.T) / 2, scale)
        parts.append((values, basis @ vectors))
    return np.concatenate([p[0] for p in parts]), np.hstack([p[1] for p in parts])


# ---- moments of distributed vectors --------------------------------------------------

def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of an Arrow batch as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def moments(vectors: DataFrame, column: str, centre: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, and sums of their differences from ``centre`` and of the
    products of these differences."""
    size = len(centre) + 1

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = np.hstack([np.ones((batch.num_rows, 1)), matrix(batch.column(0)) - centre])
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"line": list(range(size)), "cells": list(total)})

    def total(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": part["line"][:1], "cells": [np.sum(np.stack(part["cells"]), axis=0)]})

    schema = "line long, cells array<double>"
    lines = vectors.select(column).mapInArrow(partial, schema).groupBy("line").applyInPandas(total, schema)
    sums = np.zeros((size, size))
    for line in lines.toLocalIterator():
        sums[line.line] = line.cells
    return int(sums[0, 0]), sums[0, 1:], sums[1:, 1:]


@dataclass(frozen=True)
class Whitening:
    """Fitted whitening: subtract ``centre`` and ``offset``, then apply ``weights``.

    ``explained`` holds each component's share of the variance. Components without
    variance have no weights; ``defined`` says which have.
    """
    count: int
    centre: np.ndarray
    offset: np.ndarray
    weights: np.ndarray
    explained: np.ndarray
    defined: np.ndarray


def usable(column: str) -> F.Column:
    """Whether a vector is there, has entries, and all of them are finite numbers."""
    infinite = F.lit(float("inf"))
    bad = F.exists(column, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == infinite))
    return F.coalesce((F.size(column) > 0) & ~bad, F.lit(False))


def usual_length(vectors: DataFrame, column: str) -> int:
    """The most common number of dimensions (the largest on a tie), 0 without vectors."""
    lengths = vectors.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), F.desc("d"))
    return (lengths.first() or [0])[0]


def fit(vectors: DataFrame, column: str, most: int = COMPONENTS) -> Whitening:
    """Fit a whitening to usable vectors of one length.

    The first pass finds the mean. The second multiplies differences from it, so
    that no digits are lost on large means; the mean is rounded to single
    precision there, which keeps differences of whole numbers exact.
    """
    d = vectors.select(F.size(column)).first()[0]
    n, sums, _ = moments(vectors, column, np.zeros(d))
    centre = (sums / n).astype(np.float32).astype(float)
    _, sums, products = moments(vectors, column, centre)
    offset = sums / n
    covariance = products / n - np.outer(offset, offset)
    values, axes = components((covariance + covariance.T) / 2)
    order = np.argsort(-values, kind="stable")[:most]
    values, axes, variance = values[order], axes[:, order], np.trace(covariance)
    defined = values > d * EPSILON * max(values.max(), 0)
    weights = np.where(defined, axes / np.sqrt(np.where(defined, values, 1)), 0)
    return Whitening(n, centre, offset, weights, values / variance if variance > 0 else values * 0, defined)


def whiten(vectors: DataFrame, column: str, model: Whitening, output: str = "whitened") -> DataFrame:
    """Add the whitened vector; NULL stands for components without variance."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*vectors.schema.fields, T.StructField(output, T.ArrayType(T.DoubleType()))])
    at = vectors.columns.index(column)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            if batch.num_rows:
                values = ((matrix(batch.column(at)) - m.centre) - m.offset) @ m.weights
                flat = pa.array(values.ravel(), mask=np.tile(~m.defined, batch.num_rows))
                ends = np.arange(0, values.size + 1, len(m.defined), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(ends, flat)], names=[*batch.schema.names, output])

    return vectors.mapInArrow(apply, schema)


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    k = int(model.defined.sum())
    if not k:
        return None
    defined = F.filter("_white", lambda v: v.isNotNull())
    white = whiten(vectors.select(column), column, model, "_white").select(defined.alias("_white"))
    n, sums, products = moments(white, "_white", np.zeros(k))
    return float(np.abs(products / n - np.outer(sums / n, sums / n) - np.eye(k)).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of all embeddings, one row per vector and component.

    Entries become whole numbers first, so that the fit does not depend on the order
    of the sums. Vectors that are missing, empty, hold a missing or non-finite
    entry, or have another length than most are left out. ``deviation`` is NULL
    where it would exceed a long.
    """
    table = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = table.filter(usable("embedding")).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000).alias("x"))
    vectors = vectors.filter(F.size("x") == usual_length(vectors, "x"))
    out = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")
    if vectors.isEmpty():
        return spark.createDataFrame([], out)
    model = fit(vectors, "x")
    sums = [int(s) for s in np.rint((model.centre + model.offset) * model.count)]
    n = F.lit(model.count).cast("long")

    def square(x: F.Column, s: F.Column) -> F.Column:
        away = F.try_subtract(F.try_multiply(n, x), s)
        return F.try_multiply(away, away)

    deviation = F.aggregate(F.zip_with("x", F.lit(sums), square), F.lit(0).cast("long"), F.try_add)
    # The deviation comes before the components are spread over rows, or each row repeats it.
    white = whiten(vectors, "x", model).select("vec_id", deviation.alias("deviation"), "whitened") \
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return white.select(
        "vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(F.lit(model.explained.tolist()), F.col("place")).alias("explained"),
        F.lit(identity_error(vectors, "x", model)).cast("double").alias("identity_error"))
