"""Whitening of embeddings with a covariance over distinct vectors.

Vectors are put on a grid of whole numbers, so that equal ones can be grouped.  Every distinct vector
enters the covariance once, with its number of copies or one as its weight.  Each task adds up the
products of its centred vectors in one matrix product, and the matrices of all tasks are summed on Spark;
only the sum, whose size depends on the vectors' length and not on their number, reaches the driver.
Each distinct vector is whitened once, and the rows get the result by joining on the vector's digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycatalog.llm.common import join_counted
from skycatalog.session import checkpointed

GRID = 256
COMPONENTS = 4
RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def grid_vector(vector: str = "embedding") -> Column:
    """floor(GRID * entry) of each entry; NULL for a vector that is NULL or holds NULL, NaN or infinity."""
    whole = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(whole, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


@dataclass
class Axes:
    """What whitening needs to know about the fitted vectors."""

    n: int  # total weight
    sums: np.ndarray  # weighted sum of each dimension, exact
    directions: np.ndarray  # one column per component, scaled to give variance 1; NaN where there is no variance
    explained: list[float]


def whiten(table: DataFrame, vector: str = "embedding", weight: str = "one", components: int = COMPONENTS) -> DataFrame:
    """One row per remaining row and component: the table's other columns, and those of RESULT.

    `weight` is `one`, so that every distinct vector counts alike, or `copies`.  Rows whose vector is NULL,
    empty or holds NULL, NaN or infinity are left out, and so are vectors of another length than the most
    frequent one (the longer on a tie).  Repeated rows each get their answer.  A component without variance
    has NULL in `whitened`.  An empty table gives an empty result.  Columns named like the results are replaced.
    """
    new = [part.split()[0] for part in RESULT.split(", ")]
    keep = [c for c in table.columns if c not in (*new, vector, "_x", "_key", "_copies")]
    rows = table.select(*keep, grid_vector(vector).alias("_x")).where(F.size("_x") > 0)
    distinct = checkpointed(rows.groupBy("_x").agg(F.count(F.lit(1)).alias("_copies")))
    lengths = distinct.groupBy(F.size("_x").alias("d")).agg(F.sum("_copies").alias("copies"))
    usual = lengths.orderBy(F.desc("copies"), F.desc("d")).first()
    if usual is None:
        return table.sparkSession.createDataFrame([], table.select(*keep).schema).select(
            *keep, *[F.lit(None).cast(part.split()[1]).alias(part.split()[0]) for part in RESULT.split(", ")])
    weights = F.col("_copies") if weight == "copies" else F.lit(1).cast("long")
    fit = distinct.where(F.size("_x") == usual.d).select("_x", "_copies", weights.alias("_w"))
    axes = _fit(fit, usual.d, components)
    key = F.unhex(F.sha2(F.col("_x").cast("string"), 256)).alias("_key")
    answers = checkpointed(fit.select(key, "_x", "_copies", "_w").mapInArrow(
        _project(axes), "_key binary, _copies long, _w long, deviation decimal(38,0), _z array<double>"))
    error = _identity_error(answers, axes)
    found = join_counted(rows.select(*keep, key), answers.select("_key", "_copies", "deviation", "_z"), "_key", "_copies",
                         total=usual.copies)
    shares = F.array(*[F.lit(e) for e in axes.explained])
    return (found.select(*keep, "deviation", F.posexplode("_z").alias("_i", "_whitened"))
            .select(*keep, (F.col("_i") + 1).alias("component"), F.lit(axes.n).cast("long").alias("n"), "deviation",
                    F.when(~F.isnan("_whitened"), F.col("_whitened")).alias("whitened"),
                    F.get(shares, F.col("_i")).alias("explained"), F.lit(error).alias("identity_error")))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix with one row per vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(table: DataFrame, column: str, d: int) -> tuple[int, np.ndarray]:
    """Total weight and the exact weighted sum of each dimension of whole-numbered vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, w = _matrix(batch.column(0)), batch.column(1).to_numpy()
            total = (x * w[:, None]).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(-1, d), pa.int32()), pa.array([int(w.sum()), *total.tolist()], pa.int64())], ["i", "s"])

    parts = table.select(column, "_w").mapInArrow(add, "i int, s long").groupBy("i").agg(F.sum("s").alias("s")).collect()
    by_index = {r.i: r.s for r in parts}
    return by_index[-1], np.array([by_index[i] for i in range(d)])


def _covariance(table: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Weighted covariance of the vectors around `mean`, divided by n."""
    d = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            centred = _matrix(batch.column(0)) - mean
            total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(d), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "row"])

    parts = table.select(column, "_w").mapInArrow(multiply, "i int, row array<double>")
    cells = parts.select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    covariance = np.zeros((d, d))
    covariance[cells["i"], cells["j"]] = cells["v"]
    return covariance / n


def _fit(fit: DataFrame, d: int, components: int) -> Axes:
    n, sums = _sums(fit, "_x", d)
    covariance = _covariance(fit, "_x", sums / n, n)
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    real = values > d * np.finfo(float).eps * trace
    scaled = vectors / np.sqrt(np.where(real, values, np.nan))
    return Axes(n, sums, scaled, [float(v / trace) if ok else 0.0 for v, ok in zip(values, real)])


def _project(axes: Axes):
    """Adds each vector's whitened components and its exact squared distance from the mean, times n squared."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("_x"))
            away = axes.n * x.astype(float) - axes.sums
            exact = np.int64 if (away * away).sum(axis=1).max(initial=0) < 2.0 ** 62 else object
            off = axes.n * x.astype(exact) - axes.sums.astype(exact)
            squares = (off * off).sum(axis=1)
            deviation = pa.array(squares if exact is np.int64 else map(Decimal, squares)).cast(pa.decimal128(38, 0))
            z = (x - axes.sums / axes.n) @ axes.directions
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), batch.column("_copies"), batch.column("_w"), deviation,
                 pa.array(list(z), pa.list_(pa.float64()))], ["_key", "_copies", "_w", "deviation", "_z"])

    return project


def _identity_error(answers: DataFrame, axes: Axes) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity; 0 without any variance."""
    real = [i for i in range(axes.directions.shape[1]) if not np.isnan(axes.directions[0, i])]
    if not real:
        return 0.0
    whitened = answers.select(F.array(*[F.get("_z", F.lit(i)) for i in real]).alias("_z"), "_w")
    mean = whitened.agg(*[F.sum(F.get("_z", F.lit(i)) * F.col("_w")) / axes.n for i in range(len(real))]).first()
    return float(np.abs(_covariance(whitened, "_z", np.array(mean), axes.n) - np.eye(len(real))).max())
