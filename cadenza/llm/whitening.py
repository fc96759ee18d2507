"""Whitening of embedding vectors by shifted CholeskyQR.

The principal components of ``n`` centred vectors follow from the triangular
factor R of their QR factorisation: ``R = U S W'`` gives the components W and
the eigenvalues ``S**2 / n`` without squaring the condition number, as forming
the covariance and taking its eigenvectors would.

R comes from three passes over the stored vectors.  Each pass sums one Gram
matrix per task, takes its Cholesky factor on Spark's driver (a d x d matrix)
and composes it with the factors before; the next pass solves each centred row
against the composed factor.  The first Gram matrix is shifted by a multiple of
its norm, so that nearly dependent dimensions cannot break the factorisation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import free_name
from cadenza.session import stored

PASSES = 3
# Components whose deviation is below this share of the largest one are rounding errors.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` different vectors with per-dimension sums ``sums``."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one unit vector per row, by falling eigenvalue
    eigenvalues: np.ndarray
    total: float
    identity_error: float


def whole_vectors(vectors: DataFrame, vector_col: str, scale: int, offset: int) -> DataFrame:
    """``vectors`` with ``x``: every entry as ``floor(scale * entry) + offset``.

    Rows whose vector is null, empty or has a null or non-finite entry go.  So
    do those of another length than most rows have, as they lie in no common
    space with them.
    """
    x = free_name(vectors, "x")
    entry = F.col(vector_col)
    finite = F.forall(entry, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) != float("inf")))
    usable = vectors.where(entry.isNotNull() & (F.size(entry) > 0) & finite)
    lengths = usable.groupBy(F.size(entry).alias("size")).count().orderBy(F.desc("count"), "size").first()
    same = usable.where(F.size(entry) == F.lit(lengths["size"] if lengths else 0))
    return same.withColumn(x, F.transform(entry, lambda v: F.floor(v.cast("double") * scale) + offset))


def _matrix(column: pa.Array) -> np.ndarray:
    """One row per vector of an Arrow list column without nulls."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _summed(rows: DataFrame, add: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``add(rows)``, a ``width x width`` matrix, over all rows.

    Every task sends one matrix; Spark adds them up row by row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                total += add(_matrix(batch.column(0)))
        columns = [pa.array(range(width), pa.int32()), *(pa.array(total[:, i]) for i in range(width))]
        yield pa.RecordBatch.from_arrays(columns, ["line", *(f"c{i}" for i in range(width))])

    parts = rows.mapInArrow(run, ", ".join(["line int", *(f"c{i} double" for i in range(width))]))
    lines = parts.groupBy("line").agg(*(F.sum(f"c{i}").alias(f"c{i}") for i in range(width))).collect()
    out = np.zeros((width, width))
    for line in lines:
        out[line["line"]] = line[1:]
    return out


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``; the difference is exact before the one division."""
    return (n * x - sums) / n


def fit_whitening(spark: SparkSession, x: DataFrame, components: int) -> Whitening | None:
    """Fit on the different vectors of ``x``, a single column of long arrays.

    Returns None for an empty table.  Dimensions that others determine have no
    component of their own, so there may be fewer than asked for.
    """
    column = x.columns[0]
    fit = stored(spark, x.distinct(), "whitening-vectors")
    size = fit.select(F.size(column).alias("size")).first()
    if size is None:
        return None
    width = size["size"]
    n, *sums = fit.agg(F.count(F.lit(1)), *(F.sum(F.col(column)[i]) for i in range(width))).first()
    sums = np.array(sums, np.int64)

    factor = np.eye(width)
    for step in range(PASSES):
        inverse = np.linalg.inv(factor)

        def gram(rows: np.ndarray, inverse: np.ndarray = inverse) -> np.ndarray:
            q = _centred(rows, n, sums) @ inverse
            return q.T @ q

        g = _summed(fit, gram, width)
        if step == 0:
            total = float(np.trace(g)) / n
            if total == 0.0:
                return Whitening(n, sums, np.zeros((0, width)), np.zeros(0), 0.0, 0.0)
            shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps * np.linalg.norm(g, 2)
            # A shift larger than the smallest deviation that counts would hide it.
            g += np.eye(width) * min(shift, 1e-10 * np.trace(g))
        else:
            g += np.eye(width) * np.finfo(float).eps * width
        factor = np.linalg.cholesky(g).T @ factor

    _, deviations, lines = np.linalg.svd(factor)
    rank = int((deviations > RANK_TOLERANCE * deviations[0]).sum())
    kept = min(components, rank)
    found, eigenvalues = lines[:kept], deviations[:kept] ** 2 / n
    scaled = found.T / np.sqrt(eigenvalues)

    def spread(rows: np.ndarray) -> np.ndarray:
        white = _centred(rows, n, sums) @ scaled
        return white.T @ white

    error = float(np.abs(_summed(fit, spread, kept) / n - np.eye(kept)).max())
    return Whitening(n, sums, found, eigenvalues, total, error)


def whiten(spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Every usable vector's whitened coordinates, one row per component.

    Entries are rounded down to steps of ``1 / scale`` first (see
    :func:`whole_vectors`), which makes sums exact and lets equal vectors count
    once in the fit.  Returns the id, ``component`` (from 1, by falling
    eigenvalue), ``n`` (vectors fitted on), ``deviation`` (squared distance from
    the mean times ``n`` squared; null if it passes 63 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity).

    Components without variance are left out: where all vectors are equal, or
    the table has none, there are no rows.  Rows that repeat an id all come
    back.
    """
    rows = whole_vectors(vectors.select(id_col, vector_col), vector_col, scale, offset)
    x = rows.columns[-1]
    rows = rows.select(F.col(id_col).alias("id"), F.col(x).alias("x"))
    schema = f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(spark, rows.select("x"), components)
    if model is None or not len(model.components):
        return spark.createDataFrame([], schema)
    sent = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        k = len(m.components)
        scaled = m.components.T / np.sqrt(m.eigenvalues)
        for batch in batches:
            if not batch.num_rows:
                continue
            data = _matrix(batch.column(1))
            gaps = m.n * data - m.sums
            fits = (gaps.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = np.where(fits, (gaps * gaps).sum(axis=1), 0)
            white = gaps / m.n @ scaled
            again = np.repeat(np.arange(len(data)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(again)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(data))),
                    pa.array(np.full(len(again), m.n)),
                    pa.array(deviation[again], mask=~fits[again]),
                    pa.array(white.ravel()),
                    pa.array(np.tile(m.eigenvalues / m.total, len(data))),
                    pa.array(np.full(len(again), m.identity_error)),
                ],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(run, schema)
