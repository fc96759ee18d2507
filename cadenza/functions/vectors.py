"""Dense-vector arithmetic over ``array<double>`` columns.

Per-position sums, means and variances use MLlib's vector summarizer, a
single JVM aggregate per group that combines map-side before any shuffle
(far cheaper than one scalar aggregate per position).  Distances from every row to
a small, parameter-sized set of centres are computed in Arrow batches with
NumPy, which is the one place where a vectorised kernel beats expression
evaluation by orders of magnitude (k x d multiply-adds per row).
"""

from __future__ import annotations

import sys

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import types as T

from pyspark import cloudpickle

# The Arrow kernels below are shipped to executors by value, so the tasks
# need NumPy and pandas there but not a copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def array_literal(values: Sequence[float] | np.ndarray) -> Column:
    """A constant ``array<double>`` column (folded into one literal by Catalyst)."""
    return F.array(*[F.lit(float(v)) for v in np.asarray(values, dtype=float).ravel()])


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Squared Euclidean distance between two equally long arrays."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    """Euclidean distance between two equally long arrays."""
    return F.sqrt(squared_distance(a, b))


def _vec(col: str) -> Column:
    return array_to_vector(F.col(col))


def element_sums(col: str, dim: int | None = None) -> Column:
    """Aggregate: per-position sum of an array column (MLlib's vector summarizer)."""
    return vector_to_array(Summarizer.sum(_vec(col)))


def element_square_sums(col: str, dim: int | None = None) -> Column:
    """Aggregate: per-position sum of squares of an array column."""
    return F.transform(vector_to_array(Summarizer.normL2(_vec(col))), lambda x: x * x)


def element_means(col: str, dim: int | None = None) -> Column:
    """Aggregate: per-position mean of an array column."""
    return vector_to_array(Summarizer.mean(_vec(col)))


def element_variances(col: str, dim: int | None = None) -> Column:
    """Aggregate: per-position sample variance (divide by n - 1) of an array column."""
    return vector_to_array(Summarizer.variance(_vec(col)))


def is_finite_vector(col: str, dim: int) -> Column:
    """True when the array has ``dim`` non-null, non-NaN, finite values."""
    arr = F.col(col)
    return F.coalesce(
        (F.size(arr) == dim)
        & (F.size(F.array_compact(arr)) == dim)
        & (F.array_max(arr) < F.lit(float("inf")))
        & (F.array_min(arr) > F.lit(float("-inf"))),
        F.lit(False),
    )


def _pairwise_sq(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact squared distances, rows of ``x`` against rows of ``c``."""
    out = np.empty((x.shape[0], c.shape[0]), dtype=float)
    for j in range(c.shape[0]):
        diff = x - c[j]
        out[:, j] = np.einsum("ij,ij->i", diff, diff)
    return out


def pairwise_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Euclidean distances between rows of ``x`` and rows of ``c``.

    The differences are formed exactly, so a point equal to a centre gets
    distance 0.
    """
    return np.sqrt(_pairwise_sq(x, c))


def stack_vectors(series: pd.Series, dim: int | None = None) -> np.ndarray:
    """Turn a pandas Series of arrays into an (n, d) float matrix."""
    if len(series) == 0:
        return np.empty((0, dim or 0), dtype=float)
    return np.vstack(series.to_numpy()).astype(float, copy=False)


NEAREST_SCHEMA = T.StructType(
    [T.StructField("cluster_id", T.IntegerType()), T.StructField("distance", T.DoubleType())]
)


# Rows compared with the centres at once; a batch of wide rows is never copied whole.
ROWS_AT_ONCE = 1024


def nearest_rows(vectors: pd.Series, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of the nearest centre of every vector (ties to the first) and the distance."""
    pos, distance = np.empty(len(vectors), dtype=np.int64), np.empty(len(vectors))
    for start in range(0, len(vectors), ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        dist = pairwise_distances(stack_vectors(vectors.iloc[part], centers.shape[1]), centers)
        pos[part] = np.argmin(dist, axis=1)
        distance[part] = dist.min(axis=1)
    return pos, distance


def nearest_center(col: Column | str, centers: np.ndarray, center_ids: Sequence[int]) -> Column:
    """Struct ``(cluster_id, distance)`` of the nearest centre to each row.

    ``centers`` is a small (k, d) matrix shipped with the task; ties go to the
    centre listed first, so list centres in ascending id order.
    """
    centers = np.asarray(centers, dtype=float)
    ids = np.asarray(list(center_ids), dtype=np.int64)

    @F.pandas_udf(NEAREST_SCHEMA)
    def _nearest(vectors: pd.Series) -> pd.DataFrame:
        if len(vectors) == 0:
            return pd.DataFrame({"cluster_id": pd.Series([], dtype="int32"), "distance": pd.Series([], dtype=float)})
        pos, distance = nearest_rows(vectors, centers)
        return pd.DataFrame({"cluster_id": ids[pos].astype(np.int32), "distance": distance})

    return _nearest(F.col(col) if isinstance(col, str) else col)


def distance_to_own_center(col: Column | str, cluster: Column | str, centers: np.ndarray, center_ids: Sequence[int]) -> Column:
    """Distance from each row to the centre of its own cluster (null for an unknown id)."""
    centers = np.asarray(centers, dtype=float)
    index = {int(c): i for i, c in enumerate(center_ids)}

    @F.pandas_udf(T.DoubleType())
    def _dist(vectors: pd.Series, ids: pd.Series) -> pd.Series:
        if len(vectors) == 0:
            return pd.Series([], dtype=float)
        x = stack_vectors(vectors, centers.shape[1])
        pos = np.array([index.get(int(i), -1) for i in ids.to_numpy()], dtype=np.int64)
        diff = x - centers[np.maximum(pos, 0)]
        out = np.sqrt(np.einsum("ij,ij->i", diff, diff))
        out[pos < 0] = np.nan
        return pd.Series(out)

    v = F.col(col) if isinstance(col, str) else col
    c = F.col(cluster) if isinstance(cluster, str) else cluster
    return _dist(v, c)
