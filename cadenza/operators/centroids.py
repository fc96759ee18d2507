"""Centres, nearest-centre assignment and additive cluster summaries.

Centres are small (k x d, set by parameters) and travel with each task; the
points never leave the executors.  A cluster summary is ``(n, sum, sumsq)``,
which adds across batches and merges, and whose ``sum / n`` is the centroid.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.hashing import seeded_hash
from cadenza.functions.vectors import element_means, element_square_sums, element_sums, nearest_center

SEED = 42


@dataclass
class Centers:
    """A small set of centres: ids in ascending order and a (k, d) matrix."""

    ids: list[int]
    matrix: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)


@dataclass
class Summary:
    """Additive summary of one cluster; a seed has a position but no count."""

    cluster_id: int
    n: int
    sum: np.ndarray
    sumsq: np.ndarray
    position: np.ndarray | None = field(default=None)

    @property
    def centroid(self) -> np.ndarray:
        if self.n > 0:
            return self.sum / self.n
        return self.position

    def add(self, other: "Summary") -> None:
        self.n += other.n
        self.sum = self.sum + other.sum
        self.sumsq = self.sumsq + other.sumsq


def first_batch(vectors: DataFrame, batch_rows: int = 1000) -> DataFrame:
    """The ``batch_rows`` points with the smallest track ids.

    Only ids are sorted; the vectors are read for the chosen ones.
    """
    first = vectors.select("track_id").orderBy("track_id").limit(batch_rows)
    return vectors.join(F.broadcast(first), "track_id", "left_semi")


def hash_seeds(points: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """The ``k`` points with the smallest seeded hash of their id, ties to smaller id,
    numbered ``cluster_id`` 0.. in that order (a global top-k, never a full sort)."""
    ranked = points.withColumn("_h", seeded_hash(seed, "track_id")).orderBy("_h", "track_id").limit(k)
    rows = ranked.select("track_id", "features", "_h").collect()
    spark = points.sparkSession
    data = [(i, int(r.track_id), [float(v) for v in r.features]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "cluster_id int, track_id bigint, centroid array<double>")


def seed_centroids(vectors: DataFrame, k: int = 16, batch_rows: int = 1000, seed: int = SEED) -> DataFrame:
    """Seeds from the first batch: (cluster_id, track_id, centroid)."""
    return hash_seeds(first_batch(vectors, batch_rows), k, seed)


def centers_from_rows(seeds: DataFrame, id_col: str = "cluster_id", vec_col: str = "centroid") -> Centers:
    """Collect a small centre table into :class:`Centers` (ascending id)."""
    rows = sorted(seeds.select(id_col, vec_col).collect(), key=lambda r: r[0])
    if not rows:
        return Centers([], np.empty((0, 0)))
    return Centers([int(r[0]) for r in rows], np.array([list(r[1]) for r in rows], dtype=float))


def assign_nearest(points: DataFrame, centers: Centers) -> DataFrame:
    """Points with ``cluster_id`` of the nearest centre (ties to the lower id) and ``distance``."""
    near = nearest_center("features", centers.matrix, centers.ids)
    return (
        points.withColumn("_near", near)
        .withColumn("cluster_id", F.col("_near.cluster_id"))
        .withColumn("distance", F.col("_near.distance"))
        .drop("_near")
    )


def flag_outliers(assigned: DataFrame, threshold: float) -> DataFrame:
    """``is_outlier`` is true when the nearest distance is strictly above the threshold."""
    return assigned.withColumn("is_outlier", F.col("distance") > F.lit(float(threshold)))


def cluster_summaries(assigned: DataFrame, dim: int) -> DataFrame:
    """(cluster_id, n, sum, sumsq) per cluster with members."""
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        element_sums("features", dim).alias("sum"),
        element_square_sums("features", dim).alias("sumsq"),
    )


def collect_summaries(summaries: DataFrame) -> list[Summary]:
    """Bring a per-cluster summary table (at most a few dozen rows) to the driver."""
    out = []
    for r in summaries.collect():
        out.append(Summary(int(r.cluster_id), int(r.n), np.asarray(r["sum"], float), np.asarray(r["sumsq"], float)))
    return sorted(out, key=lambda s: s.cluster_id)


def cluster_members(assigned: DataFrame, dim: int) -> DataFrame:
    """Size, centroid and ascending member ids of each cluster.

    The id array of a cluster is as large as the cluster; the membership
    table ``(track_id, cluster_id)`` is the scalable form of the same facts.
    """
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        element_means("features", dim).alias("centroid"),
        F.sort_array(F.collect_list("track_id")).alias("track_ids"),
    )


def scatter_table(assigned: DataFrame) -> DataFrame:
    """Rows behind a 2-D scatter chart: one ``point`` per member, one ``centroid`` per cluster,
    with x and y the first two vector components."""
    x, y = F.col("features")[0], F.col("features")[1]
    points = assigned.select(
        F.lit("point").alias("kind"), "track_id", "cluster_id", x.alias("x"), y.alias("y")
    )
    cents = assigned.groupBy("cluster_id").agg(F.avg(x).alias("x"), F.avg(y).alias("y")).select(
        F.lit("centroid").alias("kind"), F.lit(None).cast("bigint").alias("track_id"), "cluster_id", "x", "y"
    )
    return points.unionByName(cents)
