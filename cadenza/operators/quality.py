"""Cluster quality: centroids, radius, density, diameter and silhouette.

Linear measures (centroid, radius, density, diameter bounds) are plain
aggregations and joins.  The exact diameter and the exact silhouette need
every pairwise distance; they are computed block against block (see
:mod:`cadenza.operators.blocks`), and each task reduces its distance matrices in
NumPy to per-anchor, per-cluster sums (or a per-cluster maximum) before anything
is shuffled.  No pair is ever materialised as a row.  The sampled silhouette
uses the same kernel with a bounded, hash-chosen anchor set, which makes it
linear in the points.
"""

from __future__ import annotations

import sys

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

# The Arrow kernels below are shipped to executors by value, so the tasks
# need NumPy and pandas there but not a copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from cadenza.functions.hashing import seeded_hash
from cadenza.functions.vectors import element_means, element_sums, euclidean_distance
from cadenza.operators.blocks import BLOCK_ROWS, Block, Blocks, meet


def centroids(points: DataFrame, cluster: str, dim: int) -> DataFrame:
    """(cluster, n, centroid) per cluster."""
    return points.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("n"), element_means("features", dim).alias("centroid")
    )


def with_centroid_distance(points: DataFrame, cents: DataFrame, cluster: str) -> DataFrame:
    """Points plus ``dist`` to their own cluster's centroid.

    The centroids go to every task, so a large cluster never meets in one.
    """
    return points.join(F.broadcast(cents), cluster).withColumn("dist", euclidean_distance("features", "centroid"))


def radius(points: DataFrame, cluster: str, dim: int) -> DataFrame:
    """(cluster, n, radius): largest member distance to the centroid; 0 for one member."""
    cents = centroids(points, cluster, dim)
    return (
        with_centroid_distance(points, cents, cluster)
        .groupBy(cluster)
        .agg(F.count(F.lit(1)).alias("n"), F.max("dist").alias("radius"))
    )


def density_column(n: str = "n", r: str = "radius"):
    """``n / (pi * radius^2)`` whatever the dimension; null when the radius is 0."""
    return F.when(F.col(r) > 0, F.col(n) / (F.lit(math.pi) * F.col(r) * F.col(r)))


def density(points: DataFrame, cluster: str, dim: int) -> DataFrame:
    """(cluster, n, radius, density)."""
    return radius(points, cluster, dim).withColumn("density", density_column())


def _block_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    sq = (x * x).sum(axis=1)[:, None] - 2.0 * (x @ y.T) + (y * y).sum(axis=1)[None, :]
    return np.sqrt(np.maximum(sq, 0.0))


def _distance_sums(clusters: list[tuple[int, int]]):
    """Folds blocks into each anchor's sum of distances to every ``(labeling, cluster)``."""
    index = np.array(clusters, dtype=np.int64)

    def fold(state, anchors, others):
        dist = _block_distances(anchors["features"], others["features"])
        member = (others["labels"][:, index[:, 0]] == index[:, 1]).astype(float)
        sums = dist @ member
        return anchors["track_id"], sums if state is None else state[1] + sums

    def finish(state):
        return pd.DataFrame({"track_id": state[0], "sums": list(state[1])})

    return fold, finish


def _scores(clusters: list[tuple[int, int]], sizes: list[int], labelings: int):
    index, counts = np.array(clusters, dtype=np.int64), np.array(sizes, dtype=float)

    @F.pandas_udf("array<double>")
    def score(sums: pd.Series, labels: pd.Series) -> pd.Series:
        if len(sums) == 0:
            return pd.Series([], dtype=object)
        total, own = np.vstack(sums.to_numpy()), np.vstack(labels.to_numpy())
        out = np.empty((len(total), labelings))
        for i in range(labelings):
            at = index[:, 0] == i
            is_own = own[:, [i]] == index[at, 1]
            n = is_own @ counts[at]
            a = np.where(is_own, total[:, at], 0.0).sum(axis=1) / np.maximum(n - 1, 1)
            b = np.where(is_own, np.inf, total[:, at] / counts[at]).min(axis=1)
            most = np.maximum(a, b)
            scored = np.where((n <= 1) | (most == 0), 0.0, (b - a) / np.where(most == 0, 1.0, most)) if at.sum() > 1 else np.nan
            out[:, i] = scored
        return pd.Series(list(out))

    return score


def silhouette_samples(
    anchors: DataFrame, points: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Per anchor and labeling: the silhouette score against all ``points``.

    Both inputs have ``track_id``, ``features`` and ``labels`` (array<int>,
    one cluster id per labeling).  Score = (b - a) / max(a, b) with a the mean
    distance to the rest of the own cluster and b the smallest mean distance
    to another cluster; 0 for a singleton or when a = b = 0; null when the
    labeling has a single cluster.
    """
    sizes = points.select(F.posexplode("labels").alias("labeling", "cluster")).groupBy("labeling", "cluster").count().orderBy("labeling", "cluster").collect()
    if not sizes:
        return points.sparkSession.createDataFrame([], "track_id bigint, labeling int, score double")
    clusters = [(r["labeling"], r["cluster"]) for r in sizes]
    packed = Blocks(points.select("track_id", "features", "labels"), block_rows)
    own = packed if anchors is points else Blocks(anchors.select("track_id", "features", "labels"), block_rows)
    sums = meet(own, packed, *_distance_sums(clusters), "track_id long, sums array<double>")
    sums = sums.groupBy("track_id").agg(element_sums("sums").alias("sums")).join(anchors.select("track_id", "labels"), "track_id")
    score = _scores(clusters, [r["count"] for r in sizes], clusters[-1][0] + 1)
    scored = sums.select("track_id", F.posexplode(score("sums", "labels")).alias("labeling", "score"))
    return scored.withColumn("score", F.when(~F.isnan("score"), F.col("score")))


def silhouette(points: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact mean silhouette per labeling: (labeling, n_points, silhouette)."""
    scores = silhouette_samples(points, points, block_rows)
    return scores.groupBy("labeling").agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("score").alias("silhouette")
    )


def silhouette_sampled(
    points: DataFrame, n_anchors: int = 4000, seed: int = 42, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Mean silhouette estimated from at most ``n_anchors`` hash-chosen anchors.

    Anchors are the points with the smallest seeded id hash, so the estimate
    does not depend on partitioning or row order; with at most ``n_anchors``
    points every point is an anchor and the result is exact.  The cost is
    ``n_anchors x points`` distances, linear in the points.
    """
    anchors = (
        points.withColumn("_h", seeded_hash(seed, "track_id"))
        .orderBy("_h", "track_id")
        .limit(n_anchors)
        .drop("_h")
    )
    scores = silhouette_samples(anchors, points, block_rows)
    n_points = points.count()
    est = scores.where(F.col("labeling") == 0).agg(F.avg("score").alias("silhouette")).first()
    return points.sparkSession.createDataFrame(
        [(n_points, None if est is None else est["silhouette"])], "n_points bigint, silhouette double"
    )


def _widest(state: dict | None, left: Block, right: Block) -> dict:
    """The largest distance so far within each cluster."""
    state = {} if state is None else state
    lc, rc = left["cluster"], right["cluster"]
    for c in np.intersect1d(lc, rc).tolist():
        x, y = left["features"][lc == c], right["features"][rc == c]
        dist = _block_distances(x, y)
        # The expanded square leaves a rounding error; the largest pair is measured anew.
        dist[left["track_id"][lc == c][:, None] == right["track_id"][rc == c][None, :]] = 0.0
        i, j = np.unravel_index(dist.argmax(), dist.shape)
        state[c] = max(state.get(c, 0.0), float(np.linalg.norm(x[i] - y[j])) if dist[i, j] > 0 else 0.0)
    return state


def diameter(points: DataFrame, cluster: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact largest within-cluster distance, block against block; 0 for one member.

    ``cluster`` must be an integer column.
    """
    blocks = Blocks(points.select("track_id", "features", F.col(cluster).cast("long").alias("cluster")), block_rows)
    return (
        # A pair of blocks need not meet both ways.
        meet(blocks, blocks, _widest, lambda found: pd.DataFrame(found.items(), columns=["cluster", "diameter"]), "cluster long, diameter double", lambda a, b: a("block") <= b("block"))
        .groupBy("cluster")
        .agg(F.max("diameter").alias("diameter"))
        .withColumnRenamed("cluster", cluster)
    )


def diameter_bounds(points: DataFrame, cluster: str, dim: int) -> DataFrame:
    """Lower and upper diameter bounds in two linear passes.

    p1 is the member farthest from the centroid (its distance is the radius);
    the low bound is the largest distance from p1 to a member, a real member
    distance and at least the radius (the mean of squared distances from p1
    to the members is at least its squared distance to their mean).  The high
    bound is twice the radius.
    """
    cents = centroids(points, cluster, dim)
    dists = with_centroid_distance(points, cents, cluster)
    far = (
        dists.groupBy(cluster)
        .agg(F.max_by(F.struct("features", "dist"), F.struct("dist", F.col("track_id") * -1)).alias("_p1"))
        .select(cluster, F.col("_p1.features").alias("p1"), F.col("_p1.dist").alias("radius"))
    )
    low = (
        points.join(far, cluster)
        .withColumn("_d", euclidean_distance("features", "p1"))
        .groupBy(cluster)
        .agg(F.max("_d").alias("diameter_low"), F.first("radius").alias("radius"))
    )
    return low.select(
        cluster,
        "radius",
        "diameter_low",
        (F.col("radius") * 2).alias("diameter_high"),
    )
