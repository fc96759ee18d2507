"""Fixed-memory exemplar clustering.

Each cluster is represented by ``m`` real rows (its exemplars) whose mean is
its centroid.  A round assigns every point to the nearest centroid and lets
each cluster keep the ``m`` candidates nearest its centroid among its
exemplars and its assigned points.  Only the ``k * m`` exemplars (a
parameter-sized table) carry from round to round, with their vectors; the points
are read once per round, and each task keeps only its own nearest candidates, so
neither ids nor vectors are shuffled.
"""

from __future__ import annotations

from itertools import groupby, islice

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cadenza.functions.hashing import seeded_hash
from cadenza.functions.vectors import pairwise_distances
from cadenza.operators.centroids import Centers, assign_nearest


def seed_exemplars(points: DataFrame, k: int = 16, m: int = 10, seed: int = 42) -> DataFrame:
    """For each cluster c in 0..k-1, the m points with the smallest hash of '<seed>:<c>:<id>'.

    Ids are copied once per cluster (k is a small parameter); the per-cluster
    limit is applied map-side before the shuffle.  Clusters may share points.
    """
    ids = points.select("track_id").withColumn("cluster_id", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    ranked = ids.withColumn("_h", seeded_hash(seed, "cluster_id", "track_id"))
    w = Window.partitionBy("cluster_id").orderBy("_h", "track_id")
    return ranked.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= m).select(
        F.col("cluster_id").cast("int").alias("cluster_id"), "track_id"
    )


def with_features(points: DataFrame, exemplars: DataFrame) -> list[Row]:
    """The k * m exemplars (cluster_id, track_id) with their vectors."""
    return points.select("track_id", "features").join(F.broadcast(exemplars), "track_id").select("cluster_id", "track_id", "features").collect()


def exemplar_centers(exemplars: list[Row]) -> Centers:
    """Centroid of each cluster: the mean of its exemplars' vectors."""
    by: dict[int, list] = {}
    for r in sorted(exemplars, key=lambda r: (r.cluster_id, r.track_id)):
        by.setdefault(r.cluster_id, []).append(r.features)
    ids = sorted(by)
    return Centers(ids, np.array([np.mean(np.array(by[c], dtype=float), axis=0) for c in ids], dtype=float))


def assign_to_exemplars(points: DataFrame, exemplars: list[Row]) -> tuple[DataFrame, Centers]:
    """Every point with the nearest exemplar-mean centroid and its distance."""
    centers = exemplar_centers(exemplars)
    return assign_nearest(points, centers), centers


def refresh_exemplars(exemplars: list[Row], assigned: DataFrame, centers: Centers, m: int = 10) -> list[Row]:
    """Per cluster, the m candidates nearest the centroid (ties to smaller id), with vector and distance.

    Candidates are the cluster's current exemplars and the points assigned
    to it, each track once.  Of the assigned points only the m nearest of each
    cluster leave the executors.
    """
    w = Window.partitionBy("cluster_id").orderBy("distance", "track_id")
    # The limit applies in each task before the shuffle.
    nearest = assigned.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= m)
    found = {(r.cluster_id, r.track_id): r for r in nearest.select("cluster_id", "track_id", "features", "distance").collect()}
    centroid = dict(zip(centers.ids, centers.matrix))
    for r in exemplars:
        distance = float(pairwise_distances(np.array([r.features], dtype=float), centroid[r.cluster_id][None])[0, 0])
        found.setdefault((r.cluster_id, r.track_id), Row(cluster_id=r.cluster_id, track_id=r.track_id, features=r.features, distance=distance))
    ranked = sorted(found.values(), key=lambda r: (r.cluster_id, r.distance, r.track_id))
    return [r for _, rows in groupby(ranked, key=lambda r: r.cluster_id) for r in islice(rows, m)]


def exemplar_fit(points: DataFrame, k: int = 16, m: int = 10, rounds: int = 10, seed: int = 42) -> list[Row]:
    """The exemplars after ``rounds`` refresh rounds from the seeded ones, with their vectors."""
    exemplars = with_features(points, seed_exemplars(points, k, m, seed))
    for _ in range(rounds):
        assigned, centers = assign_to_exemplars(points, exemplars)
        exemplars = refresh_exemplars(exemplars, assigned, centers, m)
    return exemplars
