"""Measures that compare clusterings: separation, and agreement with labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.vectors import distance_to_own_center, element_means
from cadenza.operators.centroids import centers_from_rows


def davies_bouldin(members: DataFrame, dim: int) -> float | None:
    """Mean over clusters of the worst ratio of spread to distance; lower is better.

    ``members`` has ``cluster_id`` and ``features``.  The driver holds one mean
    per cluster.  Clusters with equal means are not compared; None if no pair is left.
    """
    centers = centers_from_rows(members.groupBy("cluster_id").agg(element_means("features", dim).alias("centroid")))
    own = distance_to_own_center("features", "cluster_id", centers.matrix, centers.ids)
    spread = members.select("cluster_id", own.alias("distance")).groupBy("cluster_id").agg(F.avg("distance").alias("spread"))
    by = {r["cluster_id"]: r["spread"] for r in spread.collect()}
    s = np.array([by[c] for c in centers.ids])
    gaps = np.linalg.norm(centers.matrix[:, None] - centers.matrix[None], axis=2) if len(s) else np.zeros((0, 0))
    ratio = np.where(gaps > 0, (s[:, None] + s) / np.where(gaps > 0, gaps, 1.0), -np.inf)
    worst = ratio.max(axis=1) if len(s) else np.zeros(0)
    worst = worst[np.isfinite(worst)]
    return float(worst.mean()) if len(worst) else None


def adjusted_rand(labelled: DataFrame) -> tuple[int, float | None]:
    """Number of rows and adjusted Rand index of ``cluster_id`` and ``label``.

    From the counts of a cube over both columns, so no pair of rows is formed.
    None where the index is not defined.
    """
    counts = labelled.cube("cluster_id", "label").agg(F.count(F.lit(1)).cast("double").alias("n"), F.grouping_id().alias("level"))
    pairs = counts.groupBy("level").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("pairs"), F.sum("n").alias("n")).collect()
    by = {r["level"]: r["pairs"] for r in pairs}
    n = int(max((r["n"] for r in pairs), default=0))
    both, clusters, labels, every = (by.get(level) or 0.0 for level in (0, 1, 2, 3))
    if not every:
        return n, None
    expected = clusters * labels / every
    divisor = (clusters + labels) / 2 - expected
    return n, (both - expected) / divisor if divisor else None
