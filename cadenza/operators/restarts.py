"""k-means from several starts at once, keeping every result.

All starts share each pass over the points: a point is compared with the
centres of every unfinished start, and only counts, sums and one farthest point
per start and cluster reach the driver.  A start is finished when no point
changed cluster.  A cluster that loses all its points starts again at the point
farthest from its own centre, so each start ends with the full number.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.vectors import nearest_center
from cadenza.operators.blocks import Blocks
from cadenza.operators.centroids import SEED, Centers
from cadenza.operators.exemplars import seed_exemplars
from cadenza.operators.kmeans import STALLED_ROUNDS
from cadenza.operators.rounds import Found, k_means_round


def _near_all(points: DataFrame, centers: dict[int, Centers]) -> DataFrame:
    """``points`` once for each start, with ``start``, ``cluster_id`` and ``distance``."""
    near = points.select("*", *[nearest_center("features", c.matrix, c.ids).alias(f"_near_{s}") for s, c in centers.items()])
    each = [F.struct(F.lit(s).alias("start"), F.col(f"_near_{s}.cluster_id"), F.col(f"_near_{s}.distance")) for s in centers]
    return near.select(*points.columns, F.inline(F.array(*each)))


def _moved(found: list[Found], k: int) -> Centers:
    """Means of the clusters found; missing ones at the farthest points of others."""
    means = {r.cluster_id: r.sum / r.n for r in found}
    far = sorted((r for r in found if r.distance > 0), key=lambda r: (-r.distance, r.cluster_id))
    for cluster, r in zip([c for c in range(k) if c not in means], far):
        means[cluster] = r.features
    ids = sorted(means)
    return Centers(ids, np.array([means[c] for c in ids]))


def kmeans_restarts(points: DataFrame, k: int, dim: int, starts: int = 10, seed: int = SEED) -> tuple[DataFrame, int | None]:
    """``(start, track_id, cluster_id, distance, features)`` of every start, and the best start.

    Each start takes the ``k`` points with the smallest hash of their own;
    with fewer different vectors there are as many clusters as those.  The best
    start has the smallest sum of squared distances, the first among equals.
    Without points the table is empty and the best start None.  ``points`` are
    read once a round and should be a stored table.
    """
    k = points.select("features").distinct().limit(k).count()
    if k == 0:
        empty = points.select(F.lit(0).alias("start"), "track_id", F.lit(0).alias("cluster_id"), F.lit(0.0).alias("distance"), "features")
        return empty, None
    # One small table: starts x k rows.
    chosen = seed_exemplars(points, starts, k, seed).join(points, "track_id").orderBy("cluster_id", "track_id").collect()
    active = {}
    for s in range(starts):
        rows = np.array([r.features for r in chosen if r.cluster_id == s], dtype=float)
        active[s] = Centers(list(range(len(rows))), rows)
    done: dict[int, Centers] = {}
    last: dict[int, dict] = {}
    errors: dict[int, float] = {}
    stalled = dict.fromkeys(active, 0)
    packed = Blocks(points.select("track_id", "features"))
    while active:
        stats = k_means_round(packed, active)
        for s in list(active):
            found = stats[s]
            members = {r.cluster_id: (r.n, r.members) for r in found}
            error = sum(r.error for r in found)
            if len(found) == k and members == last.get(s):
                done[s] = active.pop(s)
                errors[s] = error
                continue
            stalled[s] = 0 if error < errors.get(s, float("inf")) else stalled[s] + 1
            if stalled[s] > STALLED_ROUNDS:
                raise RuntimeError("k-means does not settle: points move but the squared error does not fall")
            errors[s] = min(error, errors.get(s, float("inf")))
            last[s], active[s] = members, _moved(found, k)
    best = min(done, key=lambda s: (errors[s], s))
    result = _near_all(points.select("track_id", "features"), dict(sorted(done.items())))
    return result.select("start", "track_id", "cluster_id", "distance", "features"), best
