"""Reduce a list of cluster summaries to k by merging the closest centroids.

The list is parameter-sized (at most a few times k), so the merge loop runs
on the driver; the rows behind the summaries stay where they are and are
relabelled afterwards with a small id map.
"""

from __future__ import annotations

import numpy as np

from cadenza.operators.centroids import Summary


def _distances(rows: np.ndarray, one: np.ndarray) -> np.ndarray:
    diff = rows - one
    return np.sqrt(np.einsum("ij,ij->i", diff, diff))


def merge_to_k(summaries: list[Summary], k: int) -> tuple[list[Summary], dict[int, int]]:
    """Merge while more than ``k`` clusters remain.

    Each step takes the pair (i, j), i < j in id order, whose centroids are
    closest (ties to the smallest (i, j)), adds j into i and removes j.
    Returns the survivors and a map from every input id to its survivor.
    """
    active = [Summary(s.cluster_id, s.n, s.sum.copy(), s.sumsq.copy(), s.position) for s in
              sorted(summaries, key=lambda s: s.cluster_id)]
    owner = {s.cluster_id: s.cluster_id for s in active}
    cents = np.array([s.centroid for s in active], dtype=float)
    # The distance of i and j stands at [i, j], i < j.
    dist = np.full((len(active), len(active)), np.inf)
    for i in range(len(active) - 1):
        dist[i, i + 1:] = _distances(cents[i + 1:], cents[i])
    while len(active) > k:
        i, j = divmod(int(np.argmin(dist)), len(active))
        keep, gone = active[i], active[j]
        keep.add(gone)
        for key, val in owner.items():
            if val == gone.cluster_id:
                owner[key] = keep.cluster_id
        del active[j]
        cents, dist = np.delete(cents, j, axis=0), np.delete(np.delete(dist, j, axis=0), j, axis=1)
        cents[i] = keep.centroid
        moved = _distances(cents, cents[i])
        dist[:i, i], dist[i, i + 1:] = moved[:i], moved[i + 1:]
    return active, owner
