"""Incremental summary clustering, batch by batch (BFR-style).

State between batches is at most ``k`` additive summaries ``(n, sum,
sumsq)`` plus an id map, so it is parameter-sized; the rows of a batch are
read from a table partitioned by batch and never leave the executors.

Per batch, ``iterations`` times, starting each time from the summaries as
they were before the batch but with centroids refined by the previous
iteration:

1. assign the batch's points to the nearest centroid;
2. points farther than ``threshold`` are outliers; the others are added to
   their cluster's summary;
3. outliers are clustered with k-means into at most ``k`` new clusters;
4. the closest centroids are merged until ``k`` clusters remain.

Only the last iteration is kept, so each point is counted once, in one
cluster.  Seeds give centroid positions without counts; a cluster that never
receives a point is dropped.  After every batch the summaries, the batch's
membership and the id map are written under the batch id, the id map last,
which marks the batch complete; a restarted run resumes after the last
complete batch, and replaying a batch overwrites its own partitions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.hashing import seeded_hash
from cadenza.functions.vectors import distance_to_own_center
from cadenza.operators import centroids, merge
from cadenza.operators.blocks import packed, unpacked
from cadenza.operators.centroids import (
    SEED,
    Centers,
    Summary,
    assign_nearest,
    cluster_summaries,
    collect_summaries,
    flag_outliers,
)
from cadenza.operators.kmeans import kmeans, settled_labels
from cadenza.operators.merge import merge_to_k
from cadenza.operators.rounds import nearest
from cadenza.session import read_if_written

# The steps of a small batch are shipped to executors by value, so the tasks need
# NumPy and pandas there but not a copy of this package.
for module in (sys.modules[__name__], centroids, merge):
    cloudpickle.register_pickle_by_value(module)

# Batches of at most so many points, alone or together, take all their steps in one task.
SMALL_BATCH_ROWS = 16_384

# Columns of a batch, as :func:`cadenza.operators.blocks.unpacked` takes them.
BATCH_SHAPES = {"track_id": (False, np.int64), "features": (True, np.float64), "_h": (False, np.int64)}

SUMMARY_SCHEMA = "cluster_id int, n bigint, sum array<double>, sumsq array<double>, position array<double>"
META_SCHEMA = "next_id int, alias_from array<int>, alias_to array<int>"


@dataclass
class ClusterState:
    """Summaries after the last complete batch, with the id bookkeeping."""

    clusters: list[Summary]
    next_id: int
    aliases: dict[int, int] = field(default_factory=dict)
    last_batch: int | None = None


def initial_state(seeds: Centers) -> ClusterState:
    """State holding the seeds as positions with no count."""
    d = seeds.matrix.shape[1]
    clusters = [
        Summary(int(cid), 0, np.zeros(d), np.zeros(d), np.asarray(pos, float))
        for cid, pos in zip(seeds.ids, seeds.matrix)
    ]
    return ClusterState(clusters, max(seeds.ids) + 1 if seeds.ids else 0)


def _positions(clusters: list[Summary]) -> Centers:
    ordered = sorted(clusters, key=lambda s: s.cluster_id)
    return Centers([s.cluster_id for s in ordered], np.array([s.centroid for s in ordered], dtype=float))


def _relabel(col: str, mapping: dict[int, int]):
    if not mapping:
        return F.col(col)
    pairs = [x for a, b in sorted(mapping.items()) for x in (F.lit(int(a)), F.lit(int(b)))]
    return F.coalesce(F.element_at(F.create_map(*pairs), F.col(col)), F.col(col)).cast("int")


def _summed(x: np.ndarray, labels: np.ndarray) -> list[Summary]:
    found = []
    for c in np.unique(labels).tolist():
        rows = x[labels == c]
        found.append(Summary(c, len(rows), rows.sum(axis=0), (rows * rows).sum(axis=0)))
    return found


def _outlier_labels(ids: np.ndarray, x: np.ndarray, hashes: np.ndarray, k: int, offset: int) -> np.ndarray:
    """New clusters of outliers: k-means from the points with the smallest hashes."""
    first = np.lexsort((ids, hashes))[:k]
    if len(ids) <= k:
        labels = np.empty(len(ids), dtype=np.int64)
        labels[first] = offset + np.arange(len(first))
        return labels
    return settled_labels(x, Centers(list(range(offset, offset + len(first))), x[first]))


def _packed_batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each batch as one row of matrices."""
    for part in parts:
        for batch, rows in part.groupby("batch_id"):
            yield pd.DataFrame([{"batch_id": batch} | packed(rows[list(BATCH_SHAPES)], {"track_id", "_h"})])


def _small_batches(points: DataFrame, state: ClusterState, batch_ids: list[int], k: int, threshold: float, iterations: int) -> tuple[list[ClusterState], DataFrame]:
    """:func:`process_batch` for batches that follow each other, as one task.

    ``points`` has a ``batch_id`` and at most ``SMALL_BATCH_ROWS`` rows.  Returns the
    state after each batch and the cached (track_id, cluster_id, batch_id) rows.
    """
    start, first_id = state.clusters, state.next_id

    def one(ids: np.ndarray, x: np.ndarray, hashes: np.ndarray, before: list[Summary], next_id: int) -> tuple[np.ndarray, list[Summary], dict[int, int]]:
        merged, owner = before, {}
        labels = np.empty(len(ids), dtype=np.int64)
        for it in range(iterations):
            ordered = sorted(merged, key=lambda s: s.cluster_id)
            at, distance = nearest(x, np.array([s.centroid for s in ordered], dtype=float))
            labels = np.array([s.cluster_id for s in ordered])[at]
            far = distance > threshold
            updated = {s.cluster_id: Summary(s.cluster_id, s.n, s.sum, s.sumsq, s.position) for s in before}
            for s in _summed(x[~far], labels[~far]):
                if s.cluster_id in updated:
                    updated[s.cluster_id].add(s)
                else:
                    updated[s.cluster_id] = s
            if far.any():
                labels[far] = _outlier_labels(ids[far], x[far], hashes[far], k, next_id + it * k)
            merged, owner = merge.merge_to_k([s for s in updated.values() if s.n > 0] + _summed(x[far], labels[far]), k)
        return labels, merged, owner

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clusters, next_id = start, first_id
        for batch, rows in pd.concat(list(parts), ignore_index=True).groupby("batch_id", sort=True):
            blocks = [unpacked(row, "", BATCH_SHAPES) for row in rows.to_dict("records")]
            ids, x, hashes = (np.concatenate([b[c] for b in blocks]) for c in BATCH_SHAPES)
            order = np.argsort(ids)
            ids = ids[order]
            labels, clusters, owner = one(ids, x[order], hashes[order], clusters, next_id)
            next_id += iterations * k
            yield pd.DataFrame({"batch_id": batch, "track_id": ids, "cluster_id": [owner[c] for c in labels.tolist()]})
            gone = [[c for c, into in owner.items() if into == s.cluster_id] for s in clusters]
            yield pd.DataFrame({"batch_id": batch, "cluster_id": [s.cluster_id for s in clusters], "n": [s.n for s in clusters], "sum": [s.sum for s in clusters], "sumsq": [s.sumsq for s in clusters], "owned": gone})

    def aligned(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in run(parts):
            full = part.reindex(columns=["batch_id", "track_id", "cluster_id", "n", "sum", "sumsq", "owned"])
            yield full.astype({"track_id": "Int64", "n": "Int64"}).astype({c: object for c in ("sum", "sumsq", "owned")}).where(full.notna(), None)

    hashed = points.select("batch_id", "track_id", "features", seeded_hash(SEED, "track_id").alias("_h"))
    schema = "batch_id bigint, track_id bigint, cluster_id int, n bigint, sum array<double>, sumsq array<double>, owned array<int>"
    # Many tasks pack the vectors, which takes longer than the steps themselves.
    blocks = hashed.mapInPandas(_packed_batches, "batch_id bigint, rows int, track_id binary, features binary, _h binary")
    found = blocks.repartition(1).mapInPandas(aligned, schema).persist()
    after: dict[int, list] = {b: [] for b in batch_ids}
    for r in found.where("track_id is null").collect():
        after[r.batch_id].append(r)
    states = []
    for b in batch_ids:
        merged = [Summary(r.cluster_id, r.n, np.asarray(r["sum"], float), np.asarray(r["sumsq"], float)) for r in after[b]]
        owner = {c: r.cluster_id for r in after[b] for c in r.owned}
        aliases = state.aliases | {s.cluster_id: owner[s.cluster_id] for s in state.clusters if owner.get(s.cluster_id, s.cluster_id) != s.cluster_id}
        state = ClusterState(sorted(merged, key=lambda s: s.cluster_id), state.next_id + iterations * k, aliases, b)
        states.append(state)
    return states, found


def process_batch(
    points: DataFrame, state: ClusterState, k: int, threshold: float, iterations: int, dim: int
) -> tuple[ClusterState, DataFrame, list[DataFrame]]:
    """One batch; returns the new state, the batch's (track_id, cluster_id) rows, and
    the cached frames behind them, to be released once the rows are written."""
    if points.count() <= SMALL_BATCH_ROWS:
        (after,), found = _small_batches(points.withColumn("batch_id", F.lit(0).cast("long")), state, [0], k, threshold, iterations)
        after.last_batch = state.last_batch
        return after, found.where("track_id is not null").select("track_id", "cluster_id"), [found]
    held: list[DataFrame] = []
    pre = {s.cluster_id: s for s in state.clusters}
    positions = _positions(state.clusters)
    membership = None
    merged, owner = state.clusters, {}
    for it in range(iterations):
        # only the last iteration gives the rows
        release(held)
        offset = state.next_id + it * k
        assigned = flag_outliers(assign_nearest(points, positions), threshold).persist()
        held.append(assigned)
        # one pass gives the inlier summaries and the number of outliers
        per_cluster = (
            assigned.withColumn("cluster_id", F.when(F.col("is_outlier"), F.lit(-1)).otherwise(F.col("cluster_id")))
        )
        summaries = collect_summaries(cluster_summaries(per_cluster, dim))
        inlier_sums = {s.cluster_id: s for s in summaries if s.cluster_id >= 0}
        n_out = sum(s.n for s in summaries if s.cluster_id < 0)
        updated: dict[int, Summary] = {}
        for cid in set(pre) | set(inlier_sums):
            base = pre.get(cid)
            s = (
                Summary(cid, base.n, base.sum.copy(), base.sumsq.copy(), base.position)
                if base is not None
                else Summary(cid, 0, np.zeros(dim), np.zeros(dim))
            )
            if cid in inlier_sums:
                s.add(inlier_sums[cid])
            updated[cid] = s
        outliers = assigned.where(F.col("is_outlier")).select("track_id", "features")
        new_clusters: list[Summary] = []
        out_assign = None
        if n_out > 0:
            out_assign, _ = kmeans(outliers, min(k, n_out), dim, id_offset=offset)
            out_assign = out_assign.select("track_id", "features", "cluster_id").persist()
            held.append(out_assign)
            new_clusters = collect_summaries(cluster_summaries(out_assign, dim))
        candidates = [s for s in updated.values() if s.n > 0] + new_clusters
        merged, owner = merge_to_k(candidates, k)
        inliers = assigned.where(~F.col("is_outlier")).select("track_id", "cluster_id")
        rows = inliers if out_assign is None else inliers.unionByName(out_assign.select("track_id", "cluster_id"))
        membership = rows.select("track_id", _relabel("cluster_id", owner).alias("cluster_id"))
        positions = _positions(merged)
    aliases = dict(state.aliases)
    for cid in pre:
        if cid in owner and owner[cid] != cid:
            aliases[cid] = owner[cid]
    new_state = ClusterState(
        [Summary(s.cluster_id, s.n, s.sum, s.sumsq) for s in merged],
        state.next_id + iterations * k,
        aliases,
        state.last_batch,
    )
    return new_state, membership, held


def release(held: list[DataFrame]) -> None:
    """Drop cached frames."""
    while held:
        held.pop().unpersist()


def resolve_aliases(aliases: dict[int, int]) -> dict[int, int]:
    """Follow merged ids to the cluster that finally holds them."""
    out = {}
    for a in aliases:
        b = aliases[a]
        seen = {a}
        while b in aliases and b not in seen:
            seen.add(b)
            b = aliases[b]
        out[a] = b
    return out


# ---------------------------------------------------------------- persistence


def _write_batches(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def save_batches(spark: SparkSession, state_dir: str, states: list[ClusterState], membership: DataFrame) -> None:
    """Write the membership of some batches (with ``batch_id``), then the summaries after
    each of them, then the id maps (the completion mark)."""
    _write_batches(membership, f"{state_dir}/membership")
    rows = [
        (s.cluster_id, int(s.n), [float(v) for v in s.sum], [float(v) for v in s.sumsq], None, int(state.last_batch))
        for state in states
        for s in state.clusters
    ]
    # From pandas, these few rows are part of the plan and need no Python task.
    summaries = pd.DataFrame(rows, columns=["cluster_id", "n", "sum", "sumsq", "position", "batch_id"])
    _write_batches(spark.createDataFrame(summaries, f"{SUMMARY_SCHEMA}, batch_id int").coalesce(1), f"{state_dir}/summaries")
    meta = [(int(s.next_id), [int(a) for a in sorted(s.aliases)], [int(s.aliases[a]) for a in sorted(s.aliases)], int(s.last_batch)) for s in states]
    marks = pd.DataFrame(meta, columns=["next_id", "alias_from", "alias_to", "batch_id"])
    _write_batches(spark.createDataFrame(marks, f"{META_SCHEMA}, batch_id int").coalesce(1), f"{state_dir}/meta")


def save_batch(spark: SparkSession, state_dir: str, batch_id: int, state: ClusterState, membership: DataFrame) -> None:
    """:func:`save_batches` for one batch."""
    save_batches(spark, state_dir, [replace(state, last_batch=batch_id)], membership.withColumn("batch_id", F.lit(int(batch_id))))


def completed_batches(spark: SparkSession, state_dir: str) -> list[int]:
    """Batch ids whose state is completely written."""
    meta = read_if_written(spark, f"{state_dir}/meta")
    return [] if meta is None else sorted(int(r.batch_id) for r in meta.select("batch_id").distinct().collect())


def load_state(spark: SparkSession, state_dir: str, batch_id: int) -> ClusterState:
    """State as written after ``batch_id``."""
    summ = spark.read.parquet(f"{state_dir}/summaries").where(F.col("batch_id") == batch_id).collect()
    meta = spark.read.parquet(f"{state_dir}/meta").where(F.col("batch_id") == batch_id).first()
    clusters = sorted(
        (Summary(int(r.cluster_id), int(r.n), np.asarray(r["sum"], float), np.asarray(r["sumsq"], float)) for r in summ),
        key=lambda s: s.cluster_id,
    )
    aliases = dict(zip([int(a) for a in meta.alias_from], [int(b) for b in meta.alias_to]))
    return ClusterState(clusters, int(meta.next_id), aliases, batch_id)


def read_membership(spark: SparkSession, state_dir: str, state: ClusterState, upto: int | None = None) -> DataFrame:
    """Membership of every processed batch, ids mapped to the surviving clusters."""
    members = spark.read.parquet(f"{state_dir}/membership")
    if upto is not None:
        members = members.where(F.col("batch_id") <= upto)
    # The map grows with the batches, so it is joined as a table and not part of the plan.
    final = resolve_aliases(state.aliases)
    if not final:
        return members.select("track_id", "cluster_id")
    moved = spark.createDataFrame(pd.DataFrame({"cluster_id": list(final.keys()), "_into": list(final.values())}), "cluster_id int, _into int")
    return members.join(F.broadcast(moved), "cluster_id", "left").select("track_id", F.coalesce("_into", "cluster_id").alias("cluster_id"))


def fit_batches(
    spark: SparkSession,
    batch_points: DataFrame,
    seeds: Centers,
    state_dir: str,
    dim: int,
    k: int = 16,
    threshold: float = 6000.0,
    iterations: int = 3,
) -> ClusterState:
    """Process every batch of ``batch_points`` (track_id, features, batch_id) in batch order.

    Batches already complete under ``state_dir`` are skipped, so a stopped
    run resumes where it left off.
    """
    done = completed_batches(spark, state_dir)
    state = load_state(spark, state_dir, done[-1]) if done else initial_state(seeds)
    sizes = {int(r.batch_id): r["count"] for r in batch_points.groupBy("batch_id").count().collect()}
    for together in runs_of_batches({b: sizes[b] for b in sorted(sizes) if not done or b > done[-1]}):
        pts = batch_points.where(F.col("batch_id").between(together[0], together[-1]))
        if sum(sizes[b] for b in together) <= SMALL_BATCH_ROWS:
            states, found = _small_batches(pts, state, together, k, threshold, iterations)
            save_batches(spark, state_dir, states, found.where("track_id is not null").select("track_id", "cluster_id", "batch_id"))
            state = states[-1]
            found.unpersist()
            continue
        pts = pts.select("track_id", "features").persist()
        state, membership, held = process_batch(pts, state, k, threshold, iterations, dim)
        state.last_batch = together[0]
        save_batch(spark, state_dir, together[0], state, membership)
        release(held)
        pts.unpersist()
    return state


def runs_of_batches(sizes: dict[int, int]) -> list[list[int]]:
    """Batches in their order, put together while they have at most ``SMALL_BATCH_ROWS`` points."""
    runs: list[list[int]] = []
    held = 0
    for batch, n in sizes.items():
        if runs and held + n <= SMALL_BATCH_ROWS:
            runs[-1].append(batch)
            held += n
        else:
            runs.append([batch])
            held = n
    return runs


def final_assignment(spark: SparkSession, points: DataFrame, state_dir: str, state: ClusterState) -> DataFrame:
    """(track_id, cluster_id, distance) with the distance to the final centroid."""
    members = read_membership(spark, state_dir, state)
    cents = _positions([s for s in state.clusters if s.n > 0])
    return members.join(points.select("track_id", "features"), "track_id").select(
        "track_id",
        "cluster_id",
        distance_to_own_center("features", "cluster_id", cents.matrix, cents.ids).alias("distance"),
    )
