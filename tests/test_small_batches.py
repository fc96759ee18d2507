"""Batches that take all their steps in one task."""

import numpy as np

from cadenza.operators import incremental
from cadenza.operators.centroids import Centers


def run(spark, x, threshold):
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    points = spark.createDataFrame(rows, "track_id long, features array<double>").persist()
    state = incremental.initial_state(Centers([0, 1, 2], x[:3]))
    state, members, held = incremental.process_batch(points, state, 3, threshold, 3, x.shape[1])
    found = {r["track_id"]: r["cluster_id"] for r in members.collect()}
    incremental.release(held)
    return state, found


def test_one_task_gives_what_many_give(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(80, 3)) + rng.integers(0, 4, size=(80, 1)) * 10.0
    for threshold in (4.0, 1000.0):
        state, found = run(spark, x, threshold)
        with monkeypatch.context() as patch:
            patch.setattr(incremental, "SMALL_BATCH_ROWS", 0)
            plain, expected = run(spark, x, threshold)
        assert found == expected
        assert (state.next_id, state.aliases) == (plain.next_id, plain.aliases)
        for a, b in zip(state.clusters, plain.clusters, strict=True):
            assert (a.cluster_id, a.n) == (b.cluster_id, b.n)
            assert np.allclose(a.sum, b.sum) and np.allclose(a.sumsq, b.sumsq)


def test_a_small_batch_takes_few_jobs(spark):
    spark.sparkContext.setJobGroup("small-batch", "steps of one batch")
    rng = np.random.default_rng(6)
    run(spark, rng.normal(size=(60, 3)) * 10.0, 1.0)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("small-batch")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 8


def test_small_batches_share_a_task(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(90, 3)) + rng.integers(0, 4, size=(90, 1)) * 10.0
    rows = [(i, v.tolist(), i // 10) for i, v in enumerate(x)]
    points = spark.createDataFrame(rows, "track_id long, features array<double>, batch_id long").persist()

    def fit(name, limit, points=points):
        monkeypatch.setattr(incremental, "SMALL_BATCH_ROWS", limit)
        group = f"batches-{name}-{limit}"
        spark.sparkContext.setJobGroup(group, "batches of one run")
        state = incremental.fit_batches(spark, points, Centers([0, 1, 2], x[:3]), f"{tmp_path}/{name}", 3, 3, 4.0)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        members = incremental.read_membership(spark, f"{tmp_path}/{name}", state).collect()
        return state, {r.track_id: r.cluster_id for r in members}, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    single, expected, many = fit("single", 10)
    state, found, few = fit("together", 1000)
    # Stopped after four batches, and resumed.
    fit("resumed", 1000, points.where("batch_id < 4"))
    _, resumed, _ = fit("resumed", 1000)
    assert found == expected == resumed
    assert [(s.cluster_id, s.n) for s in state.clusters] == [(s.cluster_id, s.n) for s in single.clusters]
    assert incremental.completed_batches(spark, f"{tmp_path}/together") == list(range(9))
    assert few * 4 < many
