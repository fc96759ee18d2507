"""Stored state that cannot be read, and clustering kernels on made-up vectors."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cadenza.functions.vectors import nearest_rows, pairwise_distances
from cadenza.operators import batches, centroids, current_table, incremental, quality
from cadenza.session import read_if_written

RATING = "user_id long, movie_id long, rating double, rated_at timestamp, received_at timestamp"


def vectors(spark, x, **columns):
    rows = [(i, [float(a) for a in v], *[int(c[i]) for c in columns.values()]) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "track_id long, features array<double>" + "".join(f", {c} int" for c in columns))


def test_unreadable_state_is_an_error(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "_versions").mkdir()
    (tmp_path / "_versions" / "part-0.parquet").write_bytes(b"not a table")
    (tmp_path / "meta").mkdir()
    (tmp_path / "meta" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="part-0|schema|Parquet|footer"):
        current_table.upsert_current(spark, str(tmp_path), spark.createDataFrame([], RATING))
    with pytest.raises(Exception, match="part-0|schema|Parquet|footer"):
        incremental.completed_batches(spark, str(tmp_path))
    assert not (tmp_path / "v=0").exists()


def test_diameter_over_several_blocks(spark):
    x = np.random.default_rng(1).normal(1000, 300, (60, 518))
    groups = np.array([0] * 40 + [1] * 19 + [2])
    found = {r["g"]: r["diameter"] for r in quality.diameter(vectors(spark, x, g=groups), "g", block_rows=16).collect()}
    want = {g: max(np.linalg.norm(a - b) for a in x[groups == g] for b in x[groups == g]) for g in (0, 1, 2)}
    assert found[2] == 0.0 and found == pytest.approx(want, rel=1e-12)


def test_batches_resume_with_equal_labels(spark, tmp_path):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(c, 1, (25, 3)) for c in (0, 20, 50)])[rng.permutation(75)]
    points = vectors(spark, x)
    numbered = points.join(batches.assign_batches(spark, points, str(tmp_path / "ranks"), 15), "track_id")
    assert numbered.select("batch_id").distinct().count() == 5
    seeds = centroids.centers_from_rows(centroids.seed_centroids(points, 3, 15))
    fit = {"dim": 3, "k": 3, "threshold": 15.0}
    spark.catalog.clearCache()
    once = incremental.fit_batches(spark, numbered, seeds, str(tmp_path / "once"), **fit)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0
    incremental.fit_batches(spark, numbered.where(F.col("batch_id") < 2), seeds, str(tmp_path / "twice"), **fit)
    twice = incremental.fit_batches(spark, numbered, seeds, str(tmp_path / "twice"), **fit)
    rows = [sorted(map(tuple, incremental.read_membership(spark, str(tmp_path / d), s).collect())) for d, s in (("once", once), ("twice", twice))]
    assert rows[0] == rows[1] and len(rows[0]) == 75


def test_nearest_centres_of_a_long_batch_need_little_memory():
    x = np.random.default_rng(3).normal(size=(10_000, 200))
    x[5] = x[7]
    centers = x[[7, 5, 2000, 9999]]
    vectors = pd.Series(list(x))
    tracemalloc.start()
    pos, distance = nearest_rows(vectors, centers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    want = pairwise_distances(x, centers)
    assert (pos == want.argmin(axis=1)).all() and (distance == want.min(axis=1)).all()
    assert pos[5] == pos[7] == 0 and distance[9999] == 0.0
    assert peak < x.nbytes / 2
