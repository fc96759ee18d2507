"""k-means restarts and learned rating factors against plain NumPy and their error bounds."""

import os

import numpy as np
import pytest

from cadenza.operators import centroids, factors, restarts
from cadenza.plans import clustering, recommender
from cadenza.session import work_dir
from tests import brute

POINTS = "track_id long, features array<double>"


def check_groupings(rows, vectors, k, starts):
    """Every start is a finished k-means result with ``k`` groups; returns each one's squared error."""
    errors = []
    for s in range(starts):
        mine = rows[rows.start == s].sort_values("track_id")
        assert mine.track_id.tolist() == sorted(vectors)
        x = np.array([vectors[i] for i in mine.track_id])
        own = mine.cluster_id.to_numpy()
        assert set(own) == set(range(k))
        means = np.array([x[own == c].mean(axis=0) for c in range(k)])
        distance = np.sqrt(((x[:, None] - means[None]) ** 2).sum(axis=2))
        assert np.allclose(mine.distance, distance[np.arange(len(x)), own], atol=1e-6)
        assert (distance[np.arange(len(x)), own] <= distance.min(axis=1) + 1e-6).all()
        errors.append(float((mine.distance**2).sum()))
    return errors


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outlier_restarts(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    ids, x = brute.clean_points(tables)
    got = clustering.outlier_restarts(spark, tables).toPandas()
    flagged = clustering.flag_outliers(spark, tables).where("is_outlier").toPandas().track_id.tolist()
    if not flagged:
        assert got.empty
        return
    vectors = {int(i): v for i, v in zip(ids, x) if i in set(flagged)}
    k = min(16, len(np.unique(np.array(list(vectors.values())), axis=0)))
    errors = check_groupings(got, vectors, k, 10)
    (best,) = got[got.is_best].start.unique()
    assert (got.is_best == (got.start == best)).all() and errors[best] == pytest.approx(min(errors))


def test_grouping_writes_summaries_of_the_best_start(spark):
    points = spark.createDataFrame([(i, [float(i % 4)] * clustering.FEATURE_DIM) for i in range(12)], POINTS)
    out = work_dir(spark, "group-outliers")
    clustering.group_outliers(spark, points, out, k=4, starts=2)
    found = centroids.collect_summaries(spark.read.parquet(f"{out}/summaries"))
    assert [s.n for s in found] == [3] * 4
    assert sorted(s.centroid[0] for s in found) == pytest.approx([0, 1, 2, 3])


def test_factors_equal_numpy_regressions(spark):
    rng = np.random.default_rng(5)
    rows = [(u, m, float(rng.integers(1, 11)) / 2) for u in range(30) for m in range(12) if rng.random() < 0.5]
    train = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    users = {u: rng.normal(size=3) for u in range(30)}
    fixed = spark.createDataFrame([(u, v.tolist()) for u, v in users.items()], "user_id long, vector array<double>")
    got = {r.movie_id: r.vector for r in factors.fit_side(train, fixed, "movie_id", "user_id", 3.0, 2, 4.0, 8.0).collect()}
    for movie in {m for _, m, _ in rows}:
        mine = [(users[u], r) for u, m, r in rows if m == movie]
        x = np.array([[1.0, *v[1:]] for v, _ in mine])
        y = np.array([r - 3.0 - v[0] for v, r in mine])
        assert np.allclose(got[movie], np.linalg.solve(x.T @ x + np.diag([4.0, 8.0, 8.0]), x.T @ y))


def test_factor_recommender(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = recommender.factor_recommender_run(spark, tables).toPandas()
    held = recommender.holdout_sample(spark, tables).toPandas()
    train = recommender.training_remainder(spark, tables).toPandas()
    assert len(train) >= 10_000
    key = ["user_id", "movie_id"]
    assert got[[*key, "rating"]].sort_values(key).values.tolist() == held[[*key, "rating"]].sort_values(key).values.tolist()
    assert np.isfinite(got.prediction).all()
    known = got.user_id.isin(train.user_id) & got.movie_id.isin(train.movie_id)
    assert (got.prediction[~known] == 0.0).all()
    error = np.sqrt(((got.rating - got.prediction)[known] ** 2).mean())
    assert error < np.sqrt(((got.rating[known] - train.rating.mean()) ** 2).mean())


def test_factors_without_ratings(spark):
    none = spark.createDataFrame([], "user_id long, movie_id long, rating double")
    mean, users, movies = factors.fit_factors(spark, none, rounds=1)
    target = spark.createDataFrame([(1, 2)], "user_id long, movie_id long")
    assert [tuple(r) for r in factors.predict_from_factors(target, mean, users, movies).collect()] == [(1, 2, 0.0)]
