"""Small hand-checkable cases."""

import math

import numpy as np
import pytest

from cadenza.operators import centroids, merge, profile, quality, similarity

# ratings made up for the test: users 1-4, movies 10-50; user 4's movie 30 is the target
RATINGS = [
    (1, 10, 5.0), (1, 20, 4.0), (1, 30, 5.0), (1, 40, 3.0), (1, 50, 1.0),
    (2, 10, 3.0), (2, 20, 2.0), (2, 30, 4.0), (2, 40, 3.0), (2, 50, 3.0),
    (3, 10, 1.0), (3, 20, 3.0), (3, 30, 1.0), (3, 40, 3.0), (3, 50, 5.0),
    (4, 10, 4.0), (4, 20, 2.0),
]
SCHEMA = "user_id bigint, movie_id bigint, rating double"


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(RATINGS, SCHEMA)


def test_pearson_similarities(train):
    sims = {(r.movie_a, r.movie_b): r.similarity for r in similarity.item_similarity(train).collect()}
    assert sims[(10, 20)] == pytest.approx(0.254824, abs=1e-6)
    assert sims[(10, 30)] == pytest.approx(0.960769, abs=1e-6)
    assert sims[(20, 30)] == pytest.approx(0.240192, abs=1e-6)
    assert sims[(10, 50)] == pytest.approx(-1.0)
    assert sims[(20, 50)] == pytest.approx(-0.5)
    assert sims[(30, 50)] == pytest.approx(-0.960769, abs=1e-6)
    assert all(v is None for k, v in sims.items() if 40 in k)


def test_grid_join_equals_plain_join(spark):
    # one very active user and many light ones, made up for the test
    rows = [(1, m, float(1 + m % 5)) for m in range(300)] + [(u, u % 7, 3.0) for u in range(2, 60)]
    df = spark.createDataFrame(rows, SCHEMA)
    small = similarity.co_rating_pairs(df, rows_per_cell=16)
    big = similarity.co_rating_pairs(df, rows_per_cell=100000)
    assert small.count() == 300 * 299 // 2
    assert small.exceptAll(big).count() == 0 and big.exceptAll(small).count() == 0


POINTS = [(1, 0, 0.0, 0.0), (2, 0, 2.0, 0.0), (3, 0, 0.0, 2.0), (4, 0, 2.0, 2.0), (5, 1, 10.0, 0.0), (6, 1, 10.0, 4.0), (7, 2, 30.0, 30.0)]


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(
        [(i, c, [x, y], [c]) for i, c, x, y in POINTS], "track_id bigint, cluster_id int, features array<double>, labels array<int>"
    )


def test_radius_diameter_density(points):
    dens = {r.cluster_id: r for r in quality.density(points, "cluster_id", 2).collect()}
    assert dens[0].radius == pytest.approx(math.sqrt(2))
    assert dens[0].density == pytest.approx(4 / (math.pi * 2))
    assert dens[1].radius == pytest.approx(2.0)
    assert dens[2].radius == 0 and dens[2].density is None
    diam = {r.cluster_id: r.diameter for r in quality.diameter(points, "cluster_id").collect()}
    assert diam == pytest.approx({0: 2 * math.sqrt(2), 1: 4.0, 2: 0.0})


def test_silhouette(points):
    row = quality.silhouette(points).collect()[0]
    assert row.silhouette == pytest.approx(0.593517, abs=1e-6)


def test_merge_folds_closest(points):
    summaries = centroids.collect_summaries(centroids.cluster_summaries(points, 2))
    merged, owner = merge.merge_to_k(summaries, 2)
    assert owner == {0: 0, 1: 0, 2: 2}
    kept = {s.cluster_id: s for s in merged}
    assert kept[0].n == 6
    assert np.allclose(kept[0].sum, [24, 8]) and np.allclose(kept[0].sumsq, [208, 24])


def test_tie_goes_to_lower_cluster(spark):
    pts = spark.createDataFrame([(1, [5.5, 1.5])], "track_id bigint, features array<double>")
    cents = centroids.Centers([0, 1], np.array([[1.0, 1.0], [10.0, 2.0]]))
    row = centroids.assign_nearest(pts, cents).collect()[0]
    assert row.cluster_id == 0
    flagged = centroids.flag_outliers(
        centroids.assign_nearest(spark.createDataFrame([(2, [10.0, 5.0])], "track_id bigint, features array<double>"),
                                 centroids.Centers([1], np.array([[10.0, 2.0]]))), 3.0
    ).collect()[0]
    assert flagged.distance == pytest.approx(3.0) and flagged.is_outlier is False


def test_fold_rare_labels(spark):
    labels = [("Rock", 12), ("Pop", 5), ("Folk", 2), ("Jazz", 1)]
    rows = [(i, 0, lab) for i, (lab, n) in enumerate(x for x in labels for _ in range(x[1]))]
    df = spark.createDataFrame(rows, "track_id bigint, cluster_id int, label string")
    got = {r.label: r.share for r in profile.fold_rare_labels(profile.label_distribution(df), 0.1).collect()}
    assert got == pytest.approx({"Rock": 0.60, "Pop": 0.25, "Folk": 0.10, "Others": 0.05})
