"""Neighbours, genre predictions and clustering measures against NumPy."""

import os

import numpy as np
import pandas as pd
import pytest

from cadenza.operators import comparison, discriminant
from cadenza.plans import clustering
from tests import brute

POINTS = "track_id long, features array<double>"


def plain_neighbors(ids, x, k):
    rows = []
    for i, row in zip(ids, x, strict=True):
        distance = np.sqrt(((x - row) ** 2).sum(axis=1))
        rest = [j for j in np.lexsort((ids, distance)) if ids[j] != i][:k]
        rows += [(int(i), n + 1, int(ids[j]), distance[j]) for n, j in enumerate(rest)]
    return rows


def assert_neighbors(found, expected):
    found = sorted(tuple(r) for r in found.collect())
    assert [r[:3] for r in found] == [r[:3] for r in sorted(expected)]
    assert np.allclose([r[3] for r in found], [r[3] for r in sorted(expected)])


def test_similar_tracks(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    ids, x = brute.clean_points(tables)
    assert_neighbors(clustering.similar_tracks_top_k(spark, tables), plain_neighbors(ids, brute.standardize(x), 10))


def test_genres_of_made_up_groups(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12))
    truth = rng.integers(0, 4, 600)
    x = centres[truth] + 0.4 * rng.normal(size=(600, 12))
    rows = spark.createDataFrame([(i, v.tolist(), f"g{c}") for i, (v, c) in enumerate(zip(x, truth, strict=True))], POINTS + ", genre string")
    model = discriminant.fit_discriminant(rows.where("track_id < 400"), "genre", "features", 12)
    out = rows.where("track_id >= 400").withColumn("found", model.predict("features")).toPandas()
    assert (out.genre == out.found).mean() > 0.9
    assert discriminant.fit_discriminant(rows.limit(0), "genre", "features", 12) is None


def test_missing_genres(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    out = clustering.missing_genre_run(spark, tables).toPandas()
    tracks = brute.tracks(tables).set_index("track_id")
    ids, _ = brute.clean_points(tables)
    known = tracks.loc[[i for i in ids if i in tracks.index]]
    learned = known[(known.set_split == "training") & known.genre_top.notna()]
    assert set(out.track_id) == set(known.index) - set(learned.index)
    assert set(out.predicted_genre) <= set(learned.genre_top)
    judged = out[out.genre.isin(learned.genre_top)]
    assert (judged.genre != judged.predicted_genre).sum() * 2 <= (judged.genre != learned.genre_top.mode()[0]).sum()


def test_clustering_measures(spark):
    rng = np.random.default_rng(8)
    x, clusters, labels = rng.normal(size=(200, 3)), rng.integers(0, 5, 200), rng.integers(0, 3, 200)
    x += clusters[:, None]
    rows = [(i, v.tolist(), int(c), str(g)) for i, (v, c, g) in enumerate(zip(x, clusters, labels, strict=True))]
    members = spark.createDataFrame(rows, POINTS + ", cluster_id int, label string")
    means = np.array([x[clusters == c].mean(axis=0) for c in range(5)])
    spread = [np.linalg.norm(x[clusters == c] - means[c], axis=1).mean() for c in range(5)]
    worst = [max((spread[i] + spread[j]) / np.linalg.norm(means[i] - means[j]) for j in range(5) if j != i) for i in range(5)]
    assert comparison.davies_bouldin(members, 3) == pytest.approx(np.mean(worst))
    same = [(clusters[i] == clusters[j], labels[i] == labels[j]) for i in range(200) for j in range(i)]
    s, a, b = sum(p and q for p, q in same), sum(p for p, _ in same), sum(q for _, q in same)
    e = a * b / len(same)
    n, found = comparison.adjusted_rand(members)
    assert n == 200 and found == pytest.approx((s - e) / ((a + b) / 2 - e))
    assert comparison.adjusted_rand(members.limit(0)) == (0, None)
    assert comparison.davies_bouldin(members.where("cluster_id = 1"), 3) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_three_clusterings_compared(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    out = clustering.clustering_comparison(spark, tables).toPandas()
    ids, _ = brute.clean_points(tables)
    assert out.method.tolist() == (["summary", "kmeans", "exemplar"] if len(ids) else [])
    assert (out.n_points == len(ids)).all() and out.n_clusters.le(16).all() and pd.to_numeric(out.adjusted_rand).le(1).all()
