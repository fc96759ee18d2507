"""Cluster tables and exemplar rounds against values computed with NumPy and pandas."""

import os

import numpy as np
import pytest

from cadenza.operators import joins
from cadenza.plans import clustering
from tests import brute


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def seeded(tables):
    """Ids, vectors and nearest-seed clusters of all clean tracks."""
    ids, x = brute.clean_points(tables)
    return ids, x, brute.nearest(x, brute.seeds(ids, x)[1])[0]


def assert_same_chart(found, expected):
    found, expected = ({tuple(r[:3]): tuple(r[3:]) for r in rows} for rows in (found, expected))
    assert set(found) == set(expected)
    assert np.allclose([found[k] for k in expected], list(expected.values()))


def test_scatter_table(spark, tables, seeded):
    ids, x, label = seeded
    expected = [("point", int(i), int(c), v[0], v[1]) for i, v, c in zip(ids, x, label)]
    expected += [("centroid", None, int(c), *x[label == c, :2].mean(axis=0)) for c in np.unique(label)]
    assert_same_chart(clustering.cluster_scatter_table(spark, tables).collect(), expected)


def test_genre_purity(spark, tables, seeded):
    ids, _, label = seeded
    genre = brute.tracks(tables).set_index("track_id")["genre_top"].reindex(ids).to_numpy()
    expected = {}
    for c in np.unique(label):
        mine = [g for g in genre[label == c] if isinstance(g, str)]
        if mine:
            top = min(set(mine), key=lambda g: (-mine.count(g), g))
            expected[int(c)] = (len(mine), top, pytest.approx(mine.count(top) / len(mine)))
    assert {r.cluster_id: (r.n_labelled, r.top_label, r.purity) for r in clustering.cluster_genre_purity(spark, tables).collect()} == expected


def test_outliers_form_new_clusters(spark, tables, seeded):
    ids, x, _ = seeded
    far = brute.nearest(x, brute.seeds(ids, x)[1])[1] > clustering.THRESHOLD
    got = {r.track_id: r.cluster_id for r in clustering.cluster_outliers(spark, tables).collect()}
    assert sorted(got) == sorted(ids[far].tolist())
    assert all(c >= 16 for c in got.values())
    if far.sum() <= 16:
        assert len(set(got.values())) == far.sum()
    else:
        own = np.array([got[i] for i in ids[far]])
        found = np.unique(own)
        means = np.array([x[far][own == c].mean(axis=0) for c in found])
        assert (found[brute.nearest(x[far], means)[0]] == own).all()


def test_genre_tables(spark, tables):
    _, z, genre = brute.genre_points(tables)
    means = {r.genre: (r.n, r.centroid) for r in clustering.cluster_centroids(spark, tables).collect()}
    radius = {r.genre: r.radius for r in clustering.cluster_radius(spark, tables).collect()}
    density = {r.genre: r.density for r in clustering.cluster_density(spark, tables).collect()}
    diameter = {r.genre: r.diameter for r in clustering.cluster_diameter(spark, tables).collect()}
    assert set(means) == set(radius) == set(density) == set(diameter) == set(genre)
    for g in set(genre):
        mine = z[genre == g]
        centre = mine.mean(axis=0)
        reach = np.linalg.norm(mine - centre, axis=1).max() if len(mine) > 1 else 0.0
        assert means[g][0] == len(mine) and np.allclose(means[g][1], centre)
        assert np.isclose(radius[g], reach)
        assert density[g] is None if reach == 0 else np.isclose(density[g], len(mine) / (np.pi * reach**2))
        assert np.isclose(diameter[g], max(np.linalg.norm(mine - v, axis=1).max() for v in mine))


def test_one_exemplar_round(spark, tables, seeded):
    ids, x, _ = seeded
    chosen = {c: sorted(range(len(ids)), key=lambda i: (brute.h(f"42:{c}:{ids[i]}"), ids[i]))[:10] for c in range(16)}
    means = np.array([x[chosen[c]].mean(axis=0) for c in range(16)])
    label, distance = brute.nearest(x, means)
    assigned = sorted(clustering.assign_to_exemplars(spark, tables).collect())
    assert [(r.track_id, r.cluster_id) for r in assigned] == [(int(i), int(c)) for i, c in zip(ids, label)]
    assert np.allclose([r.distance for r in assigned], distance)
    expected = []
    for c in range(16):
        candidates = set(chosen[c]) | set(np.where(label == c)[0])
        rows = sorted((np.linalg.norm(x[i] - means[c]), int(ids[i])) for i in candidates)[:10]
        expected += [(c, i, d) for d, i in rows]
    got = sorted(tuple(r) for r in clustering.refresh_exemplars(spark, tables).collect())
    assert [r[:2] for r in got] == [r[:2] for r in sorted(expected)]
    assert np.allclose([r[2] for r in got], [r[2] for r in sorted(expected)])


def test_exemplar_chart(spark, tables, seeded):
    ids, x, _ = seeded
    place = {int(i): v for i, v in zip(ids, x)}
    final = [(r.cluster_id, r.track_id) for r in clustering.exemplar_fit(spark, tables).collect()]
    expected = [("point", t, c, *place[t][:2]) for c, t in final]
    expected += [("centroid", None, c, *np.mean([place[t][:2] for d, t in final if d == c], axis=0)) for c in {c for c, _ in final}]
    assert_same_chart(clustering.exemplar_clustering_run(spark, tables).collect(), expected)


@pytest.mark.parametrize("lookup_keys", [1, 10_000])
def test_hot_keys_in_and_beyond_the_lookup_table(spark, monkeypatch, lookup_keys):
    monkeypatch.setattr(joins, "LOOKUP_KEYS", lookup_keys)
    sizes = {0: (50, 9), 1: (30, 30), 2: (1, 40), 3: (2, 2), 4: (5, 0)}
    left = spark.createDataFrame([(k, i) for k, (n, _) in sizes.items() for i in range(n)], "k long, a long")
    right = spark.createDataFrame([(k, i) for k, (_, n) in sizes.items() for i in range(n)], "k long, b long")
    got = sorted((r.k, r.a, r.b) for r in joins.grid_join(left, right, ["k"], ["a"], ["b"], rows_per_cell=8).collect())
    assert got == sorted((k, a, b) for k, (n, m) in sizes.items() for a in range(n) for b in range(m))
