"""Clustering jobs agree with brute-force NumPy versions on small tables."""

import os

import numpy as np
import pandas as pd
import pytest

from cadenza.plans import clustering
from tests import brute

FOLDERS = ["sf0.01", "odd"]


def tables(data_root, folder):
    if folder == "odd":
        return os.path.join(os.path.dirname(os.path.join(data_root, "sf0.01")), "odd")
    return os.path.join(data_root, folder)


@pytest.fixture(scope="module", params=FOLDERS)
def tdir(request, data_root):
    return tables(data_root, request.param)


def test_clean_vectors(spark, tdir):
    ids, x = brute.clean_points(tdir)
    got = clustering.features_validate_load(spark, tdir).toPandas().sort_values("track_id")
    assert got["track_id"].tolist() == ids.tolist()
    if len(ids):
        assert np.allclose(np.vstack(got["features"]), x, rtol=0, atol=0)


def test_clean_numeric(spark, tdir):
    tf = brute.read(tdir, "track_features")
    vals = tf.drop(columns=["track_id"])
    exp = pd.DataFrame(
        {
            "track_id": tf["track_id"],
            "n_null": vals.isna().sum(1) - np.isnan(vals.to_numpy(float)).sum(1) + np.isnan(vals.to_numpy(float)).sum(1),
        }
    )
    arr = vals.to_numpy(dtype=float)
    raw_null = vals.apply(lambda c: c.map(lambda v: v is None)).sum(1).to_numpy()
    got = clustering.clean_numeric(spark, tdir).toPandas().set_index("track_id")
    for i, tid in enumerate(tf["track_id"]):
        row = got.loc[tid]
        n_inf = int(np.isinf(arr[i]).sum())
        assert row.n_infinite == n_inf
        assert row.n_null + row.n_nan == int(np.isnan(arr[i]).sum())
        assert bool(row.clean) == bool(np.isfinite(arr[i]).all())
    assert len(got) == tf["track_id"].nunique()
    del exp, raw_null


def test_standardize(spark, tdir):
    ids, x = brute.clean_points(tdir)
    got = clustering.standardize_features(spark, tdir).toPandas().sort_values("track_id")
    assert len(got) == len(ids)
    if len(ids):
        assert np.allclose(np.vstack(got["features"]), brute.standardize(x), atol=1e-9)


def test_seeds_and_assignment(spark, tdir):
    if not len(brute.clean_points(tdir)[0]):
        assert clustering.assign_nearest(spark, tdir).count() == 0
        return
    ids, x = brute.clean_points(tdir)
    sid, sx = brute.seeds(ids, x)
    got = clustering.seed_centroids(spark, tdir).toPandas().sort_values("cluster_id")
    assert got["track_id"].tolist() == sid.tolist()
    lab, dist = brute.nearest(x, sx)
    a = clustering.assign_nearest(spark, tdir).toPandas().set_index("track_id").loc[ids]
    assert a["cluster_id"].tolist() == lab.tolist()
    assert np.allclose(a["distance"], dist, rtol=1e-9, atol=1e-9)
    summ = clustering.cluster_summaries(spark, tdir).toPandas().set_index("cluster_id")
    for c in np.unique(lab):
        p = x[lab == c]
        assert summ.loc[c, "n"] == len(p)
        assert np.allclose(summ.loc[c, "sum"], p.sum(0), rtol=1e-9)
        assert np.allclose(summ.loc[c, "sumsq"], (p**2).sum(0), rtol=1e-9)
    mem = clustering.cluster_members(spark, tdir).toPandas().set_index("cluster_id")
    for c in np.unique(lab):
        assert list(mem.loc[c, "track_ids"]) == sorted(ids[lab == c].tolist())
        assert np.allclose(mem.loc[c, "centroid"], x[lab == c].mean(0), rtol=1e-9)


def test_merge_to_k(spark, tdir):
    if not len(brute.clean_points(tdir)[0]):
        assert clustering.assign_nearest(spark, tdir).count() == 0
        return
    ids, x = brute.clean_points(tdir)
    _, sx = brute.seeds(ids, x, 32)
    lab, _ = brute.nearest(x, sx)
    clusters = {int(c): [x[lab == c].sum(0), int((lab == c).sum())] for c in np.unique(lab)}
    owner = {c: c for c in clusters}
    while len(clusters) > 16:
        keys = sorted(clusters)
        best = None
        for ai, a in enumerate(keys):
            for b in keys[ai + 1:]:
                d = np.linalg.norm(clusters[a][0] / clusters[a][1] - clusters[b][0] / clusters[b][1])
                if best is None or d < best[0]:
                    best = (d, a, b)
        _, a, b = best
        clusters[a] = [clusters[a][0] + clusters[b][0], clusters[a][1] + clusters[b][1]]
        del clusters[b]
        owner = {s: (a if o == b else o) for s, o in owner.items()}
    got = clustering.merge_to_k(spark, tdir).toPandas().set_index("seed_cluster_id")
    assert sorted(got.index) == sorted(owner)
    for s, o in owner.items():
        assert got.loc[s, "cluster_id"] == o
        assert got.loc[s, "n"] == clusters[o][1]


def _assert_fixed_point(ids, x, assign):
    a = assign.set_index("track_id").loc[ids]
    lab = a["cluster_id"].to_numpy()
    cl = np.unique(lab)
    cents = np.array([x[lab == c].mean(0) for c in cl])
    near, dist = brute.nearest(x, cents)
    assert (cl[near] == lab).all()
    assert np.allclose(a["distance"], dist, rtol=1e-9, atol=1e-9) if "distance" in a else True


def test_kmeans_fixed_point(spark, tdir):
    if not len(brute.clean_points(tdir)[0]):
        assert clustering.assign_nearest(spark, tdir).count() == 0
        return
    ids, x = brute.clean_points(tdir)
    got = clustering.kmeans_clusters(spark, tdir).toPandas()
    assert len(got) == len(ids) and got["cluster_id"].nunique() <= 16
    _assert_fixed_point(ids, x, got)
    _, sx = brute.seeds(ids, x)
    lab, _ = brute.nearest(x, sx)
    sse_seed = sum(((x[lab == c] - x[lab == c].mean(0)) ** 2).sum() for c in np.unique(lab))
    g = got.set_index("track_id").loc[ids]["cluster_id"].to_numpy()
    sse = sum(((x[g == c] - x[g == c].mean(0)) ** 2).sum() for c in np.unique(g))
    assert sse <= sse_seed * (1 + 1e-9)


def test_summary_cluster_fit_laws(spark, tdir):
    ids, x = brute.clean_points(tdir)
    got = clustering.summary_cluster_fit(spark, tdir).toPandas()
    assert sorted(got["track_id"]) == sorted(ids.tolist())
    assert got["cluster_id"].nunique() <= 16
    a = got.set_index("track_id").loc[ids]
    lab = a["cluster_id"].to_numpy()
    for c in np.unique(lab):
        cent = x[lab == c].mean(0)
        assert np.allclose(a["distance"].to_numpy()[lab == c], np.linalg.norm(x[lab == c] - cent, axis=1), atol=1e-6)


def test_genre_quality(spark, tdir):
    if not len(brute.clean_points(tdir)[0]):
        assert clustering.assign_nearest(spark, tdir).count() == 0
        return
    ids, z, g = brute.genre_points(tdir)
    rep = clustering.cluster_quality_report(spark, tdir).toPandas().set_index("genre")
    sil = brute.silhouette_samples(z, g)
    for genre in np.unique(g):
        p = z[g == genre]
        r = np.sqrt(((p - p.mean(0)) ** 2).sum(1)).max()
        diam = np.sqrt(((p[:, None] - p[None]) ** 2).sum(2)).max()
        row = rep.loc[genre]
        assert row.n == len(p)
        assert np.isclose(row.radius, r, rtol=1e-9, atol=1e-9)
        assert np.isclose(row.diameter, diam, rtol=1e-7, atol=1e-7)
        assert np.isclose(row.silhouette, sil[g == genre].mean(), rtol=1e-7, atol=1e-7)
        if r > 0:
            assert np.isclose(row.density, len(p) / (np.pi * r * r), rtol=1e-9)
        else:
            assert pd.isna(row.density)
    score = clustering.silhouette_score(spark, tdir).toPandas().iloc[0]
    assert score.n_points == len(ids)
    assert np.isclose(score.silhouette, sil.mean(), atol=1e-7)
    sampled = clustering.silhouette_sampled(spark, tdir).toPandas().iloc[0]
    assert np.isclose(sampled.silhouette, sil.mean(), atol=1e-7)
    bounds = clustering.cluster_diameter_bounds(spark, tdir).toPandas().set_index("genre")
    for genre in np.unique(g):
        p = z[g == genre]
        diam = np.sqrt(((p[:, None] - p[None]) ** 2).sum(2)).max()
        b = bounds.loc[genre]
        assert b.radius - 1e-9 <= b.diameter_low <= diam + 1e-9 <= b.diameter_high + 2e-9
        assert b.diameter_high <= 2 * b.radius + 1e-9


def _small_points(tdir):
    ids, x = brute.clean_points(tdir)
    t = brute.read(tdir, "tracks")
    small = set(t.loc[t["set_subset"] == "small", "track_id"])
    keep = np.array([i in small for i in ids])
    x = np.delete(x[keep], brute.DROPPED, axis=1)
    return ids[keep], brute.standardize(x)


def test_ward_sweep(spark, tdir):
    if not len(brute.clean_points(tdir)[0]):
        assert clustering.assign_nearest(spark, tdir).count() == 0
        return
    ids, z = _small_points(tdir)
    ks = {k for k in range(8, 17) if k <= len(ids)}
    ref = brute.ward_brute(z, ks | {min(16, len(ids))}) if len(ids) else {}
    got = clustering.agglomerative_labels(spark, tdir).toPandas().set_index("track_id")
    if len(ids):
        k16 = ref[min(16, len(ids))]
        order = {g: n for n, g in enumerate(sorted(set(k16), key=lambda g: ids[k16 == g].min()))}
        assert got.loc[ids, "cluster_id"].tolist() == [order[v] for v in k16]
    sweep = clustering.choose_k(spark, tdir).toPandas().set_index("k")
    assert sorted(sweep.index) == sorted(ks)
    for k in ks:
        lab = ref[k]
        assert np.isclose(sweep.loc[k, "silhouette"], brute.silhouette_samples(z, lab).mean(), atol=1e-7)
        assert np.isclose(sweep.loc[k, "mean_density"], brute.density_mean(z, lab), rtol=1e-7, equal_nan=True)
    if ks:
        assert sweep["is_best"].sum() == 1
        assert sweep["silhouette"].idxmax() == sweep.index[sweep["is_best"]][0]


def test_exemplar_fit(spark, tdir):
    if not len(brute.clean_points(tdir)[0]):
        assert clustering.assign_nearest(spark, tdir).count() == 0
        return
    ids, x = brute.clean_points(tdir)
    ex = {c: sorted(range(len(ids)), key=lambda i: (brute.h(f"42:{c}:{ids[i]}"), ids[i]))[:10] for c in range(16)}
    for _ in range(10):
        cents = np.array([x[ex[c]].mean(0) for c in range(16)])
        lab, _ = brute.nearest(x, cents)
        new = {}
        for c in range(16):
            cand = sorted(set(ex[c]) | set(np.where(lab == c)[0].tolist()))
            d = np.linalg.norm(x[cand] - cents[c], axis=1)
            new[c] = [cand[i] for i in sorted(range(len(cand)), key=lambda i: (d[i], ids[cand[i]]))[:10]]
        ex = new
    got = clustering.exemplar_fit(spark, tdir).toPandas()
    exp = sorted((c, int(ids[i])) for c in range(16) for i in ex[c])
    assert sorted(zip(got["cluster_id"].tolist(), got["track_id"].tolist())) == exp


def test_assign_batches(spark, tdir):
    tf = brute.read(tdir, "track_features")
    uniq = np.sort(tf["track_id"].unique())
    got = clustering.assign_batches(spark, tdir).toPandas().set_index("track_id").loc[uniq]
    assert got["batch_id"].tolist() == [i // 1000 for i in range(len(uniq))]


def test_profiles(spark, tdir):
    labels = clustering.cluster_labels(spark, tdir).toPandas()
    dist = clustering.label_distribution(spark, tdir).toPandas()
    exp = labels.groupby(["cluster_id", "label"]).size().rename("n").reset_index()
    merged = exp.merge(dist, on=["cluster_id", "label"], suffixes=("", "_got"))
    assert len(merged) == len(dist) == len(exp)
    assert (merged["n"] == merged["n_got"]).all()
    folded = clustering.fold_rare_labels(spark, tdir).toPandas()
    assert np.allclose(folded.groupby("cluster_id")["share"].sum(), 1.0)
    for c, grp in exp.groupby("cluster_id"):
        tot = grp["n"].sum()
        kept = {r.label: r.n for r in grp.itertuples() if r.n * 10 >= tot and r.label != "Others"}
        others = tot - sum(kept.values())
        f = folded[folded.cluster_id == c].set_index("label")["n"].to_dict()
        exp_f = dict(kept)
        if others > 0:
            exp_f["Others"] = others
        assert f == exp_f


def test_summary_cluster_quality(spark, tdir):
    ids, x = brute.clean_points(tdir)
    got = clustering.summary_cluster_quality(spark, tdir).toPandas()
    if not len(ids):
        assert got.empty
        return
    genre = brute.tracks(tdir).set_index("track_id")["genre_top"].reindex(ids).to_numpy()
    found = {"summary": clustering.summary_cluster_fit(spark, tdir), "kmeans": clustering.kmeans_clusters(spark, tdir)}
    for method, membership in found.items():
        label = membership.toPandas().set_index("track_id")["cluster_id"].loc[ids].to_numpy()
        rows = got[got["method"] == method].set_index("cluster_id")
        assert sorted(rows.index) == sorted(set(label))
        for c, row in rows.iterrows():
            members = x[label == c]
            radius = np.linalg.norm(members - members.mean(axis=0), axis=1).max() if len(members) > 1 else 0.0
            assert row["n"] == len(members)
            assert np.isclose(row["radius"], radius, rtol=1e-9, atol=0 if len(members) == 1 else 1e-9)
            assert np.isnan(row["density"]) if radius == 0 else np.isclose(row["density"], len(members) / (np.pi * radius**2))
            labels = pd.Series(genre[label == c]).dropna()
            assert row["n_labelled"] == len(labels)
            assert np.isnan(row["purity"]) if labels.empty else np.isclose(row["purity"], labels.value_counts().max() / len(labels))
