"""Brute-force NumPy/pandas versions of the clustering jobs, for small tables."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pandas as pd

DROPPED = list(range(96, 108)) + list(range(180, 192))


def h(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def read(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def clean_points(tables_dir: str) -> tuple[np.ndarray, np.ndarray]:
    tf = read(tables_dir, "track_features")
    vals = tf.drop(columns=["track_id"]).to_numpy(dtype=float)
    ok = np.isfinite(vals).all(axis=1)
    df = pd.DataFrame({"track_id": tf["track_id"].to_numpy()[ok]})
    df["row"] = np.where(ok)[0]
    df = df.drop_duplicates("track_id").sort_values("track_id")
    return df["track_id"].to_numpy(np.int64), vals[df["row"].to_numpy()].reshape(len(df), vals.shape[1])


def standardize(x: np.ndarray) -> np.ndarray:
    if len(x) == 0:
        return x
    mean = x.mean(axis=0)
    std = x.std(axis=0)
    out = np.zeros_like(x)
    nz = std > 0
    out[:, nz] = (x[:, nz] - mean[nz]) / std[nz]
    return out


def seeds(ids: np.ndarray, x: np.ndarray, k: int = 16) -> tuple[np.ndarray, np.ndarray]:
    first = np.argsort(ids)[:1000]
    order = sorted(first, key=lambda i: (h(f"42:{ids[i]}"), ids[i]))[:k]
    return ids[order], x[order]


def nearest(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d = np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
    lab = d.argmin(axis=1)
    return lab, d[np.arange(len(x)), lab]


def tracks(tables_dir: str) -> pd.DataFrame:
    t = read(tables_dir, "tracks")
    g = t["genre_top"].map(lambda s: None if s is None else s.strip())
    t["genre_top"] = g.map(lambda s: None if s is None or s == "" else s)
    return t


def genre_points(tables_dir: str):
    ids, x = clean_points(tables_dir)
    z = standardize(x)
    t = tracks(tables_dir).dropna(subset=["genre_top"]).set_index("track_id")["genre_top"]
    keep = np.array([i in t.index for i in ids])
    return ids[keep], z[keep], np.array([t[i] for i in ids[keep]])


def silhouette_samples(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    d = np.sqrt(np.maximum(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2), 0))
    uniq = np.unique(labels)
    out = np.zeros(len(x))
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in uniq if c != labels[i])
        m = max(a, b)
        out[i] = 0.0 if m == 0 else (b - a) / m
    return out


def ward_brute(x: np.ndarray, ks: set[int]) -> dict[int, np.ndarray]:
    groups = [[i] for i in range(len(x))]
    out = {}
    while True:
        if len(groups) in ks:
            lab = np.empty(len(x), int)
            for g in groups:
                for i in g:
                    lab[i] = min(g)
            out[len(groups)] = lab
        if len(groups) <= max(1, min(ks)):
            return out
        best = None
        for a in range(len(groups)):
            ca = x[groups[a]].mean(0)
            for b in range(a + 1, len(groups)):
                cb = x[groups[b]].mean(0)
                na, nb = len(groups[a]), len(groups[b])
                cost = na * nb / (na + nb) * ((ca - cb) ** 2).sum()
                if best is None or cost < best[0]:
                    best = (cost, a, b)
        _, a, b = best
        groups[a] = groups[a] + groups[b]
        del groups[b]


def density_mean(x: np.ndarray, labels: np.ndarray) -> float:
    dens = []
    for c in np.unique(labels):
        p = x[labels == c]
        r = np.sqrt(((p - p.mean(0)) ** 2).sum(1)).max()
        if r > 0:
            dens.append(len(p) / (math.pi * r * r))
    return float(np.mean(dens)) if dens else float("nan")
