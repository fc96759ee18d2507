"""Wide feature rows: cleaning, vectors, standardizing and metadata.

A feature row is *clean* when every value column is non-null, not NaN and
finite.  Repeated rows of a track are exact copies, so a track has one
vector.  Vectors are ``array<double>`` in the table's column order; the id is
never a feature.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.vectors import array_literal, element_variances, element_means, is_finite_vector
from cadenza.operators.catalog import strip_spaces

ID = "track_id"


def value_columns(wide: DataFrame, id_col: str = ID) -> list[str]:
    """Value column names of a wide table, in order."""
    return [c for c in wide.columns if c != id_col]


def feature_rows(wide: DataFrame, id_col: str = ID) -> DataFrame:
    """Every row as (track_id, features array<double>), repeats and gaps kept."""
    types = dict(wide.dtypes)
    cols = [F.col(c) if types[c] == "double" else F.col(c).cast("double") for c in value_columns(wide, id_col)]
    return wide.select(F.col(id_col), F.array(*cols).alias("features"))


def cell_counts(features: DataFrame, dim: int) -> DataFrame:
    """Rows plus n_null, n_nan, n_infinite and clean, all from built-in array functions."""
    arr = F.col("features")
    n_null = F.lit(dim) - F.size(F.array_compact(arr))
    n_nan = F.size(arr) - F.size(F.array_remove(arr, float("nan")))
    n_inf = F.size(arr) - F.size(F.array_remove(F.array_remove(arr, float("inf")), float("-inf")))
    return features.select(
        "*",
        n_null.cast("int").alias("n_null"),
        n_nan.cast("int").alias("n_nan"),
        n_inf.cast("int").alias("n_infinite"),
    ).withColumn("clean", (F.col("n_null") == 0) & (F.col("n_nan") == 0) & (F.col("n_infinite") == 0))


def clean_report(wide: DataFrame, id_col: str = ID) -> DataFrame:
    """One row per distinct track: null, NaN and infinite cell counts and ``clean``."""
    dim = len(value_columns(wide, id_col))
    counted = cell_counts(feature_rows(wide, id_col), dim)
    return counted.groupBy(id_col).agg(
        F.min("n_null").alias("n_null"),
        F.min("n_nan").alias("n_nan"),
        F.min("n_infinite").alias("n_infinite"),
        F.max("clean").alias("clean"),
    )


def clean_vectors(wide: DataFrame, id_col: str = ID) -> DataFrame:
    """One (track_id, features) row per track with a clean row."""
    dim = len(value_columns(wide, id_col))
    return (
        feature_rows(wide, id_col)
        .where(is_finite_vector("features", dim))
        .dropDuplicates([id_col])
    )


def quarantine_rows(wide: DataFrame, id_col: str = ID) -> DataFrame:
    """Unclean rows with their cell counts and a reason code."""
    dim = len(value_columns(wide, id_col))
    counted = cell_counts(feature_rows(wide, id_col), dim).where(~F.col("clean"))
    reason = (
        F.when(F.col("n_null") == dim, F.lit("all_null"))
        .when(F.col("n_null") > 0, F.lit("null_cells"))
        .when(F.col("n_nan") > 0, F.lit("nan_cells"))
        .otherwise(F.lit("infinite_cells"))
    )
    return counted.withColumn("reason", reason).drop("clean")


def drop_positions(vectors: DataFrame, positions: Sequence[int], dim: int) -> DataFrame:
    """Remove fixed 0-based positions from every vector, order otherwise kept."""
    drop = set(positions)
    runs, start = [], None
    for i in range(dim + 1):
        kept = i < dim and i not in drop
        if kept and start is None:
            start = i
        elif not kept and start is not None:
            runs.append((start, i - start))
            start = None
    pieces = [F.slice("features", s + 1, n) for s, n in runs]
    return vectors.withColumn("features", F.concat(*pieces) if pieces else F.array().cast("array<double>"))


def standardize(vectors: DataFrame, dim: int) -> DataFrame:
    """Z-score every position with the population deviation; constant positions become 0.

    The per-position means and deviations (2 x dim numbers) are computed in one
    aggregate and applied as two constant arrays, so scaling is one narrow
    projection with no shuffle.
    """
    if vectors.isEmpty():
        return vectors
    stats = vectors.agg(
        F.count(F.lit(1)).alias("n"),
        element_means("features", dim).alias("mean"),
        element_variances("features", dim).alias("var"),
    ).first()
    if stats is None or not stats["n"]:
        return vectors
    n = int(stats["n"])
    mean = np.asarray(stats["mean"], dtype=float)
    std = np.sqrt(np.maximum(np.asarray(stats["var"], dtype=float) * (n - 1) / n, 0.0))
    centred = F.zip_with("features", array_literal(mean), lambda x, m: x - m)
    scaled = F.zip_with(centred, array_literal(std), lambda c, s: F.when(s > 0, c / s).otherwise(F.lit(0.0)))
    return vectors.withColumn("features", scaled)


def select_subset(wide: DataFrame, tracks: DataFrame, subset: str, id_col: str = ID) -> DataFrame:
    """Feature rows of tracks whose ``set_subset`` equals ``subset`` exactly (repeats kept)."""
    members = tracks.where(F.col("set_subset") == F.lit(subset)).select(id_col)
    return feature_rows(wide, id_col).join(members, id_col, "left_semi")


def normalize_tracks(tracks: DataFrame) -> DataFrame:
    """Track metadata with ``genre_top`` trimmed (empty becomes null), one row per track."""
    genre = strip_spaces(F.col("genre_top"))
    return tracks.select(
        "track_id",
        "set_subset",
        "set_split",
        F.when(genre != "", genre).alias("genre_top"),
        "title",
        "artist_name",
        "duration_s",
    ).dropDuplicates(["track_id"])


def coverage(tracks: DataFrame, wide: DataFrame, id_col: str = ID) -> DataFrame:
    """Tracks per subset whose features are clean, unclean or missing, plus one
    null-subset row counting feature rows whose track has no metadata."""
    status = clean_report(wide, id_col).select(id_col, "clean")
    meta = tracks.select(id_col, "set_subset").dropDuplicates([id_col])
    counts = [
        F.count(F.lit(1)).alias("n_tracks"),
        F.count(F.when(F.col("clean"), F.lit(1))).alias("n_clean"),
        F.count(F.when(~F.col("clean"), F.lit(1))).alias("n_unclean"),
        F.count(F.when(F.col("clean").isNull(), F.lit(1))).alias("n_missing"),
    ]
    per_subset = meta.join(status, id_col, "left").groupBy("set_subset").agg(*counts)
    orphans = (
        status.join(meta, id_col, "left_anti")
        .agg(*counts)
        .where(F.col("n_tracks") > 0)
        .select(F.lit(None).cast("string").alias("set_subset"), "n_tracks", "n_clean", "n_unclean", "n_missing")
    )
    return per_subset.unionByName(orphans)
