"""Clustering jobs over a folder holding ``tracks`` and ``track_features`` tables.

Points are the clean feature vectors, one per track (see
:mod:`cadenza.operators.features`).  Every function takes
``(spark, tables_dir)`` and returns a DataFrame; the whole-job runners also
write their outputs under a fresh folder in the shared work area.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators import (
    batches,
    centroids,
    comparison,
    discriminant,
    exemplars,
    features,
    hierarchy,
    incremental,
    kmeans,
    merge,
    neighbors,
    profile,
    quality,
    restarts,
)
from cadenza.operators.catalog import strip_spaces
from cadenza.operators.centroids import Centers
from cadenza.session import stored, work_dir
from cadenza.sources import csv
from cadenza.sources.tables import FEATURE_DIM, read_table

K = 16
THRESHOLD = 6000.0
BATCH_ROWS = 1000
# 0-based vector positions removed before quality work: the chroma_cqt max
# and chroma_stft max columns.
DROPPED_POSITIONS = list(range(96, 108)) + list(range(180, 192))
SWEEP = list(range(8, 17))


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "track_features")


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.clean_vectors(_wide(spark, tables_dir))


def _tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.normalize_tracks(read_table(spark, tables_dir, "tracks"))


# ---------------------------------------------------------------- loading and cleaning


def load_features(spark: SparkSession, wide: DataFrame, output_dir: str) -> DataFrame:
    """Write clean vectors (``vectors``) and unclean rows (``quarantine``); returns the vectors."""
    features.quarantine_rows(wide).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    features.clean_vectors(wide).write.mode("overwrite").parquet(f"{output_dir}/vectors")
    return spark.read.parquet(f"{output_dir}/vectors")


TRACK_TEXT = T.StructType([T.StructField("track_id", T.LongType()), *(T.StructField(c, T.StringType()) for c in ("set_subset", "genre_top", "title"))])


def load_audio_text(spark: SparkSession, tracks_path: str, features_path: str, output_dir: str) -> DataFrame:
    """Labelled vectors from the two raw text files, written under ``output_dir``.

    The metadata file has two header rows and the fields track id, subset, top
    genre, title and information; the feature file several header rows, the
    track id and one number per feature.  Gives one row per track whose numbers
    are all present and finite; tracks without metadata have null labels.
    """
    fields = ["track_id", "set_subset", "genre_top", "title", "information"]
    tracks = csv.read_keyed_csv(spark, tracks_path, fields, TRACK_TEXT).dropDuplicates(["track_id"])
    genre = strip_spaces(F.col("genre_top"))
    labels = tracks.withColumn("genre_top", F.when(genre != "", genre))
    vectors = features.clean_vectors(csv.read_numbers(spark, features_path, "track_id"))
    joined = vectors.join(labels, "track_id", "left").select("track_id", "set_subset", "genre_top", "title", "features")
    joined.write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def features_validate_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean vector per track, unclean rows set aside."""
    return load_features(spark, _wide(spark, tables_dir), work_dir(spark, "features_validate_load"))


def clean_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, NaN and infinite cell counts per track, and whether its row is usable."""
    return features.clean_report(_wide(spark, tables_dir))


def drop_feature_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean vectors without the 24 dropped positions."""
    return features.drop_positions(_points(spark, tables_dir), DROPPED_POSITIONS, FEATURE_DIM)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean vectors z-scored per position."""
    return features.standardize(_points(spark, tables_dir), FEATURE_DIM)


def select_subset(spark: SparkSession, tables_dir: str, subset: str = "small") -> DataFrame:
    """Feature rows of the tracks in one collection subset."""
    return features.select_subset(_wide(spark, tables_dir), read_table(spark, tables_dir, "tracks"), subset)


def tracks_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized track metadata, written as a table."""
    out = work_dir(spark, "tracks")
    _tracks(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def feature_metadata_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subset, tracks with clean, unclean or missing features, plus orphan feature rows."""
    return features.coverage(read_table(spark, tables_dir, "tracks"), _wide(spark, tables_dir))


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of 1,000 tracks in id order; the feature rows are stored partitioned by batch."""
    root = work_dir(spark, "batches")
    wide = _wide(spark, tables_dir)
    ids = batches.assign_batches(spark, wide, f"{root}/ranks", BATCH_ROWS)
    ids.write.mode("overwrite").parquet(f"{root}/batch_ids")
    stored = spark.read.parquet(f"{root}/batch_ids")
    batches.store_by_batch(features.feature_rows(wide), stored, f"{root}/rows_by_batch")
    return stored


# ---------------------------------------------------------------- seeds and assignment


def _seeds(points: DataFrame, k: int = K) -> Centers:
    return centroids.centers_from_rows(centroids.seed_centroids(points, k, BATCH_ROWS))


def seed_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """16 starting centroids from the first 1,000 clean tracks."""
    return centroids.seed_centroids(_points(spark, tables_dir), K, BATCH_ROWS)


def _assigned(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    points = _points(spark, tables_dir)
    return centroids.assign_nearest(points, _seeds(points, k))


def assign_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean point with its nearest seed centroid and the distance."""
    return _assigned(spark, tables_dir).select("track_id", "cluster_id", "distance")


def flag_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-centroid rows with the outlier flag at the distance threshold."""
    return centroids.flag_outliers(_assigned(spark, tables_dir), THRESHOLD).select(
        "track_id", "cluster_id", "distance", "is_outlier"
    )


def cluster_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum and sum of squares per cluster of the nearest-seed assignment."""
    return centroids.cluster_summaries(_assigned(spark, tables_dir), FEATURE_DIM)


def cluster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, centroid and member ids per cluster of the nearest-seed assignment."""
    return centroids.cluster_members(_assigned(spark, tables_dir), FEATURE_DIM)


def cluster_scatter_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scatter-chart rows of the nearest-seed assignment."""
    return centroids.scatter_table(_assigned(spark, tables_dir))


def cluster_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustered tracks with their top genre."""
    return profile.cluster_labels(_assigned(spark, tables_dir), _tracks(spark, tables_dir)).select(
        "track_id", "cluster_id", "label"
    )


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each genre per cluster."""
    return profile.label_distribution(cluster_labels(spark, tables_dir))


def fold_rare_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre shares per cluster with rare genres folded into 'Others'."""
    return profile.fold_rare_labels(label_distribution(spark, tables_dir), 0.1)


def cluster_genre_purity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top genre and its share per cluster."""
    return profile.genre_purity(cluster_labels(spark, tables_dir))


def merge_to_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries of 32 seed clusters merged down to 16: where each started and ended."""
    points = _points(spark, tables_dir)
    assigned = centroids.assign_nearest(points, _seeds(points, 2 * K))
    summaries = centroids.collect_summaries(centroids.cluster_summaries(assigned, FEATURE_DIM))
    survivors, owner = merge.merge_to_k(summaries, K)
    sizes = {s.cluster_id: s.n for s in survivors}
    rows = [(int(a), int(b), int(sizes[b])) for a, b in sorted(owner.items())]
    return spark.createDataFrame(rows, "seed_cluster_id int, cluster_id int, n bigint")


def cluster_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier points grouped into new clusters (ids from 16) by k-means."""
    flagged = centroids.flag_outliers(_assigned(spark, tables_dir), THRESHOLD)
    outliers = flagged.where(F.col("is_outlier")).select("track_id", "features").persist()
    m = outliers.count()
    if m == 0:
        return spark.createDataFrame([], "track_id bigint, cluster_id int")
    assigned, _ = kmeans.kmeans(outliers, min(K, m), FEATURE_DIM, id_offset=K)
    return assigned.select("track_id", "cluster_id")


def group_outliers(spark: SparkSession, points: DataFrame, output_dir: str, k: int = K, starts: int = 10) -> DataFrame:
    """Group ``points`` by k-means from several starts and mark the tightest result.

    Writes ``groupings`` (start, track_id, cluster_id, distance, is_best), which
    it returns, and ``summaries``: count, sum and sum of squares of each cluster
    of the best start.
    """
    grouped, best = restarts.kmeans_restarts(stored(spark, points.select("track_id", "features"), "outliers"), k, FEATURE_DIM, starts)
    is_best = F.col("start") == F.lit(-1 if best is None else best)
    grouped.select("start", "track_id", "cluster_id", "distance", is_best.alias("is_best")).write.mode("overwrite").parquet(f"{output_dir}/groupings")
    centroids.cluster_summaries(grouped.where(is_best), FEATURE_DIM).write.mode("overwrite").parquet(f"{output_dir}/summaries")
    return spark.read.parquet(f"{output_dir}/groupings")


def outlier_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier tracks grouped from ten different starts."""
    flagged = centroids.flag_outliers(_assigned(spark, tables_dir), THRESHOLD)
    return group_outliers(spark, flagged.where("is_outlier"), work_dir(spark, "outlier_restarts"))


def kmeans_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means with 16 clusters from the first-batch seeds, run to a fixed point."""
    return _kmeans_members(stored(spark, _points(spark, tables_dir), "points")).select("track_id", "cluster_id", "distance")


def _kmeans_members(points: DataFrame) -> DataFrame:
    return kmeans.kmeans(points, K, FEATURE_DIM, seeds=_seeds(points))[0]


# ---------------------------------------------------------------- incremental summary clustering


def fit_summary_clustering(
    spark: SparkSession,
    wide: DataFrame,
    root: str,
    k: int = K,
    threshold: float = THRESHOLD,
    iterations: int = 3,
    points: DataFrame | None = None,
) -> DataFrame:
    """Cluster clean points batch by batch, persisting state under ``root``.

    Running again with the same ``root`` resumes after the last complete
    batch.  Returns (track_id, cluster_id, distance to the final centroid).
    ``points`` may give the clean vectors of ``wide`` where they are already stored.
    """
    if points is None:
        points = features.clean_vectors(wide)
    if points.isEmpty():
        return spark.createDataFrame([], "track_id bigint, cluster_id int, distance double")
    ids = batches.assign_batches(spark, wide, f"{root}/ranks", BATCH_ROWS)
    batches.store_by_batch(points, ids, f"{root}/points_by_batch")
    stored = spark.read.parquet(f"{root}/points_by_batch")
    # The first batch that has a clean point gives the seeds.
    first = stored.agg(F.min("batch_id")).first()[0]
    seeds = centroids.centers_from_rows(centroids.hash_seeds(stored.where(F.col("batch_id") == first), k))
    state = incremental.fit_batches(spark, stored, seeds, f"{root}/state", FEATURE_DIM, k, threshold, iterations)
    return incremental.final_assignment(spark, stored, f"{root}/state", state)


def summary_cluster_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final cluster and distance of every clean point after batch-by-batch clustering."""
    return fit_summary_clustering(spark, _wide(spark, tables_dir), work_dir(spark, "summary_cluster_fit"))


def cluster_quality_of(points: DataFrame, membership: DataFrame, tracks: DataFrame) -> DataFrame:
    """Size, radius, density and genre purity of every cluster of ``membership``.

    Clusters without a labelled track have ``n_labelled`` 0 and a null purity.
    """
    members = points.join(membership.select("track_id", "cluster_id"), "track_id")
    purity = profile.genre_purity(profile.cluster_labels(membership, tracks)).select("cluster_id", "n_labelled", "purity")
    return quality.density(members, "cluster_id", FEATURE_DIM).join(purity, "cluster_id", "left").select(
        "cluster_id", "n", "radius", "density", F.coalesce("n_labelled", F.lit(0)).cast("bigint").alias("n_labelled"), "purity"
    )


def summary_cluster_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the batch-by-batch clusters next to those of plain k-means."""
    points = stored(spark, _points(spark, tables_dir), "points")
    tracks = _tracks(spark, tables_dir)
    summary = fit_summary_clustering(spark, _wide(spark, tables_dir), work_dir(spark, "summary_cluster_fit"), points=points)
    both = {"summary": summary, "kmeans": _kmeans_members(points).select("track_id", "cluster_id")}
    rows = [
        cluster_quality_of(points, stored(spark, found, f"{method}-members"), tracks).select(F.lit(method).alias("method"), "*")
        for method, found in both.items()
    ]
    return rows[0].unionByName(rows[1])


def summary_clustering_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole summary-clustering job: cluster, write membership, and report each cluster's genre mix."""
    root = work_dir(spark, "summary_clustering_run")
    assigned = fit_summary_clustering(spark, _wide(spark, tables_dir), root)
    assigned.write.mode("overwrite").parquet(f"{root}/assignment")
    membership = spark.read.parquet(f"{root}/assignment")
    labels = profile.cluster_labels(membership, _tracks(spark, tables_dir))
    mix = profile.fold_rare_labels(profile.label_distribution(labels), 0.1)
    mix.write.mode("overwrite").parquet(f"{root}/genre_mix")
    return spark.read.parquet(f"{root}/genre_mix")


# ---------------------------------------------------------------- genre clusters and quality


def _genre_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized clean vectors of tracks with a top genre, with ``genre`` and an int ``gid``."""
    std = features.standardize(_points(spark, tables_dir), FEATURE_DIM)
    genres = _tracks(spark, tables_dir).where(F.col("genre_top").isNotNull()).select(
        "track_id", F.col("genre_top").alias("genre")
    )
    pts = std.join(genres, "track_id")
    names = sorted(r.genre for r in pts.select("genre").distinct().collect())
    if not names:
        return pts.withColumn("gid", F.lit(None).cast("int"))
    lookup = F.create_map(*[x for i, g in enumerate(names) for x in (F.lit(g), F.lit(i))])
    return pts.withColumn("gid", F.element_at(lookup, F.col("genre")))


def cluster_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean standardized vector per genre."""
    return quality.centroids(_genre_points(spark, tables_dir), "genre", FEATURE_DIM)


def cluster_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest member distance to the centroid per genre."""
    return quality.radius(_genre_points(spark, tables_dir), "genre", FEATURE_DIM).select("genre", "radius")


def cluster_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per unit circle area per genre."""
    return quality.density(_genre_points(spark, tables_dir), "genre", FEATURE_DIM)


def _genre_diameter(pts: DataFrame) -> DataFrame:
    names = pts.select("gid", "genre").distinct()
    return quality.diameter(pts, "gid").join(names, "gid").select("genre", "diameter")


def cluster_diameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest within-genre distance, computed block against block."""
    return _genre_diameter(_genre_points(spark, tables_dir).persist())


def cluster_diameter_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear-time lower and upper bounds on each genre's diameter."""
    return quality.diameter_bounds(_genre_points(spark, tables_dir), "genre", FEATURE_DIM)


def _labelled(pts: DataFrame) -> DataFrame:
    return pts.withColumn("labels", F.array(F.col("gid")))


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean silhouette of the genre clusters."""
    pts = _labelled(_genre_points(spark, tables_dir)).persist()
    n = pts.count()
    res = quality.silhouette(pts).first()
    sil = None if res is None else res["silhouette"]
    return spark.createDataFrame([(n, sil)], "n_points bigint, silhouette double")


def silhouette_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of the genre clusters from a bounded hash sample of anchors."""
    return quality.silhouette_sampled(_labelled(_genre_points(spark, tables_dir)).persist())


def cluster_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, radius, diameter, density and mean silhouette per genre."""
    pts = _labelled(_genre_points(spark, tables_dir)).persist()
    dens = quality.density(pts, "genre", FEATURE_DIM)
    diam = _genre_diameter(pts)
    sil = (
        quality.silhouette_samples(pts, pts)
        .join(pts.select("track_id", "genre"), "track_id")
        .groupBy("genre")
        .agg(F.avg("score").alias("silhouette"))
    )
    return dens.join(diam, "genre").join(sil, "genre", "left").select(
        "genre", "n", "radius", "diameter", "density", "silhouette"
    )


# ---------------------------------------------------------------- Ward and the choice of k


def _small_subset_points(spark: SparkSession, tables_dir: str, subset: str = "small") -> DataFrame:
    """Clean vectors of one subset, 24 positions dropped, standardized over those points."""
    members = read_table(spark, tables_dir, "tracks").where(F.col("set_subset") == F.lit(subset)).select("track_id")
    pts = _points(spark, tables_dir).join(members, "track_id", "left_semi")
    dim = FEATURE_DIM - len(DROPPED_POSITIONS)
    return features.standardize(features.drop_positions(pts, DROPPED_POSITIONS, FEATURE_DIM), dim)


def agglomerative_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ward labels of the small-subset tracks at 16 clusters."""
    pts = _small_subset_points(spark, tables_dir).persist()
    n = pts.count()
    if n == 0:
        return spark.createDataFrame([], "track_id bigint, cluster_id int")
    dim = FEATURE_DIM - len(DROPPED_POSITIONS)
    labels = hierarchy.ward_cluster(pts, [min(K, n)], dim)
    return labels.select("track_id", F.col("labels")[0].alias("cluster_id"))


def _sweep(pts: DataFrame, dim: int) -> DataFrame:
    """(k, mean_density, silhouette) for every Ward cut in the sweep not above the point count."""
    spark = pts.sparkSession
    n = pts.count()
    cuts = [k for k in SWEEP if k <= n]
    if not cuts:
        return spark.createDataFrame([], "k int, mean_density double, silhouette double")
    labelled = hierarchy.ward_cluster(pts, cuts, dim).join(pts, "track_id").persist()
    sil = quality.silhouette(labelled)
    exploded = labelled.select(
        "track_id", "features", F.posexplode("labels").alias("labeling", "cluster")
    ).withColumn("_key", F.concat_ws(":", "labeling", "cluster"))
    dens = (
        quality.density(exploded, "_key", dim)
        .withColumn("labeling", F.split("_key", ":")[0].cast("int"))
        .groupBy("labeling")
        .agg(F.avg("density").alias("mean_density"))
    )
    k_of = F.create_map(*[x for i, k in enumerate(cuts) for x in (F.lit(i), F.lit(k))])
    return dens.join(sil, "labeling").select(
        F.element_at(k_of, F.col("labeling")).cast("int").alias("k"), "mean_density", "silhouette"
    )


def _mark_best(sweep: DataFrame, by: str) -> DataFrame:
    rows = sweep.collect()
    best = None
    for r in sorted(rows, key=lambda r: r.k):
        v = r[by]
        if v is not None and not np.isnan(v) and (best is None or v > best[1]):
            best = (r.k, v)
    if best is None and rows:
        best = (min(r.k for r in rows), None)
    chosen = None if best is None else best[0]
    # One row for each k: returned as collected, so that the sweep runs once.
    marked = [(*r, r.k == chosen) for r in rows]
    return sweep.sparkSession.createDataFrame(marked, T.StructType([*sweep.schema.fields, T.StructField("is_best", T.BooleanType())]))


def choose_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ward cuts at k = 8..16 scored by density and silhouette; the best silhouette is marked."""
    pts = _small_subset_points(spark, tables_dir).persist()
    return _mark_best(_sweep(pts, FEATURE_DIM - len(DROPPED_POSITIONS)), "silhouette")


def best_k_sweep(spark: SparkSession, tables_dir: str, output_dir: str) -> tuple[DataFrame, int | None]:
    """Whole k-sweep job: writes the per-k table and returns it with the chosen k."""
    pts = _small_subset_points(spark, tables_dir).persist()
    table = _mark_best(_sweep(pts, FEATURE_DIM - len(DROPPED_POSITIONS)), "mean_density")
    table.write.mode("overwrite").parquet(output_dir)
    stored = spark.read.parquet(output_dir)
    best = stored.where(F.col("is_best")).select("k").first()
    return stored, None if best is None else int(best.k)


def best_k_sweep_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-k density and silhouette of Ward cuts on the small subset, best density marked."""
    table, _ = best_k_sweep(spark, tables_dir, work_dir(spark, "best_k_sweep"))
    return table


def ward_microcluster_labels(spark: SparkSession, tables_dir: str, leaves: int = 512) -> DataFrame:
    """Ward clustering of every clean standardized point into 16 clusters over k-means micro-clusters."""
    pts = features.standardize(_points(spark, tables_dir), FEATURE_DIM).persist()
    return hierarchy.ward_over_microclusters(pts, K, FEATURE_DIM, leaves)


# ---------------------------------------------------------------- exemplar clustering


def seed_exemplars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten hash-chosen exemplar rows for each of 16 clusters."""
    return exemplars.seed_exemplars(_points(spark, tables_dir), K, 10)


def assign_to_exemplars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean point with the nearest exemplar-mean centroid."""
    points = _points(spark, tables_dir).persist()
    assigned, _ = exemplars.assign_to_exemplars(points, exemplars.with_features(points, exemplars.seed_exemplars(points, K, 10)))
    return assigned.select("track_id", "cluster_id", "distance")


def refresh_exemplars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One refresh round from the seeded exemplars."""
    points = _points(spark, tables_dir).persist()
    seeds = exemplars.with_features(points, exemplars.seed_exemplars(points, K, 10))
    assigned, centers = exemplars.assign_to_exemplars(points, seeds)
    rows = [(r.cluster_id, r.track_id, r.distance) for r in exemplars.refresh_exemplars(seeds, assigned, centers, 10)]
    return spark.createDataFrame(rows, "cluster_id int, track_id bigint, distance double")


def exemplar_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final exemplars after 10 rounds."""
    points = stored(spark, _points(spark, tables_dir), "points")
    rows = [(r.cluster_id, r.track_id) for r in exemplars.exemplar_fit(points, K, 10, 10)]
    return spark.createDataFrame(rows, "cluster_id int, track_id bigint")


def exemplar_clustering_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole exemplar job: 10 rounds, then the scatter rows of exemplars and recomputed centroids."""
    points = stored(spark, _points(spark, tables_dir), "points")
    final = exemplars.exemplar_fit(points, K, 10, 10)
    centers = exemplars.exemplar_centers(final)
    rows = [("point", r.track_id, r.cluster_id, r.features[0], r.features[1]) for r in final]
    rows += [("centroid", None, c, float(v[0]), float(v[1])) for c, v in zip(centers.ids, centers.matrix)]
    out = work_dir(spark, "exemplar_clustering_run")
    chart = spark.createDataFrame(rows, "kind string, track_id bigint, cluster_id int, x double, y double")
    chart.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- analyses across jobs


def similar_tracks_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tracks that sound most like each track."""
    points = stored(spark, features.standardize(_points(spark, tables_dir), FEATURE_DIM), "standardized")
    return neighbors.nearest_neighbors(spark, points, 10)


def predict_missing_genres(spark: SparkSession, points: DataFrame, tracks: DataFrame, output_dir: str) -> DataFrame:
    """Genres of all tracks outside the labelled training split, from their features.

    ``points`` are standardized vectors, ``tracks`` the metadata.  Writes
    ``predictions`` and, for the validation and test splits, ``accuracy``: the
    share of tracks with a genre for which the prediction is right.
    """
    known = stored(spark, points.join(tracks.select("track_id", "set_split", F.col("genre_top").alias("genre")), "track_id"), "genre-points")
    learns = (F.col("set_split") == "training") & F.col("genre").isNotNull()
    model = discriminant.fit_discriminant(known.where(learns), "genre", "features", FEATURE_DIM)
    if model is None:
        return spark.createDataFrame([], "track_id bigint, genre string, predicted_genre string")
    rest = known.where(~F.coalesce(learns, F.lit(False)))
    rest.select("track_id", "set_split", "genre", model.predict("features").alias("predicted_genre")).write.mode("overwrite").parquet(f"{output_dir}/predictions")
    predictions = spark.read.parquet(f"{output_dir}/predictions")
    judged = predictions.where("genre is not null and set_split in ('validation', 'test')")
    share = F.avg((F.col("genre") == F.col("predicted_genre")).cast("double"))
    judged.groupBy("set_split").agg(F.count(F.lit(1)).alias("n"), share.alias("accuracy")).write.mode("overwrite").parquet(f"{output_dir}/accuracy")
    return predictions.select("track_id", "genre", "predicted_genre")


def missing_genre_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted genres for the tracks that lack one, and for those set aside to check them."""
    points = features.standardize(_points(spark, tables_dir), FEATURE_DIM)
    return predict_missing_genres(spark, points, _tracks(spark, tables_dir), work_dir(spark, "missing_genre_run"))


def clustering_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separation of the three clusterings, and how well each agrees with the genres."""
    points = stored(spark, _points(spark, tables_dir), "points")
    schema = "method string, n_points bigint, n_clusters bigint, davies_bouldin double, n_labelled bigint, adjusted_rand double"
    if points.isEmpty():
        return spark.createDataFrame([], schema)
    genres = _tracks(spark, tables_dir).where("genre_top is not null").select("track_id", F.col("genre_top").alias("label"))
    final = exemplars.exemplar_fit(points, K, 10, 10)
    found = {
        "summary": fit_summary_clustering(spark, _wide(spark, tables_dir), work_dir(spark, "summary_cluster_fit"), points=points),
        "kmeans": _kmeans_members(points),
        "exemplar": exemplars.assign_to_exemplars(points, final)[0],
    }
    rows = []
    for method, assigned in found.items():
        if "features" not in assigned.columns:
            assigned = points.join(assigned.select("track_id", "cluster_id"), "track_id")
        members = stored(spark, assigned.select("track_id", "cluster_id", "features"), f"{method}-members")
        n, clusters = members.agg(F.count(F.lit(1)), F.count_distinct("cluster_id")).first()
        rows.append((method, n, clusters, comparison.davies_bouldin(members, FEATURE_DIM), *comparison.adjusted_rand(members.join(genres, "track_id"))))
    return spark.createDataFrame(rows, schema)
