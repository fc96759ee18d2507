"""What is inside each cluster: labels, label shares, folded shares, purity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OTHERS = "Others"


def cluster_labels(membership: DataFrame, tracks: DataFrame) -> DataFrame:
    """Clustered tracks with their trimmed top genre; tracks without one drop out.

    ``tracks`` must already be normalized (see
    :func:`cadenza.operators.features.normalize_tracks`).  A track counts once
    per cluster.
    """
    genres = tracks.where(F.col("genre_top").isNotNull()).select("track_id", F.col("genre_top").alias("label"))
    return membership.select("track_id", "cluster_id").distinct().join(genres, "track_id")


def label_distribution(labels: DataFrame) -> DataFrame:
    """Count and share of each label within each cluster."""
    counts = labels.groupBy("cluster_id", "label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("cluster_id"))
    return counts.withColumn("share", F.col("n") / total)


def fold_rare_labels(distribution: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Labels whose share is below ``min_share`` become ``Others`` (a real ``Others`` adds in).

    The comparison is made on counts (``n >= min_share * total``), so a share
    exactly at the limit is kept whatever the floating-point rounding.
    """
    total = F.sum("n").over(Window.partitionBy("cluster_id"))
    scale = 1_000_000
    keep = F.col("n") * F.lit(scale) >= F.lit(int(round(min_share * scale))) * F.col("_total")
    folded = (
        distribution.withColumn("_total", total)
        .withColumn("label", F.when(keep, F.col("label")).otherwise(F.lit(OTHERS)))
        .groupBy("cluster_id", "label")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > 0)
    )
    return folded.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("cluster_id")))


def genre_purity(labels: DataFrame) -> DataFrame:
    """Per cluster: labelled tracks, the most frequent label (ties to code-point order) and its share."""
    counts = labels.groupBy("cluster_id", "label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("cluster_id").orderBy(F.col("n").desc(), F.col("label"))
    return (
        counts.withColumn("n_labelled", F.sum("n").over(Window.partitionBy("cluster_id")))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            "cluster_id",
            "n_labelled",
            F.col("label").alias("top_label"),
            (F.col("n") / F.col("n_labelled")).alias("purity"),
        )
    )
