"""Streaming feature jobs.

* load: each micro-batch's clean rows become vectors, stored under the batch
  id unless the track is already stored; unclean rows go to a quarantine.
* summary clustering: each micro-batch of new clean vectors is one batch of
  the incremental summary clustering (:mod:`cadenza.operators.incremental`);
  the state is written under the micro-batch id, and a micro-batch whose
  state is already complete is skipped when replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.vectors import is_finite_vector
from cadenza.operators import features, incremental
from cadenza.operators.centroids import centers_from_rows, hash_seeds
from cadenza.sources.tables import FEATURE_DIM, TRACK_FEATURES_SCHEMA
from cadenza.streaming.common import read_batches, run_stream, write_batch

VECTOR_SCHEMA = "track_id bigint, features array<double>"


def feature_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Wide feature files of a folder as a stream with the fixed schema."""
    return (
        spark.readStream.schema(TRACK_FEATURES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def _new_clean_vectors(spark: SparkSession, batch: DataFrame, batch_id: int, stored_path: str) -> DataFrame:
    rows = features.feature_rows(batch)
    clean = rows.where(is_finite_vector("features", FEATURE_DIM)).dropDuplicates(["track_id"])
    seen = read_batches(spark, stored_path, VECTOR_SCHEMA, before=batch_id).select("track_id")
    return clean.join(seen, "track_id", "left_anti")


def load_features_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Quarantine unclean rows and store the batch's new clean vectors."""
    write_batch(features.quarantine_rows(batch), f"{out}/quarantine", batch_id)
    write_batch(_new_clean_vectors(spark, batch, batch_id, f"{out}/vectors"), f"{out}/vectors", batch_id)


def load_features_stream(
    spark: SparkSession, source_dir: str, out: str, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Start the feature-loading query."""
    return run_stream(
        feature_stream(spark, source_dir, max_files_per_trigger),
        lambda df, bid: load_features_batch(spark, df, bid, out),
        checkpoint,
    )


def read_loaded_features(spark: SparkSession, out: str) -> DataFrame:
    """Every stored clean vector, one per track."""
    return read_batches(spark, f"{out}/vectors", VECTOR_SCHEMA).select("track_id", "features")


def cluster_features_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, out: str, k: int, threshold: float, iterations: int
) -> None:
    """One micro-batch of the incremental summary clustering."""
    state_dir = f"{out}/state"
    done = incremental.completed_batches(spark, state_dir)
    if batch_id in done:
        return
    prior = [b for b in done if b < batch_id]
    points = _new_clean_vectors(spark, batch, batch_id, f"{out}/vectors").persist()
    write_batch(points, f"{out}/vectors", batch_id)
    if prior:
        state = incremental.load_state(spark, state_dir, prior[-1])
    else:
        if points.isEmpty():
            points.unpersist()
            return
        state = incremental.initial_state(centers_from_rows(hash_seeds(points, k)))
    held: list[DataFrame] = []
    if points.isEmpty():
        membership = spark.createDataFrame([], "track_id bigint, cluster_id int")
    else:
        state, membership, held = incremental.process_batch(points, state, k, threshold, iterations, FEATURE_DIM)
    state.last_batch = batch_id
    incremental.save_batch(spark, state_dir, batch_id, state, membership)
    incremental.release(held)
    points.unpersist()


def cluster_features_stream(
    spark: SparkSession,
    source_dir: str,
    out: str,
    checkpoint: str,
    k: int = 16,
    threshold: float = 6000.0,
    iterations: int = 3,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the streaming summary clustering."""
    return run_stream(
        feature_stream(spark, source_dir, max_files_per_trigger),
        lambda df, bid: cluster_features_batch(spark, df, bid, out, k, threshold, iterations),
        checkpoint,
    )


def read_stream_clustering(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """(membership, summaries) after the last complete micro-batch."""
    state_dir = f"{out}/state"
    done = incremental.completed_batches(spark, state_dir)
    if not done:
        return (
            spark.createDataFrame([], "track_id bigint, cluster_id int"),
            spark.createDataFrame([], "cluster_id int, n bigint, centroid array<double>"),
        )
    state = incremental.load_state(spark, state_dir, done[-1])
    rows = [(s.cluster_id, int(s.n), [float(v) for v in s.sum / s.n]) for s in state.clusters if s.n > 0]
    summaries = spark.createDataFrame(rows, "cluster_id int, n bigint, centroid array<double>")
    return incremental.read_membership(spark, state_dir, state), summaries
