"""Streaming rating jobs.

Rating files arrive in a folder (in arrival order) and are read with a fixed
schema.  Each job handles a micro-batch with ordinary DataFrame operations in
``foreachBatch``:

* ingest: validate, quarantine invalid rows with a reason, drop exact
  repeats (also against earlier micro-batches with the same arrival times),
  append the clean rows;
* current ratings: a change log holding, per micro-batch, the (user, movie)
  pairs whose current rating changed and their new current row; the current
  table is the highest-ranked row per pair over the log;
* item statistics: per-movie count and sum deltas from the changes (a
  re-rating retracts the old rating), published after every micro-batch;
* item similarity: per-pair deltas of the similarity sums from the changes,
  joining each changed rating with the user's other current ratings before
  and after the micro-batch.

Because the current rating is a maximum over a fixed ranking, none of the
results depend on micro-batch boundaries, late rows or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.ratings import currency_rank
from cadenza.operators.joins import grid_join
from cadenza.operators.ratings import RATING_COLUMNS, current_ratings, invalid_ratings, validated_ratings
from cadenza.operators.similarity import pearson_from_sums
from cadenza.sources.tables import RATINGS_SCHEMA
from cadenza.streaming.common import read_batches, run_stream, write_batch

KEYS = ["user_id", "movie_id"]
ROW_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, received_at timestamp"
CHANGE_SCHEMA = ROW_SCHEMA + ", old_rating double"


def rating_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Rating files of a folder as a stream, oldest files first, with the fixed schema."""
    return (
        spark.readStream.schema(RATINGS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


# ---------------------------------------------------------------- ingest


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Quarantine invalid rows; append valid rows not already stored."""
    write_batch(invalid_ratings(batch), f"{out}/quarantine", batch_id)
    fresh = validated_ratings(batch).persist()
    lo_hi = fresh.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if lo_hi is not None and lo_hi.lo is not None:
        earlier = read_batches(spark, f"{out}/clean", ROW_SCHEMA, before=batch_id).where(
            F.col("received_at").between(lo_hi.lo, lo_hi.hi)
        )
        same = [fresh[c].eqNullSafe(earlier[c]) for c in RATING_COLUMNS]
        fresh = fresh.join(earlier, same, "left_anti")
    write_batch(fresh, f"{out}/clean", batch_id)


def ingest_ratings(
    spark: SparkSession, source_dir: str, out: str, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Start the ingest query (stops when the available files are consumed)."""
    return run_stream(
        rating_stream(spark, source_dir, max_files_per_trigger),
        lambda df, bid: ingest_batch(spark, df, bid, out),
        checkpoint,
    )


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Every valid row ingested so far, once."""
    return read_batches(spark, f"{out}/clean", ROW_SCHEMA).select(*RATING_COLUMNS)


# ---------------------------------------------------------------- current ratings


def current_changes(spark: SparkSession, batch: DataFrame, batch_id: int, log: str) -> DataFrame:
    """Pairs whose current rating this micro-batch changes: new row plus ``old_rating``."""
    fresh = current_ratings(batch, keep_times=True).withColumn("_new", currency_rank())
    prior = (
        read_batches(spark, log, CHANGE_SCHEMA, before=batch_id)
        .join(fresh.select(*KEYS), KEYS, "left_semi")
        .groupBy(*KEYS)
        .agg(F.max(currency_rank()).alias("_old"))
    )
    joined = fresh.join(prior, KEYS, "left")
    return joined.where(F.col("_old").isNull() | (F.col("_new") > F.col("_old"))).select(
        *RATING_COLUMNS, F.col("_old.rating").alias("old_rating")
    )


def read_current_log(spark: SparkSession, log: str) -> DataFrame:
    """Current rating per (user, movie) from a change log."""
    return (
        read_batches(spark, log, CHANGE_SCHEMA)
        .groupBy(*KEYS)
        .agg(F.max(currency_rank()).alias("_b"))
        .select(
            *KEYS,
            F.col("_b.rating").alias("rating"),
            F.col("_b.rated_at").alias("rated_at"),
            F.col("_b.received_at").alias("received_at"),
        )
    )


def current_ratings_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Append this micro-batch's changes to the log; returns them (persisted)."""
    changes = current_changes(spark, batch, batch_id, f"{out}/changes").persist()
    write_batch(changes, f"{out}/changes", batch_id)
    return changes


def track_current_ratings(
    spark: SparkSession, source_dir: str, out: str, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Start the current-ratings query."""
    return run_stream(
        rating_stream(spark, source_dir, max_files_per_trigger),
        lambda df, bid: current_ratings_batch(spark, df, bid, out).unpersist(),
        checkpoint,
    )


# ---------------------------------------------------------------- item statistics

DELTA_SCHEMA = "movie_id bigint, dn bigint, dsum double"


def item_stats_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Per-movie deltas of this micro-batch, then the refreshed statistics of the touched movies."""
    changes = current_ratings_batch(spark, batch, batch_id, out)
    deltas = changes.groupBy("movie_id").agg(
        F.sum(F.when(F.col("old_rating").isNull(), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("dn"),
        F.sum(F.col("rating") - F.coalesce(F.col("old_rating"), F.lit(0.0))).alias("dsum"),
    )
    write_batch(deltas, f"{out}/deltas", batch_id)
    touched = changes.select("movie_id").distinct()
    upto = read_batches(spark, f"{out}/deltas", DELTA_SCHEMA).where(F.col("batch_id") <= batch_id)
    write_batch(_stats(upto.join(touched, "movie_id", "left_semi")), f"{out}/published", batch_id)
    changes.unpersist()


def _stats(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy("movie_id")
        .agg(F.sum("dn").alias("n_ratings"), F.sum("dsum").alias("_sum"))
        .where(F.col("n_ratings") > 0)
        .select("movie_id", "n_ratings", (F.col("_sum") / F.col("n_ratings")).alias("mean_rating"))
    )


def track_item_stats(
    spark: SparkSession, source_dir: str, out: str, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Start the item-statistics query."""
    return run_stream(
        rating_stream(spark, source_dir, max_files_per_trigger),
        lambda df, bid: item_stats_batch(spark, df, bid, out),
        checkpoint,
    )


def read_item_stats(spark: SparkSession, out: str) -> DataFrame:
    """Count and mean of current ratings per movie, from all deltas so far."""
    return _stats(read_batches(spark, f"{out}/deltas", DELTA_SCHEMA))


# ---------------------------------------------------------------- item similarity

PAIR_SCHEMA = "movie_a bigint, movie_b bigint, support bigint, sx double, sy double, sxy double, sxx double, syy double"


def _signed_pairs(rows: DataFrame, sign: int) -> DataFrame:
    """Pairs of one user's current ratings with at least one changed movie, each pair once."""
    left = rows.where(F.col("changed")).select("user_id", F.col("movie_id").alias("m1"), F.col("rating").alias("r1"))
    right = rows.select("user_id", F.col("movie_id").alias("m2"), F.col("rating").alias("r2"), F.col("changed").alias("c2"))
    pairs = grid_join(
        left,
        right,
        ["user_id"],
        ["m1"],
        ["m2"],
        condition=lambda l, r: (l["m1"] != r["m2"]) & (~r["c2"] | (l["m1"] < r["m2"])),
    )
    a_first = F.col("m1") < F.col("m2")
    x = F.when(a_first, F.col("r1")).otherwise(F.col("r2"))
    y = F.when(a_first, F.col("r2")).otherwise(F.col("r1"))
    s = F.lit(float(sign))
    return pairs.select(
        F.least("m1", "m2").alias("movie_a"),
        F.greatest("m1", "m2").alias("movie_b"),
        F.lit(sign).cast("bigint").alias("dn"),
        (s * x).alias("dsx"),
        (s * y).alias("dsy"),
        (s * x * y).alias("dsxy"),
        (s * x * x).alias("dsxx"),
        (s * y * y).alias("dsyy"),
    )


def item_similarity_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Per-pair deltas of the similarity sums caused by this micro-batch's changes."""
    changes = current_ratings_batch(spark, batch, batch_id, out)
    users = changes.select("user_id").distinct()
    before = (
        read_batches(spark, f"{out}/changes", CHANGE_SCHEMA, before=batch_id)
        .join(users, "user_id", "left_semi")
        .groupBy(*KEYS)
        .agg(F.max(currency_rank()).alias("_b"))
        .select(*KEYS, F.col("_b.rating").alias("rating"))
    )
    changed_keys = changes.select(*KEYS, F.lit(True).alias("changed"))
    old_rows = before.join(changed_keys, KEYS, "left").fillna(False, ["changed"])
    new_rows = (
        before.join(changed_keys, KEYS, "left_anti")
        .withColumn("changed", F.lit(False))
        .unionByName(changes.select(*KEYS, "rating", F.lit(True).alias("changed")))
    )
    deltas = (
        _signed_pairs(new_rows, 1)
        .unionByName(_signed_pairs(old_rows, -1))
        .groupBy("movie_a", "movie_b")
        .agg(
            F.sum("dn").alias("support"),
            F.sum("dsx").alias("sx"),
            F.sum("dsy").alias("sy"),
            F.sum("dsxy").alias("sxy"),
            F.sum("dsxx").alias("sxx"),
            F.sum("dsyy").alias("syy"),
        )
    )
    write_batch(deltas, f"{out}/pair_deltas", batch_id)
    changes.unpersist()


def track_item_similarity(
    spark: SparkSession, source_dir: str, out: str, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Start the item-similarity query."""
    return run_stream(
        rating_stream(spark, source_dir, max_files_per_trigger),
        lambda df, bid: item_similarity_batch(spark, df, bid, out),
        checkpoint,
    )


def read_item_similarity(spark: SparkSession, out: str, min_support: int = 2) -> DataFrame:
    """Similarities from the per-pair sums accumulated so far."""
    sums = (
        read_batches(spark, f"{out}/pair_deltas", PAIR_SCHEMA)
        .groupBy("movie_a", "movie_b")
        .agg(*[F.sum(c).alias(c) for c in ["support", "sx", "sy", "sxy", "sxx", "syy"]])
        .where(F.col("support") >= min_support)
    )
    return pearson_from_sums(sums)
