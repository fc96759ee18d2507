"""Rating rows: validation, exact-repeat removal and the current rating.

A rating row is valid when user, movie and rating are present and the rating
is a whole number of half stars between 0.5 and 5.0.  Re-deliveries repeat a
row exactly; re-ratings give the same (user, movie) a new row.  The *current*
rating of a (user, movie) is its highest-ranked valid row (see
:func:`cadenza.functions.ratings.currency_rank`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.ratings import currency_rank, invalid_reason, is_valid_rating

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "received_at"]


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Valid rating rows, repeats kept."""
    return ratings.where(is_valid_rating())


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Invalid rating rows with a ``reason`` code."""
    return ratings.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def validated_ratings(ratings: DataFrame) -> DataFrame:
    """Valid rows once each: exact repeats (re-deliveries) collapse to one row."""
    return valid_ratings(ratings).select(*RATING_COLUMNS).distinct()


def validation_counts(ratings: DataFrame) -> DataFrame:
    """One row of counts: rows read, valid rows kept, exact repeats dropped, invalid rows."""
    groups = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_valid", is_valid_rating()
    )
    return groups.agg(
        F.sum("_n").alias("n_read"),
        F.count(F.when(F.col("_valid"), F.lit(1))).alias("n_valid"),
        F.sum(F.when(F.col("_valid"), F.col("_n") - 1).otherwise(F.lit(0))).alias("n_repeated"),
        F.sum(F.when(~F.col("_valid"), F.col("_n")).otherwise(F.lit(0))).alias("n_invalid"),
    )


def current_ratings(ratings: DataFrame, keep_times: bool = False) -> DataFrame:
    """One row per (user_id, movie_id): the highest-ranked valid row.

    A single ``groupBy`` whose ``max`` combines map-side, so a popular movie
    or a very active user never concentrates rows before the combine.
    """
    best = (
        valid_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(F.max(currency_rank()).alias("_best"))
    )
    cols = [F.col("user_id"), F.col("movie_id"), F.col("_best.rating").alias("rating")]
    if keep_times:
        cols += [F.col("_best.rated_at").alias("rated_at"), F.col("_best.received_at").alias("received_at")]
    return best.select(*cols)


def lateness_profile(ratings: DataFrame) -> DataFrame:
    """Rows per arrival-lag bucket with the largest lag in whole seconds.

    ``lag = received_at - rated_at``.  Buckets: ``no_event_time``,
    ``clock_skew`` (negative lag, reporting the most negative lag),
    ``under_1h``, ``1h_to_1d``, ``1d_to_30d`` and ``over_30d``.
    """
    lag_us = F.unix_micros("received_at") - F.unix_micros("rated_at")
    bucket = (
        F.when(F.col("rated_at").isNull(), F.lit("no_event_time"))
        .when(lag_us < 0, F.lit("clock_skew"))
        .when(lag_us < 3600 * 1_000_000, F.lit("under_1h"))
        .when(lag_us < 86400 * 1_000_000, F.lit("1h_to_1d"))
        .when(lag_us < 30 * 86400 * 1_000_000, F.lit("1d_to_30d"))
        .otherwise(F.lit("over_30d"))
    )
    lag_s = F.floor(lag_us / F.lit(1_000_000)).cast("bigint")
    return (
        ratings.select(bucket.alias("bucket"), lag_s.alias("lag_s"))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.when(F.col("bucket") == "clock_skew", F.min("lag_s")).otherwise(F.max("lag_s")).alias("max_lag_seconds"),
        )
    )


def uncatalogued_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids that no catalogue row carries, with counts and arrival span."""
    known = movies.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .join(known, "movie_id", "left_anti")
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("user_id").alias("n_users"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
