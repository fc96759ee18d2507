"""Holdout scoring: error columns, summary errors and report lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.catalog import movie_genres


def pct_error(actual: str = "rating", predicted: str = "prediction") -> Column:
    """Absolute percentage error; null when the actual rating is 0."""
    return F.try_divide(F.abs(F.col(actual) - F.col(predicted)), F.col(actual)) * F.lit(100.0)


def with_pct_error(scored: DataFrame) -> DataFrame:
    """Scored rows plus ``pct_error``."""
    return scored.withColumn("pct_error", pct_error())


def holdout_rmse(scored: DataFrame) -> DataFrame:
    """One row: counts, RMSE overall and with neighbours, and mean percentage error."""
    sq = (F.col("rating") - F.col("prediction")) ** 2
    has = F.col("n_neighbors") > 0
    return scored.agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.count(F.when(has, F.lit(1))).alias("n_with_neighbors"),
        F.sqrt(F.avg(sq)).alias("rmse"),
        F.sqrt(F.avg(F.when(has, sq))).alias("rmse_with_neighbors"),
        F.avg(pct_error()).alias("mean_pct_error"),
    )


def error_by_genre(scored: DataFrame, movies: DataFrame) -> DataFrame:
    """Holdout error per genre of the target movie (targets without genres drop out)."""
    err = F.col("rating") - F.col("prediction")
    return (
        scored.join(movie_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("n_neighbors") == 0, F.lit(1))).alias("n_fallback"),
            F.avg(F.abs(err)).alias("mae"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
        )
    )


def holdout_coverage(held: DataFrame, train: DataFrame, similar: DataFrame) -> DataFrame:
    """Held-out ratings with something to predict from, by the user's activity.

    ``similar`` holds the history rows with a similarity (see
    :func:`cadenza.operators.prediction.similar_history`).  Users fall into
    buckets named by the largest power of two not above their number of
    training ratings, or 0 without any.
    """
    found = similar.groupBy("user_id", F.col("target_movie_id").alias("movie_id")).agg(
        F.max(F.col("similarity") > 0).alias("_positive")
    )
    activity = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    # The binary digits of a count tell its power of two exactly.
    bucket = F.when(F.col("_n").isNull(), F.lit(0)).otherwise(F.expr("shiftleft(1L, length(bin(_n)) - 1)"))
    return (
        held.select("user_id", "movie_id")
        .join(found, ["user_id", "movie_id"], "left")
        .join(activity, "user_id", "left")
        .groupBy(bucket.cast("bigint").alias("min_ratings"))
        .agg(
            F.count(F.lit(1)).alias("n_holdout"),
            F.count("_positive").alias("n_comparable"),
            F.count(F.when(F.col("_positive"), F.lit(1))).alias("n_with_neighbors"),
        )
        .withColumn("coverage", F.col("n_with_neighbors") / F.col("n_holdout"))
    )


def holdout_baselines(scored: DataFrame, train: DataFrame) -> DataFrame:
    """Errors of the similarity model and of plain training means, one row each.

    All four predictors are judged on the same targets: those with neighbours.
    """
    overall = train.agg(F.avg("rating")).first()[0]
    movies = train.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    users = train.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    targets = (
        scored.where(F.col("n_neighbors") > 0)
        .join(movies, "movie_id", "left")
        .join(users, "user_id", "left")
        .withColumn("overall_mean", F.lit(overall).cast("double"))
        .withColumnRenamed("prediction", "item_similarity")
    )
    predictors = ["item_similarity", "movie_mean", "user_mean", "overall_mean"]
    errors = []
    for name in predictors:
        miss = F.col("rating") - F.col(name)
        errors.append(F.struct(F.lit(name).alias("predictor"), F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(miss * miss)).alias("rmse"), F.avg(F.abs(miss)).alias("mae")))
    return targets.agg(F.array(*errors).alias("errors")).select(F.explode("errors").alias("e")).select("e.*")


def support_effect(held: DataFrame, similar: DataFrame, sims: DataFrame, minimums: Sequence[int]) -> DataFrame:
    """What a minimum number of common raters does to the holdout error.

    One row per minimum.  The neighbours of every target are read once and
    summed for all minimums together.  ``rmse_common`` covers only targets that
    keep a neighbour at every minimum.
    """
    sums, pairs, errors = [], [], []
    for m in minimums:
        counts = F.col("support") >= m
        sums += [
            (F.sum(F.when(counts, F.col("similarity") * F.col("rating"))) / F.sum(F.when(counts, F.col("similarity")))).alias(f"_pred_{m}")
        ]
        pairs.append(F.struct(F.lit(m).cast("bigint").alias("min_support"), F.count(F.when(counts, F.lit(1))).alias("n_pairs")))
    neighbors = similar.where(F.col("similarity") > 0).groupBy("user_id", F.col("target_movie_id").alias("movie_id")).agg(*sums)
    scored = held.select("user_id", "movie_id", "rating").join(neighbors, ["user_id", "movie_id"], "left")
    everywhere = reduce(and_, (F.col(f"_pred_{m}").isNotNull() for m in minimums))
    for m in minimums:
        miss = F.col("rating") - F.coalesce(F.col(f"_pred_{m}"), F.lit(0.0))
        errors.append(
            F.struct(
                F.lit(m).cast("bigint").alias("min_support"),
                F.count(f"_pred_{m}").alias("n_with_neighbors"),
                F.sqrt(F.avg(miss * miss)).alias("rmse"),
                F.sqrt(F.avg(F.when(everywhere, miss * miss))).alias("rmse_common"),
            )
        )
    by_minimum = scored.agg(F.array(*errors).alias("rows")).select(F.explode("rows").alias("r")).select("r.*")
    n_pairs = sims.where(F.col("similarity").isNotNull()).agg(F.array(*pairs).alias("rows")).select(F.explode("rows").alias("r")).select("r.*")
    return n_pairs.join(by_minimum, "min_support")


def _fixed(col: Column, decimals: int) -> Column:
    """Plain decimal text rounded half away from zero to ``decimals`` places."""
    return F.regexp_replace(F.format_number(F.round(col, decimals), decimals), ",", "")


def report_lines(scored: DataFrame) -> DataFrame:
    """One human-readable line per held-out rating (column ``line``)."""
    return scored.select(
        F.concat(
            F.lit("Predicted rating for user "),
            F.col("user_id").cast("string"),
            F.lit(" and movie "),
            F.col("movie_id").cast("string"),
            F.lit(": "),
            _fixed(F.col("prediction"), 2),
            F.lit(" | real rating = "),
            _fixed(F.col("rating"), 1),
            F.lit(" | percentage error = "),
            _fixed(pct_error(), 2),
        ).alias("line")
    )


def write_report(lines: DataFrame, output_dir: str) -> None:
    """Append the report lines as text part files under ``output_dir``."""
    lines.write.mode("append").text(output_dir)
