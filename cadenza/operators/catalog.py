"""Movie catalogue: genres split into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.joins import grid_join

GENRE_SEPARATOR = "|"


def strip_spaces(col: Column) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def genre_list(genres: Column) -> Column:
    """Split on the literal separator, trim pieces and drop empty ones."""
    pieces = F.split(genres, "\\" + GENRE_SEPARATOR)
    return F.filter(F.transform(pieces, strip_spaces), lambda g: g != "")


def catalog_rows(movies: DataFrame) -> DataFrame:
    """One row per distinct (movie_id, title, genre); a null or empty genres field gives none."""
    return (
        movies.select("movie_id", "title", F.explode(genre_list(F.col("genres"))).alias("genre"))
        .distinct()
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per distinct (movie_id, genre) over all listings of a movie."""
    return (
        movies.select("movie_id", F.explode(genre_list(F.col("genres"))).alias("genre"))
        .where(F.col("movie_id").isNotNull())
        .distinct()
    )


def catalogued_movies(movies: DataFrame) -> DataFrame:
    """Distinct movie ids that carry at least one genre."""
    return (
        movies.where(F.col("movie_id").isNotNull() & (F.size(genre_list(F.col("genres"))) > 0))
        .select("movie_id")
        .distinct()
    )


def join_catalog(current: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per current rating and genre of its movie; uncatalogued movies drop out."""
    joined = grid_join(current.select("user_id", "movie_id", "rating"), movie_genres(movies), ["movie_id"], ["user_id"], ["genre"])
    return joined.select("user_id", "movie_id", "genre", "rating")


def item_means(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Count and mean of the current ratings of each catalogued movie.

    Ratings are summed by movie before anything is joined, so a movie with a
    large share of them moves as a few rows.  The semi-join keeps every movie
    once however many genres or listings it has.
    """
    means = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    return means.join(catalogued_movies(movies), "movie_id", "left_semi")


def center_ratings(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Each catalogued movie's current ratings minus the movie's mean rating."""
    means = item_means(current, movies).select("movie_id", F.col("mean_rating").alias("item_mean"))
    joined = grid_join(current.select("user_id", "movie_id", "rating"), means, ["movie_id"], ["user_id"], ["item_mean"])
    return joined.select(
        "user_id",
        "movie_id",
        "rating",
        "item_mean",
        (F.col("rating") - F.col("item_mean")).alias("rating_centered"),
    )


def genre_rating_summary(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings, movies, users and mean rating per genre."""
    return (
        join_catalog(current, movies)
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.countDistinct("movie_id").alias("n_movies"),
            F.countDistinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
        )
    )
