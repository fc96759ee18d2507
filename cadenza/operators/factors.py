"""Rating prediction from learned vectors of users and movies.

A rating is modelled as ``mean + user offset + movie offset + p . q`` with short
vectors ``p`` and ``q``.  Alternating least squares fits them: with all movies
fixed, each user's offset and vector are a small ridge regression, and the
other way round.  The regressions' normal equations are plain sums over
ratings, which combine before they are shuffled, so a movie with a large share
of all ratings costs its task no more than any other.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.hashing import uniform_draw
from cadenza.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Copies of a vector at most, each for one part of the ratings that need it.
PARTS = 256


def with_vector(rows: DataFrame, vectors: DataFrame, key: str, other: str, name: str) -> DataFrame:
    """``rows`` with the vector of ``key`` as column ``name``, null if it has none.

    The rows of one key are dealt to parts by ``other``, and each part gets its
    own copy of the vector, so that a frequent key never meets in one task.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(other), F.lit(PARTS)))
    copies = parted.select(key, "_part").distinct().join(vectors.select(key, F.col("vector").alias(name)), key)
    return parted.join(copies, [key, "_part"], "left").drop("_part")


def _solver(rank: int, offset_ridge: float, ridge: float):
    size = rank + 1
    upper = np.triu_indices(size)
    penalty = np.diag([offset_ridge] + [ridge] * rank)

    @F.pandas_udf("array<double>")
    def solve(squares: pd.Series, products: pd.Series) -> pd.Series:
        if len(squares) == 0:
            return pd.Series([], dtype=object)
        left = np.zeros((len(squares), size, size))
        left[:, upper[0], upper[1]] = np.vstack(squares.to_numpy())
        left[:, upper[1], upper[0]] = left[:, upper[0], upper[1]]
        right = np.vstack(products.to_numpy())[:, :, None]
        return pd.Series(list(np.linalg.solve(left + penalty, right)[:, :, 0]))

    return solve


def fit_side(train: DataFrame, fixed: DataFrame, key: str, other: str, mean: float, rank: int, offset_ridge: float, ridge: float) -> DataFrame:
    """``(key, vector)`` of every ``key`` in ``train``, given the vectors of ``other``.

    A vector holds the offset first, then ``rank`` factors.
    """
    rows = with_vector(train, fixed, other, key, "_fixed")
    terms = [F.lit(1.0)] + [F.col("_fixed")[i] for i in range(1, rank + 1)]
    target = F.col("rating") - F.lit(mean) - F.col("_fixed")[0]
    named = rows.select(key, target.alias("_y"), *[t.alias(f"_x{i}") for i, t in enumerate(terms)])
    x = [F.col(f"_x{i}") for i in range(rank + 1)]
    squares = [F.sum(x[i] * x[j]) for i in range(rank + 1) for j in range(i, rank + 1)]
    sums = named.groupBy(key).agg(F.array(*squares).alias("_squares"), F.array(*[F.sum(a * F.col("_y")) for a in x]).alias("_products"))
    return sums.select(key, _solver(rank, offset_ridge, ridge)("_squares", "_products").alias("vector"))


def fit_factors(
    spark: SparkSession, train: DataFrame, rank: int = 4, rounds: int = 6, offset_ridge: float = 4.0, ridge: float = 8.0, seed: int = 42
) -> tuple[float, DataFrame, DataFrame]:
    """Mean rating, user vectors and movie vectors learned from ``train``.

    ``train`` (user_id, movie_id, rating) is read twice a round and should be a
    stored table.  The first user vectors are drawn by the hash of the id, so a
    repeated run starts alike.  Without ratings, the mean is 0 and both tables
    are empty.
    """
    mean = train.agg(F.avg("rating")).first()[0] or 0.0
    draws = [uniform_draw(seed + i, "user_id") - 0.5 for i in range(1, rank + 1)]
    users = train.select("user_id").distinct().select("user_id", F.array(F.lit(0.0), *draws).alias("vector"))
    for _ in range(rounds):
        movies = stored(spark, fit_side(train, users, "movie_id", "user_id", mean, rank, offset_ridge, ridge), "movie-vectors")
        users = stored(spark, fit_side(train, movies, "user_id", "movie_id", mean, rank, offset_ridge, ridge), "user-vectors")
    return mean, users, movies


def _score(mean: float) -> Column:
    products = F.zip_with(F.slice("_user", 2, 1000), F.slice("_movie", 2, 1000), lambda p, q: p * q)
    return F.lit(mean) + F.col("_user")[0] + F.col("_movie")[0] + F.aggregate(products, F.lit(0.0), lambda total, v: total + v)


def predict_from_factors(targets: DataFrame, mean: float, users: DataFrame, movies: DataFrame, fallback: float = 0.0) -> DataFrame:
    """``targets`` with a ``prediction``; ``fallback`` where the user or the movie has no vector."""
    rows = with_vector(with_vector(targets, users, "user_id", "movie_id", "_user"), movies, "movie_id", "user_id", "_movie")
    return rows.select(*targets.columns, F.coalesce(_score(mean), F.lit(fallback)).alias("prediction"))
