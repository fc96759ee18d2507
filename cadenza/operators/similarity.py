"""Item-item Pearson similarity over common raters.

For movies ``a < b`` with ``n`` common raters whose ratings are ``x`` (of a)
and ``y`` (of b)::

    sim = (n*Sxy - Sx*Sy) / sqrt((n*Sxx - Sx^2) * (n*Syy - Sy^2))

which equals the correlation of the mean-centred ratings.  A zero
denominator (a constant side) gives null.  Half-star ratings keep every sum
exact, so the sign of a similarity never depends on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.hashing import seeded_hash
from cadenza.operators.joins import DEFAULT_ROWS_PER_CELL, grid_join


def co_rating_pairs(current: DataFrame, rows_per_cell: int = DEFAULT_ROWS_PER_CELL) -> DataFrame:
    """Every unordered pair of distinct movies rated by one user, with both ratings.

    A user with ``d`` ratings gives ``d(d-1)/2`` rows.  The self-join runs
    through :func:`grid_join`, so very active users are split into cells.
    """
    left = current.select("user_id", F.col("movie_id").alias("movie_a"), F.col("rating").alias("rating_a"))
    right = current.select("user_id", F.col("movie_id").alias("movie_b"), F.col("rating").alias("rating_b"))
    return grid_join(
        left,
        right,
        ["user_id"],
        ["movie_a"],
        ["movie_b"],
        rows_per_cell,
        condition=lambda l, r: l["movie_a"] < r["movie_b"],
    ).select("user_id", "movie_a", "movie_b", "rating_a", "rating_b")


def pair_sums(pairs: DataFrame) -> DataFrame:
    """Additive per-pair sums: support and the five moment sums."""
    x, y = F.col("rating_a"), F.col("rating_b")
    return pairs.groupBy("movie_a", "movie_b").agg(
        F.count(F.lit(1)).alias("support"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
    )


def pearson_from_sums(sums: DataFrame) -> DataFrame:
    """Similarity from the per-pair sums; null when either variance is zero."""
    n = F.col("support").cast("double")
    num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    den = F.sqrt(vx * vy)
    sim = F.when((vx > 0) & (vy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), num / den)))
    return sums.select("movie_a", "movie_b", "support", sim.alias("similarity"))


def item_similarity(
    current: DataFrame, min_support: int = 2, rows_per_cell: int = DEFAULT_ROWS_PER_CELL
) -> DataFrame:
    """Pearson similarity of every movie pair with at least ``min_support`` common raters."""
    sums = pair_sums(co_rating_pairs(current, rows_per_cell)).where(F.col("support") >= min_support)
    return pearson_from_sums(sums)


def cap_ratings_per_user(current: DataFrame, cap: int = 200, seed: int = 42) -> DataFrame:
    """Keep each user's ``cap`` ratings with the smallest seeded hash, ties to smaller movie id.

    The window ranks only within a user and Spark applies the limit per
    partition before the shuffle, so it bounds pair growth from very active
    users without ever collecting one user's rows whole.
    """
    h = seeded_hash(seed, "user_id", "movie_id")
    w = Window.partitionBy("user_id").orderBy(F.col("_h"), F.col("movie_id"))
    return (
        current.withColumn("_h", h)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= cap)
        .drop("_h", "_rn")
    )


def both_directions(sims: DataFrame) -> DataFrame:
    """Similarity rows as (movie_id, neighbor_id, similarity, support), both ways."""
    fwd = sims.select(
        F.col("movie_a").alias("movie_id"), F.col("movie_b").alias("neighbor_id"), "similarity", "support"
    )
    back = sims.select(
        F.col("movie_b").alias("movie_id"), F.col("movie_a").alias("neighbor_id"), "similarity", "support"
    )
    return fwd.unionByName(back)


def similar_items_top_k(sims: DataFrame, k: int = 10) -> DataFrame:
    """Each movie's ``k`` most similar movies: similarity desc, support desc, smaller id."""
    w = Window.partitionBy("movie_id").orderBy(
        F.col("similarity").desc(), F.col("support").desc(), F.col("neighbor_id")
    )
    return (
        both_directions(sims.where(F.col("similarity").isNotNull()))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("movie_id", "rank", "neighbor_id", "similarity", "support")
    )


def similarity_preview(sims: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pairs with the smallest (movie_a, movie_b)."""
    return sims.orderBy("movie_a", "movie_b").limit(n)
