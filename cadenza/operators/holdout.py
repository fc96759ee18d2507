"""Repeatable holdout split of current ratings.

A (user, movie) pair is held out when its seeded hash draw is below the
fraction.  The draw depends only on the ids, so the split is the same on any
cluster, partitioning or engine, and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.hashing import uniform_draw

HOLDOUT_SEED = 42
HOLDOUT_FRACTION = 0.1


def is_held_out(seed: int = HOLDOUT_SEED, fraction: float = HOLDOUT_FRACTION) -> Column:
    """True for held-out (user_id, movie_id) pairs."""
    return uniform_draw(seed, "user_id", "movie_id") < F.lit(fraction)


def holdout(current: DataFrame, seed: int = HOLDOUT_SEED, fraction: float = HOLDOUT_FRACTION) -> DataFrame:
    """Held-out current ratings."""
    return current.where(is_held_out(seed, fraction))


def training(current: DataFrame, seed: int = HOLDOUT_SEED, fraction: float = HOLDOUT_FRACTION) -> DataFrame:
    """Current ratings that are not held out."""
    return current.where(~is_held_out(seed, fraction))


def split_counts(current: DataFrame, seed: int = HOLDOUT_SEED, fraction: float = HOLDOUT_FRACTION) -> DataFrame:
    """Exactly two rows, ``holdout`` and ``training``, with their row counts."""
    counts = current.agg(
        F.count(F.when(is_held_out(seed, fraction), F.lit(1))).alias("holdout"),
        F.count(F.when(~is_held_out(seed, fraction), F.lit(1))).alias("training"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("holdout").alias("split"), F.col("holdout").alias("n")),
                F.struct(F.lit("training").alias("split"), F.col("training").alias("n")),
            )
        ).alias("s")
    ).select("s.split", "s.n")
