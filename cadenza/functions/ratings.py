"""Validity and ranking rules for rating rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid star values: whole numbers of half stars from 0.5 to 5.0.
VALID_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def is_valid_rating(user: str = "user_id", item: str = "movie_id", rating: str = "rating") -> Column:
    """True when ids and rating are present and the rating is a valid star value."""
    return (
        F.col(user).isNotNull()
        & F.col(item).isNotNull()
        & F.col(rating).isNotNull()
        & F.col(rating).isin(VALID_STARS)
    )


def invalid_reason(user: str = "user_id", item: str = "movie_id", rating: str = "rating") -> Column:
    """Reason code for an invalid rating row, null for a valid one."""
    return (
        F.when(F.col(user).isNull(), F.lit("null_user_id"))
        .when(F.col(item).isNull(), F.lit("null_movie_id"))
        .when(F.col(rating).isNull(), F.lit("null_rating"))
        .when(~F.col(rating).isin(VALID_STARS), F.lit("rating_off_scale"))
    )


def currency_rank(rated_at: str = "rated_at", received_at: str = "received_at", rating: str = "rating") -> Column:
    """Struct ordering rows of one (user, movie): the greatest is the current one.

    Later ``rated_at`` wins (a missing one counts as earliest), then later
    ``received_at``, then the higher rating.
    """
    return F.struct(
        F.col(rated_at).isNotNull().alias("has_rated_at"),
        F.col(rated_at).alias("rated_at"),
        F.col(received_at).alias("received_at"),
        F.col(rating).alias("rating"),
    )
