"""Column expressions of the rating model: scale, deviation, baseline, penalty.

The constants below fix the rating model and must keep these values for the
predictions to mean what they mean: the rating scale runs from 1 to 5, and the
popularity penalty is ``0.2 / (1 + exp(10 * x - 1))``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ends of the rating scale.
SCALE_LOW = 1.0
SCALE_HIGH = 5.0
# Popularity penalty: height, steepness and offset of the logistic curve.
PENALTY_HEIGHT = 0.2
PENALTY_STEEPNESS = 10.0
PENALTY_OFFSET = 1.0
# Recommendations compare predictions rounded to this many decimals.
RANK_DECIMALS = 9


def scale(x: Column, mean: Column) -> Column:
    """Distance from ``mean`` to the end of the scale on ``x``'s side; 1 when equal."""
    return (
        F.when(x > mean, F.lit(SCALE_HIGH) - mean)
        .when(x < mean, mean - F.lit(SCALE_LOW))
        .otherwise(F.lit(1.0))
    )


def normalized_deviation(rating: Column, user_mean: Column) -> Column:
    """``(r - m) / scale(r, m)``; NULL when the scale is zero (out-of-scale means)."""
    return F.try_divide(rating - user_mean, scale(rating, user_mean))


def baseline(user_mean: Column, deviation: Column) -> Column:
    """``m + d * scale(m + d, m)``: the user's mean shifted by the item effect."""
    return user_mean + deviation * scale(user_mean + deviation, user_mean)


def popularity_x(n_ratings: Column, n_min: Column, n_max: Column) -> Column:
    """Position of an item's count between the least and largest count; 0 when all are equal."""
    return F.coalesce(
        F.try_divide((n_ratings - n_min).cast("double"), (n_max - n_min).cast("double")),
        F.lit(0.0),
    )


def popularity_penalty(x: Column) -> Column:
    """Logistic penalty, about 0.146212 at ``x = 0`` and 0.000025 at ``x = 1``."""
    return F.lit(PENALTY_HEIGHT) / (
        F.lit(1.0) + F.exp(F.lit(PENALTY_STEEPNESS) * x - F.lit(PENALTY_OFFSET))
    )


def rank_score(prediction: Column) -> Column:
    """The prediction as ranked: rounded so that floating-point noise cannot break ties.

    Spark rounds the shortest decimal form of the double half up, so for
    example 4.9999999995 ranks as 5.000000000.
    """
    return F.round(prediction, RANK_DECIMALS)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
