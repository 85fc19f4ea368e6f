"""Fit the shared rating model: per-user means, per-item effects, and the global mean.

All five predictors score from the same three tables, fitted once:

* ``users``: ``user_id, n_ratings, user_mean``
* ``items``: ``item_id, n_ratings, item_mean, deviation, penalty``
* ``global_row``: one row, ``global_mean, n_ratings``

Plan shape:

1. The ratings are first reduced to weighted events ``(user, item, rating,
   weight)``; the aggregate combines on the map side, so repeated deliveries
   and re-ratings collapse before any shuffle, and a user holding a large
   share of the log contributes at most one row per distinct (item, rating).
2. ``users`` aggregates the events (weighted sum and count per user).
3. Each event is joined to its user's mean for its normalized deviation. The
   join's input per user is bounded by the user's distinct (item, rating)
   pairs; adaptive execution broadcasts the user table when it is small at run
   time and splits skewed partitions otherwise.
4. ``items`` aggregates weighted count, rating sum and deviation sum per item.
5. The global mean and the count bounds of the penalty come from the item
   table (one row per item) and travel as one-row broadcasts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.scoring import normalized_deviation, popularity_penalty, popularity_x


@dataclass(frozen=True)
class RatingModel:
    """The fitted model tables; all lazy DataFrames."""

    users: DataFrame
    items: DataFrame
    global_row: DataFrame


def user_means(ratings: DataFrame) -> DataFrame:
    """``user_id, n_ratings, user_mean`` over every rating row (repeats count)."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("user_mean")
    )


def item_means(ratings: DataFrame) -> DataFrame:
    """``item_id, n_ratings, item_mean`` over every rating row."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("item_mean")
    )


def global_mean(ratings: DataFrame) -> DataFrame:
    """One row: ``global_mean, n_ratings``; NULL mean when there are no ratings."""
    return ratings.agg(F.avg("rating").alias("global_mean"), F.count(F.lit(1)).alias("n_ratings"))


def normalized_deviations(ratings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Each rating with its user's mean and normalized deviation.

    ``user_id, item_id, rating, user_mean, deviation``; one row per rating,
    repeats kept. The deviation is NULL when the scale divisor is zero.
    """
    users = user_means(ratings) if users is None else users
    return ratings.join(users.select("user_id", "user_mean"), "user_id").select(
        "user_id",
        "item_id",
        "rating",
        "user_mean",
        normalized_deviation(F.col("rating"), F.col("user_mean")).alias("deviation"),
    )


def item_effects(deviations: DataFrame) -> DataFrame:
    """``item_id, n_ratings, rating_sum, item_mean, deviation`` from the deviation rows.

    ``deviation`` is the mean of the item's non-null deviations, NULL if none.
    """
    return deviations.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        F.avg("rating").alias("item_mean"),
        F.avg("deviation").alias("deviation"),
    )


def with_penalty(items: DataFrame) -> DataFrame:
    """Add ``x`` and ``penalty`` to a table of ``item_id, n_ratings``.

    ``n_min`` and ``n_max`` are a one-row aggregate of the item table, joined by
    broadcast; its size is one row whatever the data volume.
    """
    bounds = items.agg(F.min("n_ratings").alias("_n_min"), F.max("n_ratings").alias("_n_max"))
    x = popularity_x(F.col("n_ratings"), F.col("_n_min"), F.col("_n_max"))
    return (
        items.crossJoin(F.broadcast(bounds))
        .withColumn("x", x)
        .withColumn("penalty", popularity_penalty(F.col("x")))
        .drop("_n_min", "_n_max")
    )


def item_popularity(ratings: DataFrame) -> DataFrame:
    """``item_id, n_ratings, min_count, max_count``: counts with their overall bounds."""
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    bounds = counts.agg(F.min("n_ratings").alias("min_count"), F.max("n_ratings").alias("max_count"))
    return counts.crossJoin(F.broadcast(bounds))


def popularity_penalties(ratings: DataFrame) -> DataFrame:
    """``item_id, n_ratings, x, penalty`` for every rated item."""
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return with_penalty(counts).select("item_id", "n_ratings", "x", "penalty")


def rating_events(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, rating, weight``: equal ratings of a pair collapsed with their count."""
    return ratings.groupBy("user_id", "item_id", "rating").agg(F.count(F.lit(1)).alias("weight"))


def weighted_deviations(events: DataFrame, users: DataFrame) -> DataFrame:
    """Weighted events with their normalized deviation: ``user_id, item_id, rating, weight, deviation``.

    The same deviations as :func:`normalized_deviations`, one row per distinct
    (user, item, rating) with its row count as ``weight``.
    """
    deviation = normalized_deviation(F.col("rating"), F.col("user_mean"))
    return events.join(users.select("user_id", "user_mean"), "user_id").select(
        "user_id", "item_id", "rating", "weight", deviation.alias("deviation")
    )


def fit(ratings: DataFrame) -> RatingModel:
    """Fit the model tables on ``user_id, item_id, rating`` rows (NULL-free; every row counts).

    The deviation join feeds only the item effects. The global mean comes
    from the per-user sums and the penalty's count bounds from per-item event
    weights, neither of which needs the join, so the join runs once per
    query however many of the model tables the query reads.
    """
    return fit_events(rating_events(ratings))


def fit_events(events: DataFrame) -> RatingModel:
    """Fit the model tables as :func:`fit` does, on the rows of :func:`rating_events`."""
    w = F.col("weight")
    per_user = events.groupBy("user_id").agg(
        F.sum(w).alias("n_ratings"), F.sum(w * F.col("rating")).alias("rating_sum")
    )
    users = per_user.select(
        "user_id", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("user_mean")
    )
    global_row = per_user.agg(
        F.try_divide(F.sum("rating_sum"), F.sum("n_ratings")).alias("global_mean"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
    )
    bounds = (
        events.groupBy("item_id")
        .agg(F.sum(w).alias("n"))
        .agg(F.min("n").alias("_n_min"), F.max("n").alias("_n_max"))
    )

    weighted = weighted_deviations(events, users)
    has_dev = F.col("deviation").isNotNull()
    effects = weighted.groupBy("item_id").agg(
        F.sum(w).alias("n_ratings"),
        F.sum(w * F.col("rating")).alias("rating_sum"),
        F.sum(F.when(has_dev, w * F.col("deviation"))).alias("_dev_sum"),
        F.sum(F.when(has_dev, w)).alias("_dev_n"),
    )
    x = popularity_x(F.col("n_ratings"), F.col("_n_min"), F.col("_n_max"))
    items = effects.crossJoin(F.broadcast(bounds)).select(
        "item_id",
        "n_ratings",
        (F.col("rating_sum") / F.col("n_ratings")).alias("item_mean"),
        F.try_divide(F.col("_dev_sum"), F.col("_dev_n").cast("double")).alias("deviation"),
        popularity_penalty(x).alias("penalty"),
    )
    return RatingModel(users=users, items=items, global_row=global_row)
