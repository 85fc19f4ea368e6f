"""Evaluate the five predictors over many train/test splits of one table at once.

Each rating belongs to a group, and each group is tested once, by a model fitted on other groups:
all others in cross-validation, all earlier ones in a backtest. Instead of one fit per split, every
aggregate of the model has one column per split, so the ratings are reduced once per user, once per
item, and scored once, however many splits there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.scoring import normalized_deviation, popularity_penalty, popularity_x
from ratewise.operators.evaluate import stack_expression
from ratewise.operators.predict import METHODS, prediction_column


def evaluate_splits(ratings: DataFrame, groups: list[int], in_train: Callable[[Column, int], Column]) -> DataFrame:
    """``group, method, n_train, n_rows, n_scored, mae`` for each of ``groups`` and each method.

    ``ratings`` has ``user_id, item_id, rating, group`` without nulls; every row counts. The rows of group ``g`` are
    predicted from those for which ``in_train(group, g)`` holds. Without such rows nothing is scored.
    """
    if not groups:
        groups = [0]
    splits, w = range(len(groups)), F.col("weight")
    events = ratings.groupBy("user_id", "item_id", "rating", "group").agg(F.count(F.lit(1)).alias("weight"))

    def sums(value: Callable[[int], Column]) -> Column:
        """One sum per split over its training rows; rows whose value is NULL don't count."""
        return F.array(*[F.sum(F.when(in_train(F.col("group"), groups[s]), value(s))) for s in splits])

    users = events.groupBy("user_id").agg(sums(lambda s: w * F.col("rating")).alias("total"), sums(lambda s: w).alias("n"))
    users = users.select("user_id", F.zip_with("total", "n", lambda total, n: total / n).alias("user_means"))

    deviation = [normalized_deviation(F.col("rating"), F.col("user_means")[s]) for s in splits]
    items = events.join(users, "user_id").groupBy("item_id").agg(
        sums(lambda s: w).alias("n"),
        sums(lambda s: w * F.col("rating")).alias("total"),
        sums(lambda s: w * deviation[s]).alias("deviations"),
        sums(lambda s: F.when(deviation[s].isNotNull(), w)).alias("n_deviations"),
    )
    overall = items.agg(
        *[F.array(*[f(F.col("n")[s]) for s in splits]).alias(name) for f, name in ((F.min, "low"), (F.max, "high"), (F.sum, "n_train"))],
        F.array(*[F.sum(F.col("total")[s]) / F.sum(F.col("n")[s]) for s in splits]).alias("means"),
    )

    place = F.array_position(F.array(*[F.lit(g) for g in groups]), F.col("group")).cast("int") - 1
    own = lambda column: F.get(column, F.col("place"))  # a split's entry of a per-split array
    attached = events.withColumn("place", place).join(users, "user_id", "left").join(items, "item_id", "left").crossJoin(F.broadcast(overall))
    attached = attached.select(
        "group",
        "rating",
        "weight",
        F.coalesce(own("n_train"), F.lit(0)).alias("n_train"),
        own("means").alias("global_mean"),
        own("user_means").alias("user_mean"),
        (own("total") / own("n")).alias("item_mean"),
        (own("deviations") / own("n_deviations")).alias("deviation"),
        popularity_penalty(popularity_x(own("n"), own("low"), own("high"))).alias("penalty"),
    )
    errors = {m: F.abs(prediction_column(m) - F.col("rating")) for m in METHODS}
    found, columns = [F.max("n_train").alias("n_train"), F.sum("weight").alias("n_rows")], []
    for m, error in errors.items():
        scored = F.sum(F.when(error.isNotNull(), w))
        found += [F.coalesce(scored, F.lit(0)).alias(f"n_{m}"), (F.sum(w * error) / scored).alias(f"mae_{m}")]
        columns += [f"n_{m}", f"mae_{m}"]
    wide = attached.groupBy("group").agg(*found)
    return wide.selectExpr("group", "n_train", "n_rows", stack_expression(columns, list(METHODS), ["n_scored", "mae"], "method")).select(
        "group", "method", "n_train", "n_rows", "n_scored", "mae"
    )


def cross_validation(ratings: DataFrame, folds: int = 5) -> DataFrame:
    """``fold, method, n_rows, n_scored, mae``: each rating predicted from the other folds.

    The fold is ``(user_id + item_id) mod folds``, so all ratings of a pair share one.
    """
    fold = F.pmod(F.pmod("user_id", F.lit(folds)) + F.pmod("item_id", F.lit(folds)), F.lit(folds)).cast("int")
    found = evaluate_splits(ratings.withColumn("group", fold), list(range(folds)), lambda group, tested: group != tested)
    return found.select(F.col("group").alias("fold"), "method", "n_rows", "n_scored", "mae")


def backtest(dated: DataFrame) -> DataFrame:
    """``year, method, n_train, n_rows, n_scored, mae``: each year's ratings predicted from all earlier years.

    ``dated`` has ``user_id, item_id, rating, year``. Years without earlier ratings are left out.
    """
    years = sorted(row["year"] for row in dated.select("year").distinct().collect())  # one row per calendar year
    found = evaluate_splits(dated.withColumnRenamed("year", "group"), years, lambda group, tested: group < tested)
    return found.where("n_train > 0").withColumnRenamed("group", "year")


def latest_fifth(current: DataFrame) -> DataFrame:
    """Split one rating per user and item in two: ``user_id, item_id, rating, rated_at, part``.

    Of a user's ``n`` ratings the latest ``n / 5``, rounded down, are the ``test`` part; a null time is the earliest, and
    of equal times the smaller item comes first. A user has at most one row per item here, however often they rated it.
    """
    user = Window.partitionBy("user_id")
    place = F.row_number().over(user.orderBy(F.col("rated_at").desc_nulls_last(), "item_id"))
    part = F.when(place * 5 <= F.count("*").over(user) - F.count("*").over(user) % 5, "test").otherwise("train")
    return current.select("user_id", "item_id", "rating", "rated_at", part.alias("part"))
