"""Score predictors against held-out ratings by mean absolute error.

The held-out table carries its true ``rating`` through the predictors, so each
held-out row is scored once and no join back to the truth is needed. All five
methods are computed from one attach of the model and reduced in one
aggregate; the result is unpivoted to one row per method.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.model import RatingModel
from ratewise.operators.predict import METHODS, Predictor, predict, predict_all


def stack_expression(columns: list[str], labels: list[str], value_names: list[str], label_name: str) -> str:
    """A ``stack`` expression turning per-label column groups into rows.

    ``columns`` holds ``len(value_names)`` columns per label, label by label.
    """
    width = len(value_names)
    parts = []
    for k, label in enumerate(labels):
        parts.append(f"'{label}'")
        parts.extend(f"`{c}`" for c in columns[k * width:(k + 1) * width])
    return f"stack({len(labels)}, {', '.join(parts)}) as ({label_name}, {', '.join(value_names)})"


def mae_by_method(model: RatingModel, test: DataFrame) -> DataFrame:
    """``method, mae, n_scored`` for all five methods over the test rows."""
    scored = predict_all(model, test)
    aggs = []
    cols = []
    for m in METHODS:
        err = F.abs(F.col(f"pred_{m}") - F.col("rating"))
        aggs += [F.avg(err).alias(f"mae_{m}"), F.count(err).alias(f"n_{m}")]
        cols += [f"mae_{m}", f"n_{m}"]
    wide = scored.agg(*aggs)
    return wide.selectExpr(stack_expression(cols, list(METHODS), ["mae", "n_scored"], "method"))


def mae_of_predictor(predictor: Predictor, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row ``mae, n_scored`` for any ``(train, pairs) -> predictions`` callable.

    The test rows' ``rating`` passes through the predictor, so a pair held out
    several times counts once per held-out row.
    """
    predictions = predictor(train, test.select("user_id", "item_id", "rating"))
    err = F.abs(F.col("prediction") - F.col("rating"))
    return predictions.agg(F.avg(err).alias("mae"), F.count(err).alias("n_scored"))


def prediction_errors(model: RatingModel, test: DataFrame) -> DataFrame:
    """Baseline prediction and absolute error for every held-out row with a known user.

    ``user_id, item_id, prediction, rating, abs_error``; a pair held out k
    times gives k rows, one per held-out row.
    """
    return predict(model, test.select("user_id", "item_id", "rating"), "baseline").select(
        "user_id",
        "item_id",
        "prediction",
        "rating",
        F.abs(F.col("prediction") - F.col("rating")).alias("abs_error"),
    )


def mae_by_cold_start_case(model: RatingModel, test: DataFrame) -> DataFrame:
    """MAE of each method per cold-start case of the held-out row.

    ``case`` is ``known``, ``new_user`` (only the item was seen), ``new_item``
    (only the user was seen) or ``new_both``. One row per case present and
    method: ``n_rows, n_scored, mae`` (NULL when nothing was scored).
    """
    scored = predict_all(model, test)
    case = (
        F.when(F.col("known_user") & F.col("known_item"), F.lit("known"))
        .when(F.col("known_item"), F.lit("new_user"))
        .when(F.col("known_user"), F.lit("new_item"))
        .otherwise(F.lit("new_both"))
    )
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    cols = []
    for m in METHODS:
        err = F.abs(F.col(f"pred_{m}") - F.col("rating"))
        aggs += [F.count(err).alias(f"n_{m}"), F.avg(err).alias(f"mae_{m}")]
        cols += [f"n_{m}", f"mae_{m}"]
    wide = scored.groupBy(case.alias("case")).agg(*aggs)
    return wide.selectExpr(
        "case", "n_rows", stack_expression(cols, list(METHODS), ["n_scored", "mae"], "method")
    ).select("case", "method", "n_rows", "n_scored", "mae")


def activity_bucket(n_ratings: Column) -> Column:
    """Label of a user's training rating count: ``0``, ``1-4``, ``5-19``, ``20-99`` or ``100+``."""
    n = F.coalesce(n_ratings, F.lit(0))
    return (
        F.when(n == 0, F.lit("0"))
        .when(n < 5, F.lit("1-4"))
        .when(n < 20, F.lit("5-19"))
        .when(n < 100, F.lit("20-99"))
        .otherwise(F.lit("100+"))
    )


def mae_by_user_activity(model: RatingModel, test: DataFrame) -> DataFrame:
    """MAE of each method per bucket of the held-out row's user's training rating count.

    ``activity, method, n_rows, n_scored, mae``; users unknown to the model
    fall in bucket ``0``. Shows how each predictor fares for light and heavy
    users.
    """
    counts = model.users.select("user_id", F.col("n_ratings").alias("_user_ratings"))
    with_counts = test.select("user_id", "item_id", "rating").join(counts, "user_id", "left")
    scored = predict_all(model, with_counts)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    cols = []
    for m in METHODS:
        err = F.abs(F.col(f"pred_{m}") - F.col("rating"))
        aggs += [F.count(err).alias(f"n_{m}"), F.avg(err).alias(f"mae_{m}")]
        cols += [f"n_{m}", f"mae_{m}"]
    wide = scored.groupBy(activity_bucket(F.col("_user_ratings")).alias("activity")).agg(*aggs)
    return wide.selectExpr(
        "activity", "n_rows", stack_expression(cols, list(METHODS), ["n_scored", "mae"], "method")
    ).select("activity", "method", "n_rows", "n_scored", "mae")


def user_error_profile(model: RatingModel, test: DataFrame) -> DataFrame:
    """Per held-out user: ``n_rows, n_scored, mae, max_error`` of the baseline predictor."""
    scored = predict_all(model, test)
    err = F.abs(F.col("pred_baseline") - F.col("rating"))
    return scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(err).alias("n_scored"),
        F.avg(err).alias("mae"),
        F.max(err).alias("max_error"),
    )


def prediction_checksum(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """``method, n_predictions, prediction_sum`` for the user-mean, item-mean and baseline methods."""
    scored = predict_all(model, pairs)
    methods = ["user_mean", "item_mean", "baseline"]
    aggs = []
    cols = []
    for m in methods:
        p = F.col(f"pred_{m}")
        aggs += [F.count(p).alias(f"n_{m}"), F.sum(p).alias(f"s_{m}")]
        cols += [f"n_{m}", f"s_{m}"]
    wide = scored.agg(*aggs)
    return wide.selectExpr(stack_expression(cols, methods, ["n_predictions", "prediction_sum"], "method"))
