"""Plans for fitting, predicting and evaluating, each over a folder of the service's tables.

Query functions take ``(spark, tables_dir)`` and return a lazy DataFrame. Job
functions (``run_*``) also write their outputs to paths given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import evaluate
from ratewise.operators.checks import check_row_count, enforce
from ratewise.operators.model import (
    RatingModel,
    fit,
    fit_events,
    item_effects,
    normalized_deviations as deviation_rows,
    rating_events,
)
from ratewise.operators.predict import Predictor, predict
from ratewise.plans.common import fitted, heldout, training
from ratewise.sources.catalog import title_lookup
from ratewise.sources.sinks import stage, write_report_json, write_table
from ratewise.sources.tables import read_table


def normalized_deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training rating with its user's mean and normalized deviation."""
    return deviation_rows(training(spark, tables_dir))


def item_deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: rating count and mean normalized deviation (the baseline's item effect)."""
    effects = item_effects(deviation_rows(training(spark, tables_dir)))
    return effects.select("item_id", "n_ratings", "deviation")


def fit_baseline_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted item table: ``item_id, n_ratings, item_mean, deviation, penalty``."""
    return fitted(spark, tables_dir).items


def run_fit_baseline_model(spark: SparkSession, tables_dir: str, model_dir: str) -> RatingModel:
    """Fit on the log and write the ``users``, ``items`` and ``global`` tables below ``model_dir``.

    Name a new folder for every fit and pass it on when the job has ended: scoring jobs then
    never see tables of two fits. A job that is run again replaces the tables. The log is read once.
    """
    model = fit_events(stage(rating_events(training(spark, tables_dir)), "rating-events"))
    for name, table in (("users", model.users), ("items", model.items), ("global", model.global_row)):
        write_table(table, f"{model_dir}/{name}")
    return load_model(spark, model_dir)


def load_model(spark: SparkSession, model_dir: str) -> RatingModel:
    """The model that :func:`run_fit_baseline_model` wrote to ``model_dir``."""
    return RatingModel(*(spark.read.parquet(f"{model_dir}/{name}") for name in ("users", "items", "global")))


def _predict_heldout(spark: SparkSession, tables_dir: str, method: str) -> DataFrame:
    return predict(fitted(spark, tables_dir), heldout(spark, tables_dir), method)


def predict_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The global mean for every held-out row."""
    return _predict_heldout(spark, tables_dir, "global")


def predict_user_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user's mean for every held-out row; the global mean for unknown users."""
    return _predict_heldout(spark, tables_dir, "user_mean")


def predict_item_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item's mean for every held-out row; the global mean for unknown items."""
    return _predict_heldout(spark, tables_dir, "item_mean")


def predict_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline predictions for held-out rows of known users."""
    return _predict_heldout(spark, tables_dir, "baseline")


def predict_penalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity-penalized baseline predictions for held-out rows of known users."""
    return _predict_heldout(spark, tables_dir, "penalized")


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline prediction and absolute error per held-out row of a known user."""
    return evaluate.prediction_errors(fitted(spark, tables_dir), heldout(spark, tables_dir))


def mae_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE of the global mean over every held-out row, with no join: ``mae, n_scored``."""
    g = F.broadcast(training_global_row(spark, tables_dir))
    err = F.abs(F.col("rating") - F.col("global_mean"))
    return heldout(spark, tables_dir).crossJoin(g).agg(
        F.avg(err).alias("mae"), F.count(err).alias("n_scored")
    )


def training_global_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``global_mean`` of the training ratings."""
    return training(spark, tables_dir).agg(F.avg("rating").alias("global_mean"))


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE and scored-row count of all five methods on the held-out ratings."""
    return evaluate.mae_by_method(fitted(spark, tables_dir), heldout(spark, tables_dir))


def run_evaluation_report(
    spark: SparkSession,
    tables_dir: str,
    report_path: str,
    expected_train_rows: int | None = None,
    expected_test_rows: int | None = None,
) -> DataFrame:
    """Evaluate and write the report as JSON, replacing the target.

    When expected row counts are given, the load is checked first and the job
    stops on a mismatch (counted over all rows of each input table).
    """
    expected = {}
    if expected_train_rows is not None:
        expected["rating_log"] = expected_train_rows
    if expected_test_rows is not None:
        expected["heldout_ratings"] = expected_test_rows
    if expected:
        tables = {name: read_table(spark, tables_dir, name) for name in expected}
        enforce(check_row_count(tables, expected))
    report = evaluation_report(spark, tables_dir)
    write_report_json(
        report.select(F.struct("method", "mae", "n_scored").alias("evaluation")), report_path
    )
    return report


def mae_by_cold_start_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE of each method split by whether the held-out user and item were seen."""
    return evaluate.mae_by_cold_start_case(fitted(spark, tables_dir), heldout(spark, tables_dir))


def mae_by_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE of each method by how many log ratings the held-out row's user has."""
    return evaluate.mae_by_user_activity(fitted(spark, tables_dir), heldout(spark, tables_dir))


def user_error_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per held-out user, the baseline's error profile."""
    return evaluate.user_error_profile(fitted(spark, tables_dir), heldout(spark, tables_dir))


def prediction_checksum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and sum of predictions of the user-mean, item-mean and baseline methods."""
    return evaluate.prediction_checksum(fitted(spark, tables_dir), heldout(spark, tables_dir))


def item_statistics_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated item: count, mean, deviation and penalty with its catalog title."""
    items = fitted(spark, tables_dir).items
    titles = title_lookup(read_table(spark, tables_dir, "item_titles"))
    return items.join(titles, "item_id", "left").select(
        "item_id", "title", "n_ratings", "item_mean", "deviation", "penalty"
    )


def evaluate_predictor(
    spark: SparkSession, tables_dir: str, predictor: Predictor
) -> DataFrame:
    """MAE and scored-row count of any ``(train, pairs) -> predictions`` callable."""
    return evaluate.mae_of_predictor(predictor, training(spark, tables_dir), heldout(spark, tables_dir))


def damped_item_mean(shrinkage: float = 10.0) -> Predictor:
    """An example custom predictor: item mean shrunk toward the global mean.

    ``(sum + shrinkage * g) / (n + shrinkage)``; unknown items get ``g``. It
    composes DataFrames like the built-in methods and plugs into evaluation
    and recommendation unchanged.
    """

    def run(train: DataFrame, pairs: DataFrame) -> DataFrame:
        model = fit(train)
        items = train.groupBy("item_id").agg(
            F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n")
        )
        g = F.broadcast(model.global_row.select("global_mean"))
        damped = (F.col("_sum") + F.lit(shrinkage) * F.col("global_mean")) / (
            F.col("_n") + F.lit(shrinkage)
        )
        return (
            pairs.join(items, "item_id", "left")
            .crossJoin(g)
            .select(
                *pairs.columns,
                F.coalesce(damped, F.col("global_mean")).alias("prediction"),
            )
        )

    return run


def custom_predictor_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate caller-supplied predictors next to the built-in ones.

    Returns ``method, mae, n_scored`` for the five built-in methods plus an
    example custom predictor (a damped item mean), each run through the same
    generic ``(train, pairs)`` interface.
    """
    train = training(spark, tables_dir)
    test = heldout(spark, tables_dir)
    from ratewise.operators.predict import METHODS, predictor

    rows = None
    entries = [(m, predictor(m)) for m in METHODS] + [("damped_item_mean", damped_item_mean())]
    for name, fn in entries:
        row = evaluate.mae_of_predictor(fn, train, test).select(
            F.lit(name).alias("method"), "mae", "n_scored"
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows
