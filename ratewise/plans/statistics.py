"""Statistics plans: descriptive statistics of the log, sketches, and measurement summaries."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.operators import model as model_ops
from ratewise.operators import stats
from ratewise.operators.checks import check_row_count, enforce
from ratewise.operators.predict import predict
from ratewise.plans.common import heldout, training
from ratewise.sources.sheets import sheet_owners, sheet_ratings
from ratewise.sources.sinks import write_report_json
from ratewise.sources.tables import read_table


def statistics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global mean and the spread of per-user and per-item means, one row per side."""
    return stats.statistics(training(spark, tables_dir))


def run_statistics_report(
    spark: SparkSession, tables_dir: str, report_path: str, expected_rows: int | None = None
) -> DataFrame:
    """Compute the report and write it as nested JSON, replacing the target.

    Stops before computing when ``expected_rows`` is given and the log has a
    different number of rows.
    """
    if expected_rows is not None:
        enforce(check_row_count({"rating_log": read_table(spark, tables_dir, "rating_log")},
                                {"rating_log": expected_rows}))
    report = statistics_report(spark, tables_dir)
    nested = report.select(
        "entity",
        "global_mean",
        F.struct("min_mean", "max_mean", "avg_mean").alias("means"),
        F.struct("ratio_close", "all_close").alias("closeness"),
    )
    write_report_json(nested, report_path)
    return report


def global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the mean of all usable log ratings and how many there are."""
    return model_ops.global_mean(training(spark, tables_dir))


def distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item with at least one usable log rating: the recommendation candidates."""
    return training(spark, tables_dir).select("item_id").distinct()


def user_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating and rating count of every user in the log."""
    return model_ops.user_means(training(spark, tables_dir)).select(
        "user_id", "n_ratings", "user_mean"
    )


def item_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating and rating count of every item in the log."""
    return model_ops.item_means(training(spark, tables_dir))


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count per item with the least and largest count over all items."""
    return model_ops.item_popularity(training(spark, tables_dir))


def popularity_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic popularity penalty per item."""
    return model_ops.popularity_penalties(training(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of usable log ratings per rating value, off-scale values included."""
    return stats.rating_histogram(training(spark, tables_dir))


def rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, least and largest rating of every user."""
    return stats.rating_profile(training(spark, tables_dir))


def sheet_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, least and largest sheet rating of every sheet owner."""
    lines = read_table(spark, tables_dir, "sheet_lines")
    return stats.sheet_rating_profile(sheet_owners(lines), sheet_ratings(lines))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users, items and user-item pairs among usable ratings."""
    return stats.approx_distinct_counts(training(spark, tables_dir))


def approx_mean_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quantiles of the per-user and per-item mean ratings."""
    return stats.approx_mean_quantiles(training(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most-rated items and their counts."""
    return stats.top_items(training(spark, tables_dir), 100)


def measurement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per timing method: count, min, max, mean, population stddev and ratio to ``global``."""
    measurements = stats.method_measurements(read_table(spark, tables_dir, "method_timings"))
    return stats.measurement_summary(measurements, "global").select(
        F.col("group_key").alias("method"),
        "n_values",
        "min_value",
        "max_value",
        "avg_value",
        "stddev_value",
        F.col("ratio_to_base").alias("ratio_to_global"),
    )


TIMED_METHODS = ("global", "per_user", "per_item", "baseline")


def _timed_job(spark: SparkSession, tables_dir: str, method: str) -> DataFrame:
    """One timed unit of work: load, fit and predict, reduced to a sum.

    ``global`` only needs the training mean, as its predictions are constant, and ``per_user`` and
    ``per_item`` only means; deviations are fitted for ``baseline`` alone.
    """
    train = training(spark, tables_dir)
    if method == "global":
        return model_ops.global_mean(train).select(F.col("global_mean").alias("total"))
    if method == "baseline":
        model = model_ops.fit(train)
    else:
        model = model_ops.RatingModel(model_ops.user_means(train), model_ops.item_means(train), model_ops.global_mean(train))
    kind = {"per_user": "user_mean", "per_item": "item_mean", "baseline": "baseline"}[method]
    return predict(model, heldout(spark, tables_dir), kind).agg(F.sum("prediction").alias("total"))


def time_methods(spark: SparkSession, tables_dir: str, repeats: int = 11) -> DataFrame:
    """Run each method ``repeats`` times, timing each run on the driver's clock.

    Inputs are re-read on every run (nothing is cached), so each run measures
    load, fit and prediction. Returns ``group_key, repeat, value`` with the
    wall-clock duration in microseconds.
    """
    rows = []
    for method in TIMED_METHODS:
        for repeat in range(repeats):
            start = time.perf_counter()
            _timed_job(spark, tables_dir, method).collect()
            rows.append((method, repeat, (time.perf_counter() - start) * 1e6))
    schema = T.StructType(
        [
            T.StructField("group_key", T.StringType()),
            T.StructField("repeat", T.IntegerType()),
            T.StructField("value", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def method_timing_report(spark: SparkSession, tables_dir: str, repeats: int = 11) -> DataFrame:
    """Time the four methods ``repeats`` times each and summarize the durations per method."""
    durations = time_methods(spark, tables_dir, repeats)
    return stats.measurement_summary(durations, "global").select(
        F.col("group_key").alias("method"),
        "n_values",
        "min_value",
        "max_value",
        "avg_value",
        "stddev_value",
        F.col("ratio_to_base").alias("ratio_to_global"),
    )
