"""Plans that test the predictors on the log itself: by folds, year by year, and as of each moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.scoring import utc_date
from ratewise.operators import as_of, splits
from ratewise.operators.log_cleaning import latest_rating_per_pair
from ratewise.plans.common import training
from ratewise.sources.rating_lines import rating_text
from ratewise.sources.sinks import stage
from ratewise.sources.tables import read_table, usable


def cross_validation_report(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """MAE of the five methods per fold, every log rating predicted once from the other folds."""
    return splits.cross_validation(training(spark, tables_dir), folds)


def backtest_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE of the five methods per calendar year (UTC) of ``rated_at``, fitted on all earlier years."""
    log = read_table(spark, tables_dir, "rating_log")
    dated = log.where(usable(log) & F.col("rated_at").isNotNull())
    return splits.backtest(dated.select("user_id", "item_id", "rating", F.year(utc_date(F.col("rated_at"))).alias("year")))


def point_in_time_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each held-out rating predicted from the log as it had been loaded when the rating was given."""
    log = read_table(spark, tables_dir, "rating_log")
    return as_of.point_in_time_predictions(log.where(usable(log)), read_table(spark, tables_dir, "heldout_ratings"))


def write_train_test_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current ratings, the latest fifth as the ``test`` part and the others as ``train``."""
    return splits.latest_fifth(latest_rating_per_pair(read_table(spark, tables_dir, "rating_log")))


def run_write_train_test_files(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Write the parts as text files below ``part=train`` and ``part=test``, and return their ratings.

    Lines are those of a delivered rating file, without its header. One job writes both parts, so they are replaced together.
    """
    parts = stage(write_train_test_files(spark, tables_dir), "parts")
    parts.select("part", rating_text().alias("line")).write.mode("overwrite").partitionBy("part").text(output_path)
    return parts
