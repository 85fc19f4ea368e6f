"""Streaming plans: run a streaming job over the service's tables until it has consumed all
available input, then return the table it maintains.

Each call keeps its progress and outputs in a fresh folder under the session's
shared checkpoint directory; long-running deployments pass their own
:class:`~ratewise.streaming.jobs.StreamPaths` to the jobs directly and run
them without the ``availableNow`` trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratewise.plans.prediction import run_fit_baseline_model
from ratewise.sources.sinks import scratch_dir
from ratewise.sources.tables import RATING_LOG_SCHEMA
from ratewise.streaming import jobs


def _paths(spark: SparkSession, purpose: str) -> jobs.StreamPaths:
    base = scratch_dir(spark, purpose)
    return jobs.StreamPaths(checkpoint=f"{base}/checkpoint", output=f"{base}/output")


def streaming_rating_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rating rows ingested by the streaming job (rows with NULLs go to rejects)."""
    paths = _paths(spark, "rating-ingest")
    source = jobs.stream_table(spark, tables_dir, "rating_log")
    jobs.run_to_completion(jobs.ingest_ratings(source, paths))
    return jobs.read_batches(spark, f"{paths.output}/ratings", RATING_LOG_SCHEMA)


def streaming_item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-item counts, sums, means and last load time maintained from the rating stream."""
    paths = _paths(spark, "item-stats")
    source = jobs.stream_table(spark, tables_dir, "rating_log")
    jobs.run_to_completion(jobs.maintain_key_stats(source, "item_id", paths))
    return jobs.key_stats_table(spark, paths, "item_id")


def streaming_user_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user counts, sums and means maintained from the rating stream."""
    paths = _paths(spark, "user-means")
    source = jobs.stream_table(spark, tables_dir, "rating_log")
    jobs.run_to_completion(jobs.maintain_key_stats(source, "user_id", paths))
    return jobs.key_stats_table(spark, paths, "user_id").select(
        "user_id", "n_ratings", "rating_sum", "user_mean"
    )


SCORED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("abs_error", T.DoubleType()),
    ]
)


def streaming_heldout_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows scored as they arrive against a model fitted once and stored."""
    base = scratch_dir(spark, "heldout-scoring")
    model = run_fit_baseline_model(spark, tables_dir, f"{base}/model")
    paths = jobs.StreamPaths(checkpoint=f"{base}/checkpoint", output=f"{base}/output")
    source = jobs.stream_table(spark, tables_dir, "heldout_ratings")
    jobs.run_to_completion(jobs.score_heldout_stream(source, model, paths))
    return jobs.read_batches(spark, f"{paths.output}/scored", SCORED_SCHEMA)


def streaming_weekly_item_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's ratings per week, on time and late, counted from the rating stream."""
    paths = _paths(spark, "weekly-ratings")
    jobs.run_to_completion(jobs.count_weeks(jobs.stream_table(spark, tables_dir, "rating_log"), paths))
    return jobs.weekly_ratings(spark, paths)
