"""Plans on the service's audience, answered from stored daily summaries."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.scoring import utc_date
from ratewise.operators.audience import WINDOW_DAYS, daily_summaries, rolling_audience
from ratewise.sources.sinks import scratch_dir
from ratewise.sources.tables import read_table, usable


SUMMARIES = "day date, n_ratings long, users binary, items binary, delays binary, load long"


def read_summaries(spark: SparkSession, summaries_path: str) -> DataFrame:
    """The stored summary of every day: that of its newest load."""
    stored = spark.read.schema(SUMMARIES).parquet(summaries_path)
    newest = F.max_by(F.struct("n_ratings", "users", "items", "delays"), "load").alias("summary")
    return stored.groupBy("day").agg(newest).select("day", "summary.*")


def run_summarize_days(
    spark: SparkSession,
    tables_dir: str,
    summaries_path: str,
    load: int,
    first: datetime.date | None = None,
    last: datetime.date | None = None,
) -> DataFrame:
    """Store the summaries of the load days from ``first`` to ``last`` (all by default) and return those of all days.

    ``load`` numbers such runs upwards. Each writes one partition of its own and touches no other, and a day that is
    summarized again counts by its newest load. A load that is run again replaces its partition.
    """
    log = read_table(spark, tables_dir, "rating_log")
    rows, day = log.where(usable(log)), utc_date(F.col("loaded_at"))
    if first:
        rows = rows.where(day >= F.lit(first))
    if last:
        rows = rows.where(day <= F.lit(last))
    daily_summaries(rows).write.mode("overwrite").parquet(f"{summaries_path}/load={load}")
    return read_summaries(spark, summaries_path)


def active_audience_by_day(spark: SparkSession, tables_dir: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Per load day: ratings, distinct users and items, and the 95 % loading delay of the last ``days`` days."""
    return rolling_audience(run_summarize_days(spark, tables_dir, scratch_dir(spark, "audience"), 1), days)
