"""The service's audience over rolling windows, from one small summary per load day.

A summary holds the day's row count and sketches of its distinct users, distinct items and loading
delays. Sketches of several days can be merged, so any range of days is answered from the summaries,
and a user who is active on several of them still counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.scoring import utc_date

WINDOW_DAYS = 28
#: 2**14 registers: a standard error of 0.8 % in distinct counts.
DISTINCT_BITS = 14
#: Accuracy of the delay sketch: ranks are off by about 0.3 %.
QUANTILE_K = 1200


def daily_summaries(rating_log: DataFrame) -> DataFrame:
    """``day, n_ratings, users, items, delays``: one row per UTC day of ``loaded_at``, the last three as sketches.

    ``rating_log`` has no nulls in user, item and rating. ``delays`` is over the hours from ``rated_at`` to
    ``loaded_at``, NULL if the day has none.
    """
    hours = (F.unix_micros("loaded_at") - F.unix_micros("rated_at")) / F.lit(3_600_000_000)
    return rating_log.groupBy(utc_date(F.col("loaded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.hll_sketch_agg("user_id", F.lit(DISTINCT_BITS)).alias("users"),
        F.hll_sketch_agg("item_id", F.lit(DISTINCT_BITS)).alias("items"),
        F.when(F.count("rated_at") > 0, F.kll_sketch_agg_double(hours, F.lit(QUANTILE_K))).alias("delays"),
    )


def rolling_audience(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """``day, n_ratings, n_users, n_items, p95_delay_hours`` over each day that has a summary and the ``days - 1`` before it."""
    ends = F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1)))
    spread = summaries.select(ends.alias("end"), "n_ratings", "users", "items", "delays")
    spread = spread.join(summaries.select(F.col("day").alias("end")), "end", "left_semi")
    merged = spread.groupBy("end").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
        F.hll_sketch_estimate(F.hll_union_agg("items")).alias("n_items"),
        F.when(F.count("delays") > 0, F.kll_merge_agg_double("delays", F.lit(QUANTILE_K))).alias("delays"),
    )
    return merged.select(
        F.col("end").alias("day"), "n_ratings", "n_users", "n_items",
        F.when(F.col("delays").isNotNull(), F.kll_sketch_get_quantile_double("delays", F.lit(0.95))).alias("p95_delay_hours"),
    )
