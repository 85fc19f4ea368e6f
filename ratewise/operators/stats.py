"""Descriptive statistics of a ratings table and of recorded measurements.

Every summary is one aggregate: all measures of a side (users or items) come
out of the same ``agg`` over that side's keyed means, with map-side partial
aggregation, and scalars such as the global mean travel as one-row broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.scoring import utc_date
from ratewise.functions.text import trim_control
from ratewise.operators.model import item_means, user_means

CLOSE_THRESHOLD = 0.5
QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def mean_summary(
    means: DataFrame, entity: str, global_row: DataFrame, threshold: float = CLOSE_THRESHOLD
) -> DataFrame:
    """One row for a side: ``entity, global_mean, min_mean, max_mean, avg_mean, ratio_close, all_close``.

    ``means`` has one ``mean`` per key; ``global_row`` is the one-row
    ``global_mean`` table, attached once by broadcast. ``avg_mean`` is the
    unweighted mean of the per-key means; a mean exactly ``threshold`` away
    from the global mean is not close. With no keys every measure is NULL.
    """
    t = F.lit(threshold)
    g = F.col("global_mean")
    measures = means.crossJoin(F.broadcast(global_row.select("global_mean"))).agg(
        F.max("global_mean").alias("global_mean"),
        F.min("mean").alias("min_mean"),
        F.max("mean").alias("max_mean"),
        F.avg("mean").alias("avg_mean"),
        F.try_divide(
            F.count_if(F.abs(F.col("mean") - g) < t).cast("double"),
            F.count(F.lit(1)).cast("double"),
        ).alias("ratio_close"),
    )
    return measures.select(
        F.lit(entity).alias("entity"),
        "global_mean",
        "min_mean",
        "max_mean",
        "avg_mean",
        "ratio_close",
        ((F.col("min_mean") > g - t) & (F.col("max_mean") < g + t)).alias("all_close"),
    )


def statistics(ratings: DataFrame, threshold: float = CLOSE_THRESHOLD) -> DataFrame:
    """The statistics report: one row per side (``user``, ``item``); see :func:`mean_summary`.

    The ratings are scanned once per side; the global mean comes from the
    per-user partial sums rather than a third scan.
    """
    per_user = ratings.groupBy("user_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings")
    )
    glob = per_user.agg(
        F.try_divide(F.sum("rating_sum"), F.sum("n_ratings")).alias("global_mean")
    )
    users = per_user.select((F.col("rating_sum") / F.col("n_ratings")).alias("mean"))
    items = item_means(ratings).select(F.col("item_mean").alias("mean"))
    return mean_summary(users, "user", glob, threshold).unionByName(
        mean_summary(items, "item", glob, threshold)
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per rating value: ``rating, n_rows, share`` of all rating rows.

    The histogram has one row per distinct value, so its total is a one-row
    aggregate of the histogram itself, attached by broadcast.
    """
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "rating", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def rating_profile(ratings: DataFrame) -> DataFrame:
    """Per user: ``user_id, n_ratings, avg_rating, min_rating, max_rating``."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def sheet_rating_profile(owners: DataFrame, sheet_ratings: DataFrame) -> DataFrame:
    """Per owner (``user_id``), the profile of their sheet ratings; zero counts kept.

    ``owners`` lists every sheet owner as ``user_id``; owners without a rated
    line get ``n_ratings = 0`` and NULL measures.
    """
    profile = rating_profile(sheet_ratings)
    return owners.join(profile, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        "avg_rating",
        "min_rating",
        "max_rating",
    )


def measurement_summary(measurements: DataFrame, base_group: str = "global") -> DataFrame:
    """Per group: count, min, max, mean, population stddev, and mean relative to ``base_group``.

    ``measurements`` has ``group_key, value``; NULL values are skipped and
    groups with no value are absent. ``ratio_to_base`` is NULL when the base
    group is absent. The base mean is a one-row broadcast.
    """
    counted = measurements.where(F.col("value").isNotNull())
    summary = counted.groupBy("group_key").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.stddev_pop("value").alias("stddev_value"),
    )
    base = counted.where(F.col("group_key") == F.lit(base_group)).agg(
        F.avg("value").alias("_base_avg")
    )
    return summary.crossJoin(F.broadcast(base)).select(
        "group_key",
        "n_values",
        "min_value",
        "max_value",
        "avg_value",
        "stddev_value",
        F.try_divide(F.col("avg_value"), F.col("_base_avg")).alias("ratio_to_base"),
    )


def method_measurements(method_timings: DataFrame) -> DataFrame:
    """Timing rows as measurements: method without surrounding white space, lower-cased."""
    return method_timings.select(
        F.lower(trim_control(F.col("method"))).alias("group_key"),
        F.col("duration_us").alias("value"),
    )


def late_rating_report(rating_log: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Per UTC load day: rows, late rows, rows rated in the future, rows without a time, max delay.

    Late means ``rated_at`` earlier than ``loaded_at`` minus the lateness;
    ``max_delay_days`` is the largest whole number of days (floor) from
    ``rated_at`` to ``loaded_at``.
    """
    rated = F.col("rated_at")
    loaded = F.col("loaded_at")
    lateness_us = lateness_days * 86_400_000_000
    delay_us = F.unix_micros(loaded) - F.unix_micros(rated)
    return rating_log.groupBy(utc_date(loaded).alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.unix_micros(rated) < F.unix_micros(loaded) - F.lit(lateness_us)).alias(
            "n_late"
        ),
        F.count_if(rated > loaded).alias("n_future"),
        F.count_if(rated.isNull()).alias("n_no_time"),
        F.max(F.floor(delay_us / F.lit(86_400_000_000))).cast("bigint").alias("max_delay_days"),
    )


def approx_distinct_counts(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users, items and (user, item) pairs.

    Each estimate uses fixed-size sketches merged across tasks, so the cost is
    one pass with no shuffle of the keys; ``rsd`` is the relative standard
    deviation of the estimates.
    """
    return ratings.agg(
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("item_id", rsd).alias("n_items"),
        F.approx_count_distinct(F.xxhash64("user_id", "item_id"), rsd).alias("n_pairs"),
    )


def approx_mean_quantiles(
    ratings: DataFrame, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Quantile estimates of the per-user and per-item means: ``entity, q, value``.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is
    at most ``1 / accuracy`` of the keys.
    """
    qs = F.array(*[F.lit(q) for q in quantiles])

    def side(means: DataFrame, entity: str) -> DataFrame:
        est = means.agg(F.percentile_approx("mean", qs, accuracy).alias("values"))
        return est.select(
            F.lit(entity).alias("entity"),
            F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("z"),
        ).select("entity", "z.q", "z.value")

    users = user_means(ratings).select(F.col("user_mean").alias("mean"))
    items = item_means(ratings).select(F.col("item_mean").alias("mean"))
    return side(users, "user").unionByName(side(items, "item"))


def top_items(ratings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most-rated items with their exact counts, ties to the smaller id.

    Counting is a grouped count with map-side combine; the top-k is a bounded
    per-task heap merged once (``TakeOrderedAndProject``), so the cost is one
    shuffle of per-item partial counts.
    """
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return counts.orderBy(F.desc("n_ratings"), F.asc("item_id")).limit(k)
