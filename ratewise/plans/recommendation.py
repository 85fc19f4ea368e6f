"""Recommendation plans: one user, every user of the log, and every sheet owner.

The service's shared guest account (user 100) is the default single user.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.model import RatingModel, fit, fit_events, rating_events
from ratewise.operators.recommend import (
    RANKED_METHODS,
    attach_titles,
    list_changes,
    recommend_for_user,
    recommend_for_users,
    recommend_for_users_by_method,
    user_history as history_of,
)
from ratewise.plans.common import heldout, merged_with_sheets, training
from ratewise.sources.catalog import title_lookup
from ratewise.sources.sheets import sheet_owners, sheet_ratings
from ratewise.sources.sinks import hadoop_fs, stage, write_report_json, write_table
from ratewise.sources.tables import read_table, usable_ratings

GUEST_USER = 100
TOP_N = 5
# Held-out ratings at or above this value count as items the user liked.
LIKED_RATING = 4.0


def recommend_baseline(
    spark: SparkSession, tables_dir: str, user_id: int = GUEST_USER, n: int = TOP_N
) -> DataFrame:
    """Top-n unrated items for one user under the baseline predictor."""
    train = training(spark, tables_dir)
    return recommend_for_user(fit(train), train, user_id, n, "baseline")


def recommend_penalized(
    spark: SparkSession, tables_dir: str, user_id: int = GUEST_USER, n: int = TOP_N
) -> DataFrame:
    """Top-n unrated items for one user under the popularity-penalized predictor."""
    train = training(spark, tables_dir)
    return recommend_for_user(fit(train), train, user_id, n, "penalized")


def _fit_once(ratings: DataFrame) -> tuple[RatingModel, DataFrame]:
    """The fitted model and the staged events it is fitted on, which hold every rated pair.

    Ranking all users reads both several times. Repeated ratings are collapsed, so that a
    user with a large share of the log is no larger than their distinct ratings.
    """
    events = stage(rating_events(ratings), "rating-events")
    return fit_events(events), events


def _for_all_users(spark: SparkSession, tables_dir: str, n: int, method: str) -> DataFrame:
    model, train = _fit_once(training(spark, tables_dir))
    return recommend_for_users(model, train, model.users.select("user_id"), n, method)


def recommend_for_users_baseline(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Top-n unrated items for every user of the log under the baseline predictor."""
    return _for_all_users(spark, tables_dir, n, "baseline")


def recommend_for_users_penalized(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Top-n unrated items for every user of the log under the penalized predictor."""
    return _for_all_users(spark, tables_dir, n, "penalized")


def run_recommend_for_users(
    spark: SparkSession, tables_dir: str, output_path: str, method: str, n: int = TOP_N
) -> DataFrame:
    """Compute every user's top n and write the table, replacing the previous one."""
    result = _for_all_users(spark, tables_dir, n, method)
    write_table(result, output_path)
    return spark.read.parquet(output_path)


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items each sheet owner has already rated in the log, with row counts."""
    owners = sheet_owners(read_table(spark, tables_dir, "sheet_lines"))
    return history_of(training(spark, tables_dir), owners)


def _first_owner(sheet_lines: DataFrame) -> DataFrame:
    return sheet_lines.agg(F.min("owner_id").alias("user_id"))


def recommendation_report(
    spark: SparkSession, tables_dir: str, owner_id: int | None = None, n: int = TOP_N
) -> DataFrame:
    """For one sheet owner: merge their sheet into the log and list the top n under both methods.

    ``method, user_id, rank, item_id, title, prediction``. Without
    ``owner_id`` the owner with the smallest id is used.
    """
    lines = read_table(spark, tables_dir, "sheet_lines")
    owner = (
        _first_owner(lines)
        if owner_id is None
        else spark.range(1).select(F.lit(owner_id).cast("bigint").alias("user_id"))
    )
    own_lines = lines.join(
        F.broadcast(owner.select(F.col("user_id").alias("owner_id"))), "owner_id", "left_semi"
    )
    merged = training(spark, tables_dir).unionByName(
        sheet_ratings(own_lines).select("user_id", "item_id", "rating")
    )
    model = fit(merged)
    titles = title_lookup(read_table(spark, tables_dir, "item_titles"))
    both = recommend_for_users_by_method(model, merged, owner, n, ["baseline", "penalized"])
    return attach_titles(both, titles).select(
        "method", "user_id", "rank", "item_id", "title", "prediction"
    )


def run_recommendation_report(
    spark: SparkSession, tables_dir: str, report_path: str, owner_id: int | None = None, n: int = TOP_N
) -> DataFrame:
    """Build the report and write both lists as nested JSON, replacing the target."""
    report = recommendation_report(spark, tables_dir, owner_id, n)
    nested = report.groupBy("method", "user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "item_id", "title", "prediction"))).alias(
            "recommendations"
        )
    )
    write_report_json(nested, report_path)
    return report


def new_user_recommendations(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Top n for every sheet owner under both methods, after merging all sheets into the log."""
    lines = read_table(spark, tables_dir, "sheet_lines")
    merged = merged_with_sheets(spark, tables_dir)
    model = fit(merged)
    owners = sheet_owners(lines)
    titles = title_lookup(read_table(spark, tables_dir, "item_titles"))
    both = recommend_for_users_by_method(model, merged, owners, n, ["baseline", "penalized"])
    return attach_titles(both, titles).select(
        "user_id", "method", "rank", "item_id", "title", "prediction"
    )


def run_new_user_recommendations(
    spark: SparkSession, tables_dir: str, output_path: str, n: int = TOP_N
) -> DataFrame:
    """Compute every owner's lists and write the table, replacing the previous one."""
    write_table(new_user_recommendations(spark, tables_dir, n), output_path)
    return spark.read.parquet(output_path)


def recommendation_coverage(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Per method, how many rated items reach at least one user's top n, and their share.

    ``method, n_recommended_items, n_rated_items, coverage``. Every user of
    the log is ranked under both methods in one pass; a method that keeps
    recommending the same few items has low coverage.
    """
    model, train = _fit_once(training(spark, tables_dir))
    top = recommend_for_users_by_method(model, train, model.users.select("user_id"), n, list(RANKED_METHODS))
    rated_items = model.items.agg(F.count(F.lit(1)).alias("n_rated_items"))
    return (
        top.groupBy("method")
        .agg(F.count_distinct("item_id").alias("n_recommended_items"))
        .crossJoin(F.broadcast(rated_items))
        .select(
            "method",
            "n_recommended_items",
            "n_rated_items",
            (F.col("n_recommended_items") / F.col("n_rated_items")).alias("coverage"),
        )
    )


def heldout_hit_rate(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Per method, the share of liked held-out ratings whose item is in the user's top n.

    ``method, n_liked, n_hits, hit_rate``. A held-out row is liked when its
    rating is at least ``LIKED_RATING``; every such row counts, and one whose
    user has no log ratings is a miss. The top n is computed on the log for
    the users with liked rows only.
    """
    model, train = _fit_once(training(spark, tables_dir))
    liked = heldout(spark, tables_dir).where(F.col("rating") >= F.lit(LIKED_RATING))
    top = recommend_for_users_by_method(model, train, liked.select("user_id"), n, list(RANKED_METHODS))
    hits = top.select("user_id", "method", "item_id", F.lit(True).alias("_hit"))
    per_method = liked.select(
        "user_id", "item_id", F.explode(F.array(*[F.lit(m) for m in RANKED_METHODS])).alias("method")
    )
    return (
        per_method.join(hits, ["user_id", "method", "item_id"], "left")
        .groupBy("method")
        .agg(F.count(F.lit(1)).alias("n_liked"), F.count("_hit").alias("n_hits"))
        .select("method", "n_liked", "n_hits", (F.col("n_hits") / F.col("n_liked")).alias("hit_rate"))
    )


# Lists before this moment are compared with those after it.
LAST_REFRESH = datetime.datetime(2026, 11, 1, tzinfo=datetime.timezone.utc)


def _lists_of(log: DataFrame, n: int) -> DataFrame:
    model, train = _fit_once(usable_ratings(log))
    return recommend_for_users(model, train, model.users.select("user_id"), n, "baseline")


def recommendation_changes(
    spark: SparkSession, tables_dir: str, cutoff: datetime.datetime = LAST_REFRESH, n: int = TOP_N
) -> DataFrame:
    """How every user's top ``n`` changed through the ratings loaded at or after ``cutoff``."""
    log = read_table(spark, tables_dir, "rating_log")
    return list_changes(_lists_of(log.where(F.col("loaded_at") < F.lit(cutoff)), n), _lists_of(log, n))


RANKED_LIST = "array<struct<rank: int, item_id: long, prediction: double>>"
STORED_LISTS = f"user_id long, list {RANKED_LIST}, refresh long"


def read_lists(spark: SparkSession, lists_path: str) -> DataFrame:
    """Every user's current list from the table that :func:`run_refresh_lists` keeps: ``user_id, rank, item_id, prediction``."""
    newest = spark.read.schema(STORED_LISTS).parquet(lists_path).groupBy("user_id").agg(F.max_by("list", "refresh").alias("list"))
    return newest.select("user_id", F.inline("list"))


def run_refresh_lists(spark: SparkSession, tables_dir: str, lists_path: str, refresh: int, n: int = TOP_N) -> DataFrame:
    """Publish the lists that changed since the last refresh and return the changes.

    The table at ``lists_path`` has one partition per refresh, with the whole new list of each changed user and no others; a
    user's newest list is the current one. ``refresh`` numbers the refreshes upwards. One that is run again replaces its own partition.
    """
    new = stage(_lists_of(read_table(spark, tables_dir, "rating_log"), n), "new-lists")
    _, fs, folder = hadoop_fs(spark, lists_path)
    stored = spark.read.schema(STORED_LISTS).parquet(lists_path) if fs.exists(folder) else spark.createDataFrame([], STORED_LISTS)
    earlier = stored.where(F.col("refresh") < refresh).groupBy("user_id").agg(F.max_by("list", "refresh").alias("list"))
    changes = stage(list_changes(earlier.select("user_id", F.inline("list")), new), "list-changes")
    lists = new.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "item_id", "prediction"))).alias("list"))
    changed = changes.select("user_id").distinct().join(lists, "user_id", "left")
    changed = changed.withColumn("list", F.coalesce("list", F.expr(f"cast(array() as {RANKED_LIST})")))
    changed.write.mode("overwrite").parquet(f"{lists_path}/refresh={refresh}")
    return changes
