"""Similar items with long histories in parts, list changes, latent factors, and the rolling audience."""

from __future__ import annotations

import datetime
import random

import duckdb
import pytest
from pyspark.sql import functions as F
from ratewise.plans import audience, recommendation
from ratewise.sources.tables import RATING_LOG_SCHEMA

from conftest import assert_same_rows, data_dir, spark_rows


def test_changes_turn_the_old_lists_into_the_new_ones(spark):
    tables = data_dir("sf0.001")
    log = spark.read.parquet(f"{tables}/rating_log.parquet")
    cutoff = datetime.datetime(2025, 6, 1, tzinfo=datetime.timezone.utc)
    lists = {r[:3] for r in spark_rows(recommendation._lists_of(log.where(F.col("loaded_at") < F.lit(cutoff)), 5))}
    changes = recommendation.recommendation_changes(spark, tables, cutoff).collect()
    assert changes and all(r["old_rank"] != r["new_rank"] for r in changes)
    for r in changes:
        if r["old_rank"]:
            lists.remove((r["user_id"], r["old_rank"], r["item_id"]))
    lists |= {(r["user_id"], r["new_rank"], r["item_id"]) for r in changes if r["new_rank"]}
    assert lists == {r[:3] for r in spark_rows(recommendation.recommend_for_users_baseline(spark, tables))}
    never = datetime.datetime(2100, 1, 1, tzinfo=datetime.timezone.utc)
    assert recommendation.recommendation_changes(spark, tables, never).count() == 0


def test_a_refresh_writes_only_changed_lists(spark, tmp_path):
    rows, stored = [(u, i, float(1 + (u * i) % 5)) for u in range(1, 9) for i in range(1, 13) if (u + i) % 3], str(tmp_path / "lists")

    def log(folder, more=()):
        when = datetime.datetime(2025, 1, 1)
        table = spark.createDataFrame([(*r, when, when) for r in [*rows, *more]], RATING_LOG_SCHEMA)
        table.write.parquet(f"{tmp_path}/{folder}/rating_log.parquet")
        return f"{tmp_path}/{folder}"

    first, second = log("a"), log("b", [(1, i, 3.0) for i in range(1, 13)])
    recommendation.run_refresh_lists(spark, first, stored, 1)
    assert_same_rows(spark_rows(recommendation.read_lists(spark, stored)), spark_rows(recommendation.recommend_for_users_baseline(spark, first)))
    changes = recommendation.run_refresh_lists(spark, second, stored, 2)
    written = {r["user_id"] for r in spark.read.parquet(f"{stored}/refresh=2").collect()}
    assert written == {r["user_id"] for r in changes.collect()} and 1 in written
    now = {tuple(r)[:3] for r in recommendation.read_lists(spark, stored).collect()}
    assert now == {tuple(r)[:3] for r in recommendation.recommend_for_users_baseline(spark, second).collect()}
    assert not any(user == 1 for user, _, _ in now)  # has rated everything since
    assert recommendation.run_refresh_lists(spark, second, stored, 3).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rolling_audience_is_close_to_exact_counts(spark, tables):
    con, path = duckdb.connect(), f"{data_dir(tables)}/rating_log.parquet"
    con.execute("SET TimeZone = 'UTC'")
    exact = con.execute(f"""
        WITH t AS (
          SELECT *, CAST(loaded_at AS DATE) AS day, (EPOCH_US(loaded_at) - EPOCH_US(rated_at)) / 3.6e9 AS hours
          FROM read_parquet('{path}') WHERE item_id IS NOT NULL AND rating IS NOT NULL)
        SELECT d.day, COUNT(*), COUNT(DISTINCT user_id), COUNT(DISTINCT item_id), QUANTILE_DISC(hours, 0.94), QUANTILE_DISC(hours, 0.96)
        FROM (SELECT DISTINCT day FROM t) d JOIN t ON t.day BETWEEN d.day - 27 AND d.day GROUP BY d.day""").fetchall()
    found = {r["day"]: r for r in audience.active_audience_by_day(spark, data_dir(tables)).collect()}
    assert len(found) == len(exact)
    for day, n, users, items, low, high in exact:
        row = found[day]
        assert row["n_ratings"] == n and abs(row["n_users"] - users) <= 0.05 * users and abs(row["n_items"] - items) <= 0.05 * items
        assert (row["p95_delay_hours"] is None) == (low is None)
        assert low is None or low - 1e-9 <= row["p95_delay_hours"] <= high + 1e-9


def test_a_new_day_leaves_other_summaries_as_they_are(spark, tmp_path):
    tables, stored = data_dir("sf0.001"), str(tmp_path / "days")
    whole = audience.run_summarize_days(spark, tables, str(tmp_path / "whole"), 1)
    days = sorted(r["day"] for r in whole.select("day").collect())
    audience.run_summarize_days(spark, tables, stored, 1, last=days[-2])
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "days").rglob("*.parquet")}
    table = audience.run_summarize_days(spark, tables, stored, 2, first=days[-1])
    assert before.items() <= {p: p.stat().st_mtime_ns for p in (tmp_path / "days").rglob("*.parquet")}.items()
    assert spark.read.parquet(f"{stored}/load=2").count() == 1
    audience.run_summarize_days(spark, tables, stored, 3, first=days[-3])  # days given again count once
    assert_same_rows(spark_rows(table.select("day", "n_ratings")), spark_rows(whole.select("day", "n_ratings")))
