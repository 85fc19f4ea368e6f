"""Streaming jobs: results do not depend on batch cuts, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratewise.operators.model import fit
from ratewise.plans.common import training
from ratewise.plans.streaming import SCORED_SCHEMA, streaming_weekly_item_ratings
from ratewise.sources.tables import RATING_LOG_SCHEMA, read_table, usable
from ratewise.streaming import jobs

from conftest import assert_same_rows, data_dir, spark_rows

PARTS = 4


def _split_table(source: str, target_dir: str, name: str, order_col: str) -> list[str]:
    """Write ``name`` from ``source`` as PARTS files in ``order_col`` order; return their paths."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, [(order_col, "ascending")]))
    folder = os.path.join(target_dir, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture()
def split_tables(tmp_path):
    source = data_dir("sf0.001")
    staged = tmp_path / "tables"
    staged.mkdir()
    log_parts = _split_table(source, str(staged), "rating_log", "loaded_at")
    held_parts = _split_table(source, str(staged), "heldout_ratings", "rated_at")
    return str(staged), log_parts, held_parts


def _hold_back(paths: list[str]) -> list[tuple[str, str]]:
    """Move files out of the source folder, as if they had not arrived yet."""
    moves = []
    for path in paths:
        parked = os.path.join(os.path.dirname(os.path.dirname(path)), "not-yet-" + os.path.basename(path))
        os.rename(path, parked)
        moves.append((parked, path))
    return moves


def _arrive(moves: list[tuple[str, str]]) -> None:
    for parked, path in moves:
        os.rename(parked, path)


def _paths(tmp_path, name):
    return jobs.StreamPaths(str(tmp_path / name / "checkpoint"), str(tmp_path / name / "output"))


def test_ingest_one_file_per_batch_equals_batch_filter(spark, split_tables, tmp_path):
    tables, _, _ = split_tables
    paths = _paths(tmp_path, "ingest")
    source = jobs.stream_table(spark, tables, "rating_log", max_files_per_trigger=1)
    jobs.run_to_completion(jobs.ingest_ratings(source, paths))
    got = jobs.read_batches(spark, f"{paths.output}/ratings", RATING_LOG_SCHEMA)
    log = read_table(spark, tables, "rating_log")
    assert_same_rows(spark_rows(got), spark_rows(log.where(usable(log))))
    rejects = jobs.read_batches(spark, f"{paths.output}/rejects", RATING_LOG_SCHEMA)
    assert rejects.count() == log.where(~usable(log)).count()
    assert len([p for p in os.listdir(f"{paths.output}/ratings") if p.startswith("batch_id=")]) == PARTS


def test_ingest_resumes_after_a_stop(spark, split_tables, tmp_path):
    tables, log_parts, _ = split_tables
    held = _hold_back(log_parts[2:])
    paths = _paths(tmp_path, "resume")
    source = jobs.stream_table(spark, tables, "rating_log", max_files_per_trigger=1)
    jobs.run_to_completion(jobs.ingest_ratings(source, paths))
    first = jobs.read_batches(spark, f"{paths.output}/ratings", RATING_LOG_SCHEMA).count()
    _arrive(held)
    source = jobs.stream_table(spark, tables, "rating_log", max_files_per_trigger=1)
    jobs.run_to_completion(jobs.ingest_ratings(source, paths))
    got = jobs.read_batches(spark, f"{paths.output}/ratings", RATING_LOG_SCHEMA)
    log = read_table(spark, tables, "rating_log")
    assert 0 < first < got.count()
    assert_same_rows(spark_rows(got), spark_rows(log.where(usable(log))))
    # A third run with no new files changes nothing.
    jobs.run_to_completion(jobs.ingest_ratings(jobs.stream_table(spark, tables, "rating_log"), paths))
    assert jobs.read_batches(spark, f"{paths.output}/ratings", RATING_LOG_SCHEMA).count() == got.count()


@pytest.mark.parametrize("key", ["item_id", "user_id"])
def test_key_stats_equal_the_batch_aggregate_across_restarts(spark, split_tables, tmp_path, key):
    tables, log_parts, _ = split_tables
    held = _hold_back(log_parts[1:])
    paths = _paths(tmp_path, f"stats-{key}")
    jobs.run_to_completion(
        jobs.maintain_key_stats(jobs.stream_table(spark, tables, "rating_log", 1), key, paths)
    )
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    jobs.compact_key_stats(spark, paths, key, first)
    _arrive(held)
    jobs.run_to_completion(
        jobs.maintain_key_stats(jobs.stream_table(spark, tables, "rating_log", 1), key, paths)
    )
    log = read_table(spark, tables, "rating_log")
    want = spark_rows(
        log.where(usable(log)).groupBy(key).agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
            (F.sum("rating") / F.count(F.lit(1))).alias("mean"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    # Read over the first compaction plus later batches, then fully compacted.
    assert_same_rows(spark_rows(jobs.key_stats_table(spark, paths, key, first)), want)
    jobs.compact_key_stats(spark, paths, key, second, first)
    assert_same_rows(spark_rows(jobs.key_stats_table(spark, paths, key, second)), want)


def test_key_stats_batches_write_only_changed_keys(spark, split_tables, tmp_path):
    tables, _, _ = split_tables
    paths = _paths(tmp_path, "changes")
    jobs.run_to_completion(
        jobs.maintain_key_stats(jobs.stream_table(spark, tables, "rating_log", 1), "item_id", paths)
    )
    changes = spark.read.parquet(f"{paths.output}/{jobs.CHANGES}")
    log = read_table(spark, tables, "rating_log")
    n_items = log.where(usable(log)).select("item_id").distinct().count()
    per_batch = changes.groupBy("batch_id").count().collect()
    assert len(per_batch) == PARTS
    assert max(r["count"] for r in per_batch) <= n_items
    assert changes.count() < PARTS * n_items


def test_heldout_scoring_stream(spark, split_tables, tmp_path):
    tables, _, _ = split_tables
    model = fit(training(spark, tables))
    paths = _paths(tmp_path, "scoring")
    source = jobs.stream_table(spark, tables, "heldout_ratings", max_files_per_trigger=1)
    jobs.run_to_completion(jobs.score_heldout_stream(source, model, paths))
    got = jobs.read_batches(spark, f"{paths.output}/scored", SCORED_SCHEMA)
    held = read_table(spark, tables, "heldout_ratings")
    known = held.join(model.users.select("user_id"), "user_id", "left_semi")
    assert got.count() == known.count()
    running = jobs.running_error(spark, paths).first()
    assert running["n_scored"] == known.count()
    assert running["mae"] == pytest.approx(got.agg(F.avg("abs_error")).first()[0])


def test_weeks_keep_late_rows_in_any_order_and_across_stops(spark, split_tables, tmp_path):
    tables, log_parts, _ = split_tables
    paths = jobs.StreamPaths(checkpoint=str(tmp_path / "c"), output=str(tmp_path / "o"))
    start = lambda: jobs.run_to_completion(jobs.count_weeks(jobs.stream_table(spark, tables, "rating_log", 1), paths))
    moves = _hold_back(log_parts[:2])  # the oldest loads arrive last, when their weeks have long closed
    start()
    _arrive(moves)
    start()
    once = spark_rows(jobs.weekly_ratings(spark, paths))
    start()
    assert_same_rows(spark_rows(jobs.weekly_ratings(spark, paths)), once)
    source = data_dir("sf0.001")
    assert_same_rows(once, spark_rows(streaming_weekly_item_ratings(spark, source)))
    late = spark.read.parquet(f"{paths.output}/late")
    assert late.count() == sum(r[3] for r in once) > 0
    # The stream keeps its progress, but no running figures for any week.
    assert not os.path.exists(f"{paths.checkpoint}/state")
