"""Jobs that write: reruns change nothing, deliveries come in any order, strict modes stop bad loads."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from ratewise.operators.checks import CheckFailed
from ratewise.plans import ingest, prediction, quality, recommendation, statistics, validation
from ratewise.sources import rating_lines
from ratewise.sources.tables import SchemaMismatch

from conftest import assert_same_rows, data_dir, spark_rows


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def test_a_written_model_is_the_fitted_one(spark, tables, tmp_path):
    for _ in range(2):
        model = prediction.run_fit_baseline_model(spark, tables, str(tmp_path / "model"))
    assert_same_rows(spark_rows(model.items), spark_rows(prediction.fit_baseline_model(spark, tables)))
    assert_same_rows(spark_rows(model.global_row.select("global_mean")), spark_rows(statistics.global_mean(spark, tables).select("global_mean")))
    assert_same_rows(spark_rows(model.users.select("user_id", "user_mean")), spark_rows(statistics.user_means(spark, tables).select("user_id", "user_mean")))


def test_latest_rating_merge_is_idempotent(spark, tables, tmp_path):
    target = str(tmp_path / "current")
    once = spark_rows(ingest.run_latest_rating_per_pair(spark, tables, target, "monday"))
    twice = spark_rows(ingest.run_latest_rating_per_pair(spark, tables, target, "monday"))
    assert_same_rows(twice, once)
    assert_same_rows(once, spark_rows(ingest.latest_rating_per_pair(spark, tables)))


def test_sheet_upsert_is_idempotent(spark, tables, tmp_path):
    target = str(tmp_path / "current")
    once = spark_rows(ingest.run_upsert_sheet_ratings(spark, tables, target, "a/b=c %1"))
    twice = spark_rows(ingest.run_upsert_sheet_ratings(spark, tables, target, "tuesday"))
    assert_same_rows(twice, once)
    sources = {r[4] for r in once}
    assert sources == {"log", "sheet"}


def test_validation_writes_clean_and_quarantined_rows(spark, tables, tmp_path):
    counts = {r["outcome"]: r["n_rows"] for r in ingest.run_validate_rating_log(spark, tables, str(tmp_path / "v")).collect()}
    total = spark.read.parquet(os.path.join(tables, "rating_log.parquet")).count()
    assert sum(counts.values()) == total
    assert counts["clean"] > 0 and set(counts) <= {"clean", "null_field", "out_of_scale"}


def test_strict_rating_file_load_refuses_bad_lines(spark, tables, tmp_path):
    from ratewise.sources.rating_lines import InvalidLinesError

    with pytest.raises(InvalidLinesError):
        ingest.run_load_rating_lines(
            spark, tables, str(tmp_path / "r"), str(tmp_path / "x"), strict=True
        )
    loaded = ingest.run_load_rating_lines(spark, tables, str(tmp_path / "r"), str(tmp_path / "x"))
    assert loaded.count() == ingest.read_rating_lines(spark, tables).count()


def test_quality_report_strict_mode_raises_on_dirty_data(spark):
    with pytest.raises(CheckFailed, match="unique_pairs"):
        quality.data_quality_report(spark, data_dir("odd"), strict=True)


def test_row_count_check_finds_a_truncated_table(spark, tables, tmp_path):
    log = spark.read.parquet(os.path.join(tables, "rating_log.parquet"))
    held = log.count()
    log.limit(held - 3).write.parquet(str(tmp_path / "rating_log.parquet"))
    short = quality.check_row_count(spark, str(tmp_path), {"rating_log": held}).first()
    assert not short["passed"] and short["n_violations"] == 3
    assert quality.check_row_count(spark, tables, {"rating_log": held}).first()["passed"]
    wrong = quality.check_row_count(spark, tables, {"rating_log": 1}).first()
    assert not wrong["passed"] and wrong["n_violations"] == wrong["n_rows"] - 1


def test_reports_are_written_as_json(spark, tables, tmp_path):
    path = str(tmp_path / "stats")
    statistics.run_statistics_report(spark, tables, path)
    lines = [json.loads(line) for f in sorted(os.listdir(path)) if f.endswith(".json") for line in open(os.path.join(path, f))]
    assert {row["entity"] for row in lines} == {"user", "item"}
    assert set(lines[0]["means"]) == {"min_mean", "max_mean", "avg_mean"}
    path = str(tmp_path / "eval")
    prediction.run_evaluation_report(spark, tables, path)
    assert spark.read.json(path).count() == 5
    with pytest.raises(CheckFailed):
        statistics.run_statistics_report(spark, tables, path, expected_rows=1)


def test_recommendation_report_for_one_owner(spark, tables, tmp_path):
    path = str(tmp_path / "recs")
    report = recommendation.run_recommendation_report(spark, tables, path)
    rows = report.collect()
    assert {r["method"] for r in rows} == {"baseline", "penalized"}
    assert len({r["user_id"] for r in rows}) == 1
    nested = spark.read.json(path)
    assert nested.count() == 2
    assert nested.select(F.size("recommendations")).first()[0] == 5


def test_a_missing_or_retyped_column_raises(spark, tables, tmp_path):
    log = spark.read.parquet(os.path.join(tables, "rating_log.parquet"))
    for name, drifted in (("a", log.drop("rating")), ("b", log.withColumn("rating", F.col("rating").cast("string")))):
        drifted.write.parquet(str(tmp_path / name / "rating_log.parquet"))
        with pytest.raises(SchemaMismatch, match="rating_log.rating"):
            statistics.user_means(spark, str(tmp_path / name))


def _parts(spark, tables, tmp_path, n):
    """The log and the sheets, dealt over ``n`` deliveries."""
    for name, columns in (("rating_log", ["loaded_at", "rating"]), ("sheet_lines", ["line_no"])):
        table = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
        for part in range(n):
            rows = table.where(F.pmod(F.xxhash64(*columns), F.lit(n)) == part)
            rows.write.parquet(str(tmp_path / f"part{part}" / f"{name}.parquet"))
    return [str(tmp_path / f"part{part}") for part in range(n)]


def test_deliveries_in_any_order_give_the_table_of_one_load(spark, tables, tmp_path):
    parts = _parts(spark, tables, tmp_path, 3)
    for job, whole in (
        (ingest.run_latest_rating_per_pair, ingest.latest_rating_per_pair),
        (ingest.run_upsert_sheet_ratings, ingest.upsert_sheet_ratings),
    ):
        target = str(tmp_path / job.__name__)
        for part in (parts[2], parts[0], parts[2], parts[1], parts[0]):
            merged = job(spark, part, target, os.path.basename(part))
        assert_same_rows(spark_rows(merged), spark_rows(whole(spark, tables)))


def test_simple_predictors_join_only_what_they_read(spark, tables):
    def joins(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("Join LeftOuter")

    assert joins(prediction.predict_global(spark, tables)) == 0
    assert joins(prediction.predict_user_mean(spark, tables)) == 1
    assert joins(prediction.predict_item_mean(spark, tables)) == 1


def test_written_train_and_test_files_give_the_same_ratings(spark, tables, tmp_path):
    path = str(tmp_path / "files")
    for _ in range(2):
        parts = validation.run_write_train_test_files(spark, tables, path)
    for part in ("train", "test"):
        lines = rating_lines.read_rating_text(spark, f"{path}/part={part}")
        found = rating_lines.with_rated_at(lines).select("reason", "user_id", "item_id", "rating", F.unix_seconds("rated_at"))
        want = parts.where(F.col("part") == part).select(F.lit(None), "user_id", "item_id", "rating", F.unix_seconds("rated_at"))
        assert_same_rows(spark_rows(found), spark_rows(want))


def test_duplicate_items_are_joined_through_others(spark, tmp_path):
    # Listings and ratings are made up for the test.
    titles = [(5, "A  b"), (3, " a\tB\n"), (3, "Straße"), (9, "STRASSE"), (9, "STRASSE"), (1, ""), (2, None), (4, " "), (7, "a-b")]
    spark.createDataFrame(titles, "item_id long, title string").write.parquet(str(tmp_path / "item_titles.parquet"))
    log = [(1, 9, 4.0), (1, 9, 4.0), (2, 5, 9.0), (2, 7, 1.0), (2, 8, 2.0), (3, None, 2.0), (3, 5, None)]
    rows = spark.createDataFrame(log, "user_id long, item_id long, rating double")
    rows.selectExpr("*", "timestamp_seconds(0) rated_at", "timestamp_seconds(1) loaded_at").write.parquet(str(tmp_path / "rating_log.parquet"))
    groups = ingest.run_merge_duplicate_items(spark, str(tmp_path), str(tmp_path / "ratings"))
    same = {(i, 3, 3, 3) for i in (3, 5, 9)}
    assert {tuple(r) for r in groups.collect()} == same | {(1, 1, 1, 0), (2, 2, 1, 0), (4, 4, 1, 0), (7, 7, 1, 1)}
    written = spark.read.parquet(str(tmp_path / "ratings")).select("user_id", "item_id", "rating")
    assert sorted(map(tuple, written.collect())) == [(1, 3, 4.0), (1, 3, 4.0), (2, 3, 9.0), (2, 7, 1.0), (2, 8, 2.0)]
