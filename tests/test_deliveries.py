"""Delivered text files: repeatable imports, quarantined lines, and accepted sheets. All lines are made up for the tests."""

from __future__ import annotations

import datetime

import pytest

from ratewise.plans.deliveries import UnexpectedLineCount, accept_sheet_files, import_rating_file
from ratewise.sources.sheets import read_sheet_file, sheet_acceptance
from ratewise.sources.tables import RATING_LOG_SCHEMA

UTC = datetime.timezone.utc
LINES = [
    "user\titem\trating\ttimestamp", "1\t10\t4\t100", " 1 \t10\t4.0\t 100\r", "1\t10\t5\t100", "1\t10\t4\t101", "2\t20\t3", "2\t20\t3\tlater",
    "2\t20\t3\t-5", "3\t30\t9\t253402300799", "4\t40\t1\t253402300800\textra", "5\t50\tx\t1", "6\t60", "",
]


def test_a_second_import_appends_nothing(spark, tmp_path):
    path, log, rejects = (str(tmp_path / name) for name in ("lines", "log", "rejects"))
    spark.createDataFrame([(x,) for x in LINES], "line string").coalesce(1).write.text(path)
    held = [(1, 10, 4.0, datetime.datetime.fromtimestamp(101.9, UTC), datetime.datetime.now(UTC)), (1, None, 4.0, None, datetime.datetime.now(UTC))]
    spark.createDataFrame(held, RATING_LOG_SCHEMA).write.parquet(log)
    new = import_rating_file(spark, path, log, rejects)
    found = {(r["user_id"], r["item_id"], r["rating"], r["at"]) for r in new.selectExpr("*", "unix_seconds(rated_at) at").collect()}
    assert found == {(1, 10, 4.0, 100), (1, 10, 5.0, 100), (2, 20, 3.0, None), (3, 30, 9.0, 253402300799), (4, 40, 1.0, None)}
    assert new.count() == 5
    reasons = [r["reason"] for r in spark.read.parquet(rejects).orderBy("line_no").collect()]
    assert reasons == ["bad_user", "bad_rating", "too_few_fields", "too_few_fields"]
    assert import_rating_file(spark, path, log, rejects).count() == 0
    stored = spark.read.schema(RATING_LOG_SCHEMA).parquet(log)
    assert stored.count() == 7 and stored.where("loaded_at is null").count() == 0


def _sheet(rated: int, more: list[str]) -> list[str]:
    return [f"{i},A, B and C,{1 + i % 5}" for i in range(rated)] + more


def test_only_sheets_with_enough_ratings_are_written(spark, tmp_path):
    folder, ratings = str(tmp_path / "sheets"), str(tmp_path / "ratings")
    sheets = {
        7: _sheet(20, ["1,again,2", "99,unrated, ", "98,off the scale,7"]),
        8: _sheet(19, ["0,A,3", "97,off,0", "x,bad id,3", "nothing"]),
        3_000_000_000: ["", "5,T,4\r"],
    }
    rows = [(owner, line) for owner, lines in sheets.items() for line in lines]
    spark.createDataFrame(rows, "owner_id long, line string").write.partitionBy("owner_id").text(folder)
    found = {r[0]: tuple(r)[1:] for r in accept_sheet_files(spark, folder, ratings).collect()}
    assert found == {7: (23, 22, 1, 0, 20, True), 8: (23, 21, 0, 2, 19, False), 3_000_000_000: (2, 1, 0, 1, 1, False)}
    written = spark.read.parquet(ratings)
    assert {r["user_id"] for r in written.collect()} == {7} and written.count() == 21
    with pytest.raises(UnexpectedLineCount, match="3000000000 has 2 lines"):
        accept_sheet_files(spark, folder, str(tmp_path / "other"), expected_lines=23)
    assert not (tmp_path / "other").exists()
    one = sheet_acceptance(read_sheet_file(spark, f"{folder}/owner_id=7", 12))
    assert [tuple(r) for r in one.collect()] == [(12, 23, 22, 1, 0, 20, True)]
