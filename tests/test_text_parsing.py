"""Parsing of delivered rating lines and personal sheets, including malformed input.

All lines here are made up for the tests.
"""

from __future__ import annotations

import pytest

from ratewise.sources.rating_lines import (
    InvalidLinesError,
    load_rating_lines,
    parse_rating_lines,
    rating_line_rejects,
    read_rating_text,
)
from ratewise.sources.sheets import sheet_catalog, sheet_line_rejects, sheet_ratings

RATING_LINES = [
    (1, "user_id\titem_id\trating\ttimestamp"),
    (2, "1\t10\t5\t881250949"),
    (3, "2 \t 20\t3.5"),
    (4, "3\t30\t4\t881250949\tweb\t2"),
    (5, "4\t40\t2\r"),
    (6, "1\t10"),
    (7, "1\t10\tx"),
    (8, ""),
    (9, "u123\t10\t3"),
    (10, "5\t\t3"),
    (11, "6\t60\t4 stars"),
    (12, "7,70,4"),
    (13, "12.0\t10\t3"),
    (14, "8\t80\t55"),
    (15, "9\t90\t-2.5e0"),
    (16, "99999999999999999999\t1\t3"),
    (17, "+10\t-11\t.5"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(RATING_LINES, "line_no bigint, line string")


def test_valid_lines_parse(lines):
    got = {r["line_no"]: (r["user_id"], r["item_id"], r["rating"]) for r in parse_rating_lines(lines).collect()}
    assert got == {
        2: (1, 10, 5.0),
        3: (2, 20, 3.5),
        4: (3, 30, 4.0),
        5: (4, 40, 2.0),
        14: (8, 80, 55.0),
        15: (9, 90, -2.5),
        17: (10, -11, 0.5),
    }


def test_rejects_carry_the_first_failing_reason(lines):
    got = {r["line_no"]: r["reason"] for r in rating_line_rejects(lines).collect()}
    assert got == {
        1: "bad_user",
        6: "too_few_fields",
        7: "bad_rating",
        8: "too_few_fields",
        9: "bad_user",
        10: "bad_item",
        11: "bad_rating",
        12: "too_few_fields",
        13: "bad_user",
        16: "bad_user",
    }


def test_strict_load_fails_on_a_bad_line(lines):
    with pytest.raises(InvalidLinesError, match="line 6"):
        load_rating_lines(lines, strict=True)


def test_strict_load_accepts_a_clean_file_with_header(spark):
    clean = spark.createDataFrame(RATING_LINES[:5], "line_no bigint, line string")
    assert load_rating_lines(clean, strict=True).count() == 4


def test_text_file_lines_are_numbered_in_order(spark, tmp_path):
    path = tmp_path / "ratings.tsv"
    path.write_text("".join(f"{u}\t{u * 10}\t3\n" for u in range(1, 2001)))
    lines = read_rating_text(spark, str(path))
    rows = lines.orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(1, 2001))
    assert rows[41]["line"] == "42\t420\t3"


SHEET = [
    (7, 1, "1,First Film (1995),5"),
    (7, 2, "1,First Film (1995),"),
    (7, 3, "3,Third Film (1997),4 "),
    (7, 4, "2,Second Film, The (1996),4"),
    (7, 5, "2,Second Film, The (1996),"),
    (7, 6, "4,Fourth Film (1990),4.5\r"),
    (7, 7, "5,Fifth Film (1991),five"),
    (7, 8, "6,Sixth Film (1992),4/5"),
    (7, 9, ""),
    (7, 10, "17"),
    (7, 11, ",No Id (1993),3"),
    (7, 12, "8,Eighth Film (1994),7"),
    (7, 13, "9,,"),
    (7, 14, "1,First Film (1995),2"),
    (8, 1, "10,Tenth Film (2000),n/a"),
]


@pytest.fixture(scope="module")
def sheet(spark):
    return spark.createDataFrame(
        [(o, n, line, None) for o, n, line in SHEET],
        "owner_id bigint, line_no int, line string, submitted_at timestamp",
    )


def test_sheet_ratings(sheet):
    got = sorted((r["user_id"], r["line_no"], r["item_id"], r["rating"]) for r in sheet_ratings(sheet).collect())
    assert got == [
        (7, 1, 1, 5.0),
        (7, 3, 3, 4.0),
        (7, 4, 2, 4.0),
        (7, 6, 4, 4.5),
        (7, 12, 8, 7.0),
        (7, 14, 1, 2.0),
    ]


def test_sheet_rejects(sheet):
    got = {(r["owner_id"], r["line_no"]): r["reason"] for r in sheet_line_rejects(sheet).collect()}
    assert got == {
        (7, 7): "bad_rating",
        (7, 8): "bad_rating",
        (7, 9): "malformed",
        (7, 10): "malformed",
        (7, 11): "bad_id",
        (8, 1): "bad_rating",
    }


def test_sheet_catalog_keeps_commas_and_unrated_lines(sheet):
    got = {r["item_id"]: r["title"] for r in sheet_catalog(sheet).collect()}
    assert got[2] == "Second Film, The (1996)"
    assert got[1] == "First Film (1995)"
    assert got[9] is None
    assert got[5] == "Fifth Film (1991)"
    assert set(got) == {1, 2, 3, 4, 5, 6, 8, 9, 10}
