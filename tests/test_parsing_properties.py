"""Random text lines parse exactly as the written rules say.

The lines are random strings made up for the test from characters that
matter to the parsers: digits, signs, dots, exponents, tabs, commas, spaces,
carriage returns and letters.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratewise.sources.rating_lines import classify_rating_lines
from ratewise.sources.sheets import split_sheet_lines

WHOLE = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def trim(text: str) -> str:
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 32:
        start += 1
    while end > start and ord(text[end - 1]) <= 32:
        end -= 1
    return text[start:end]


def whole(text: str):
    return int(text) if WHOLE.fullmatch(text) and -(2**63) <= int(text) < 2**63 else None


def decimal(text: str):
    return float(text) if DECIMAL.fullmatch(text) else None


def rating_line(line: str):
    fields = [trim(f) for f in line.split("\t")]
    if len(fields) < 3:
        return "too_few_fields", None
    user, item, rating = whole(fields[0]), whole(fields[1]), decimal(fields[2])
    if user is None:
        return "bad_user", None
    if item is None:
        return "bad_item", None
    if rating is None:
        return "bad_rating", None
    return None, (user, item, rating)


def sheet_line(line: str):
    text = trim(line)
    first, last = text.find(","), text.rfind(",")
    if first < 0 or last <= first:
        return "malformed", None
    head, tail = trim(text[:first]), trim(text[last + 1:])
    item = whole(head)
    if item is None:
        return "bad_id", None
    rating = decimal(tail)
    if tail != "" and rating is None:
        return "bad_rating", None
    return None, (item, rating)


pieces = st.sampled_from(
    ["1", "2", "5", "42", "0", "-", "+", ".", "e", "E", "\t", ",", " ", "\r", "x", "3.5", "1e2", "Film", "99999999999999999999"]
)
lines = st.lists(st.lists(pieces, max_size=12).map("".join), min_size=1, max_size=40)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=lines)
def test_rating_lines_follow_the_rules(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts, 1)), "line_no bigint, line string")
    got = {r["line_no"]: r for r in classify_rating_lines(df).collect()}
    for no, text in enumerate(texts, 1):
        reason, parsed = rating_line(text)
        row = got[no]
        assert row["reason"] == reason, (text, row)
        if parsed is not None:
            assert (row["user_id"], row["item_id"]) == parsed[:2], text
            assert row["rating"] == parsed[2], text


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=lines)
def test_sheet_lines_follow_the_rules(spark, texts):
    df = spark.createDataFrame(
        [(1, no, text, None) for no, text in enumerate(texts, 1)],
        "owner_id bigint, line_no int, line string, submitted_at timestamp",
    )
    got = {r["line_no"]: r for r in split_sheet_lines(df).collect()}
    for no, text in enumerate(texts, 1):
        reason, parsed = sheet_line(text)
        row = got[no]
        assert row["reason"] == reason, (text, row)
        if parsed is not None:
            assert row["parsed_item_id"] == parsed[0], text
            assert row["parsed_rating"] == parsed[1], text
