"""Parse owners' personal rating sheets: one ``item_id,title,rating`` line per row.

Titles may contain commas, so only the first and the last comma delimit the
fields: the id is before the first, the rating after the last and the title in
between. Lines are trimmed of control characters (which also drops carriage
returns and trailing spaces) before splitting, and each part is trimmed again.

* A **rated** line has a whole-number id and a decimal rating.
* An **unrated** line has a whole-number id and an empty rating; it still lists
  the item in the catalog.
* Every other line is quarantined with a reason: ``malformed`` (fewer than two
  commas), ``bad_id`` or ``bad_rating``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.scoring import SCALE_HIGH, SCALE_LOW
from ratewise.functions.text import (
    as_decimal_number,
    as_whole_number,
    split_first_last_comma,
    trim_control,
)


def split_sheet_lines(sheet_lines: DataFrame) -> DataFrame:
    """Add the parsed parts and a ``reason`` (NULL when the line is usable) to each sheet line."""
    has_two, head, middle, tail = split_first_last_comma(trim_control(F.col("line")))
    item = as_whole_number(head)
    rating = as_decimal_number(tail)
    reason = (
        F.when(~has_two, F.lit("malformed"))
        .when(item.isNull(), F.lit("bad_id"))
        .when((tail != F.lit("")) & rating.isNull(), F.lit("bad_rating"))
    )
    return sheet_lines.select(
        "*",
        F.when(has_two, item).alias("parsed_item_id"),
        F.when(has_two, middle).alias("parsed_title"),
        F.when(has_two, rating).alias("parsed_rating"),
        reason.alias("reason"),
    )


def sheet_ratings(sheet_lines: DataFrame) -> DataFrame:
    """One row per rated line: ``user_id`` (the owner), ``line_no``, ``item_id``, ``rating``.

    Ratings are not range-checked; an item listed twice gives two rows.
    """
    parts = split_sheet_lines(sheet_lines)
    return parts.where(
        F.col("reason").isNull() & F.col("parsed_rating").isNotNull()
    ).select(
        F.col("owner_id").alias("user_id"),
        "line_no",
        F.col("parsed_item_id").alias("item_id"),
        F.col("parsed_rating").alias("rating"),
    )


def sheet_ratings_with_time(sheet_lines: DataFrame) -> DataFrame:
    """Rated lines with the sheet's ``submitted_at``, for merging by recency."""
    parts = split_sheet_lines(sheet_lines)
    return parts.where(
        F.col("reason").isNull() & F.col("parsed_rating").isNotNull()
    ).select(
        F.col("owner_id").alias("user_id"),
        "line_no",
        F.col("parsed_item_id").alias("item_id"),
        F.col("parsed_rating").alias("rating"),
        "submitted_at",
    )


def sheet_line_rejects(sheet_lines: DataFrame) -> DataFrame:
    """Lines that are neither rated nor unrated: ``owner_id, line_no, line, reason``."""
    return (
        split_sheet_lines(sheet_lines)
        .where(F.col("reason").isNotNull())
        .select("owner_id", "line_no", "line", "reason")
    )


def sheet_catalog(sheet_lines: DataFrame) -> DataFrame:
    """Item catalog from every sheet line with a whole-number id, rated or not.

    One row per id; the title is the largest non-empty title listed for it, or
    NULL when all are empty. Inner commas and case are kept.
    """
    parts = split_sheet_lines(sheet_lines).where(F.col("parsed_item_id").isNotNull())
    title = F.col("parsed_title")
    return parts.groupBy(F.col("parsed_item_id").alias("item_id")).agg(
        F.max(F.when(title != F.lit(""), title)).alias("title")
    )


def sheet_owners(sheet_lines: DataFrame) -> DataFrame:
    """Distinct sheet owners as ``user_id``."""
    return sheet_lines.select(F.col("owner_id").alias("user_id")).distinct()


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """``owner_id, line`` of all sheets below ``folder``, one folder ``owner_id=<id>`` of text files per owner."""
    text = spark.read.schema("value string").option("lineSep", "\n").text(folder)
    return text.select(F.col("owner_id").cast("bigint").alias("owner_id"), F.col("value").alias("line"))


def read_sheet_file(spark: SparkSession, path: str, owner_id: int) -> DataFrame:
    """``owner_id, line`` of one owner's sheet in a text file."""
    text = spark.read.schema("value string").option("lineSep", "\n").text(path)
    return text.select(F.lit(owner_id).cast("bigint").alias("owner_id"), F.col("value").alias("line"))


def sheet_acceptance(lines: DataFrame, least_items: int = 20) -> DataFrame:
    """``owner_id, n_lines, n_rated, n_unrated, n_rejected, n_items, accepted`` for each sheet in ``owner_id, line``.

    A sheet is accepted if it rates at least ``least_items`` different items within the rating scale.
    """
    parts, rating = split_sheet_lines(lines), F.col("parsed_rating")
    rated = F.col("reason").isNull() & rating.isNotNull()
    counted = parts.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(rated).alias("n_rated"),
        F.count_if(F.col("reason").isNull() & rating.isNull()).alias("n_unrated"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.count_distinct(F.when(rated & rating.between(SCALE_LOW, SCALE_HIGH), F.col("parsed_item_id"))).alias("n_items"),
    )
    return counted.withColumn("accepted", F.col("n_items") >= least_items)
