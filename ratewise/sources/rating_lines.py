"""Parse the delivered tab-separated rating file: ``user<TAB>item<TAB>rating<TAB>unix_seconds``.

A line is valid when it has at least three tab-separated fields, the first two
are whole numbers that fit in 64 bits and the third is a decimal number; fields
are trimmed of control characters and spaces, and fields after the third are
ignored. Invalid lines (including the header) are quarantined with the first
reason they fail, so a bad delivery never disappears silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.text import as_decimal_number, as_whole_number, trim_control


class InvalidLinesError(ValueError):
    """Raised by a strict load when the file holds lines that do not parse."""


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Add parsed fields and a ``reason`` (NULL for valid lines) to ``line_no, line`` rows."""
    fields = F.split(F.col("line"), "\t", -1)
    n_fields = F.size(fields)

    def field(i: int):
        return trim_control(F.try_element_at(fields, F.lit(i)))

    user = as_whole_number(field(1))
    item = as_whole_number(field(2))
    rating = as_decimal_number(field(3))
    reason = (
        F.when(n_fields < 3, F.lit("too_few_fields"))
        .when(user.isNull(), F.lit("bad_user"))
        .when(item.isNull(), F.lit("bad_item"))
        .when(rating.isNull(), F.lit("bad_rating"))
    )
    return lines.select(
        "line_no",
        "line",
        user.alias("user_id"),
        item.alias("item_id"),
        rating.alias("rating"),
        reason.alias("reason"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed ratings ``line_no, user_id, item_id, rating`` from every valid line.

    Repeated lines each give a row; ratings are not range-checked.
    """
    return (
        classify_rating_lines(lines)
        .where(F.col("reason").isNull())
        .select("line_no", "user_id", "item_id", "rating")
    )


def rating_line_rejects(lines: DataFrame) -> DataFrame:
    """Invalid lines ``line_no, line, reason``, the reason being the first check that fails."""
    return (
        classify_rating_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_no", "line", "reason")
    )


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw rating text file as ``line_no, line`` with a declared schema.

    ``line_no`` counts from 1 in file order. Each scan partition numbers its own
    lines; a per-partition count table (one row per partition) gives every
    partition its offset, so numbering stays distributed and JVM-side.
    """
    schema = T.StructType([T.StructField("value", T.StringType())])
    text = spark.read.schema(schema).option("lineSep", "\n").text(path)
    tagged = text.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    # monotonically_increasing_id holds the row's position within its partition
    # in the lower 33 bits.
    within = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    )
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + within + 1).alias("line_no"),
        "line",
    )


def load_rating_lines(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parsed ratings; with ``strict`` the load fails on any invalid line after the header.

    Strict mode mirrors a loader that refuses a delivery with any bad line. The
    header (line 1) is tolerated when it names the columns.
    """
    if strict:
        bad = rating_line_rejects(lines).where(
            ~((F.col("line_no") == 1) & F.lower(F.col("line")).startswith("user"))
        )
        first = bad.orderBy("line_no").limit(1).collect()
        if first:
            row = first[0]
            raise InvalidLinesError(
                f"line {row['line_no']} does not parse ({row['reason']}): {row['line']!r}"
            )
    return parse_rating_lines(lines)


#: Last second of the year 9999, in seconds since 1970.
LAST_SECOND = 253_402_300_799


def with_rated_at(lines: DataFrame) -> DataFrame:
    """:func:`classify_rating_lines` plus ``rated_at`` from the fourth field; NULL if that is no second up to the year 9999."""
    fourth = as_whole_number(trim_control(F.try_element_at(F.split("line", "\t", -1), F.lit(4))))
    seconds = F.when(fourth.between(0, LAST_SECOND), fourth)
    return classify_rating_lines(lines).withColumn("rated_at", F.timestamp_seconds(seconds))


def rating_text() -> Column:
    """A rating as a line of the file: the reverse of :func:`with_rated_at`, with times in whole seconds."""
    seconds = F.coalesce(F.unix_seconds("rated_at").cast("string"), F.lit(""))
    return F.concat_ws("\t", "user_id", "item_id", "rating", seconds)


def missing_ratings(lines: DataFrame, rating_log: DataFrame) -> DataFrame:
    """Distinct ratings of the valid lines that the log lacks: ``user_id, item_id, rating, rated_at``.

    Ratings are the same if all four are, NULL times included; the log's times are compared by whole seconds.
    The lines are first matched against the log, so a small file is broadcast and the log not shuffled.
    """
    keys = ["user_id", "item_id", "rating", "rated_at"]
    delivered = with_rated_at(lines).where("reason is null").select(*keys).distinct()
    held = rating_log.withColumn("rated_at", F.timestamp_seconds(F.floor(F.unix_micros("rated_at") / F.lit(1_000_000))))

    def same(left: DataFrame, right: DataFrame):
        return [left["user_id"] == right["user_id"], left["item_id"] == right["item_id"], left["rating"] == right["rating"], left["rated_at"].eqNullSafe(right["rated_at"])]

    known = held.select(*keys).join(delivered, same(held, delivered), "left_semi").distinct()
    return delivered.join(known, same(delivered, known), "left_anti")
