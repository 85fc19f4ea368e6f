"""Clean the append-only rating log: validate, deduplicate, and keep current ratings.

The log has no enforced key: deliveries repeat, users re-rate items, and a few
rows are incomplete or off the rating scale. These operators turn it into
tables with a stated key. Winners per key are picked with ``max_by`` over a
struct of ordering fields, a plain aggregate that Spark combines on the map
side, so a heavily repeated pair or a hot user never gathers all its rows in
one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.scoring import SCALE_HIGH, SCALE_LOW
from ratewise.sources.tables import usable

LOG_COLUMNS = ("user_id", "item_id", "rating", "rated_at", "loaded_at")


def rating_log_reason() -> Column:
    """Why a log row is not clean: ``null_field``, ``out_of_scale`` or NULL when clean."""
    r = F.col("rating")
    return (
        F.when(
            F.col("user_id").isNull() | F.col("item_id").isNull() | r.isNull(),
            F.lit("null_field"),
        ).when((r < SCALE_LOW) | (r > SCALE_HIGH), F.lit("out_of_scale"))
    )


def validate_rating_log(rating_log: DataFrame) -> DataFrame:
    """Every log row with its ``reason`` (NULL for clean rows); repeats kept."""
    return rating_log.select(*LOG_COLUMNS, rating_log_reason().alias("reason"))


def quarantined(validated: DataFrame) -> DataFrame:
    """Failing rows with their reason."""
    return validated.where(F.col("reason").isNotNull())


def clean(validated: DataFrame) -> DataFrame:
    """Rows passing every check, without the reason column."""
    return validated.where(F.col("reason").isNull()).drop("reason")


def dedupe_rating_log(rating_log: DataFrame) -> DataFrame:
    """One row per rating event (equal user, item, rating and rated_at; NULLs equal).

    ``loaded_at`` is the earliest load of the event. Grouping treats NULLs as
    equal keys, which is the event identity wanted here.
    """
    return rating_log.groupBy("user_id", "item_id", "rating", "rated_at").agg(
        F.min("loaded_at").alias("loaded_at")
    )


def latest_rating_per_pair(rating_log: DataFrame) -> DataFrame:
    """Each user's current rating of each item, with the number of events of the pair.

    Rows without item or rating are ignored. The winner has the latest
    ``rated_at`` (NULL is oldest), then the latest ``loaded_at``, then the
    highest rating.
    """
    rows = rating_log.where(F.col("item_id").isNotNull() & F.col("rating").isNotNull())
    order = F.struct(
        F.col("rated_at").isNotNull().alias("has_time"),
        F.col("rated_at").alias("rated_at"),
        F.col("loaded_at").alias("loaded_at"),
        F.col("rating").alias("rating"),
    )
    winner = F.max_by(F.struct("rating", "rated_at", "loaded_at"), order)
    return rows.groupBy("user_id", "item_id").agg(
        winner.alias("w"), F.count(F.lit(1)).alias("n_events")
    ).select(
        "user_id", "item_id", "w.rating", "w.rated_at", "w.loaded_at", "n_events"
    )


def merge_latest(rows: DataFrame) -> DataFrame:
    """The current ratings of a log from those of its parts.

    Per pair the newest row by (has rated_at, rated_at, loaded_at, rating) stays
    and the event counts add up, so the parts of a log give the same table in
    any order and as one.
    """
    order = F.struct(F.col("rated_at").isNotNull(), F.col("rated_at"), F.col("loaded_at"), F.col("rating"))
    winner = F.max_by(F.struct("rating", "rated_at", "loaded_at"), order)
    merged = rows.groupBy("user_id", "item_id").agg(winner.alias("w"), F.sum("n_events").alias("n_events"))
    return merged.select("user_id", "item_id", "w.*", "n_events")


def current_rating_events(ratings: DataFrame, sheets: DataFrame) -> DataFrame:
    """Log and sheet ratings as events: ``user_id, item_id, rating, updated_at, source`` plus tie keys.

    ``ratings`` are usable log rows with ``rated_at, loaded_at``; ``sheets`` are
    rated sheet lines with ``line_no, submitted_at``.
    """
    log = ratings.select(
        "user_id",
        "item_id",
        "rating",
        F.col("rated_at").alias("updated_at"),
        F.lit("log").alias("source"),
        F.col("loaded_at").alias("_loaded_at"),
        F.lit(None).cast("int").alias("_line_no"),
    )
    sheet = sheets.select(
        "user_id",
        "item_id",
        "rating",
        F.col("submitted_at").alias("updated_at"),
        F.lit("sheet").alias("source"),
        F.lit(None).cast("timestamp").alias("_loaded_at"),
        F.col("line_no").alias("_line_no"),
    )
    return log.unionByName(sheet)


def newest_events(events: DataFrame) -> DataFrame:
    """Per (user, item), the event with the latest time; ties prefer a sheet, then later load,
    then higher rating, then larger line number. NULL times are oldest. All columns are kept,
    so the result can be compared with later events."""
    order = F.struct(
        F.col("updated_at").isNotNull(),
        F.col("updated_at"),
        (F.col("source") == F.lit("sheet")),
        F.col("_loaded_at").isNotNull(),
        F.col("_loaded_at"),
        F.col("rating"),
        F.coalesce(F.col("_line_no"), F.lit(-1)),
    )
    winner = F.max_by(F.struct("rating", "updated_at", "source", "_loaded_at", "_line_no"), order)
    return events.groupBy("user_id", "item_id").agg(winner.alias("w")).select("user_id", "item_id", "w.*")


def resolve_current(events: DataFrame) -> DataFrame:
    """The current rating of each (user, item), as :func:`newest_events` picks it."""
    return newest_events(events).drop("_loaded_at", "_line_no")


def merge_ratings(ratings: DataFrame, sheet_ratings: DataFrame) -> DataFrame:
    """Training table: usable log ratings followed by sheet ratings, all rows kept (UNION ALL)."""
    cols = ["user_id", "item_id", "rating"]
    return ratings.select(*cols).unionByName(sheet_ratings.select(*cols))

