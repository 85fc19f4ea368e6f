"""Ingestion plans: parse delivered files and sheets, clean the log, keep current ratings.

Query functions take ``(spark, tables_dir)`` and return a lazy DataFrame. Job
functions (``run_*``) also write or merge their results into paths given by
the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import duplicate_items, log_cleaning
from ratewise.operators.stats import late_rating_report as late_report
from ratewise.sources import catalog, rating_lines, sheets
from ratewise.sources.sinks import stage, write_delivery, write_table
from ratewise.sources.tables import read_table, read_usable_ratings, usable, usable_ratings


def read_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings from every valid line of the delivered rating file."""
    return rating_lines.parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))


def rating_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid lines of the delivered rating file with the first reason each fails."""
    return rating_lines.rating_line_rejects(read_table(spark, tables_dir, "rating_lines"))


def run_load_rating_lines(
    spark: SparkSession, tables_dir: str, ratings_path: str, rejects_path: str, strict: bool = False
) -> DataFrame:
    """Load the delivered file: write parsed ratings and quarantined lines.

    With ``strict`` the load fails before writing when any line after the
    header does not parse.
    """
    lines = read_table(spark, tables_dir, "rating_lines")
    parsed = rating_lines.load_rating_lines(lines, strict=strict)
    write_table(parsed, ratings_path)
    write_table(rating_lines.rating_line_rejects(lines), rejects_path)
    return spark.read.parquet(ratings_path)


def read_personal_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows of every owner's sheet for the items the owner rated."""
    return sheets.sheet_ratings(read_table(spark, tables_dir, "sheet_lines"))


def sheet_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet lines that are neither a rating nor an unrated catalog line."""
    return sheets.sheet_line_rejects(read_table(spark, tables_dir, "sheet_lines"))


def read_sheet_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item catalog (id and title) from all sheet lines, rated or not."""
    return sheets.sheet_catalog(read_table(spark, tables_dir, "sheet_lines"))


def clean_item_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title catalog reduced to one row per item id."""
    return catalog.clean_item_catalog(read_table(spark, tables_dir, "item_titles"))


def merge_duplicate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed item with the common id of all items that share its title, and their ratings together."""
    canonical = duplicate_items.canonical_items(read_table(spark, tables_dir, "item_titles"))
    return duplicate_items.group_sizes(canonical, read_usable_ratings(spark, tables_dir))


def run_merge_duplicate_items(spark: SparkSession, tables_dir: str, ratings_path: str) -> DataFrame:
    """Write the usable log rows with common item ids, replacing the table; return the listed items' groups.

    Every row is kept, and items without a listing keep their id.
    """
    groups = stage(merge_duplicate_items(spark, tables_dir), "item-groups")
    log = read_table(spark, tables_dir, "rating_log")
    write_table(duplicate_items.with_canonical_ids(log.where(usable(log)), groups.select("item_id", "canonical_id")), ratings_path)
    return groups


def run_clean_item_catalog(spark: SparkSession, tables_dir: str, catalog_path: str) -> DataFrame:
    """Write the cleaned catalog table, replacing the previous one."""
    write_table(clean_item_catalog(spark, tables_dir), catalog_path)
    return spark.read.parquet(catalog_path)


def validate_rating_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined log rows (all columns) with the reason each fails."""
    validated = log_cleaning.validate_rating_log(read_table(spark, tables_dir, "rating_log"))
    return log_cleaning.quarantined(validated)


def run_validate_rating_log(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Write all log rows in partitions by ``outcome``, in one job; return ``outcome, n_rows``.

    Outcomes are ``clean`` and each failure reason, so readers of ``outcome = 'clean'`` never open a quarantined row.
    """
    validated = log_cleaning.validate_rating_log(read_table(spark, tables_dir, "rating_log"))
    outcome = F.coalesce("reason", F.lit("clean"))
    validated.withColumn("outcome", outcome).drop("reason").write.mode("overwrite").partitionBy("outcome").parquet(output_path)
    return spark.read.parquet(output_path).groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))


def dedupe_rating_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with repeated deliveries removed, keeping each rating event once."""
    return log_cleaning.dedupe_rating_log(read_table(spark, tables_dir, "rating_log"))


def run_dedupe_rating_log(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Write the deduplicated log, replacing the previous one."""
    write_table(dedupe_rating_log(spark, tables_dir), output_path)
    return spark.read.parquet(output_path)


def latest_rating_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current rating of each item, with the pair's event count."""
    return log_cleaning.latest_rating_per_pair(read_table(spark, tables_dir, "rating_log"))


def run_latest_rating_per_pair(spark: SparkSession, tables_dir: str, table_path: str, delivery: str) -> DataFrame:
    """Add a delivered part of the log to the current ratings and return them, one row per (user_id, item_id).

    The table holds each delivery's own winners, so a job writes only what was delivered, and
    a delivery that is given again replaces itself. Deliveries may come in any order. They must not
    overlap: every delivery's events are added to ``n_events``.
    """
    return log_cleaning.merge_latest(write_delivery(latest_rating_per_pair(spark, tables_dir), table_path, delivery))


def _current_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "rating_log")
    usable = log.where(F.col("item_id").isNotNull() & F.col("rating").isNotNull() & F.col("user_id").isNotNull())
    sheet_rows = sheets.sheet_ratings_with_time(read_table(spark, tables_dir, "sheet_lines"))
    return log_cleaning.current_rating_events(usable, sheet_rows)


def upsert_sheet_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings after merging sheets into the log: newer sheet ratings replace older ones."""
    return log_cleaning.resolve_current(_current_events(spark, tables_dir))


def run_upsert_sheet_ratings(spark: SparkSession, tables_dir: str, table_path: str, delivery: str) -> DataFrame:
    """Add delivered sheets and log rows to the current ratings and return them, one row per (user_id, item_id).

    Deliveries may come in any order, overlap and repeat: the table keeps each
    one's newest events with all that ties are decided by.
    """
    newest = log_cleaning.newest_events(_current_events(spark, tables_dir))
    return log_cleaning.resolve_current(write_delivery(newest, table_path, delivery))


def merge_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable log ratings plus every owner's sheet ratings, duplicates kept."""
    log = usable_ratings(read_table(spark, tables_dir, "rating_log"))
    return log_cleaning.merge_ratings(log, read_personal_sheets(spark, tables_dir))


def run_merge_ratings(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Write the merged training table, replacing the previous one."""
    write_table(merge_ratings(spark, tables_dir), output_path)
    return spark.read.parquet(output_path)


def late_rating_report(spark: SparkSession, tables_dir: str, lateness_days: int = 3) -> DataFrame:
    """Per load day: arrivals, late arrivals, future-dated rows, rows without time, max delay."""
    return late_report(read_table(spark, tables_dir, "rating_log"), lateness_days)
