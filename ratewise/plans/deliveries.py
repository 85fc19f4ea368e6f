"""Jobs that take in delivered text files: rating files and owners' personal sheets."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.scoring import SCALE_HIGH, SCALE_LOW
from ratewise.sources import rating_lines, sheets
from ratewise.sources.sinks import stage, write_table


class UnexpectedLineCount(ValueError):
    """A delivered sheet has another number of lines than expected."""


def import_rating_file(
    spark: SparkSession, text_path: str, log_path: str, rejects_path: str, loaded_at: datetime.datetime | None = None
) -> DataFrame:
    """Append to the rating log at ``log_path`` the ratings of a text file that it lacks, and return them.

    Lines that don't parse are written to ``rejects_path`` with their reason, replacing those of the file's
    last import. ``loaded_at`` is the load time given to the new rows, by default the current time. Importing a file again appends
    nothing, also after a run that failed half-way: Spark's writer adds all rows or none.
    """
    lines = rating_lines.read_rating_text(spark, text_path)
    write_table(rating_lines.rating_line_rejects(lines), rejects_path)
    new = stage(rating_lines.missing_ratings(lines, spark.read.parquet(log_path)), "new-ratings")
    time = F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
    if not new.isEmpty():
        new.withColumn("loaded_at", time.cast("timestamp")).write.mode("append").parquet(log_path)
    return new


def accept_sheet_files(
    spark: SparkSession, folder: str, ratings_path: str, expected_lines: int | None = None, least_items: int = 20
) -> DataFrame:
    """Judge all sheets below ``folder`` and write the ratings of the accepted ones to ``ratings_path``.

    Sheets are text files in one folder ``owner_id=<id>`` per owner. Accepted are those that rate at least
    ``least_items`` items within the scale; only such ratings are written, as ``user_id, item_id, rating``, replacing the
    table. If ``expected_lines`` is given and a sheet has another number of lines, the job stops before it writes.
    Returns the counts of every sheet and whether it was accepted.
    """
    lines = sheets.read_sheet_files(spark, folder)
    judged = stage(sheets.sheet_acceptance(lines, least_items), "sheets")
    if expected_lines is not None:
        other = judged.where(F.col("n_lines") != expected_lines).orderBy("owner_id").first()
        if other:
            raise UnexpectedLineCount(f"the sheet of {other['owner_id']} has {other['n_lines']} lines, not {expected_lines}")
    rated = sheets.sheet_ratings(lines.withColumn("line_no", F.lit(0))).where(F.col("rating").between(SCALE_LOW, SCALE_HIGH))
    accepted = judged.where("accepted").select(F.col("owner_id").alias("user_id"))
    write_table(rated.join(accepted, "user_id", "left_semi").select("user_id", "item_id", "rating"), ratings_path)
    return judged
