"""Streaming jobs: ingest ratings, maintain per-item and per-user state, score held-out ratings.

All jobs read Parquet files as a Structured Streaming source with a declared
schema and keep their progress in a checkpoint folder, so a stopped job
resumes where it left off without losing or repeating input rows.

Exactly-once output comes from two mechanisms:

* per-batch outputs are written to a folder named by the batch id with
  ``overwrite``, so a batch replayed after a failure replaces its own output;
* per-key state is kept by Spark's state store (``update`` output mode), and
  every emitted row carries the key's full running aggregate, so the newest
  row of a key is its current value, however often a batch was replayed.

Running on a cluster, the checkpoint and output folders must live on shared
storage (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratewise.functions.scoring import utc_date
from ratewise.operators.model import RatingModel
from ratewise.operators.predict import attach_model, prediction_column
from ratewise.sources.sinks import hadoop_fs, write_table
from ratewise.sources.tables import declared_schema, table_path, usable


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    The table may be a folder of Parquet files (new files are picked up as
    they land) or a single file.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(declared_schema(spark, tables_dir, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    _, fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(str(jpath.getParent()))
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and its outputs."""

    checkpoint: str
    output: str


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for a query started with the availableNow trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def ingest_ratings(source: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append usable rows to ``<output>/ratings`` and rows with NULLs to ``<output>/rejects``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(batch.where(usable(batch)), f"{paths.output}/ratings", batch_id)
        _write_batch(batch.where(~usable(batch)), f"{paths.output}/rejects", batch_id)
        batch.unpersist()

    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Everything a per-batch sink has written, without the batch id."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


# Folder, under a key-stats job's output, of the per-batch changed keys.
CHANGES = "changes"


def _changes_schema(key: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField(key, T.LongType()),
            T.StructField("n_ratings", T.LongType()),
            T.StructField("rating_sum", T.DoubleType()),
            T.StructField("last_loaded_at", T.TimestampType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )


def maintain_key_stats(
    source: DataFrame, key: str, paths: StreamPaths, available_now: bool = True
) -> StreamingQuery:
    """Keep ``key, n_ratings, rating_sum, last_loaded_at`` over usable rows as a change log.

    Spark's state store holds the running aggregates. Each batch writes only
    the keys it changed, with their full running values, to
    ``<output>/changes/batch_id=<n>``, so a batch costs what it changed, not
    the size of the state, and a replayed batch overwrites its own folder.
    :func:`key_stats_table` reads the newest row per key.
    """
    counts = (
        source.where(usable(source))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{paths.output}/{CHANGES}", batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _latest_per_key(spark: SparkSession, paths: StreamPaths, key: str, compacted: str | None) -> DataFrame:
    """``key, n_ratings, rating_sum, last_loaded_at, batch_id``: each key's newest row.

    Reads the ``compacted`` table, if any, and only the change folders of
    later batches (the batch id is a partition column, so older folders are
    pruned). Within one batch a key has one row.
    """
    schema = _changes_schema(key)
    changes_path = f"{paths.output}/{CHANGES}"
    _, fs, jpath = hadoop_fs(spark, changes_path)
    rows = (
        spark.read.schema(schema).parquet(changes_path)
        if fs.exists(jpath)
        else spark.createDataFrame([], schema)
    )
    if compacted:
        older = spark.read.schema(schema).parquet(compacted)
        through = older.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        rows = older.unionByName(rows.where(F.col("batch_id") > F.lit(through)))
    values = [c for c in schema.names if c != key]
    newest = F.max_by(F.struct(*values), "batch_id").alias("_row")
    return rows.groupBy(key).agg(newest).select(key, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact_key_stats(spark: SparkSession, paths: StreamPaths, key: str, target: str, compacted: str | None = None) -> None:
    """Fold the change log into a new table at ``target``, on top of the last ``compacted`` one.

    Reads that are given the table skip the folded batches. Run it while no batch is being
    written, e.g. between ``availableNow`` runs: batches written later stay in the log and are read on top.
    """
    write_table(_latest_per_key(spark, paths, key, compacted), target)


def key_stats_table(spark: SparkSession, paths: StreamPaths, key: str, compacted: str | None = None) -> DataFrame:
    """The state table with the mean: ``key, n_ratings, rating_sum, <mean>, last_loaded_at``.

    ``compacted`` names the last table of :func:`compact_key_stats`, if there is one.
    """
    stored = _latest_per_key(spark, paths, key, compacted)
    mean_name = "item_mean" if key == "item_id" else "user_mean"
    return stored.select(
        key,
        "n_ratings",
        "rating_sum",
        (F.col("rating_sum") / F.col("n_ratings")).alias(mean_name),
        "last_loaded_at",
    )


def score_heldout_stream(
    source: DataFrame, model: RatingModel, paths: StreamPaths, available_now: bool = True
) -> StreamingQuery:
    """Score arriving held-out rows with a fixed model; keep per-batch error totals.

    Scored rows of known users go to ``<output>/scored``; each batch also
    writes its row count and error sum to ``<output>/totals``, from which
    :func:`running_error` derives the running count and mean.
    """
    scored = (
        attach_model(model, source.select("user_id", "item_id", "rating", "rated_at"))
        .where(F.col("user_mean").isNotNull())
        .withColumn("prediction", prediction_column("baseline"))
        .select(
            "user_id",
            "item_id",
            "rating",
            "rated_at",
            "prediction",
            F.abs(F.col("prediction") - F.col("rating")).alias("abs_error"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(batch, f"{paths.output}/scored", batch_id)
        totals = batch.agg(
            F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("abs_error"), F.lit(0.0)).alias("error_sum")
        )
        _write_batch(totals, f"{paths.output}/totals", batch_id)
        batch.unpersist()

    writer = scored.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def running_error(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row: rows scored so far and their mean absolute error."""
    totals = spark.read.parquet(f"{paths.output}/totals")
    return totals.agg(
        F.sum("n_rows").alias("n_scored"),
        F.try_divide(F.sum("error_sum"), F.sum("n_rows")).alias("mae"),
    )


#: Days after a week's end at which it closes.
CLOSING_DAYS = 7
WEEK_PARTS = "week_start date, item_id long, n_on_time long, n_late long, rating_sum double, batch_id long"


def count_weeks(source: DataFrame, paths: StreamPaths, closing_days: int = CLOSING_DAYS, available_now: bool = True) -> StreamingQuery:
    """Count each item's ratings per week (from Monday, UTC) of ``rated_at``; rows loaded after the week has closed are late.

    Each batch writes what it adds to any week, so a late row is added to its closed week like any other, whatever the order
    of arrival, and the stream itself keeps no state, for open or closed weeks. The parts go to ``<output>/weeks``
    and late rows also to ``<output>/late``. :func:`weekly_ratings` adds the parts up.
    """
    day = utc_date(F.col("rated_at"))
    monday = F.date_sub(day, F.weekday(day)).alias("week_start")
    closes = (F.unix_date("week_start") + 7 + closing_days).cast("bigint") * 86_400_000_000
    rows = source.where(usable(source) & F.col("rated_at").isNotNull()).select("*", monday)
    rows = rows.withColumn("late", F.unix_micros("loaded_at") >= closes)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parts = batch.groupBy("week_start", "item_id").agg(
            F.count_if(~F.col("late")).alias("n_on_time"), F.count_if("late").alias("n_late"), F.sum("rating").alias("rating_sum")
        )
        _write_batch(parts, f"{paths.output}/weeks", batch_id)
        _write_batch(batch.where("late").drop("late"), f"{paths.output}/late", batch_id)
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def weekly_ratings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``week_start, item_id, n_on_time, n_late, avg_rating`` from all batches so far."""
    parts = spark.read.schema(WEEK_PARTS).parquet(f"{paths.output}/weeks")
    n_on_time, n_late = F.sum("n_on_time").alias("n_on_time"), F.sum("n_late").alias("n_late")
    summed = parts.groupBy("week_start", "item_id").agg(n_on_time, n_late, F.sum("rating_sum").alias("total"))
    average = F.col("total") / (F.col("n_on_time") + F.col("n_late"))
    return summed.select("week_start", "item_id", "n_on_time", "n_late", average.alias("avg_rating"))
