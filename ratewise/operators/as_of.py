"""As-of totals: what had been counted for a key when something happened.

Events and questions are put in one sequence by key and time, and cut into ranges of similar size, so
that a key with many events is spread over several tasks. Each range adds up its own events; a range that opens in
the middle of a key also gets the total of that key's earlier ranges. There is at most one such key
per range, so the table of those totals is never longer than the number of ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.sources.sinks import stage


def totals_before(questions: DataFrame, key: str | None, at: str, events: DataFrame, prefix: str) -> DataFrame:
    """Add ``<prefix>_n`` and ``<prefix>_sum`` to ``questions``: the events of the same ``key`` before time ``at``.

    ``events`` has ``key``, ``at``, ``n`` and ``total``; events at the very time of a question are not counted. With no ``key``,
    all events count. A question without any event before it gets 0 and 0.0.
    """
    spark = questions.sparkSession
    keys = [F.col(key).alias("_key")] if key else [F.lit(0).cast("bigint").alias("_key")]
    asked = questions.select(*keys, F.col(at).alias("_at"), F.lit(0).alias("_event"), F.struct(*questions.columns).alias("_row"))
    told = events.select(*keys, F.col(at).alias("_at"), F.lit(1).alias("_event"), "n", "total")
    order = ["_at", "_event"]
    both = asked.unionByName(told, allowMissingColumns=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = both.repartitionByRange(parts, "_key", *order).withColumn("_part", F.spark_partition_id())
    # Staged, so that the cuts cannot change if a lost task is run again.
    ranged = stage(ranged, "as-of")
    within = Window.partitionBy("_part", "_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ranged.withColumns({"_n": F.sum("n").over(within), "_total": F.sum("total").over(within)}).where("_event = 0")
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_key", "_part").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    offsets = sizes.select("_key", "_part", F.sum("n").over(earlier).alias("_n0"), F.sum("total").over(earlier).alias("_total0"))
    offsets = offsets.where("_n0 is not null")
    add = lambda a, b, zero: F.coalesce(a, F.lit(zero)) + F.coalesce(b, F.lit(zero))
    return counted.join(F.broadcast(offsets), ["_key", "_part"], "left").select(
        "_row.*",
        add(F.col("_n"), F.col("_n0"), 0).cast("bigint").alias(f"{prefix}_n"),
        add(F.col("_total"), F.col("_total0"), 0.0).alias(f"{prefix}_sum"),
    )


def point_in_time_predictions(rating_log: DataFrame, heldout: DataFrame) -> DataFrame:
    """Predict each held-out rating by the means of what had been loaded before it was given.

    ``user_id, item_id, rating, rated_at, n_user, n_item, global_prediction, user_prediction,
    item_prediction``, one row per held-out row. ``rating_log`` has no nulls in user, item and
    rating. A user or item without earlier ratings gets the global mean of that moment; before the first load all are NULL.
    """
    found = heldout.select("user_id", "item_id", "rating", "rated_at")
    for key, prefix in (("user_id", "_user"), ("item_id", "_item"), (None, "_all")):
        events = rating_log.groupBy(*([key] if key else []), F.col("loaded_at").alias("rated_at"))
        events = events.agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
        found = totals_before(found, key, "rated_at", events, prefix)
    overall = F.try_divide("_all_sum", "_all_n")
    return found.select(
        "user_id", "item_id", "rating", "rated_at",
        F.col("_user_n").alias("n_user"),
        F.col("_item_n").alias("n_item"),
        overall.alias("global_prediction"),
        F.coalesce(F.try_divide("_user_sum", "_user_n"), overall).alias("user_prediction"),
        F.coalesce(F.try_divide("_item_sum", "_item_n"), overall).alias("item_prediction"),
    )
