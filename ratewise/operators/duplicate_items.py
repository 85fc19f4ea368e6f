"""Items that the catalog lists under several ids, found by their titles.

Ids that share a title are linked with the smallest of them, never with each
other, so a title with many ids costs one link per id. Connected links make a
group, and its smallest id stands for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.text import trim_blank
from ratewise.operators.components import connected_components
from ratewise.sources.sinks import stage


def comparable_title(title: Column) -> Column:
    """The title without outer blanks, inner runs of blanks as one space, in upper case; null if empty."""
    return F.nullif(F.upper(F.regexp_replace(trim_blank(title), r"[ \t\r\n]+", " ")), F.lit(""))


def canonical_items(item_titles: DataFrame) -> DataFrame:
    """``item_id, canonical_id`` for every listed id: the smallest id of its group, its own if alone."""
    listed = item_titles.select("item_id", comparable_title(F.col("title")).alias("title")).distinct()
    listed = stage(listed, "titles")
    smallest = listed.where("title is not null").groupBy("title").agg(F.min("item_id").alias("b"), F.max("item_id").alias("_last"))
    shared = smallest.where("b < _last").select("title", "b")
    links = listed.join(shared, "title").select(F.col("item_id").alias("a"), "b")
    groups = connected_components(links).select(F.col("node").alias("item_id"), F.col("root").alias("canonical_id"))
    ids = listed.select("item_id").distinct()
    return ids.join(groups, "item_id", "left").select("item_id", F.coalesce("canonical_id", "item_id").alias("canonical_id"))


def group_sizes(canonical: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add to each listed id how many ids (``n_items``) and ratings (``n_ratings``) its group has."""
    counts = ratings.groupBy("item_id").agg(F.count("*").alias("_n"))
    groups = canonical.join(counts, "item_id", "left").groupBy("canonical_id")
    groups = groups.agg(F.count("*").alias("n_items"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_ratings"))
    return canonical.join(groups, "canonical_id").select("item_id", "canonical_id", "n_items", "n_ratings")


def with_canonical_ids(ratings: DataFrame, canonical: DataFrame) -> DataFrame:
    """``ratings``, every row kept, with each duplicate id replaced by that of its group."""
    changed = canonical.where("item_id <> canonical_id")
    joined = ratings.join(changed, "item_id", "left").withColumn("item_id", F.coalesce("canonical_id", "item_id"))
    return joined.select(*ratings.columns)
