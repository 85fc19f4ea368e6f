"""The title catalog: one row per item id from a listing table with repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.text import trim_blank


def clean_item_catalog(item_titles: DataFrame) -> DataFrame:
    """One row per item id: ``item_id, title, n_listings``.

    ``title`` is the largest non-empty title (code-point order) after removing
    spaces, tabs and line breaks at both ends; NULL if none. ``n_listings``
    counts every listing row of the id, repeats included.
    """
    cleaned = trim_blank(F.col("title"))
    return item_titles.groupBy("item_id").agg(
        F.max(F.when(cleaned != F.lit(""), cleaned)).alias("title"),
        F.count(F.lit(1)).alias("n_listings"),
    )


def title_lookup(item_titles: DataFrame) -> DataFrame:
    """``item_id, title``: the largest non-null title listed for each id, as shown to users."""
    return item_titles.groupBy("item_id").agg(F.max("title").alias("title"))
