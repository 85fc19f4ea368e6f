"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.sources.sinks import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a long, b long)`` to the smallest node it is connected to.

    Returns ``node, root``. Loops, repeated edges and null ends are ignored. Each
    round rewires nodes to the smallest neighbour with joins and grouped
    minima, so no component is ever held by one task; the number of rounds
    grows with the logarithm of the component size. Rounds are staged in the
    shared checkpoint folder.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stage(links, "components"), None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        smaller = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)
        links = stage(smaller.where("a <> b").distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        before = now
