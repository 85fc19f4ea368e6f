"""Dense positions within groups of a large table, computed without a single-task window.

``row_number()`` over a whole group puts the group in one task. Here rows are
range-partitioned by (group, order), each partition numbers its own rows, and
a small table of per-(group, partition) sizes gives every partition its
offset. The size table has at most groups x partitions rows and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.sources.sinks import stage


def dense_positions(
    df: DataFrame,
    group_col: str,
    order: list[Column],
    num_partitions: int | None = None,
    position_col: str = "pos",
) -> DataFrame:
    """Add ``position_col``: 1, 2, ... within each ``group_col`` value in ``order``.

    ``order`` must be a total order within a group (end it with a unique key).
    The range-partitioned rows are staged with their partition number in the
    session's shared checkpoint folder first, so that the partition boundaries
    cannot change if a lost task is recomputed.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, F.col(group_col), *order).withColumn(
        "_part", F.spark_partition_id()
    )
    ranged = stage(ranged, "positions")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", group_col).orderBy(*order))
    )
    sizes = ranged.groupBy(group_col, "_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        group_col,
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.partitionBy(group_col)
                .orderBy("_part")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), [group_col, "_part"])
        .withColumn(position_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
