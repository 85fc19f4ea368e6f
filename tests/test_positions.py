"""Distributed dense positions equal a per-group row number."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ratewise.operators.positions import dense_positions


def test_positions_match_row_number(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), rng.choice([0.5, 0.25, rng.random()]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, id bigint")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = dense_positions(df, "g", order, num_partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.select("g", "id", "pos").exceptAll(want.select("g", "id", "pos")).count() == 0
    assert got.count() == 3000
