"""Declared schemas and readers for the rating service's tables.

Every table is read with a declared schema, which is first compared with the
file's own: a missing column or a changed type raises instead of giving NULLs.
Readers return lazy DataFrames; filters and projections applied later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

RATING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

HELDOUT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

ITEM_TITLES_SCHEMA = T.StructType(
    [T.StructField("item_id", T.LongType()), T.StructField("title", T.StringType())]
)

SHEET_LINES_SCHEMA = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

RATING_LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

METHOD_TIMINGS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("method", T.StringType()),
        T.StructField("repeat", T.IntegerType()),
        T.StructField("duration_us", T.DoubleType()),
        T.StructField("host", T.StringType()),
        T.StructField("measured_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "rating_log": RATING_LOG_SCHEMA,
    "heldout_ratings": HELDOUT_SCHEMA,
    "item_titles": ITEM_TITLES_SCHEMA,
    "sheet_lines": SHEET_LINES_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "method_timings": METHOD_TIMINGS_SCHEMA,
}

RATING_COLUMNS = ("user_id", "item_id", "rating")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (a ``NAME.parquet`` file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def declared_schema(spark: SparkSession, tables_dir: str, name: str) -> T.StructType:
    """The declared schema of table ``name``, after checking that its files have it.

    Further columns are allowed. Only file metadata is read.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(table_path(tables_dir, name)).schema}
    for field in SCHEMAS[name]:
        if found.get(field.name) != field.dataType:
            held = found[field.name].simpleString() if field.name in found else "missing"
            raise SchemaMismatch(f"{name}.{field.name} should be {field.dataType.simpleString()}, but is {held}")
    return SCHEMAS[name]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the service's tables; raises :class:`SchemaMismatch` if its columns have drifted."""
    return spark.read.schema(declared_schema(spark, tables_dir, name)).parquet(table_path(tables_dir, name))


def usable(df: DataFrame) -> Column:
    """Predicate: user, item and rating are all present."""
    return df["user_id"].isNotNull() & df["item_id"].isNotNull() & df["rating"].isNotNull()


def usable_ratings(rating_log: DataFrame) -> DataFrame:
    """The training ratings: log rows with user, item and rating all present.

    Repeats and out-of-scale ratings are kept; every such row counts.
    """
    return rating_log.where(usable(rating_log)).select(*RATING_COLUMNS)


def read_usable_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows of ``rating_log``, projected to ``user_id, item_id, rating``."""
    return usable_ratings(read_table(spark, tables_dir, "rating_log"))


def read_heldout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ratings, projected to ``user_id, item_id, rating``."""
    return read_table(spark, tables_dir, "heldout_ratings").select(*RATING_COLUMNS)


def ratings_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A small ratings DataFrame with the standard schema, for callers and tests."""
    schema = T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("rating", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)

