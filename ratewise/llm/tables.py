"""Readers of the corpus tables, narrowed to the columns an operator needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.tables import table_path


def read_corpus(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Table ``name`` with only ``columns``; a missing column raises."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """Rename the columns of ``docs`` that an operator is about to add under the same names."""
    return docs.withColumnsRenamed({name: f"_own_{name}" for name in names if name in docs.columns})


def own_columns(judged: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` back under their names, after :func:`set_aside`."""
    own = set(judged.columns)
    return judged.select([F.col(f"_own_{c}").alias(c) if f"_own_{c}" in own else F.col(c) for c in docs.columns])
