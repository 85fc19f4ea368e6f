"""Sinks: JSON reports, plain tables, tables kept by delivery, and staged intermediate tables.

All are written by Spark's own writer, which adds the files of a finished job only.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def write_report_json(df: DataFrame, path: str) -> None:
    """Write a report as JSON lines at ``path``, replacing the target.

    NULL measures are written as ``null`` rather than dropped, so every report
    row has the same keys; nested struct columns become nested objects.
    """
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def hadoop_fs(spark: SparkSession, path: str):
    """The JVM, the file system that holds ``path``, and the path as that system knows it."""
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, jpath.getFileSystem(conf), jpath


def write_delivery(df: DataFrame, table_path: str, delivery: str) -> DataFrame:
    """Write one delivery's part of a table and return the table, with its ``delivery`` column.

    Each delivery is a partition of its own, so writing it again replaces it and leaves the others alone.
    """
    df.write.mode("overwrite").parquet(f"{table_path}/delivery={quote(delivery, safe=' ')}")
    schema = StructType([*df.schema, StructField("delivery", StringType())])
    return df.sparkSession.read.schema(schema).parquet(table_path)


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    base = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return base


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run under the session's shared checkpoint directory."""
    return f"{checkpoint_base(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under ``spark.checkpoint.dir``; return that folder."""
    base = checkpoint_base(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint directory and read it back.

    Cuts the lineage like a checkpoint, with a single write job; the staged
    table is Parquet, so later steps get column pruning and filter pushdown,
    and a lost executor recomputes nothing upstream of it.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

