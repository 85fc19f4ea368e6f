"""From raw documents to token ids: the corpus pipeline.

``STAGES`` names the steps in order. Each takes ``(spark, docs, tables_dir)``
and returns the documents it keeps, with their columns; the last returns the
token table. ``run`` writes every step's result to the shared checkpoint
folder, so a failed step restarts from its predecessor's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.llm.decontamination import decontaminate
from ratewise.llm.language_id import keep_identified
from ratewise.llm.shingle_join import keep_one_of_each_group
from ratewise.llm.source_mixing import repeat_by_mix
from ratewise.llm.token_shards import default_tokenizer, token_blocks
from ratewise.sources.sinks import stage
from ratewise.sources.tables import table_path


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in a language that the corpus is labelled with."""
    return keep_identified(docs)


def deduplicated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, 80 % alike)."""
    return keep_one_of_each_group(docs, shingle_words=5, percent=80)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontaminate(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target sizes."""
    return repeat_by_mix(docs)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bit-packed token ids in blocks of whole documents."""
    return token_blocks(docs, default_tokenizer())


STAGES = [
    ("identified", identified),
    ("deduplicated", deduplicated),
    ("decontaminated", decontaminated),
    ("mixed", mixed),
    ("tokenized", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the token table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name)
    return docs
