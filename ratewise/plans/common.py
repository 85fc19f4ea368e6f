"""Shared inputs of the plans: the training ratings, held-out ratings and the fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators.model import RatingModel, fit
from ratewise.sources.sheets import sheet_ratings
from ratewise.sources.tables import read_heldout, read_table, read_usable_ratings
from ratewise.operators.log_cleaning import merge_ratings


def training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable log ratings (user, item and rating present; repeats and off-scale values kept)."""
    return read_usable_ratings(spark, tables_dir)


def heldout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every held-out rating row, once each."""
    return read_heldout(spark, tables_dir)


def fitted(spark: SparkSession, tables_dir: str) -> RatingModel:
    """The model fitted on the training ratings."""
    return fit(training(spark, tables_dir))


def merged_with_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training ratings plus every owner's rated sheet lines, all rows kept."""
    sheets = sheet_ratings(read_table(spark, tables_dir, "sheet_lines"))
    return merge_ratings(training(spark, tables_dir), sheets)
