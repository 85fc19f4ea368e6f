"""Data checks: each returns rows ``check, n_rows, n_violations, passed``.

Checks never raise by themselves; the caller decides. :func:`enforce` turns a
failed check into an error for strict pipelines. Several checks over the same
table share one aggregate so a quality run costs one pass per input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.scoring import SCALE_HIGH, SCALE_LOW


class CheckFailed(AssertionError):
    """Raised by :func:`enforce` when a check reports violations."""


def check_row(name: str, n_rows: Column, n_violations: Column) -> list[Column]:
    """The four output columns of a check from its two measures."""
    return [
        F.lit(name).alias("check"),
        n_rows.cast("bigint").alias("n_rows"),
        n_violations.cast("bigint").alias("n_violations"),
        (n_violations == 0).alias("passed"),
    ]


def check_row_count(tables: dict[str, DataFrame], expected: dict[str, int]) -> DataFrame:
    """One row per table in ``expected``: all its rows against the expected count."""
    rows = None
    for name, want in expected.items():
        counted = tables[name].agg(F.count(F.lit(1)).alias("n"))
        row = counted.select(*check_row(name, F.col("n"), F.abs(F.col("n") - F.lit(want))))
        rows = row if rows is None else rows.unionByName(row)
    return rows


def check_deviation_range(deviations: DataFrame) -> DataFrame:
    """Deviations must lie in [-1, 1]; a NULL deviation is a violation.

    Rows may carry a ``weight`` (how many ratings they stand for); without it
    each row counts once.
    """
    d = F.col("deviation")
    weight = F.col("weight") if "weight" in deviations.columns else F.lit(1)
    bad = F.when(d.isNull() | (d < -1.0) | (d > 1.0), weight).otherwise(F.lit(0))
    return deviations.agg(
        *check_row(
            "deviation_range",
            F.coalesce(F.sum(weight), F.lit(0)),
            F.coalesce(F.sum(bad), F.lit(0)),
        )
    )


def check_unique_pairs(ratings: DataFrame) -> DataFrame:
    """No (user, item) pair may repeat; violations are rows beyond the distinct pairs.

    The distinct count groups by the pair, which shuffles the pairs once; rows
    of a pair are combined on the map side first.
    """
    per_pair = ratings.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("k"))
    agg = per_pair.agg(F.sum("k").alias("n"), F.sum(F.col("k") - 1).alias("extra"))
    return agg.select(
        *check_row(
            "unique_pairs",
            F.coalesce(F.col("n"), F.lit(0)),
            F.coalesce(F.col("extra"), F.lit(0)),
        )
    )


def check_prediction_range(predictions: DataFrame, name: str) -> DataFrame:
    """Predictions must lie on the rating scale [1, 5]."""
    p = F.col("prediction")
    bad = F.count_if((p < SCALE_LOW) | (p > SCALE_HIGH))
    return predictions.agg(*check_row(name, F.count(F.lit(1)), bad))


def check_prediction_coverage(errors: DataFrame, test: DataFrame) -> DataFrame:
    """Every held-out row must get exactly one scored error row."""
    n_test = test.agg(F.count(F.lit(1)).alias("n_test"))
    n_err = errors.agg(F.count(F.lit(1)).alias("n_err"))
    return n_test.crossJoin(n_err).select(
        *check_row(
            "prediction_coverage", F.col("n_test"), F.abs(F.col("n_err") - F.col("n_test"))
        )
    )


def enforce(checks: DataFrame) -> DataFrame:
    """Raise :class:`CheckFailed` when any check row did not pass; return the rows otherwise."""
    rows = checks.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['check']} ({r['n_violations']} of {r['n_rows']})" for r in failed)
        raise CheckFailed(f"checks failed: {detail}")
    return checks
