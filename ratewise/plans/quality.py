"""Quality plans: the invariant checks over training and held-out data.

Every check returns ``check, n_rows, n_violations, passed``. The combined
report computes all checks in one job; strict mode raises on any failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import checks
from ratewise.operators.evaluate import prediction_errors
from ratewise.operators.model import fit, rating_events, weighted_deviations
from ratewise.operators.predict import predict
from ratewise.plans.common import heldout, training
from ratewise.sources.tables import read_table


def check_row_count(
    spark: SparkSession, tables_dir: str, expected: dict[str, int]
) -> DataFrame:
    """Rows read per input table against the counts that the sender of the tables announced."""
    tables = {name: read_table(spark, tables_dir, name) for name in expected}
    return checks.check_row_count(tables, expected)


def check_deviation_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every normalized deviation of the training ratings lies in [-1, 1].

    Counted over weighted events (equal ratings of a pair collapsed), so a
    heavy user adds one row per distinct item and rating to the user join.
    """
    train = training(spark, tables_dir)
    return checks.check_deviation_range(weighted_deviations(rating_events(train), fit(train).users))


def check_unique_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether no user-item pair repeats in the training ratings."""
    return checks.check_unique_pairs(training(spark, tables_dir))


def check_prediction_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every baseline and penalized prediction on held-out rows lies in [1, 5]."""
    model = fit(training(spark, tables_dir))
    test = heldout(spark, tables_dir)
    base = checks.check_prediction_range(predict(model, test, "baseline"), "baseline_range")
    pen = checks.check_prediction_range(predict(model, test, "penalized"), "penalized_range")
    return base.unionByName(pen)


def check_prediction_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every held-out row gets exactly one baseline prediction and error."""
    model = fit(training(spark, tables_dir))
    test = heldout(spark, tables_dir)
    return checks.check_prediction_coverage(prediction_errors(model, test), test)


def data_quality_report(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """All invariant checks in one job; with ``strict``, raise when any check fails."""
    train = training(spark, tables_dir)
    test = heldout(spark, tables_dir)
    model = fit(train)
    errors = prediction_errors(model, test)
    report = (
        checks.check_unique_pairs(train)
        .unionByName(
            checks.check_deviation_range(weighted_deviations(rating_events(train), model.users))
        )
        .unionByName(checks.check_prediction_range(predict(model, test, "baseline"), "prediction_range"))
        .unionByName(checks.check_prediction_coverage(errors, test))
    )
    return checks.enforce(report) if strict else report
