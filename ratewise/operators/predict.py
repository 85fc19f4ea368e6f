"""Rating predictors: global mean, user mean, item mean, baseline and penalized baseline.

Every predictor takes the fitted model and a table of ``user_id, item_id``
pairs and returns the pairs with a ``prediction`` column. Other pair columns
(such as the true ``rating``) pass through, so evaluation needs no join back.

What each predictor does when the user or item was not seen in training:

============  ==========  ============  ============  ============
predictor     both known  unknown item  unknown user  both unknown
============  ==========  ============  ============  ============
global        g           g             g             g
user_mean     m(u)        m(u)          g             g
item_mean     a(i)        g             a(i)          g
baseline      baseline    g             no row        no row
penalized     penalized   g             no row        no row
============  ==========  ============  ============  ============

A *predictor* in the general sense is any callable ``(train, pairs) ->
DataFrame`` that adds ``prediction``; :func:`predictor` wraps the built-in
methods in that shape, and the evaluation and recommendation jobs accept any
such callable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.scoring import baseline as baseline_expr
from ratewise.operators.model import RatingModel, fit

METHODS = ("global", "user_mean", "item_mean", "baseline", "penalized")

Predictor = Callable[[DataFrame, DataFrame], DataFrame]


#: Model columns that each method reads.
USER_COLUMNS = {"user_mean": ["user_mean"], "baseline": ["user_mean"], "penalized": ["user_mean"]}
ITEM_COLUMNS = {"item_mean": ["item_mean"], "baseline": ["deviation"], "penalized": ["deviation", "penalty"]}


def attach_model(model: RatingModel, pairs: DataFrame, methods: tuple[str, ...] = METHODS) -> DataFrame:
    """Left-join the user, item and global columns that ``methods`` read to every pair.

    Adds up to ``user_mean, item_mean, deviation, penalty`` and always
    ``global_mean``; NULL for unseen users or items. The global row is a one-row broadcast.
    """
    for table, key, read in ((model.users, "user_id", USER_COLUMNS), (model.items, "item_id", ITEM_COLUMNS)):
        columns = sorted({c for method in methods for c in read.get(method, [])})
        if columns:
            pairs = pairs.join(table.select(key, *columns), key, "left")
    return pairs.crossJoin(F.broadcast(model.global_row.select("global_mean")))


def prediction_column(method: str) -> Column:
    """The prediction of ``method`` over attached model columns; NULL when the method has no row."""
    g = F.col("global_mean")
    m = F.col("user_mean")
    d = F.col("deviation")
    known_user = m.isNotNull()
    if method == "global":
        return g
    if method == "user_mean":
        return F.coalesce(m, g)
    if method == "item_mean":
        return F.coalesce(F.col("item_mean"), g)
    if method == "baseline":
        return F.when(known_user, F.when(d.isNull(), g).otherwise(baseline_expr(m, d)))
    if method == "penalized":
        return F.when(
            known_user,
            F.when(d.isNull(), g).otherwise(baseline_expr(m, d) - F.col("penalty")),
        )
    raise ValueError(f"unknown method {method!r}; expected one of {METHODS}")


def predict(model: RatingModel, pairs: DataFrame, method: str) -> DataFrame:
    """``pairs`` plus ``prediction`` under ``method``; pairs the method cannot score are dropped."""
    prediction_column(method)  # an unknown method raises before any join
    scored = attach_model(model, pairs, (method,)).withColumn("prediction", prediction_column(method))
    if method in ("baseline", "penalized"):
        scored = scored.where(F.col("user_mean").isNotNull())
    return scored.select(*pairs.columns, "prediction")


def predict_all(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` plus one prediction column per method (``pred_<method>``) in one pass."""
    attached = attach_model(model, pairs)
    return attached.select(
        *pairs.columns,
        F.col("user_mean").isNotNull().alias("known_user"),
        F.col("item_mean").isNotNull().alias("known_item"),
        *[prediction_column(m).alias(f"pred_{m}") for m in METHODS],
    )


def predictor(method: str) -> Predictor:
    """A built-in method as a ``(train, pairs) -> predictions`` callable that fits on ``train``."""
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; expected one of {METHODS}")

    def run(train: DataFrame, pairs: DataFrame) -> DataFrame:
        return predict(fit(train), pairs, method)

    run.__name__ = f"predict_{method}"
    return run
