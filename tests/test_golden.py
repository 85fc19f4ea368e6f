"""A hand-computed example: twelve training ratings, cold-start test rows and tied rankings.

Users 3 and 4 sit at the ends of the scale (means 5 and 1), user 9 and item 99
are unknown, and several items tie on score, so every branch of the
predictors and of the tie-breaking is exercised. Expected values were worked
out by hand from the definitions (the penalty in floating point).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewise.operators.evaluate import mae_by_method
from ratewise.operators.model import fit
from ratewise.operators.predict import METHODS, predict
from ratewise.operators.recommend import recommend_for_user, recommend_for_users
from ratewise.operators.stats import statistics
from ratewise.sources.tables import ratings_frame

TRAIN = [
    (1, 10, 5.0), (1, 20, 3.0), (1, 30, 1.0),
    (2, 10, 4.0), (2, 20, 2.0),
    (3, 10, 5.0), (3, 40, 5.0),
    (4, 20, 1.0), (4, 50, 1.0),
    (5, 10, 3.0), (5, 30, 5.0), (5, 60, 4.0),
]

TEST = [(1, 40, 4.0), (2, 30, 2.0), (3, 20, 4.0), (4, 10, 2.0), (5, 20, 3.0), (5, 99, 5.0), (9, 10, 4.0), (9, 99, 1.0)]

# (user, item) -> global, user_mean, item_mean, baseline, penalized (None: no row)
PREDICTIONS = {
    (1, 40): (3.25, 3, 5, 3, 2.853788),
    (2, 30): (3.25, 3, 3, 3, 2.982320),
    (3, 20): (3.25, 5, 2, 4.333333, 4.332644),
    (4, 10): (3.25, 1, 4.25, 2.166667, 2.166642),
    (5, 20): (3.25, 4, 2, 3.5, 3.499311),
    (5, 99): (3.25, 4, 3.25, 3.25, 3.25),
    (9, 10): (3.25, 3.25, 4.25, None, None),
    (9, 99): (3.25, 3.25, 3.25, None, None),
}

MAE = {"global": 1.125, "user_mean": 1.125, "item_mean": 1.4375, "baseline": 0.791667, "penalized": 0.812855}

TOP3 = {
    "baseline": {1: [40, 50, 60], 2: [30, 40, 50], 3: [30, 50, 60], 4: [10, 30, 40], 5: [40, 50, 20]},
    "penalized": {1: [40, 50, 60], 2: [30, 40, 50], 3: [30, 50, 60], 4: [10, 30, 40], 5: [40, 50, 20]},
}


@pytest.fixture(scope="module")
def frames(spark):
    return ratings_frame(spark, TRAIN), ratings_frame(spark, TEST)


def test_model_tables(frames):
    train, _ = frames
    model = fit(train)
    items = {r["item_id"]: r for r in model.items.collect()}
    assert items[10]["deviation"] == pytest.approx(7 / 24)
    assert items[20]["deviation"] == pytest.approx(-1 / 6)
    assert items[30]["deviation"] == pytest.approx(0.0)
    assert items[40]["penalty"] == pytest.approx(0.146212, abs=1e-6)
    assert items[10]["penalty"] == pytest.approx(0.000025, abs=1e-6)
    assert items[30]["penalty"] == pytest.approx(0.017680, abs=1e-6)
    assert model.global_row.first()["global_mean"] == pytest.approx(3.25)


@pytest.mark.parametrize("method", METHODS)
def test_predictions(frames, method):
    train, test = frames
    k = METHODS.index(method)
    got = {(r["user_id"], r["item_id"]): r["prediction"] for r in predict(fit(train), test, method).collect()}
    want = {pair: values[k] for pair, values in PREDICTIONS.items() if values[k] is not None}
    assert set(got) == set(want)
    for pair, value in want.items():
        assert got[pair] == pytest.approx(value, abs=1e-6), pair


def test_mae_of_all_methods(frames):
    train, test = frames
    rows = {r["method"]: r for r in mae_by_method(fit(train), test).collect()}
    for method, mae in MAE.items():
        assert rows[method]["mae"] == pytest.approx(mae, abs=1e-6)
    assert rows["baseline"]["n_scored"] == 6
    assert rows["global"]["n_scored"] == 8


def test_statistics(frames):
    train, _ = frames
    rows = {r["entity"]: r for r in statistics(train).collect()}
    assert (rows["user"]["min_mean"], rows["user"]["max_mean"]) == (1.0, 5.0)
    assert rows["user"]["avg_mean"] == pytest.approx(3.2)
    assert rows["user"]["ratio_close"] == pytest.approx(0.4)
    assert rows["item"]["avg_mean"] == pytest.approx(3.208333, abs=1e-6)
    assert rows["item"]["ratio_close"] == pytest.approx(1 / 6)
    assert rows["user"]["all_close"] is False and rows["item"]["all_close"] is False


def test_closeness_is_strict(frames):
    train, _ = frames
    rows = {r["entity"]: r for r in statistics(train, threshold=0.75).collect()}
    # User 5's mean is exactly 0.75 from the global mean and is not close.
    assert rows["user"]["ratio_close"] == pytest.approx(2 / 5)


@pytest.mark.parametrize("method", ["baseline", "penalized"])
def test_top3_for_every_user(spark, frames, method):
    train, _ = frames
    model = fit(train)
    users = spark.createDataFrame([(u,) for u in (1, 2, 3, 4, 5, 9)], "user_id bigint")
    rows = recommend_for_users(model, train, users, 3, method).orderBy("user_id", "rank").collect()
    got: dict[int, list[int]] = {}
    for r in rows:
        got.setdefault(r["user_id"], []).append(r["item_id"])
    assert got == TOP3[method]  # user 9 has no training rows and gets no list


def test_penalized_scores_fall_below_the_scale(frames):
    train, _ = frames
    rows = recommend_for_user(fit(train), train, 4, 3, "penalized").collect()
    assert [r["item_id"] for r in rows] == [10, 30, 40]
    assert rows[2]["prediction"] == pytest.approx(0.853788, abs=1e-6)


def test_single_user_matches_all_users(spark, frames):
    train, _ = frames
    model = fit(train)
    for method in ("baseline", "penalized"):
        single = recommend_for_user(model, train, 5, 3, method).select("rank", "item_id").collect()
        assert [r["item_id"] for r in single] == TOP3[method][5]


def test_unknown_user_gets_nothing(frames):
    train, _ = frames
    assert recommend_for_user(fit(train), train, 9, 3, "baseline").count() == 0
    assert fit(train).users.where(F.col("user_id") == 9).count() == 0


def test_custom_predictor_plugs_into_evaluation_and_recommendation(spark, frames):
    from ratewise.operators.evaluate import mae_of_predictor
    from ratewise.operators.predict import predictor
    from ratewise.operators.recommend import recommend_with_predictor
    from ratewise.plans.prediction import damped_item_mean

    train, test = frames
    built_in = mae_of_predictor(predictor("baseline"), train, test).first()
    assert built_in["mae"] == pytest.approx(MAE["baseline"], abs=1e-6)
    assert built_in["n_scored"] == 6
    top = recommend_with_predictor(predictor("baseline"), train, 5, 3).collect()
    assert [r["item_id"] for r in top] == TOP3["baseline"][5]
    damped = recommend_with_predictor(damped_item_mean(10.0), train, 1, 2).collect()
    assert len(damped) == 2 and damped[0]["rank"] == 1
