"""The pruned all-users recommender equals scoring every (user, candidate) pair.

Hand-built models put item effects 1e-12 apart, exactly equal, or NULL, and
give users means at and beyond the ends of the scale, so that rounding ties,
flat and falling scores and repeated widening of the candidate window all
occur. Random rating sets are also compared with the brute-force SQL.
"""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratewise.operators import recommend
from ratewise.operators.model import RatingModel, fit
from ratewise.operators.recommend import recommend_for_users
from ratewise.plans.reference_sql import recommend_all_users_sql
from ratewise.sources.tables import ratings_frame

from conftest import assert_same_rows, spark_rows


def _scale(x: float, m: float) -> float:
    return 5.0 - m if x > m else (m - 1.0 if x < m else 1.0)


def _predict(method: str, m: float, d: float | None, pen: float, g: float) -> float:
    if d is None:
        return g
    base = m + d * _scale(m + d, m)
    return base - pen if method == "penalized" else base


def _rounded(x: float) -> Decimal:
    """Spark's ``round(x, 9)``: the shortest decimal form of the double, rounded half up."""
    return Decimal(repr(x)).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)


def brute_force(users, items, rated, g, method, n):
    """Top n per user by scoring every candidate in Python."""
    out = []
    for u, m in users:
        cands = []
        for i, d, pen in items:
            if (u, i) in rated:
                continue
            p = _predict(method, m, d, pen, g)
            cands.append((-_rounded(p), i, p))
        cands.sort()
        out += [(u, r + 1, i, p) for r, (_, i, p) in enumerate(cands[:n])]
    return out


def _model(spark, users, items, g):
    return RatingModel(
        users=spark.createDataFrame(
            [(u, 1, m) for u, m in users], "user_id bigint, n_ratings bigint, user_mean double"
        ),
        items=spark.createDataFrame(
            [(i, 1, 3.0, d, pen) for i, d, pen in items],
            "item_id bigint, n_ratings bigint, item_mean double, deviation double, penalty double",
        ),
        global_row=spark.createDataFrame([(g, 1)], "global_mean double, n_ratings bigint"),
    )


def _scenario(seed: int):
    rng = random.Random(seed)
    base = [0.5, -0.25, 0.8, 0.0, -0.7, 1.0, 0.3]
    items = []
    for k in range(60):
        d = rng.choice(base) + rng.choice([0.0, 1e-12, -1e-12, 2e-10, -3e-10, 1e-16])
        if k % 17 == 0:
            d = None
        elif k % 13 == 0:
            d = 0.0
        pen = rng.choice([0.146212, 0.146211999, 0.1, 0.05, 0.000025])
        items.append((1000 - 7 * k if k % 2 else 10 + k, d, pen))
    means = [3.0, 5.0, 1.0, 4.999999999, 1.0000000001, 6.5, 0.25, 2.75, 4.0]
    users = [(u + 1, m) for u, m in enumerate(means)]
    rated = {(u, i) for u, _ in users for i, _, _ in items if rng.random() < 0.3}
    return users, items, rated


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("method", ["baseline", "penalized"])
@pytest.mark.parametrize("n", [1, 4])
def test_near_ties_and_scale_ends(spark, seed, method, n):
    users, items, rated = _scenario(seed)
    g = 3.1
    model = _model(spark, users, items, g)
    ratings = ratings_frame(spark, [(u, i, 3.0) for u, i in sorted(rated)])
    got = recommend_for_users(model, ratings, model.users.select("user_id"), n, method, bands=3)
    want = brute_force(users, items, rated, g, method, n)
    got_rows = sorted((r["user_id"], r["rank"], r["item_id"]) for r in got.collect())
    assert got_rows == sorted((u, r, i) for u, r, i, _ in want)


ratings_strategy = st.lists(
    st.tuples(
        st.integers(1, 7),
        st.integers(1, 12),
        st.sampled_from([1.0, 2.0, 3.0, 4.0, 5.0, 5.0, 4.5, 1.5, 0.0, 6.0, 55.0]),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ratings_strategy, n=st.integers(1, 4), method=st.sampled_from(["baseline", "penalized"]))
def test_random_rating_sets_match_brute_force_sql(spark, rows, n, method):
    train = ratings_frame(spark, rows)
    model = fit(train)
    got = recommend_for_users(model, train, model.users.select("user_id"), n, method, bands=2)
    con = duckdb.connect()
    con.register("rating_log", pd.DataFrame(rows, columns=["user_id", "item_id", "rating"]))
    want = con.execute(recommend_all_users_sql(method, n)).fetchall()
    got_rows = spark_rows(got.select("user_id", "rank", "item_id", "prediction"))
    assert_same_rows(got_rows, want)


def test_rated_items_are_never_recommended(spark):
    users, items, rated = _scenario(4)
    model = _model(spark, users, items, 3.0)
    ratings = ratings_frame(spark, [(u, i, 3.0) for u, i in sorted(rated)])
    got = recommend_for_users(model, ratings, model.users.select("user_id"), 10, "baseline")
    assert not {(r["user_id"], r["item_id"]) for r in got.collect()} & rated
    assert math.isfinite(got.count())


def _hot_user_rows(seed: int) -> list[tuple]:
    """Forty users; user 7 holds over a third of the rows, with repeats and re-ratings."""
    rng = random.Random(seed)
    scale = [1.0, 2.0, 3.0, 4.0, 5.0, 4.5]
    rows = [(u, rng.randint(1, 200), rng.choice(scale)) for u in range(1, 41) if u != 7 for _ in range(10)]
    for item in rng.sample(range(1, 201), 150):
        first = rng.choice(scale)
        rows += [(7, item, first), (7, item, first), (7, item, rng.choice(scale))]
    return rows


@pytest.mark.parametrize("method", ["baseline", "penalized"])
def test_hot_user_matches_brute_force_sql(spark, method):
    rows = _hot_user_rows(11)
    assert sum(1 for r in rows if r[0] == 7) * 3 > len(rows)
    train = ratings_frame(spark, rows)
    model = fit(train)
    got = recommend_for_users(model, train, model.users.select("user_id"), 5, method)
    con = duckdb.connect()
    con.register("rating_log", pd.DataFrame(rows, columns=["user_id", "item_id", "rating"]))
    want = con.execute(recommend_all_users_sql(method, 5)).fetchall()
    assert_same_rows(spark_rows(got.select("user_id", "rank", "item_id", "prediction")), want)


def test_only_the_heads_of_long_lists_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(recommend, "HEAD_POSITIONS", 10)
    lists = recommend.stage(spark.range(1, 5001).selectExpr("'a' as list_id", "cast(id as int) as pos", "id as item_id"), "lists")
    rows = spark.createDataFrame([(1, "a", p) for p in (1, 10, 11, 5000, 5001)], "user_id long, list_id string, pos int")
    found = recommend._at_positions(rows, lists)
    assert sorted((r["pos"], r["item_id"]) for r in found.collect()) == [(1, 1), (10, 10), (11, 11), (5000, 5000)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == plan.count("SortMergeJoin") > 0


def test_windows_that_pass_the_heads_of_lists_are_exact(spark, monkeypatch):
    monkeypatch.setattr(recommend, "HEAD_POSITIONS", 2)
    users = [(u, 1.0 + u % 5) for u in range(12)]
    items = [(i, None if i % 7 == 0 else (i % 9 - 4) / 4, i % 5 / 10) for i in range(60)]
    rated = {(u, i) for u, _ in users for i in range(60) if (u * i) % 4 == 1}
    ratings = ratings_frame(spark, [(u, i, 3.0) for u, i in sorted(rated)])
    who = spark.createDataFrame([(u,) for u, _ in users], "user_id long")
    found = recommend_for_users(_model(spark, users, items, 3.1), ratings, who, 4, "penalized", bands=3)
    assert_same_rows(spark_rows(found), brute_force(users, items, rated, 3.1, "penalized", 4))


def test_rated_items_far_from_the_head_do_not_widen_a_list(spark, monkeypatch):
    staged = {}

    def keep(df, purpose, stage=recommend.stage):
        return staged.setdefault(purpose, stage(df, purpose))

    monkeypatch.setattr(recommend, "stage", keep)
    items = [(i, 0.9 - i / 2000, 0.0) for i in range(1000)]
    rated = ratings_frame(spark, [(1, i, 3.0) for i in (0, 2, *range(500, 900))])
    found = recommend_for_users(_model(spark, [(1, 3.0)], items, 3.0), rated, rated.select("user_id"), 5, "baseline")
    assert [r["item_id"] for r in found.orderBy("rank").collect()] == [1, 3, 4, 5, 6]
    assert [r["k"] for r in staged["list-windows"].collect()] == [7]  # five items and the two rated ones among them
