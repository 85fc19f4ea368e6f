"""Physical plans: work stays in the JVM, scans are pruned, and no users x items product is planned."""

from __future__ import annotations

import pytest

from ratewise.operators.model import fit
from ratewise.operators import recommend as recommend_ops
from ratewise.operators import positions as positions_ops
from ratewise.plans import ingest, prediction, quality, recommendation, statistics
from ratewise.plans.common import training

from conftest import data_dir, shuffled

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_QUERIES = [
    statistics.statistics_report,
    statistics.user_means,
    statistics.item_popularity,
    statistics.approx_distinct_counts,
    statistics.approx_mean_quantiles,
    statistics.measurement_summary,
    prediction.evaluation_report,
    prediction.mae_by_cold_start_case,
    prediction.predict_penalized,
    prediction.item_statistics_with_titles,
    quality.data_quality_report,
    ingest.read_rating_lines,
    ingest.read_personal_sheets,
    ingest.upsert_sheet_ratings,
    ingest.latest_rating_per_pair,
    ingest.late_rating_report,
    recommendation.recommend_baseline,
    recommendation.recommendation_coverage,
    recommendation.heldout_hit_rate,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_evaluation_or_cartesian_product(spark, query):
    plan = plan_text(query(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan, plan


def test_usable_ratings_scan_pushes_filters_and_prunes_columns(spark):
    plan = plan_text(statistics.user_means(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id), IsNotNull(rating)]" in plan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan
    assert "loaded_at" not in plan


def test_model_fit_combines_on_the_map_side(spark):
    model = fit(training(spark, data_dir("sf0.001")))
    plan = plan_text(model.items)
    assert plan.count("partial_") >= 2


def test_recommender_stages_have_no_product(spark, monkeypatch):
    """Every staged step of the all-users recommender is planned without a Cartesian product."""
    plans = []
    original = recommend_ops.stage

    def capture(df, purpose):
        plans.append((purpose, plan_text(df)))
        return original(df, purpose)

    monkeypatch.setattr(recommend_ops, "stage", capture)
    monkeypatch.setattr(positions_ops, "stage", capture)
    recommendation.recommend_for_users_penalized(spark, data_dir("sf0.001")).count()
    assert {p for p, _ in plans} >= {"rated-pairs", "item-lists", "list-windows", "top-n"}
    for purpose, plan in plans:
        assert "CartesianProduct" not in plan, purpose
        assert not any(node in plan for node in PYTHON_NODES), purpose
        # The only nested-loop joins attach one-row tables (the global mean or bounds).
        for line in plan.splitlines():
            if "BroadcastNestedLoopJoin" in line:
                assert "Cross" in line or "Inner" in line, line


@pytest.mark.parametrize("method", ["per_user", "per_item"])
def test_timed_means_do_not_shuffle_the_ratings(spark, method):
    tables = data_dir("sf0.01")  # 26,064 rated pairs, 5,025 held-out ratings
    assert shuffled(statistics._timed_job(spark, tables, method)) < 10_000
