"""Coverage and held-out hit rate on hand-built tables with unusable, repeated and cold-start rows.

The top n is wider than any user's candidate list, so every candidate is
recommended and the expected figures follow from who rated what, whatever the
scores are.
"""

from __future__ import annotations

import datetime

import pytest

from ratewise.plans import recommendation
from ratewise.sources.tables import HELDOUT_SCHEMA, RATING_LOG_SCHEMA

T0 = datetime.datetime(2024, 1, 1)

# (user, item, rating); item 1 is rated by every user, item 4 only by a row
# without a rating and item 5 only by a row without a user.
LOG = [
    (1, 1, 5.0), (1, 2, 1.0),
    (2, 1, 4.0), (2, 3, 2.0), (2, 4, None),
    (3, 2, 3.0), (3, 2, 3.0), (3, 1, 2.0),
    (None, 5, 4.0),
]

# Liked rows: user 1's item 3 twice (both hits), user 1's own item 1 (miss),
# unknown user 9 (miss), user 2's unrated-in-log item 4 (miss), user 3's item 3
# (hit). User 2's item 2 is rated 3 and does not count.
HELDOUT = [
    (1, 3, 5.0), (1, 3, 5.0), (1, 1, 4.0),
    (9, 2, 5.0),
    (2, 4, 4.0), (2, 2, 3.0),
    (3, 3, 4.0),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("quality-tables")
    log = [(u, i, r, T0, T0) for u, i, r in LOG]
    held = [(u, i, r, T0) for u, i, r in HELDOUT]
    spark.createDataFrame(log, RATING_LOG_SCHEMA).write.parquet(str(folder / "rating_log.parquet"))
    spark.createDataFrame(held, HELDOUT_SCHEMA).write.parquet(str(folder / "heldout_ratings.parquet"))
    return str(folder)


def test_coverage_counts_items_recommended_to_anyone(spark, tables):
    rows = {r["method"]: r for r in recommendation.recommendation_coverage(spark, tables, n=5).collect()}
    assert set(rows) == {"baseline", "penalized"}
    for row in rows.values():
        # Item 1 is rated by everyone, so only items 2 and 3 are ever candidates.
        assert (row["n_recommended_items"], row["n_rated_items"]) == (2, 3)
        assert row["coverage"] == pytest.approx(2 / 3)


def test_hit_rate_counts_every_liked_row(spark, tables):
    rows = {r["method"]: r for r in recommendation.heldout_hit_rate(spark, tables, n=5).collect()}
    assert set(rows) == {"baseline", "penalized"}
    for row in rows.values():
        assert (row["n_liked"], row["n_hits"]) == (6, 3)
        assert row["hit_rate"] == pytest.approx(0.5)
