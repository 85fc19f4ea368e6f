"""Hard negatives against brute force on small vectors that the test makes up."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ratewise.llm import hard_negatives as module
from ratewise.llm.hard_negatives import hard_negatives, labelled_vectors, spanning_tree


def brute(rows, anchors):
    expected = []
    for anchor in anchors:
        label, own = min((label, v) for i, label, v in rows if i == anchor)
        score = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, other, v in rows if i != anchor)
        for s, positive, _ in [x for x in score if x[2] == label][:5]:
            fits = [x for x in score if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            expected += [(anchor, positive, rank, i, -s, -n) for rank, (n, i, _) in enumerate(fits, 1)]
    return sorted(expected)


def test_a_spanning_tree_is_as_short_as_can_be():
    draw = np.random.default_rng(2)
    points = draw.normal(size=(40, 3))
    order, parents, edges = spanning_tree(points)
    assert sorted(order) == list(range(40)) and all(p < i for i, p in enumerate(parents))
    group, total = list(range(40)), 0.0
    for d, a, b in sorted((float(np.linalg.norm(points[a] - points[b])), a, b) for a in range(40) for b in range(a)):
        if group[a] != group[b]:
            total += d
            group = [group[a] if g == group[b] else g for g in group]
    assert math.isclose(edges.sum(), total)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "TREE_ANCHORS", 5)
    monkeypatch.setattr(module, "GROUP_BYTES", 600)
    monkeypatch.setattr(module, "CHUNK", 50)
    draw = random.Random(8)
    centres = [[draw.gauss(0, 1) for _ in range(5)] for _ in range(6)]
    rows = [(i, draw.randrange(3), [x + draw.choice([0, 0.25, draw.gauss(0, 0.3)]) for x in draw.choice(centres)]) for i in range(400)]
    rows += [(1000 + i, 1, rows[9][2]) for i in range(30)]  # ties
    rows += [(2000, 1, None), (2001, 1, [1.0, None]), (2002, 2, [math.nan] * 5), (2020, None, rows[0][2]), (None, 1, rows[0][2])]
    rows += [(40, 2, rows[3][2]), (2040, 1, [2.0]), (2060, 0, []), (2080, 1, [1e9] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit("own"))
    vectors = labelled_vectors(table)
    known = [(r["vec_id"], r["label"], list(r["parts"])) for r in vectors.collect()]
    found = hard_negatives(vectors, vectors.where("vec_id % 20 = 0"))
    expected = brute(known, sorted({i for i, _, _ in known if i % 20 == 0}))
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 300
    assert hard_negatives(vectors, vectors.limit(0)).count() == 0
    assert hard_negatives(vectors.limit(0), vectors.where("vec_id = 20")).count() == 0
