"""Periodic runs against brute force on small texts that the test makes up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ratewise.llm.periodic_runs import WaveletTree, periodic_runs, run_digest


def brute_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j + q), q)  # the smallest period comes first
            i = max(j, i + 1)
    return sorted((start, end - start, q) for (start, end), q in found.items())


def test_range_successors_equal_brute_force():
    draw = np.random.default_rng(4)
    values = draw.permutation(200)
    start = draw.integers(0, 200, 500)
    end = np.minimum(start + draw.integers(0, 60, 500), 200)
    bound = draw.integers(0, 260, 500)
    expected = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(start, end, bound)]
    assert WaveletTree(values).successor(start, end, bound).tolist() == expected


def test_runs_equal_brute_force(spark):
    draw, texts = random.Random(6), [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a " * 5, "x\x1cy " * 9, "long " * 30_000]
    texts += ["  b " * 7, " lead " * 8 + "\t"]
    texts += ["a a c a a c a a c a " * 6, "a a b a b " * 5 + "a a b a b a"]
    for size in [12, 30, 80, 200] * 80:
        words = [draw.choice("ab" if size < 31 else "abcdefgh") for _ in range(size)]
        for _ in range(draw.randint(0, 3)):
            at, q = draw.randrange(len(words)), draw.randint(1, size // 4)
            rest = len(words) - at
            words[at:] = [words[at + i % min(q, rest)] for i in range(rest)][: draw.randint(6, size)]
        texts.append(draw.choice([" ", "\n", " \t"]).join(words))
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += rows[4:8] + [(None, texts[6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("own"))
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()]
    expected = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else brute_runs(words)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        expected.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(len(runs) for _, runs, _ in expected) > 100
    assert periodic_runs(docs.limit(0)).count() == 0


def test_the_strongest_run_is_reported(spark):
    rows = [(1, "x x x x x x a b a b a b a b a b a b a b"), (2, None), (3, "a b a b a b a b z a b a b a b a b")]
    found = {r["doc_id"]: r for r in run_digest(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(found[1])[:6] == (1, 2, 6, 14, 2, 7000)
    assert tuple(found[2])[:6] == (2, 0, None, None, None, None)
    assert tuple(found[3])[:6] == (3, 2, 0, 8, 2, 4000)
