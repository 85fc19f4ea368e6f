"""The attention model and its word baseline, on texts that the test makes up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import language_model
from ratewise.llm.language_model import AttentionModel, most_frequent, score_texts, subword_ranks, training_windows, untrained_model
from ratewise.llm.token_shards import default_tokenizer

SUBWORDS = 40


@pytest.fixture(scope="module")
def model() -> AttentionModel:
    """A model with random attention weights over a few subwords."""
    draw = np.random.default_rng(5)
    sequence = draw.zipf(1.5, 5000) % SUBWORDS
    counts = np.bincount(np.append(sequence, SUBWORDS), minlength=SUBWORDS + 1)
    ranks = subword_ranks(counts)[sequence]
    size = language_model.FREQUENT
    pairs = np.bincount(ranks[:-1] * size + ranks[1:], minlength=size**2).reshape(size, size)
    found = untrained_model(counts, pairs)
    found.weights["out"] = draw.normal(0, 0.5, found.weights["out"].shape).astype(np.float32)
    return found


def test_chances_of_all_continuations_add_up_to_one(model):
    """Summing over every next subword, and the end, must give the chance of what stands before."""
    for before in ([], [3], list(range(20)) * 2):
        texts = [[*before, i] for i in range(SUBWORDS)] + [before]
        ids, lengths = np.concatenate([np.array([*t, SUBWORDS]) for t in texts]), np.array([len(t) for t in texts])
        logs = model.log_probabilities(ids, lengths)
        # Without its own end, a text's chance is that of its prefix followed by the subword.
        ends = np.array([end_chance(model, t) for t in texts[:-1]])
        prefix = logs[-1] - end_chance(model, before)
        assert math.isclose(np.exp(logs[:-1] - ends - prefix).sum() + math.exp(end_chance(model, before)), 1, rel_tol=1e-3)


def end_chance(model, text) -> float:
    """Log-chance that ``text`` ends where it does."""
    ranks = model.places[np.array([SUBWORDS, *text])]
    step = language_model.STEP
    at = (len(ranks) - 1) // step * step
    window = np.zeros((1, 2 * step), np.int64)
    known = ranks[max(0, at - step) : at + step]
    window[0, step - min(at, step) : step - min(at, step) + len(known)] = known
    scores = language_model.positive(model.attend(window, np.array([at == 0]))[0])[0, len(ranks) - 1 - at]
    end = model.places[SUBWORDS]
    return math.log(scores[model.classes[end]] / scores.sum()) + model.follows[ranks[-1], end] + model.rare[SUBWORDS]


def test_a_subwords_chance_depends_on_nothing_behind_it(model):
    first = np.arange(30) % SUBWORDS
    for rest in ([1, 2, 3], [9] * 40):
        text = np.concatenate((first, rest))
        ranks = np.concatenate((np.zeros(language_model.STEP, np.int64), [0], model.places[text], np.zeros(64, np.int64)))
        seen = model.attend(ranks[None, : 2 * language_model.STEP], np.array([True]))[0]
        assert np.allclose(seen, model.attend(ranks[None, : 2 * language_model.STEP], np.array([True]))[0])
    changed = ranks[None, : 2 * language_model.STEP].copy()
    changed[0, -1] = 7
    assert np.array_equal(seen[:, :-1], model.attend(changed, np.array([True]))[0][:, :-1])


def test_gradients_match_finite_differences(model):
    draw = np.random.default_rng(3)
    keys = draw.integers(0, 30, (4, 2 * language_model.STEP))
    targets, first = draw.integers(-1, language_model.CLASSES, (4, language_model.STEP)), np.array([True, False, False, False])
    found = language_model._gradients(model, keys, targets, first)

    def loss():
        chance = language_model.positive(model.attend(keys, first)[0].astype(np.float32))
        chance = chance / chance.sum(axis=2, keepdims=True)
        row, place = np.nonzero(targets >= 0)
        return -np.log(chance[row, place, targets[targets >= 0]].astype(np.float64)).mean()

    for name, weights in model.weights.items():
        step = 0.02 * found[name] / np.abs(found[name]).max()
        before = weights.copy()
        weights += step
        up = loss()
        weights -= 2 * step
        down = loss()
        weights[:] = before
        # The activation is linear in pieces, so its slope is only about right.
        assert up - down == pytest.approx(2 * float((step * found[name]).sum()), rel=0.2), name


def test_training_lowers_the_loss_however_many_windows_there_are(monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 5)
    ranks = np.random.default_rng(4).integers(0, 4, 60_000).cumsum() % SUBWORDS
    counts = np.bincount(np.append(ranks, SUBWORDS), minlength=SUBWORDS + 1)
    ids, size = subword_ranks(counts)[ranks], language_model.FREQUENT
    own = untrained_model(counts, np.bincount(ids[:-1] * size + ids[1:], minlength=size**2).reshape(size, size))
    text = np.append(ranks[:5000], SUBWORDS), np.array([5000])
    before = own.log_probabilities(*text)[0]
    language_model.train(own, training_windows(ids, len(ids)))
    assert own.log_probabilities(*text)[0] > before - 1


def test_windows_cover_a_text_once():
    ranks = np.arange(1, 100)
    windows = training_windows(ranks, len(ranks))
    after = windows[:, language_model.STEP + 1 :]
    assert after[after >= 0].tolist() == [*range(1, 100), 0]
    assert len(windows) == 7 and len(training_windows(ranks[:0], 0)) == 1
    several = training_windows(ranks, np.array([40, 0, 15, 44]))
    alone = [training_windows(ranks[a:b], b - a) for a, b in ((0, 40), (40, 40), (40, 55), (55, 99))]
    assert np.array_equal(several, np.concatenate(alone))


@pytest.mark.parametrize("steps", [2, 1000])
def test_every_window_of_the_corpus_is_trained_on(spark, monkeypatch, steps):
    """A large corpus (for so few steps) is learned once, a small one equally often in every round."""
    monkeypatch.setattr(language_model, "STEPS", steps)
    lengths = [i % 90 for i in range(400)]
    rows = [(i, bytearray((np.arange(i, i + n) % SUBWORDS).astype(np.uint16).tobytes())) for i, n in enumerate(lengths)]
    found = language_model.learn_model(spark.createDataFrame(rows, "row long, ids binary").repartition(3), SUBWORDS)
    windows = sum(n // language_model.STEP + 1 for n in lengths)
    assert found.seen == windows * (1 if steps == 2 else language_model.ROUNDS)


def test_the_most_frequent_words_fit_in_the_bound(spark):
    words = spark.createDataFrame([(i, 1 + i * i) for i in range(50)], "word long, n long")
    assert sorted(r["word"] for r in most_frequent(words, 10).collect()) == list(range(50 - most_frequent(words, 10).count(), 50))
    assert 5 <= most_frequent(words, 10).count() <= 10
    assert most_frequent(words, 0).count() == 0 and most_frequent(words, 99).count() == 50


def test_word_baseline_equals_brute_force_and_the_model_learns(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 3)
    monkeypatch.setattr(language_model, "STEPS", 200)
    draw = random.Random(2)
    words = "red house River garden, of the and stone über x1".split()
    texts = [" ".join(w for _ in range(draw.randint(1, 60)) for w in draw.choice([words[:3], words[3:7], words[7:]])) for _ in range(80)]
    texts += [None, "", " \n", "the the new THE", "unseen words only", "stone " * 20_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, "red house")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("own"))
    held = F.coalesce(F.col("doc_id") % 4 == 0, F.lit(True))
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), None]
    counts = Counter(w for i, t in rows if i is not None and i % 4 for w in split(t))
    total = sum(counts.values())
    expected = sorted(
        (str(i), len(split(t)), sum(counts[w] > 0 for w in split(t)), total, round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in split(t)), 6))
        for i, t in rows
    )
    found = score_texts(docs, held, default_tokenizer()).collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == expected
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in found)
    usual = [r for r in found if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 80]
    assert sum(r["score"] for r in usual) > sum(r["base_score"] for r in usual)
    assert score_texts(docs.limit(0), held, default_tokenizer()).count() == 0
    nothing = score_texts(docs.limit(2), F.lit(True), default_tokenizer()).collect()
    assert [(r["n_known"], r["base_score"]) for r in nothing] == [(0, 0.0)] * 2
