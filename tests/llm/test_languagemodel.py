"""Text probabilities: chances that add up to one, sampled tables, and counts in odd tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopharvest.llm import languagemodel
from shopharvest.llm.languagemodel import score_texts, seat

# Made-up training texts with frequent and rare pairs.
TRAINING = ["a b a b a b c", "a b a b a c", "b b b a b", "c a b", "a", "a", "", None] * 3


def test_chances_of_next_words_add_up_to_one(spark):
    words = ["a", "b", "c", "unseen"]
    asked = ["", *words, *(f"{v} {w}" for v in words for w in words)]
    rows = [(i, text, True) for i, text in enumerate(TRAINING)]
    rows += [(1000 + i, text, False) for i, text in enumerate(asked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean")
    scored = {r.doc_id: r.score for r in score_texts(docs, F.col("known")).collect()}
    chance = {text: 10 ** scored[1000 + i] for i, text in enumerate(asked)}
    # Of each word only its chance as first word, times that of ending after it, is known. As all
    # that may follow a word adds up to one, the chances as first word solve linear equations.
    follow = np.array([[chance[f"{v} {w}"] / chance[w] for w in words] for v in words])
    first = np.linalg.solve(np.eye(len(words)) - follow, [chance[w] for w in words])
    assert (first > 0).all()
    assert first.sum() + chance[""] == pytest.approx(1, abs=1e-9)


def test_tables_follow_the_seating_of_single_customers():
    customers, fresh, discount, trials = 40, 3.0, 0.75, 20000
    keys = np.arange(trials, dtype=np.uint64)
    found = seat(np.full(trials, customers), np.full(trials, fresh), discount, keys)
    rng = np.random.default_rng(1)
    tables = np.ones(trials)
    for seated in range(1, customers):
        tables += rng.random(trials) * (fresh + seated - discount * tables) < fresh
    assert found.mean() == pytest.approx(tables.mean(), rel=0.03)
    assert (seat(np.full(trials, customers), np.full(trials, fresh), discount, keys) == found).all()


def test_very_frequent_dishes_are_seated_in_few_steps(monkeypatch):
    draws = []
    drawn = languagemodel._drawn
    monkeypatch.setattr(languagemodel, "_drawn", lambda key, step: draws.append(step) or drawn(key, step))
    given = np.full(400, 100_000), np.full(400, 2_000.0), 0.75, np.arange(400, dtype=np.uint64)
    found = seat(*given)
    assert len(draws) < found.min() / 5
    # The same as when the wait for each table is drawn.
    monkeypatch.setattr(languagemodel, "SINGLE_TABLES", 1 << 60)
    singly = seat(*given)
    assert found.mean() == pytest.approx(singly.mean(), rel=0.03)
    assert found.std() == pytest.approx(singly.std(), rel=0.25)


def test_base_score_counts_tokens_of_training_texts(spark):
    rows = [(1, "A b\tb", True), (1, "A b\tb", True), (None, None, True), (4, "a new b", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean").withColumn("score", F.lit("x"))
    got = {r.doc_id: r for r in score_texts(docs, F.col("known")).collect()}
    seen = {"a": 2, "b": 4, "end": 3}
    total = sum(seen.values())
    base = sum(math.log10((seen.get(t, 0) + 0.5) / (total + 0.5 * 4)) for t in ("a", "new", "b", "end"))
    assert (got[4].n_tokens, got[4].n_known, got[4].train_tokens) == (4, 3, total)
    assert got[4].base_score == pytest.approx(base)
    assert got[None].n_tokens == 1


def test_likely_order_scores_higher(spark):
    rows = [(i, text, True) for i, text in enumerate(TRAINING)] + [(100, "a b a b", False), (101, "b a a b", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("known")).collect()}
    assert got[100] > got[101]
