"""The language model: exact counts, probabilities that sum to one, seating against exact enumeration, and held-out text."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.llm import pitman_yor


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + [None]


def _scores(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, score string, learn boolean").repartition(3)
    return {r.doc_id: r for r in pitman_yor.scores(docs, F.col("learn"), text_col="score").collect()}


def _corpus(seed, n=300):
    """Sentences in which each word settles what mostly comes next."""
    rng, words = random.Random(seed), [f"W{i}" for i in range(50)]
    out = []
    for i in range(n):
        w = [rng.randrange(50)]
        while len(w) < 30:
            w.append((7 * w[-1] + 1) % 50 if rng.random() < 0.8 else rng.randrange(50))
        out.append((i, " ".join(words[x] for x in w), i % 5 != 0))
    return out


def test_base_score_and_counts(spark):
    rows = _corpus(1, 60) + [(1000, None, True), (1001, "", False), (1002, "never seen", False), (1003, "w1 \t W1\n", None)]
    got = _scores(spark, rows)
    count = Counter(t for _, text, learn in rows if learn for t in _tokens(text))
    n, v = sum(count.values()), len(count)
    assert len(got) == len(rows)
    for i, text, learn in rows:
        t, r = _tokens(text), got[i]
        assert (r.train, r.n_tokens, r.n_known, r.train_tokens) == (bool(learn), len(t), sum(count[x] > 0 for x in t), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[x] + 1) / (n + v + 1)) for x in t))


def test_learns_what_follows_what(spark):
    rows = _corpus(2)
    got = [r for r in _scores(spark, rows).values() if not r.train]
    assert sum(r.score for r in got) > 0.7 * sum(r.base_score for r in got)


def test_probabilities_sum_to_one(spark):
    """Over all texts of two known words and an unknown one, up to a length that few texts exceed."""
    learned = [(i, t, True) for i, t in enumerate(["a", "b", "a b", "", "a", "b a a", "b"] * 6)]
    texts = [" ".join(t) for n in range(9) for t in itertools.product("ab?", repeat=n)]
    got = _scores(spark, learned + [(100 + i, t, False) for i, t in enumerate(texts)])
    total = sum(10**r.score for r in got.values() if not r.train)
    assert 0.99 < total < 1 + 1e-6


def test_tables_against_enumeration():
    """One context and few customers: the mean number of tables follows from summing over all seatings."""
    customers, discount = np.array([6, 3, 1]), 0.5
    ways = {(0, 0): 1.0}
    for c in range(1, 7):
        for t in range(1, c + 1):
            ways[c, t] = ways.get((c - 1, t - 1), 0) + (c - 1 - discount * t) * ways.get((c - 1, t), 0)
    weight, mean = 0.0, np.zeros(3)
    for a in range(1, 7):
        for b in range(1, 4):
            t = np.array([a, b, 1])
            rising = math.prod(pitman_yor.STRENGTH + discount * k for k in range(int(t.sum())))
            p = ways[6, a] * ways[3, b] * rising / 3.0 ** t.sum()
            weight, mean = weight + p, mean + p * t
    got = np.mean([pitman_yor.seat(customers, np.zeros(3, int), np.arange(3), discount, steps=60, root=True, seed=s) for s in range(200)], axis=0)
    assert got == pytest.approx(mean / weight, rel=0.1)


@pytest.mark.parametrize("customers", [250, 2000])
def test_few_steps_seat_all_customers(customers):
    """One dish with very many customers: the default steps suffice for the mean over all seatings."""
    discount, dishes = 0.5, 40
    counts = np.array([customers] + [1] * (dishes - 1))
    t = np.arange(1, customers + 1)
    rising = np.cumsum(np.log(pitman_yor.STRENGTH + discount * np.arange(dishes - 1 + customers)))[dishes - 1 :]
    weight = pitman_yor.seatings(customers, discount)[-customers:] + rising - t * math.log(dishes)
    weight = np.exp(weight - weight.max())
    got = np.mean([pitman_yor.seat(counts, np.zeros(dishes, int), np.arange(dishes), discount, root=True, seed=s)[0] for s in range(200)])
    assert got == pytest.approx((weight * t).sum() / weight.sum(), rel=0.1)


def test_divided_contexts_and_nothing_to_learn(spark, monkeypatch):
    rows = _corpus(4, 80)
    whole = _scores(spark, rows)
    monkeypatch.setattr(pitman_yor, "PART", 300)
    parts = _scores(spark, rows)
    assert all(parts[i].base_score == pytest.approx(whole[i].base_score) for i in whole)
    assert sum(r.score for r in parts.values()) == pytest.approx(sum(r.score for r in whole.values()), rel=0.05)
    blank = _scores(spark, [(1, "a b", False), (2, None, False)])
    assert [blank[i].score for i in (1, 2)] == pytest.approx([0, 0]) and blank[1].base_score == 0
    assert _scores(spark, []) == {}
