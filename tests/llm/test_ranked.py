"""Lexical search against a version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from bourse.llm import ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, k):
    """Plain integer arithmetic over all pairs."""
    held = [(i, _terms(t)) for i, t in docs]
    n, total = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    df = Counter(x for _, t in held for x in set(t))
    out = []
    for item, text in items:
        scored = []
        for i, t in held:
            tf, m = Counter(t), 75 + 25 * len(t) * n // max(1, total)
            weight = lambda x: math.floor(1000 * math.log((2 * n + 2) / (2 * df[x] + 1)))
            score = sum(weight(x) * (10**9 * tf[x] // (1000 * tf[x] + 12 * m)) for x in _terms(text) if tf[x])
            if score > 0:
                scored.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def _search(spark, docs, items, **options):
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumnRenamed("text", "score")
    found = ranked.search(d, spark.createDataFrame(items, "item_id long, text string"), text_col="score", **options)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()))


def test_equals_scoring_all_pairs(spark):
    rng = random.Random(1)
    words = ["the", "Of", "Zürich", "x1", "naïve", "東京", "it's", "a-b", *(f"w{i}" for i in range(300))]
    text = lambda n: " ".join(rng.choice(words[: rng.choice([8, 60, 308])]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, " ,;"), (2002, text(20_000))]
    items = [(i, text(12)) for i in range(15)] + [(15, docs[7][1]), (16, "nowhere"), (17, ""), (18, None)]
    want = by_hand(docs, items, 5)
    assert _search(spark, docs, items, k=5) == want
    assert _search(spark, docs, items, k=5, block=4) == want


def test_odd_tables(spark):
    assert _search(spark, [], [(1, "a")]) == []
    assert _search(spark, [(1, "a")], []) == []
    twice = _search(spark, [(1, "a b"), (2, "c")], [(1, "a"), (1, "a"), (1, "b")])
    assert twice == by_hand([(1, "a b"), (2, "c")], [(1, "a b")], 20)
    assert [r[2] for r in _search(spark, [(None, "a b"), (5, "a b"), (5, "a b"), (6, "c"), (7, "c")], [(1, "a")])] == [5, 5, None]
