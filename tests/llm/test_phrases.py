"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from bourse.llm import phrases


def by_hand(rows, least, covered=50, most=2000):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f[lang].update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = []
    for lang, count in f.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if len(p) == 2 and any(100 * b >= covered * a for q, b in candidates.items() if len(q) == 3 and p in (q[:2], q[1:])):
                continue
            score, _, l, r = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:most], 1)]
    return sorted(out)


def _found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3).withColumnRenamed("text", "phrase")
    found = phrases.collocations(docs, text_col="phrase", **options)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(map(tuple, found.collect()))


def _rows(seed):
    rng = random.Random(seed)
    words = ["New", "york", "city", "\x01", "é", "東京", "it's", *"abcdefgh"]
    rows = []
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(rng.randint(0, 40)))
        rows.append((rng.choice(["en", "fr", None]), text))
    return rows + [("en", "New York City Hall. " * 2000), ("xx", None), ("en", ""), ("xx", "one")] + [("fr", "la la la la")] * 40


def test_equals_counting_everything(spark):
    rows = _rows(3)
    want = by_hand(rows, 5)
    assert len(want) > 100
    assert _found(spark, rows, least=5) == want
    # So small a budget that frequent words are divided by their second word.
    assert _found(spark, rows, least=5, budget=500) == want


def test_few_places_and_ties(spark):
    rows = [("en", "b c. a b. x y")] * 10
    assert _found(spark, rows, most=2) == by_hand(rows, 10, most=2)


def test_empty_table(spark):
    assert _found(spark, []) == []
