"""Removed words against a comparison of all windows."""

import random
from collections import Counter

import pytest

from bourse.llm.substrings import repeated_words


def plain(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [(t or "").encode().split() for t in texts]
    cut = lambda w: [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
    seen, out = Counter(x for w in words for x in cut(w)), []
    for w in words:
        gone = {i + j for i, x in enumerate(cut(w)) if seen[x] > 1 for j in range(window)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize(("window", "letters"), [(35, 400), (12, 30), (35, 3)])
def test_equals_all_windows(spark, window, letters):
    pick = random.Random(letters)
    prose = lambda n: [f"w{pick.randrange(letters)}" for _ in range(n)]
    passages = [prose(n) for n in (window - 1, window, window + 1, 3 * window, 200)]
    texts = [None, "", " \t\n", "one", " ".join(["same"] * 300), " ".join(["same"] * 90 + prose(40)), "a b c"]
    for _ in range(120):
        parts = [x for _ in range(pick.randint(1, 3)) for x in (prose(pick.randint(0, 60)), pick.choice(passages) if pick.random() < 0.4 else [])]
        texts.append(pick.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    texts += [texts[20], texts[21], texts[21]]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    rows += [rows[30], rows[30]]
    got = repeated_words(spark.createDataFrame(rows, "doc_id long, text string, low int"), window).collect()
    want = plain([t for _, t, _ in rows], window)
    assert sorted(map(tuple, got)) == sorted((i, *x) for (i, _, _), x in zip(rows, want))


def test_empty_table(spark):
    assert repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0
