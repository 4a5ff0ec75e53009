"""Both classifiers on documents made up for the test: held-out accuracy, odd rows, empty tables."""

import random

import pytest
from pyspark.sql import functions as F

from bourse.llm.quality import quality_function
from bourse.llm.toxicity import toxicity_function

SYLLABLES = ["ta", "ren", "mo", "sil", "ka", "dor", "ve", "nu", "pel", "ish"]
INSULTS = ["blockhead", "nitwit", "scoundrel"]


def prose(pick: random.Random, words: int) -> list[str]:
    return ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 3))) for _ in range(words)]


def scores(spark, rows, make, label):
    """rows: id, text, label or None.  The scores of all, learned from those with a label."""
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if y is not None], f"doc_id long, {label} int")
    return {r.doc_id: r.p for r in docs.select("doc_id", make(docs, labels)(F.col("text")).alias("p")).collect()}


@pytest.fixture(scope="module")
def junk():
    pick, rows = random.Random(2), []
    for i in range(600):
        words = prose(pick, pick.randint(20, 60))
        bad = i % 3 == 0
        if bad:
            words = [w + "%%" for w in words] if i % 2 else [w for w in words[:4] for _ in range(12)]
        rows.append((i, " ".join(words), 0 if bad else 1))
    return rows


def test_quality_separates_held_out_documents(spark, junk):
    rows = [(i, t, y if i % 4 else None) for i, t, y in junk] + [(1000, None, None), (1001, "", None), (1002, "ka " * 200_000, None)]
    got = scores(spark, rows, quality_function, "quality")
    held = [(got[i] >= 0.7) == (y == 1) for i, _, y in junk if i % 4 == 0]
    assert sum(held) >= 0.97 * len(held)
    assert got[1000] == got[1001] and 0 <= got[1001] <= 1 and got[1002] < 0.7


def test_toxicity_finds_held_out_and_altered_insults(spark):
    pick, rows = random.Random(4), []
    for i in range(800):
        words = prose(pick, pick.randint(20, 60))
        if i % 4 == 0:
            words[pick.randrange(len(words))] = pick.choice(INSULTS)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    altered = ["b-l-o-c-k-h-e-a-d", "n i t w i t", "scoun.drel", "Nitwit!", "scoundrels"]
    extra = [(1000 + i, " ".join([*prose(pick, 20), w, *prose(pick, 20)]), None) for i, w in enumerate(altered)]
    odd = [(2000, None, None), (2001, "", None), (2002, "ka" * 200_000, None)]
    got = scores(spark, [(i, t, y if i % 5 else None) for i, t, y in rows] + extra + odd, toxicity_function, "toxic")
    held = [(got[i] >= 0.5) == (y == 1) for i, _, y in rows if i % 5 == 0]
    assert sum(held) >= 0.97 * len(held)
    assert sum(got[i] >= 0.5 for i, _, _ in extra) >= 4
    assert all(got[i] < 0.5 for i, _, _ in odd)


def test_toxicity_looks_past_signs_between_all_letters(spark):
    pick, rows = random.Random(5), []
    for i in range(800):
        words = prose(pick, pick.randint(20, 60))
        if i % 4 == 0:
            words[pick.randrange(len(words))] = pick.choice(INSULTS)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    # Altered insults and harmless words, made up for the test.
    between = ["--", "-*-*-", "\u00b7", "\u00ad", "\u200b", "\u200b\u200d", "\u0336", "\U0001f600", " - "]
    altered = [(1000 + i, " ".join([*prose(pick, 20), x.join(w), *prose(pick, 20)]), None) for i, (x, w) in enumerate((x, w) for x in between for w in INSULTS)]
    harmless = [(2000 + i, " ".join([*prose(pick, 20), x.join("pelishka"), *prose(pick, 20)]), None) for i, x in enumerate(between)]
    got = scores(spark, rows + altered + harmless, toxicity_function, "toxic")
    assert all(got[i] >= 0.5 for i, _, _ in altered)
    assert all(got[i] < 0.5 for i, _, _ in harmless)


@pytest.mark.parametrize(("make", "label", "score"), [(quality_function, "quality", 1.0), (toxicity_function, "toxic", 0.0)])
def test_without_labels_or_rows(spark, make, label, score):
    assert scores(spark, [(1, "some words", None)], make, label)[1] == pytest.approx(score, abs=1e-5)
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], f"doc_id long, {label} int")
    assert docs.select(make(docs, labels)(F.col("text"))).count() == 0
