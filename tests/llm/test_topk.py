"""Top-k search against scores of all pairs."""

import math
import random

from pyspark.sql import functions as F

from bourse.llm import topk


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 40)
    monkeypatch.setattr(topk, "QUERIES", 5)
    pick = random.Random(6)
    rows = [(i, [pick.choice([0.0, 0.0, pick.uniform(-1, 1)]) for _ in range(pick.choice([8, 8, 5]))], 0) for i in range(300)]
    rows += [(i, [0.5] * 8, 0) for i in range(300, 400)]  # many ties
    odd = [(500, None, 0), (520, [float("nan")] * 8, 0), (540, [float("inf")] * 8, 0), (560, [None, 1.0], 0), (580, [], 0), (None, [1.0], 0)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>, score int")
    got = topk.top_k(topk.quantised(table, 64), F.col("id") % 20 == 0, 7).collect()
    whole = {i: [math.floor(64 * v) for v in x] for i, x, _ in rows} | {580: []}
    want = set()
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], x)), i) for i, x in whole.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == want and len(got) == len(want)


def test_few_or_no_rows(spark):
    make = lambda rows: topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 64)
    assert topk.top_k(make([]), F.col("id") % 20 == 0, 20).count() == 0
    assert topk.top_k(make([(0, [1.0])]), F.col("id") % 20 == 0, 20).count() == 0
    assert [tuple(r) for r in topk.top_k(make([(0, [1.0]), (1, [-0.01])]), F.col("id") % 20 == 0, 20).collect()] == [(0, 1, 1, -64)]
