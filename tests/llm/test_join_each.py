"""Joins on keys that many rows share give what a plain join gives."""

from __future__ import annotations

from collections import Counter

import pytest

from bourse.llm.common import join_each


@pytest.mark.parametrize("how", ["inner", "left"])
def test_shared_rare_missing_and_null_keys(spark, how):
    keys = [7] * 3000 + list(range(10, 3010)) + [None] * 50  # one key with half of the rows, and many with one
    rows = spark.createDataFrame(list(enumerate(keys)), "n int, key int")
    answers = spark.createDataFrame([(k, f"a{k}") for k in [7, 8, *range(10, 2000)]], "key int, answer string")
    got = join_each(rows, answers, "key", how).select("n", "key", "answer")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, rows.join(answers, "key", how).select("n", "key", "answer").collect()))


def test_empty_tables(spark):
    rows = spark.createDataFrame([], "n int, key int")
    answers = spark.createDataFrame([], "key int, answer string")
    assert join_each(rows, answers, "key").count() == 0
    assert join_each(spark.createDataFrame([(1, 2)], "n int, key int"), answers, "key", "left").collect()[0].answer is None
