"""Values at the edge of what the feeds may write."""

from __future__ import annotations

import datetime as dt

import pytest

from bourse.functions import pct_change, round_ratio, whole_number
from bourse.sources.landing import read_landing_quotes


def _payloads(spark, bodies):
    rows = [(i, dt.datetime(2026, 9, 1, 10), dt.datetime(2026, 9, 1, 10), "b", 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id long, fetched_at timestamp_ntz, stored_at timestamp_ntz, source string, http_status int, body string")


@pytest.mark.parametrize(("text", "value"), [("22400.0", 22400), ("100.00000000001", None), ("\t7\r", 7), ("7.", 7), ("-1", None), ("1e3", 1000), ("N/A", None)])
def test_whole_numbers(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(whole_number("t")).first()[0] == value


def test_white_space_of_any_kind_is_removed(spark):
    row = ("new_data/2026/9/1/board00001_20260901_1500.csv", 2, "\taaa\r", "5\r", " 6", "2026-09-01", dt.datetime(2026, 9, 1))
    schema = "path string, line_no int, symbol string, close string, volume string, date string, landed_at timestamp_ntz"
    got = read_landing_quotes(spark.createDataFrame([row], schema)).first()
    assert (got.symbol, got.close, got.volume, got.valid) == ("AAA", 5, 6, True)


def test_ratios_of_large_closes(spark):
    df = spark.createDataFrame([(3 * 10**15, 10**15)], "a long, b long")
    assert tuple(df.select(pct_change(df.a, df.b), round_ratio(df.a, df.b)).first()) == (200.0, 3.0)
