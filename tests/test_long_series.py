"""Indicators of long series: exact sums, and no more rows than a range of dates needs."""

from __future__ import annotations

import datetime as dt

from bourse.operators.indicators import facts, with_averages, within_reach


def test_sum_of_a_long_series_may_pass_64_bits(spark):
    closes = [9 * 10**16] * 120
    rows = [("AAA", dt.date(2026, 9, 1) + dt.timedelta(n), c) for n, c in enumerate(closes)]
    out = with_averages(spark.createDataFrame(rows, "symbol string, date date, close bigint"), [("ma1", 1)]).orderBy("date")
    assert [r.ma1 for r in out.collect()] == [9e16] * 120


def test_facts_of_a_range_need_few_earlier_rows(spark):
    first, rows = dt.date(2022, 1, 1), []
    for n in range(1500):  # the second symbol does not trade for 400 days, so its averages reach back further
        rows.append(("AAA", first + dt.timedelta(n), 1000 + n * n % 97, 1, "No"))
        rows.append(("BBB", first + dt.timedelta(n), 1000 + n * n % 89, 1, "Yes" if 1000 <= n < 1400 else "No"))
    series = spark.createDataFrame(rows, "symbol string, date date, close bigint, volume bigint, dayoff string")
    start = (first + dt.timedelta(1410)).isoformat()
    assert dict(within_reach(series, start).groupBy("symbol").count().collect()) == {"AAA": 455, "BBB": 550}
    ranged = facts(series, start).collect()
    assert len(ranged) == 180 and sorted(ranged) == sorted(facts(series).where(f"date >= '{start}'").collect())
