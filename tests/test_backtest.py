"""The trading rule against a plain loop over the days."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from bourse.operators.backtest import timing_backtest

FACTS = "symbol string, date date, close bigint, ma10 double, ma20 double, ma50 double"


def by_hand(rows, listed):
    days = sorted({r[1] for r in rows})
    out, last_price, growth, hold, signal = {}, {}, dict.fromkeys(("ma10", "ma20", "ma50"), 1.0), 1.0, {}
    for day in days:
        today, changes = [r for r in rows if r[1] == day], []
        for symbol, _, close, *_ in today:
            if symbol in listed and close > 0:
                if symbol in last_price:
                    changes.append((close - last_price[symbol]) / last_price[symbol])
                last_price[symbol] = close
        change = sum(changes) / len(changes) if changes else 0.0
        hold *= 1 + change
        for k, ma in enumerate(growth, 3):
            invested = signal.get(ma) == "up"
            growth[ma] *= 1 + change if invested else 1
            out[day, ma] = (invested, change, growth[ma], hold)
            above = sum(r[2] >= r[k] for r in today) / len(today)
            if above >= 0.75 or 1 - above >= 0.75:
                signal[ma] = "up" if above >= 0.75 else "down"
    return out


def test_equals_a_loop_over_the_days(spark):
    rng, start, rows = random.Random(5), dt.date(2026, 1, 1), []
    for day in range(60):
        trend = rng.choice([900, 1000, 1000, 1100])
        for symbol in ["AAA", "BBB", "CCC", "DDD", "unlisted"]:
            if rng.random() < 0.9:  # some ties with the average, some closes of 0
                rows.append((symbol, start + dt.timedelta(day), rng.choice([0, 950, 1000, 1050]), *(float(2000 - trend + rng.choice([0, 0, 60, -60])) for _ in range(3))))
    listings = spark.createDataFrame([(s,) for s in ("AAA", "BBB", "CCC", "DDD", "never")], "symbol string")
    got = {(r.date, r.ma): tuple(r)[2:] for r in timing_backtest(spark.createDataFrame(rows, FACTS), listings).collect()}
    want = by_hand(rows, {"AAA", "BBB", "CCC", "DDD"})
    assert got.keys() == want.keys()
    assert {r[0] for r in want.values()} == {True, False}
    for key, row in want.items():
        assert got[key] == pytest.approx(row)
