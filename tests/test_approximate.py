"""Approximate answers checked against exact ranks and counts, and the
direction model against held-out rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bourse.operators import signals
from bourse.operators.indicators import facts
from bourse.plans import quote_jobs, report_jobs
from bourse.plans.quote_jobs import APPROX_DISTINCT_SYMBOLS_SQL
from tests.oracle import duckdb_rows


def test_change_quantiles_have_the_promised_rank(spark, medium):
    q = {r.date: r for r in report_jobs.approx_change_quantiles(spark, medium).collect()}
    from bourse.plans import inputs

    values = {}
    for r in inputs.backfill(spark, medium).where(F.col("price_change_in_day").isNotNull()).select(
        "date", "price_change_in_day"
    ).collect():
        values.setdefault(r.date, []).append(r.price_change_in_day)
    assert set(q) == set(values)
    for d, vs in values.items():
        n = len(vs)
        for p, v in ((0.1, q[d].p10), (0.5, q[d].p50), (0.9, q[d].p90)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (p - 0.01) * n
            assert sum(x >= v for x in vs) >= (1 - p - 0.01) * n


def test_distinct_symbols_within_five_percent(spark, medium):
    got = {r.day: r.symbols for r in quote_jobs.approx_distinct_symbols(spark, medium).collect()}
    exact = duckdb_rows(medium, APPROX_DISTINCT_SYMBOLS_SQL)
    want = {d.date(): int(n) for d, n in zip(exact["day"], exact["symbols"])}
    assert set(got) == set(want)
    for d, n in want.items():
        assert got[d] == n if n < 100 else abs(got[d] - n) <= 0.05 * n


def test_direction_model_beats_chance_on_held_out_rows(spark):
    # Made-up series whose direction persists: runs of ten rises then ten falls.
    rows = []
    for s in range(6):
        close, d = 1000 + 50 * s, dt.date(2024, 1, 1)
        for i in range(400):
            close += 7 if (i // 10) % 2 == 0 else -7
            rows.append((f"S{s}", d, close, 1, "Yes" if d.weekday() >= 5 else "No"))
            d += dt.timedelta(days=1)
    series = spark.createDataFrame(rows, "symbol string, date date, close bigint, volume bigint, dayoff string")
    feats = signals.direction_features(facts(series), signals.rsi(series))
    scored = signals.direction_forecast(feats, "2024-10-01").where(F.col("actual_up").isNotNull())
    acc = scored.select(F.avg((F.col("predicted_up") == F.col("actual_up")).cast("double"))).first()[0]
    assert scored.count() > 100 and acc > 0.6
