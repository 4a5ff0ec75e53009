"""Quote versions: equal to looking the quote up at every moment, however the landed rows are split over runs."""

from __future__ import annotations

import datetime as dt
import random

from bourse.operators.quotes import clean_quotes
from bourse.plans.quote_jobs import quote_versions
from bourse.schemas import LANDING_SCHEMA
from bourse.sources.landing import valid_landing_quotes

START = dt.datetime(2026, 9, 7, 9, 0)


def landed(n: int) -> list[tuple]:
    """Made-up landing rows: few values, so that they return; files landing late and out of order; some rows stored twice."""
    rng, rows = random.Random(3), []
    for i in range(n):
        day, hour = rng.choice([7, 8]), rng.choice(["0915", "1000", "1500"])
        path = f"new_data/2026/9/{day}/board{i:05d}_2026090{day}_{hour}.csv"
        row = (path, 2, rng.choice(["AAA", " aaa", "BBB"]), rng.choice(["10", "11", "N/A"]), "5", f"2026-09-0{day}", START + dt.timedelta(minutes=i // 3))
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def by_hand(rows):
    spans, best = {}, {}
    for moment in sorted({r[6] for r in rows}):
        for path, line, symbol, close, volume, day, at in rows:
            if at == moment and close != "N/A":
                key = symbol.strip().upper(), day
                best[key] = max(best.get(key, ()), (int(path[-8:-4]), at, line, path, int(close), int(volume)))
        for key, row in best.items():
            held = spans.setdefault(key, [])
            if not held or held[-1][:2] != row[4:]:
                held.append((*row[4:], moment))
    return {
        (symbol, day, *span, following[2] if following else None)
        for (symbol, day), held in spans.items()
        for span, following in zip(held, [*held[1:], None])
    }


def rows_of(df):
    return {(r.symbol, str(r.date), r.close, r.volume, r.known_from, r.known_to) for r in df.collect()}


def test_versions_in_one_run_and_in_several(spark, scratch):
    rows = landed(60)
    want = by_hand(rows)
    assert len(want) > 8

    def store(part, folder):
        random.Random(1).shuffle(part)
        spark.createDataFrame(part, LANDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/landed_quotes.parquet")
        return folder

    assert rows_of(quote_versions(spark, store(list(rows), f"{scratch}/all"))) == want
    kept = f"{scratch}/versions"
    for run, minutes in enumerate([0, 4, 11, 11, 20]):  # the first run finds no rows, the fourth nothing new
        part = [r for r in rows if r[6] < START + dt.timedelta(minutes=minutes)]
        got = rows_of(quote_versions(spark, store(part, f"{scratch}/run{run}"), kept))
        assert got == by_hand(part)
    assert got == want
    clean = clean_quotes(valid_landing_quotes(spark.createDataFrame(rows, LANDING_SCHEMA)))
    assert {(r.symbol, str(r.date), r.close, r.volume) for r in clean.collect()} == {r[:4] for r in want if r[5] is None}
