"""Landing rows, quarantine and the one-pass replay, on small rows built here."""

from __future__ import annotations

import datetime as dt

from bourse.operators.history import clean_history
from bourse.operators.indicators import facts
from bourse.operators.quotes import clean_quotes, quotes_by_landing_day
from bourse.plans.indicator_jobs import late_data_restatements
from bourse.sources.landing import quarantine_landing_rows, read_landing_quotes, valid_landing_quotes

LANDING = "path string, line_no int, symbol string, close string, volume string, date string, landed_at timestamp_ntz"
HISTORY = "symbol string, date date, close bigint, volume bigint, dayoff string"


def _path(folder: dt.date, fetch: dt.date, hhmm: str, board: int = 0) -> str:
    return (
        f"new_data/{folder.year}/{folder.month}/{folder.day}/"
        f"board{board:05d}_{fetch:%Y%m%d}_{hhmm}.csv"
    )


def _ts(d: dt.date, hhmm: str, minutes: int = 1) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, int(hhmm[:2]), int(hhmm[2:])) + dt.timedelta(minutes=minutes)


def test_doubled_file_gives_one_row_per_key(spark):
    d = dt.date(2026, 11, 2)
    p = _path(d, d, "1500")
    rows = [
        (p, 2, "ACB", "22400", "100", "2026-11-02", _ts(d, "1500")),
        (p, 3, " qix  ", "22400.0", "300", "2026-11-02", _ts(d, "1500")),
        # The rerun appends a header line and the rows again, minutes later.
        (p, 4, "Symbol", "Close", "Volume", "Date", _ts(d, "1500", 5)),
        (p, 5, "ACB", "22500", "110", "2026-11-02", _ts(d, "1500", 5)),
        (p, 6, "QIX", "22400", "300", "2026-11-02", _ts(d, "1500", 5)),
    ]
    raw = spark.createDataFrame(rows, LANDING)
    typed = read_landing_quotes(raw)
    assert typed.count() == 4 and typed.where("symbol = 'SYMBOL'").count() == 0
    q = {(r.symbol, r.close) for r in clean_quotes(valid_landing_quotes(raw)).collect()}
    assert q == {("ACB", 22500), ("QIX", 22400)}


def test_quarantine_reasons_in_order(spark):
    d = dt.date(2026, 11, 2)
    p = _path(d, d, "0915")
    rows = [
        (p, 2, "Symbol", "Close", "Volume", "Date", _ts(d, "0915")),
        (p, 3, "#xxxxxxxxxxxx", None, None, None, _ts(d, "0915")),  # a garbled line, made up
        (p, 4, "ACB", "N/A", "", "2026-11-02", _ts(d, "0915")),
        (p, 5, "ACB", "100", "", "2026-11-02", _ts(d, "0915")),
        (p, 6, "ACB", "100", "5", "2026/11/2", _ts(d, "0915")),
        (p, 7, "ACB", "100", "5", "2026-11-02", _ts(d, "0915")),
    ]
    out = quarantine_landing_rows(spark.createDataFrame(rows, LANDING)).orderBy("line_no").collect()
    assert [r.reason for r in out] == ["header", "symbol", "close", "volume", "date"]


def _replay_by_loop(spark, hist, raw, start: dt.date, end: dt.date):
    """The daily runs done literally, one day after another."""
    per_day = quotes_by_landing_day(valid_landing_quotes(raw)).collect()
    h = {(r.symbol, r.date): (r.close, r.volume) for r in clean_history(hist).collect()}
    emitted = []
    d = start
    while d <= end:
        for r in per_day:
            if r.landing_day == d and (r.symbol, r.date) not in h:
                h[(r.symbol, r.date)] = (r.close, r.volume)
        if d.weekday() < 5:
            rows = [(s, day, c, v, "Yes" if day.weekday() >= 5 else "No") for (s, day), (c, v) in h.items()]
            day_facts = facts(spark.createDataFrame(rows, HISTORY), d.isoformat(), d.isoformat())
            emitted += [tuple(r) for r in day_facts.collect()]
        d += dt.timedelta(days=1)
    return sorted(emitted, key=str)


def test_in_order_runs_resume_and_equal_one_pass(spark, small, scratch):
    from bourse.plans.indicator_jobs import replay_daily_runs, replay_in_order

    work = f"{scratch}/replay"
    replay_in_order(spark, small, work, "2026-09-01", "2026-09-02")
    got = replay_in_order(spark, small, work, "2026-09-01", "2026-09-04")  # resumes on 09-03
    want = replay_daily_runs(spark, small, "2026-09-01", "2026-09-04")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert spark.read.parquet(f"{work}/finished").count() == 4


def test_one_pass_replay_resumes_and_keeps_each_runs_history(spark, small, scratch):
    from bourse.plans.indicator_jobs import replay_daily_runs

    work = f"{scratch}/replay"
    replay_daily_runs(spark, small, "2026-09-01", "2026-09-08", work)
    got = replay_daily_runs(spark, small, "2026-09-01", "2026-09-16", work)  # goes on with 09-09
    want = replay_daily_runs(spark, small, "2026-09-01", "2026-09-16")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    days = {r.arrived for r in spark.read.parquet(f"{work}/arrived").select("arrived").distinct().collect()}
    assert min(days) == dt.date(2026, 9, 1) and max(days) == dt.date(2026, 9, 16)


def test_restatements_list_exactly_the_keys_late_data_changed(spark, scratch):
    from bourse.operators.history import build_series
    from bourse.plans.indicator_jobs import late_data_restatements

    start, end = dt.date(2026, 9, 1), dt.date(2026, 9, 9)
    hist_rows, d = [], dt.date(2026, 6, 1)
    while d < start:
        hist_rows.append(("AAA", d, 1000 + d.day, 5, "Yes" if d.weekday() >= 5 else "No"))
        d += dt.timedelta(days=1)
    land, d = [], start
    while d <= end:
        folder = d + dt.timedelta(days=2) if d.day == 2 else d  # this day's file lands late
        land.append((_path(folder, d, "1500"), 2, "AAA", str(1100 + d.day), "7", d.isoformat(), _ts(folder, "1500")))
        d += dt.timedelta(days=1)
    root = f"{scratch}/tables"
    spark.createDataFrame(hist_rows, HISTORY).write.parquet(f"{root}/price_history.parquet")
    spark.createDataFrame(land, LANDING).write.parquet(f"{root}/landed_quotes.parquet")
    got = {(r.symbol, r.date): (r.in_replay, r.in_backfill, r.differs)
           for r in late_data_restatements(spark, root, start.isoformat(), end.isoformat()).collect()}

    hist = spark.createDataFrame(hist_rows, HISTORY)
    raw = spark.createDataFrame(land, LANDING)
    replayed = {(r[0], r[1]): r[2:] for r in _replay_by_loop(spark, hist, raw, start, end)}
    full = facts(build_series(hist, clean_quotes(valid_landing_quotes(raw))), start.isoformat(), end.isoformat())
    backfilled = {(r[0], r[1]): tuple(r)[2:] for r in full.collect()}
    want = {}
    for k in set(replayed) | set(backfilled):
        a, b = replayed.get(k), backfilled.get(k)
        if a != b:
            want[k] = (a is not None, b is not None, a is not None and b is not None)
    assert got == want and want


def test_restatements_read_the_feed_once(spark, scratch, capsys):
    """A quote lands two days late; the run of its own day had no fact for it, and the next one compared without it."""
    d = [dt.date(2026, 11, n) for n in (2, 3, 4)]
    landed = [(_path(on, of, "1500"), 2, "AAA", close, "10", of.isoformat(), _ts(on, "1500"))
              for on, of, close in ((d[0], d[0], "1000"), (d[2], d[1], "1100"), (d[2], d[2], "1200"))]
    spark.createDataFrame(landed, LANDING).write.parquet(f"{scratch}/landed_quotes.parquet")
    spark.createDataFrame([("AAA", dt.date(2026, 10, 30), 900, 1, "No")], HISTORY).write.parquet(f"{scratch}/price_history.parquet")
    found = late_data_restatements(spark, scratch, "2026-11-02", "2026-11-04")
    found.explain("formatted")
    assert "landed_quotes" not in capsys.readouterr().out
    assert [tuple(r) for r in found.collect()] == [("AAA", d[1], False, True, False)]
