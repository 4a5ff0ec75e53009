"""Daily runs with skipped days and late files equal a run over everything, from recent rows alone."""

from __future__ import annotations

import datetime as dt

import pytest

from bourse.operators.indicators import facts, recent_rows
from bourse.plans import inputs
from bourse.plans.indicator_jobs import bounded_daily_facts, weekday_indicator_job


@pytest.mark.parametrize("day", ["2026-12-31", "2025-03-03", "2019-06-03"])
def test_recent_rows_give_the_facts_of_the_whole_series(spark, small, day):
    series = inputs.series(spark, small, day)
    want = sorted(map(tuple, facts(series, day, day).collect()))
    assert sorted(map(tuple, facts(recent_rows(series), day, day).collect())) == want and want


def feed(spark, path, closes, late=()):
    """A feed of one symbol: (date, close) landed on their day, ``late`` ones on the last day of all."""
    spark.createDataFrame([("AAA", dt.date(2026, 8, 31), 1000, 1, "No")], "symbol string, date date, close long, volume long, dayoff string").write.mode("overwrite").parquet(f"{path}/price_history.parquet")
    rows = []
    for n, (day, close) in enumerate([*closes, *late]):
        folder = "2026/9/30" if n >= len(closes) else f"{day.year}/{day.month}/{day.day}"
        landed = dt.datetime(*map(int, folder.split("/")), 15)
        rows.append((f"new_data/{folder}/board00001_{day:%Y%m%d}_1500.csv", 2, "AAA", str(close), "5", day.isoformat(), landed))
    schema = "path string, line_no int, symbol string, close string, volume string, date string, landed_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{path}/landed_quotes.parquet")


@pytest.mark.parametrize("job", [bounded_daily_facts, weekday_indicator_job])
def test_skipped_day_and_late_file_count(spark, scratch, job):
    day = lambda n: dt.date(2026, 9, n)
    work = f"{scratch}/work"
    feed(spark, scratch, [(day(1), 1100)])
    job(spark, scratch, "2026-09-01", work).collect()
    feed(spark, scratch, [(day(1), 1100), (day(2), 2200), (day(4), 4400)], late=[(day(3), 3300)])
    want = sorted(map(tuple, facts(inputs.series(spark, scratch, "2026-09-04"), "2026-09-04", "2026-09-04").collect()))
    for _ in range(2):
        assert sorted(map(tuple, job(spark, scratch, "2026-09-04", work).collect())) == want
    assert want[0][4] == 2400.0  # (1000 + 1100 + 2200 + 3300 + 4400) / 5


def test_later_run_reads_only_what_landed_since(spark, scratch):
    day = lambda n: dt.date(2026, 9, n)
    feed(spark, scratch, [(day(1), 1100), (day(2), 2200)])
    bounded_daily_facts(spark, scratch, "2026-09-02", f"{scratch}/work").collect()
    # The value of a row that the first run has read is changed; the second run must not see it.
    feed(spark, scratch, [(day(1), 9999), (day(2), 2200), (day(3), 3300)])
    got = bounded_daily_facts(spark, scratch, "2026-09-03", f"{scratch}/work").collect()
    assert [r.ma10 for r in got] == [1900.0]  # (1000 + 1100 + 2200 + 3300) / 4


def test_late_fetch_replaces_only_an_earlier_one(spark, scratch):
    day = lambda n: dt.date(2026, 9, n)
    feed(spark, scratch, [(day(1), 1100), (day(2), 2200)])
    bounded_daily_facts(spark, scratch, "2026-09-02", f"{scratch}/work").collect()
    feed(spark, scratch, [(day(1), 1100), (day(2), 2200), (day(3), 3300)], late=[(day(2), 2600)])
    got = bounded_daily_facts(spark, scratch, "2026-09-03", f"{scratch}/work").collect()
    assert [r.ma10 for r in got] == [2000.0]  # (1000 + 1100 + 2600 + 3300) / 4
