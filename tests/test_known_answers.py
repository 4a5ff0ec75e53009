"""Known answers for the indicator, parsing and report rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bourse.functions import color_of, round_ratio, scale_price_exact, scale_price_float, strict_date, whole_number
from bourse.operators import indicators as I
from bourse.operators import reports as R
from bourse.operators.history import build_series, fill_calendar, history_gaps
from bourse.schemas import FACT_COLUMNS

SERIES = "symbol string, date date, close bigint, volume bigint, dayoff string"


def _series(spark, closes, start=dt.date(2024, 1, 1), symbol="AAA", step=1):
    rows = []
    d = start
    for c in closes:
        rows.append((symbol, d, c, 10, "Yes" if d.weekday() >= 5 else "No"))
        d += dt.timedelta(days=step)
    return spark.createDataFrame(rows, SERIES)


def test_frame_is_n_plus_one_trading_rows(spark):
    # Twelve consecutive weekdays with closes 1..12.
    days = [d for d in (dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(20)) if d.weekday() < 5][:12]
    rows = [("AAA", d, i + 1, 1, "No") for i, d in enumerate(days)]
    out = I.moving_averages(spark.createDataFrame(rows, SERIES)).orderBy("date").collect()
    assert out[-1]["ma10"] == 7.0


def test_weekend_rows_count_for_changes_not_averages(spark):
    rows = [
        ("AAA", dt.date(2024, 1, 5), 100, 1, "No"),
        ("AAA", dt.date(2024, 1, 6), 100, 1, "Yes"),
        ("AAA", dt.date(2024, 1, 7), 100, 1, "Yes"),
        ("AAA", dt.date(2024, 1, 8), 110, 1, "No"),
    ]
    out = I.facts(spark.createDataFrame(rows, SERIES)).orderBy("date").collect()
    assert [r["date"] for r in out] == [dt.date(2024, 1, 5), dt.date(2024, 1, 8)]
    monday = out[-1]
    assert monday["ma10"] == 105.0
    assert monday["price_change_in_day"] == 10.0
    assert list(out[0].asDict()) == FACT_COLUMNS


def test_short_history_uses_first_close(spark):
    out = I.price_changes(_series(spark, [100, 120], start=dt.date(2024, 1, 1))).orderBy("date").collect()
    assert [r["price_change_in_year"] for r in out] == [0.0, 20.0]
    assert [r["price_change_in_day"] for r in out] == [0.0, 20.0]


def test_zero_base_gives_null(spark):
    out = I.price_changes(_series(spark, [0, 50])).orderBy("date").collect()
    assert out[1]["price_change_in_day"] is None


def test_rounding_is_half_away_from_zero_from_exact_ratio(spark):
    df = spark.createDataFrame([(801, 8), (-801, 8), (1, 200), (-1, 200), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(round_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [100.13, -100.13, 0.01, -0.01, None]


def test_price_scaling_exact_and_float(spark):
    df = spark.createDataFrame([("16.15",), ("20.8",), ("",), ("N/A",), (None,)], "p string")
    got = df.select(scale_price_exact("p").alias("e"), scale_price_float("p").alias("f")).collect()
    assert [(r.e, r.f) for r in got] == [(16150, 16149), (20800, 20800), (None, None), (None, None), (None, None)]


def test_whole_numbers_and_strict_dates(spark):
    df = spark.createDataFrame(
        [(" 22400.0 ", "2026-09-07"), ("22400.5", "2026/9/7"), ("-3", "2026-02-30"), ("N/A", ""), ("0", "2026-9-7")],
        "n string, d string",
    )
    got = df.select(whole_number("n").alias("n"), strict_date("d").alias("d")).collect()
    assert [r.n for r in got] == [22400, None, None, None, 0]
    assert [r.d for r in got] == [dt.date(2026, 9, 7), None, None, None, None]


def test_colour(spark):
    df = spark.createDataFrame([(-0.01,), (0.0,), (None,)], "c double")
    assert [r[0] for r in df.select(color_of("c")).collect()] == ["red", "green", "green"]


def test_quote_wins_over_history_and_history_is_repaired(spark):
    hist = spark.createDataFrame(
        [
            ("AAA", dt.date(2024, 1, 1), 100, 5, "No"),
            ("AAA", dt.date(2024, 1, 1), 101, None, "No"),  # a repeated key one tick apart
            ("AAA", dt.date(2024, 1, 2), 100, 5, "No"),
            ("Symbol", None, None, None, "Dayoff"),  # a header line read back as a row
        ],
        SERIES,
    )
    quotes = spark.createDataFrame([("AAA", dt.date(2024, 1, 2), 120, 7, "No")], SERIES)
    out = {(r.date, r.close, r.volume) for r in build_series(hist, quotes).collect()}
    assert out == {(dt.date(2024, 1, 1), 101, None), (dt.date(2024, 1, 2), 120, 7)}


def test_fill_calendar_and_gaps(spark):
    s = spark.createDataFrame(
        [("AAA", dt.date(2024, 1, 4), 10, 1, "No"), ("AAA", dt.date(2024, 1, 9), 12, 2, "No")], SERIES
    )
    filled = fill_calendar(s).orderBy("date").collect()
    assert len(filled) == 6
    assert [r.filled for r in filled] == [False, True, True, True, True, False]
    assert all(r.close == 10 and r.dayoff == "Yes" for r in filled[1:5])
    gaps = history_gaps(s).collect()
    assert [(g.gap_start, g.gap_end, g.days, g.weekdays) for g in gaps] == [
        (dt.date(2024, 1, 5), dt.date(2024, 1, 8), 4, 2)
    ]


FACTS = "symbol string, date date, close bigint, ma10 double, ma20 double, ma50 double"


def test_breadth_ties_and_one_sided_days(spark):
    rows = [
        ("A", dt.date(2024, 1, 2), 10, 10.0, 9.0, 11.0),  # a tie with ma10 counts above
        ("B", dt.date(2024, 1, 2), 12, 11.0, 13.0, 11.0),
        ("A", dt.date(2024, 1, 3), 10, 9.0, 9.0, 9.0),  # nothing below on this day
    ]
    b = R.breadth(spark.createDataFrame(rows, FACTS))
    got = {(r.date.day, r.ma): (r.greater, r.lesser) for r in b.collect()}
    assert got[(2, "ma10")] == (2, 0)
    assert got[(2, "ma20")] == (1, -1)
    assert got[(3, "ma50")] == (1, 0)
    shaped = {(r.date.day, r.ma): r.greater for r in R.breadth_left_join_shape(b).collect()}
    assert (3, "ma10") not in shaped and shaped[(2, "ma50")] == 1
    direction = {(r.date.day, r.ma): r.direction for r in R.market_direction(b).collect()}
    assert direction[(2, "ma10")] == "up" and direction[(2, "ma20")] == "neutral"


def test_latest_sessions_and_rows_with_uneven_days(spark):
    rows = [(f"S{i:02d}", dt.date(2024, 1, 3), 1, 1.0, 1.0, 1.0) for i in range(29)]
    rows += [(f"S{i:02d}", dt.date(2024, 1, 2), 1, 1.0, 1.0, 1.0) for i in range(30)]
    f = spark.createDataFrame(rows, FACTS)
    assert R.latest_sessions(f, 1).count() == 29
    latest = R.latest_rows(f, 30).collect()
    assert sum(r.date == dt.date(2024, 1, 2) for r in latest) == 1


def test_movers_positions_and_top_k(spark):
    f = spark.createDataFrame(
        [
            ("A", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0),
            ("B", dt.date(2024, 1, 2), -2.0, 1.0, None, 1.0),
            ("C", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0),
        ],
        "symbol string, date date, price_change_in_day double, price_change_in_week double,"
        " price_change_in_month double, price_change_in_year double",
    )
    m = {(r.horizon, r.symbol): (r.position, r.color) for r in R.movers(f).collect()}
    assert m[("day", "B")] == (0, "red") and m[("day", "A")] == (1, "green") and m[("day", "C")] == (2, "green")
    assert m[("month", "B")] == (2, "green")
    top = R.top_movers(R.unpivot_horizons(f), k=2).where("horizon = 'day'").collect()
    assert {(r.side, r.rank, r.symbol) for r in top} == {("down", 1, "B"), ("down", 2, "A"), ("up", 1, "A"), ("up", 2, "C")}


def test_pandas_window_indicator_equals_native_change(spark):
    from bourse.functions.window_udf import first_to_last_change, trailing

    s = _series(spark, [100, 120, 0, 50, 37, 41, 41, 90, 13])
    got = s.select("date", trailing(first_to_last_change, 7).alias("u"), I.trailing_change(7).alias("n"))
    rows = got.collect()
    assert all(r.u == r.n for r in rows)
