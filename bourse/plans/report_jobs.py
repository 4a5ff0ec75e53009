"""Report jobs over the backfilled facts: movers, breadth and market direction.

The breadth report answers the project's central question: how many symbols
closed above and below their 10-, 20- and 50-session averages on each of the
latest sessions, and is the market therefore trending up or down?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions import dayoff_of, stripped
from bourse.operators import indicators as I
from bourse.operators import reports as R
from bourse.operators import backtest, signals, sketches
from bourse.operators.history import usable_history
from bourse.plans import inputs
from bourse.plans.inputs import SERIES_END, facts_cte, ratio_sql, series_cte
from bourse.schemas import FACT_COLUMNS
from bourse.storage import stored_copy


def latest_rows(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """The newest ``n`` fact rows, as the original report fetched them."""
    return R.latest_rows(inputs.backfill(spark, root), n)


def latest_sessions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """All fact rows of the latest ``k`` sessions.

    Every weekday with a row is a session, so the dates alone tell the latest ones and the facts are computed once.
    """
    dates = usable_history(inputs.raw_history(spark, root)).select("date").union(inputs.valid_quotes(spark, root).select("date"))
    sessions = dates.where((dayoff_of("date") == "No") & (F.col("date") <= F.lit(SERIES_END).cast("date")))
    latest = [r.date for r in R.latest_dates(sessions, k).collect()]  # at most k
    return inputs.backfill(spark, root).where(F.col("date").isin(latest)).select(*FACT_COLUMNS)


def movers(spark: SparkSession, root: str) -> DataFrame:
    """The latest session's symbols ranked and coloured per horizon."""
    return R.movers_all_dates(latest_sessions(spark, root, 1))


def movers_all_dates(spark: SparkSession, root: str) -> DataFrame:
    """The movers ranking for every session."""
    return R.movers_all_dates(inputs.backfill(spark, root))


def top_movers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per session and horizon, the ``k`` biggest fallers and risers."""
    return R.top_movers(R.unpivot_horizons(inputs.backfill(spark, root)), k)


def market_breadth(spark: SparkSession, root: str, sessions: int = 10) -> DataFrame:
    """Symbols above and below their averages on each of the latest sessions."""
    return R.market_breadth(inputs.backfill(spark, root), sessions)


def breadth_left_join_shape(spark: SparkSession, root: str, sessions: int = 10) -> DataFrame:
    """Market breadth in the original report's left-join shape."""
    return R.breadth_left_join_shape(market_breadth(spark, root, sessions))


def market_direction(spark: SparkSession, root: str, sessions: int = 10, threshold: float = 0.75) -> DataFrame:
    """Up, down or neutral per average on each of the latest sessions."""
    return R.market_direction(market_breadth(spark, root, sessions), threshold)


def breadth_all_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Market breadth for every session of the history."""
    return R.breadth(inputs.backfill(spark, root))


def direction_history(spark: SparkSession, root: str, threshold: float = 0.75) -> DataFrame:
    """Market direction per average for every session."""
    return R.market_direction(breadth_all_sessions(spark, root), threshold)


def trend_turns(spark: SparkSession, root: str, threshold: float = 0.75) -> DataFrame:
    """Sessions where an average's market direction changed."""
    return R.trend_turns(direction_history(spark, root, threshold))


def timing_backtest(spark: SparkSession, root: str, threshold: float = 0.75) -> DataFrame:
    """The trading rule on every session, against always staying in the market."""
    facts = stored_copy(inputs.backfill(spark, root).select("symbol", "date", "close", *R.BREADTH_AVERAGES))
    return backtest.timing_backtest(facts, inputs.listings(spark, root), threshold)


def walk_forward_rule(spark: SparkSession, root: str, spans: tuple[int, ...] = (5, 10, 20, 50, 100, 200),
                      thresholds: tuple[float, ...] = (0.55, 0.65, 0.75, 0.85)) -> DataFrame:
    """The trading rule chosen for each year from the years before, and whether it lasted."""
    trading = inputs.series(spark, root).where(F.col("dayoff") == "No")
    averages = stored_copy(I.long_averages(trading, list(spans)))
    return backtest.walk_forward(averages, inputs.listings(spark, root), list(spans), list(thresholds))


def trend_evidence(spark: SparkSession, root: str, threshold: float = 0.75) -> DataFrame:
    """Whether stocks rose after uptrends and fell after downtrends, over a day to a year."""
    facts = stored_copy(inputs.backfill(spark, root).select("symbol", "date", "close", *R.BREADTH_AVERAGES))
    last_date = facts.agg(F.max("date")).first()[0]
    return backtest.trend_evidence(facts, inputs.listings(spark, root), last_date, threshold)


def exchange_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Breadth per exchange for every session; unlisted symbols left out."""
    listed = inputs.listings(spark, root).select("symbol", "exchange")
    return R.breadth(inputs.backfill(spark, root).join(listed, "symbol", "inner"), ["exchange"])


def index_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Breadth per index for every session, counting each index's members."""
    members = (
        inputs.listings(spark, root)
        .select("symbol", F.upper(F.trim("index_code")).alias("index_code"))
        .where(F.col("index_code").isNotNull())
    )
    return R.breadth(inputs.backfill(spark, root).join(members, "symbol", "inner"), ["index_code"])


def membership_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Breadth per index for every session, counting the symbols that were members on that day."""
    spans = inputs.index_members(spark, root).select(
        "symbol", F.upper(stripped("index_code")).alias("index_code"), "valid_from", "valid_to"
    )
    facts = inputs.backfill(spark, root).select("symbol", "date", "close", *R.BREADTH_AVERAGES)
    on = F.col("date") >= F.col("valid_from")
    members = facts.join(spans, "symbol").where(on & (F.col("valid_to").isNull() | (F.col("date") <= F.col("valid_to"))))
    return R.breadth(members.dropDuplicates(["symbol", "date", "index_code"]), ["index_code"])


def approx_change_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per session, approximate 10th, 50th and 90th percentiles of the day change."""
    return sketches.change_quantiles(inputs.backfill(spark, root))


# ---------------------------------------------------------------------------
# SQL statements of the same results, for tests against DuckDB.

_FACTS = f"WITH {series_cte()},{facts_cte()}"

MEMBERSHIP_BREADTH_SQL = f"""{_FACTS},
m AS (
  SELECT DISTINCT f.*, upper(trim(i.index_code)) AS index_code
  FROM facts f JOIN index_members i
    ON f.symbol = i.symbol AND f.date >= i.valid_from AND (i.valid_to IS NULL OR f.date <= i.valid_to)
)
SELECT date, index_code, 'ma10' AS ma, count(*) FILTER (close >= ma10) AS greater, -count(*) FILTER (close < ma10) AS lesser
FROM m GROUP BY date, index_code
UNION ALL
SELECT date, index_code, 'ma20', count(*) FILTER (close >= ma20), -count(*) FILTER (close < ma20) FROM m GROUP BY date, index_code
UNION ALL
SELECT date, index_code, 'ma50', count(*) FILTER (close >= ma50), -count(*) FILTER (close < ma50) FROM m GROUP BY date, index_code
"""

LATEST_ROWS_SQL = f"{_FACTS}\nSELECT * FROM facts ORDER BY date DESC, symbol ASC LIMIT 30"

LATEST_SESSIONS_SQL = f"""{_FACTS}
SELECT * FROM facts WHERE date IN (SELECT DISTINCT date FROM facts ORDER BY date DESC LIMIT 10)
"""

_HORIZONS_SQL = """
unpivoted AS (
  SELECT date, 'day' AS horizon, symbol, price_change_in_day AS change FROM f
  UNION ALL SELECT date, 'week', symbol, price_change_in_week FROM f
  UNION ALL SELECT date, 'month', symbol, price_change_in_month FROM f
  UNION ALL SELECT date, 'year', symbol, price_change_in_year FROM f
),
ranked AS (
  SELECT date, horizon, symbol, change,
         CAST(row_number() OVER (PARTITION BY date, horizon ORDER BY change ASC NULLS LAST, symbol ASC) - 1 AS INTEGER)
           AS position,
         CASE WHEN change < 0 THEN 'red' ELSE 'green' END AS color
  FROM unpivoted
)"""

MOVERS_SQL = f"""{_FACTS},
f AS (SELECT * FROM facts WHERE date = (SELECT max(date) FROM facts)),{_HORIZONS_SQL}
SELECT * FROM ranked
"""

MOVERS_ALL_DATES_SQL = f"""{_FACTS},
f AS (SELECT * FROM facts),{_HORIZONS_SQL}
SELECT * FROM ranked
"""

TOP_MOVERS_SQL = f"""{_FACTS},
f AS (SELECT * FROM facts),{_HORIZONS_SQL},
nn AS (SELECT * FROM unpivoted WHERE change IS NOT NULL),
down AS (SELECT date, horizon, 'down' AS side,
           CAST(row_number() OVER (PARTITION BY date, horizon ORDER BY change ASC, symbol ASC) AS INTEGER) AS rank,
           symbol, change FROM nn),
up AS (SELECT date, horizon, 'up' AS side,
         CAST(row_number() OVER (PARTITION BY date, horizon ORDER BY change DESC, symbol ASC) AS INTEGER) AS rank,
         symbol, change FROM nn)
SELECT * FROM down WHERE rank <= 5 UNION ALL SELECT * FROM up WHERE rank <= 5
"""


def _breadth_sql(source: str, by: str = "") -> str:
    keys = f"date{', ' + by if by else ''}"
    parts = []
    for ma in ("ma10", "ma20", "ma50"):
        parts.append(
            f"SELECT {keys}, '{ma}' AS ma, count(*) FILTER (WHERE close >= {ma}) AS greater,"
            f" -count(*) FILTER (WHERE close < {ma}) AS lesser FROM {source} GROUP BY {keys}"
        )
    return "\nUNION ALL\n".join(parts)


MARKET_BREADTH_SQL = f"""{_FACTS},
recent AS (SELECT * FROM facts WHERE date IN (SELECT DISTINCT date FROM facts ORDER BY date DESC LIMIT 10))
{_breadth_sql('recent')}
"""

BREADTH_LEFT_JOIN_SHAPE_SQL = f"""{_FACTS},
recent AS (SELECT * FROM facts WHERE date IN (SELECT DISTINCT date FROM facts ORDER BY date DESC LIMIT 10)),
b AS ({_breadth_sql('recent')})
SELECT date, ma, CASE WHEN greater > 0 THEN greater END AS greater, lesser FROM b WHERE lesser < 0
"""

_DIRECTION = """
SELECT date, ma, greater / (greater - lesser) AS share_above,
       CASE WHEN greater / (greater - lesser) >= 0.75 THEN 'up'
            WHEN -lesser / (greater - lesser) >= 0.75 THEN 'down' ELSE 'neutral' END AS direction
FROM b"""

MARKET_DIRECTION_SQL = f"""{_FACTS},
recent AS (SELECT * FROM facts WHERE date IN (SELECT DISTINCT date FROM facts ORDER BY date DESC LIMIT 10)),
b AS ({_breadth_sql('recent')}){_DIRECTION}
"""

BREADTH_ALL_SESSIONS_SQL = f"{_FACTS}\n{_breadth_sql('facts')}"

DIRECTION_HISTORY_SQL = f"{_FACTS},\nb AS ({_breadth_sql('facts')}){_DIRECTION}"

TREND_TURNS_SQL = f"""{_FACTS},
b AS ({_breadth_sql('facts')}),
d AS ({_DIRECTION}),
p AS (SELECT date, ma, lag(direction) OVER (PARTITION BY ma ORDER BY date) AS previous, direction, share_above FROM d)
SELECT * FROM p WHERE previous IS NOT NULL AND previous <> direction
"""

# The mean change of listed symbols on each date (``r``).
_RETURNS_SQL = """
p AS (
  SELECT date, (close - lag(close) OVER w) / lag(close) OVER w AS change
  FROM facts WHERE close > 0 AND symbol IN (SELECT symbol FROM listings) WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
r AS (SELECT date, coalesce(avg(change), 0) AS market_return FROM (SELECT DISTINCT date FROM facts) LEFT JOIN p USING (date) GROUP BY date)"""

TIMING_BACKTEST_SQL = f"""{_FACTS},
b AS ({_breadth_sql('facts')}),
d AS ({_DIRECTION}),{_RETURNS_SQL},
i AS (
  SELECT date, ma, market_return, coalesce(last_value(CASE WHEN direction <> 'neutral' THEN direction END IGNORE NULLS)
         OVER (PARTITION BY ma ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'up', false) AS invested
  FROM d JOIN r USING (date)
)
SELECT date, ma, invested, market_return,
       exp(sum(CASE WHEN invested THEN ln(1 + market_return) ELSE 0 END) OVER s) AS growth,
       exp(sum(ln(1 + market_return)) OVER s) AS hold_growth
FROM i WINDOW s AS (PARTITION BY ma ORDER BY date ROWS UNBOUNDED PRECEDING)
"""

def _rule_directions_sql(n: int) -> str:
    frame = f"OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)"
    return f"""SELECT date, {n} AS n, avg(CASE WHEN close >= ma THEN 1.0 ELSE 0 END) AS above
FROM (SELECT date, close, {ratio_sql(f'sum(close) {frame}', f'count(*) {frame}')} AS ma FROM facts) GROUP BY date"""


WALK_FORWARD_RULE_SQL = f"""{_FACTS},
above AS ({" UNION ALL ".join(_rule_directions_sql(n) for n in (5, 10, 20, 50, 100, 200))}),
d AS (
  SELECT date, n, threshold, CASE WHEN above >= threshold THEN 'up' WHEN 1 - above >= threshold - 1e-12 THEN 'down' END AS signal
  FROM above, (SELECT CAST(unnest([0.55, 0.65, 0.75, 0.85]) AS DOUBLE) AS threshold)
),{_RETURNS_SQL},
i AS (
  SELECT *, coalesce(last_value(signal IGNORE NULLS)
         OVER (PARTITION BY n, threshold ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'up', false) AS invested
  FROM d JOIN r USING (date)
),
y AS (
  SELECT CAST(year(date) AS INTEGER) AS year, n, threshold, sum(CASE WHEN invested THEN ln(1 + market_return) ELSE 0 END) AS g,
         sum(ln(1 + market_return)) AS h
  FROM i GROUP BY ALL
),
past AS (
  SELECT *, sum(g) OVER (PARTITION BY n, threshold ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM y
),
near AS (SELECT * FROM past WHERE before IS NOT NULL QUALIFY before >= max(before) OVER (PARTITION BY year) - 1e-9)
SELECT year, n, threshold, exp(before) AS past_growth, exp(g) AS growth, exp(h) AS hold_growth FROM near
QUALIFY row_number() OVER (PARTITION BY year ORDER BY n, threshold) = 1
"""

TREND_EVIDENCE_SQL = f"""{_FACTS},
b AS ({_breadth_sql('facts')}),
d AS ({_DIRECTION}),
prices AS (SELECT symbol, date, close FROM facts WHERE close > 0 AND symbol IN (SELECT symbol FROM listings)),
horizons(horizon, days) AS (VALUES ('day', 1), ('week', 7), ('month', 31), ('6month', 183), ('year', 365)),
cases AS (
  SELECT e.date, horizon, e.close, arg_max(l.close, l.date) AS later
  FROM prices e, horizons, prices l
  WHERE l.symbol = e.symbol AND l.date > e.date AND l.date <= e.date + days AND e.date + days <= (SELECT max(date) FROM facts)
  GROUP BY e.symbol, e.date, horizon, e.close
)
SELECT ma, direction, horizon, count(DISTINCT date) AS sessions, count(*) AS cases,
       count(*) FILTER (later > close) / count(*) AS rising, count(*) FILTER (later < close) / count(*) AS falling,
       avg((later - close) * 100 / close) AS mean_change
FROM cases JOIN d USING (date) GROUP BY ma, direction, horizon
"""

EXCHANGE_BREADTH_SQL = f"""{_FACTS},
j AS (SELECT f.*, l.exchange FROM facts f JOIN listings l ON f.symbol = l.symbol)
{_breadth_sql('j', 'exchange')}
"""

INDEX_BREADTH_SQL = f"""{_FACTS},
j AS (SELECT f.*, upper(trim(l.index_code)) AS index_code FROM facts f JOIN listings l ON f.symbol = l.symbol
      WHERE l.index_code IS NOT NULL)
{_breadth_sql('j', 'index_code')}
"""


# ---------------------------------------------------------------------------
# Signals.


def rsi_indicator(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """Relative strength index over the last ``n`` trading-row changes."""
    return signals.rsi(inputs.series(spark, root), n)


def direction_forecast(spark: SparkSession, root: str, cutoff: str = "2026-01-01") -> DataFrame:
    """Probability that each symbol's next trading row closes higher, from a
    model trained on the sessions before ``cutoff`` and scored after it."""
    series = stored_copy(inputs.series(spark, root))
    # Scaling, training and scoring each read the features.
    features = stored_copy(signals.direction_features(I.facts(series), signals.rsi(series)))
    return signals.direction_forecast(features, cutoff)


def _rsi_sql(n: int = 14) -> str:
    return f"""WITH {series_cte()},
t AS (SELECT symbol, date, close, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS diff
      FROM series WHERE dayoff = 'No'),
g AS (SELECT symbol, date, close,
        avg(greatest(diff, 0)) OVER w AS gain, avg(greatest(-diff, 0)) OVER w AS loss, count(diff) OVER w AS changes
      FROM t WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW))
SELECT symbol, date, close,
       CASE WHEN changes < {n} THEN NULL WHEN loss = 0 AND gain = 0 THEN 50.0 WHEN loss = 0 THEN 100.0
            ELSE round(100.0 - 100.0 / (1.0 + gain / loss), 2) END AS rsi
FROM g
"""


RSI_INDICATOR_SQL = _rsi_sql()
