"""Indicator jobs: averages, changes, facts, daily runs, backfills and replays.

Each job takes the Spark session and the folder holding the input tables.
Jobs that store tables write under a fresh folder of the session's shared
checkpoint folder unless given one.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions import dayoff_of, weekday_name
from bourse.operators import history as H
from bourse.operators import indicators as I
from bourse.operators.quality import feed_quality
from bourse.operators.quotes import QUOTE_ORDER, clean_quotes, holiday_days, last_fetches, quotes_by_landing_day, reduce_quotes
from bourse.operators.replay import arrivals, facts_of_runs, starting_history
from bourse.plans import inputs
from bourse.plans.history_jobs import is_weekend, store_history
from bourse.plans.inputs import SERIES_END, facts_cte, ratio_sql, series_cte
from bourse.schemas import FACT_COLUMNS, HISTORY_COLUMNS
from bourse.sources.csv_files import write_dated_csv
from bourse.sources.landing import scan_dates
from bourse.sources.stored import (
    FACTS_SCHEMA,
    HISTORY_SCHEMA,
    merge_by_date,
    partitions_for,
    read_by_date,
    read_history,
    table_exists,
    write_by_date,
)
from bourse.sources.warehouse import insert_dates, upsert_facts
from bourse.storage import files_like, new_work_dir, stored_copy, touch

# Doubles go to CSV with two decimals, as the facts are rounded.
FACT_DECIMALS = {c: 2 for c in FACT_COLUMNS[4:]}
REPLAY_START = "2026-09-01"
REPLAY_END = "2026-12-31"


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """MA10, MA20 and MA50 (frames of 11, 21 and 51 trading rows) per series row."""
    return I.moving_averages(inputs.series(spark, root))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Percent changes against 1, 7, 31, 183 and 365 rows back, days off included."""
    return I.price_changes(inputs.series(spark, root))


def custom_horizon_change(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """First-to-last percent change over a trailing frame of ``n + 1`` rows."""
    return I.horizon_change(inputs.series(spark, root), n)


def indicator_join(spark: SparkSession, root: str) -> DataFrame:
    """Averages and changes of the unrepaired history joined as the original job
    did, repeated keys multiplying."""
    return I.indicator_join(inputs.raw_history(spark, root))


def backfill_facts(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                   path: str | None = None) -> DataFrame:
    """Facts of every trading day in ``[start, end]`` in one pass, stored by date.

    Rerunning a range replaces exactly those dates.  Returns the stored rows
    of the range.
    """
    path = path or new_work_dir(spark, "facts")
    rows = inputs.backfill(spark, root, start, end)
    write_by_date(rows, path)
    out = read_by_date(spark, path).select(*FACT_COLUMNS)
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    return out


def calendar_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts over a filled calendar: filled days count for the changes only,
    so row offsets are calendar offsets.  Filled days get no facts."""
    return I.facts(H.fill_calendar(inputs.series(spark, root)))


def holiday_aware_facts(spark: SparkSession, root: str, market: str = "XSA") -> DataFrame:
    """Facts where the market's weekday holidays are days off as well."""
    closed = holiday_days(inputs.holidays(spark, root), market).withColumn("closed", F.lit(True))
    s = inputs.series(spark, root).join(F.broadcast(closed), "date", "left")
    s = s.withColumn(
        "dayoff", F.when(F.col("closed").isNotNull(), F.lit("Yes")).otherwise(dayoff_of("date"))
    ).drop("closed")
    return I.facts(s)


def symbol_facts(spark: SparkSession, root: str, symbols: list[str] | None = None,
                 start: str = "2025-01-01", end: str = "2026-12-31") -> DataFrame:
    """Facts of chosen symbols in ``[start, end]``; earlier rows still feed the windows.

    The symbol filter is applied before the windows (it commutes with a
    per-symbol window), so only the chosen symbols' series are read and sorted.
    """
    symbols = ["QIX"] if symbols is None else symbols
    s = inputs.series(spark, root).where(F.col("symbol").isin(symbols))
    return I.facts(s, start, end)


def weekday_indicator_job(spark: SparkSession, root: str, as_of: str = SERIES_END,
                          work: str | None = None) -> DataFrame:
    """The weekday run for ``as_of``: advance and store the history, then
    compute that day's facts and write them as CSV under the day's folder.  A
    rerun for the same day replaces the day's files."""
    work = work or new_work_dir(spark, "weekday")
    _advance_to(spark, root, as_of, f"{work}/history")
    day_facts = bounded_daily_facts(spark, root, as_of, work)
    write_dated_csv(day_facts, f"{work}/facts_csv", decimals=FACT_DECIMALS)
    return day_facts


def _advance_to(spark: SparkSession, root: str, day: str, path: str) -> DataFrame:
    """Store the history at ``path`` through ``day``.  A new table starts as the
    history of the day before; the run adds every quote up to ``day`` that the
    table lacks, so days without a run and late files are caught up."""
    before = (datetime.date.fromisoformat(day) - datetime.timedelta(days=1)).isoformat()
    initial = inputs.series(spark, root, before)
    return store_history(spark, path, inputs.quotes(spark, root), initial, as_of=day)


def bounded_daily_facts(spark: SparkSession, root: str, as_of: str = SERIES_END, work: str | None = None) -> DataFrame:
    """The facts of one day at a steady cost, however long the history.

    Each run stores the rows that the facts of later days can reach (a symbol's
    last 366 rows and last 51 trading rows) under its day.  The next run starts
    from the latest earlier day's rows and adds the quotes that landed since or are
    dated later, so skipped days and late files count; only a first run reads the
    history and the whole feed.  The facts are stored by date and returned as stored.
    """
    work = work or new_work_dir(spark, "bounded")
    day, kept = F.lit(as_of).cast("date"), f"{work}/recent"
    before, landed = None, inputs.landing(spark, root)
    if table_exists(spark, kept):
        before = read_by_date(spark, kept).where(F.col("run_day") < day).agg(F.max("run_day")).first()[0]
    if before is None:
        known = H.usable_history(inputs.raw_history(spark, root))
    else:
        known = read_by_date(spark, kept).where(F.col("run_day") == F.lit(before))
        seen = known.agg(F.max("fetch.landed_at")).first()[0]
        if seen is not None:  # several files may land at one moment, so the last one is read again
            since = F.col("landed_at") >= F.lit(str(seen)).cast("timestamp_ntz")
            landed = landed.where(since | (F.col("date") > before.isoformat()))
    fetched = reduce_quotes(inputs.dealt_quotes(spark, root, landed), keep_order=True).withColumn("fetch", F.struct(*QUOTE_ORDER))
    if before is None:
        known = known.withColumn("fetch", F.lit(None).cast(fetched.schema["fetch"].dataType))
    columns = ["symbol", "date", "close", "volume", "fetch"]
    series = H.latest_fetches(known.select(*columns).unionByName(fetched.select(*columns)), as_of, inputs.series_parts(spark, root))
    write_by_date(I.recent_rows(series).withColumn("run_day", day), kept, "run_day", dealt=False)
    recent = read_by_date(spark, kept).where(F.col("run_day") == day).drop("run_day")
    write_by_date(I.facts(recent, as_of, as_of), f"{work}/day_facts")
    return read_by_date(spark, f"{work}/day_facts", FACTS_SCHEMA).where(F.col("date") == day).select(*FACT_COLUMNS)


def date_rows(dates: DataFrame) -> DataFrame:
    """Calendar rows (weekday name, day, month, year) for distinct dates."""
    d = dates.select("date").distinct()
    return d.select(
        "date",
        weekday_name("date").alias("day_of_week"),
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
    )


def daily_run(spark: SparkSession, root: str, day: str = SERIES_END, work: str | None = None) -> DataFrame:
    """The whole daily job for ``day``.

    1. Check the landed data: the day's feed-quality row is stored, and a day
       on which nothing landed stops the run.
    2. Advance the stored history with all quotes up to ``day``.
    3. On Saturday and Sunday stop: no facts, no calendar row.
    4. On a weekday compute the day's facts, write them as CSV under the
       day's folder, upsert them into the fact table and add the day to the
       date dimension once.
    Every step replaces or merges, so rerunning a day leaves the same tables.
    """
    work = work or new_work_dir(spark, "daily")
    landed = scan_dates(inputs.landing(spark, root), day, day)
    write_by_date(
        feed_quality(landed, inputs.listings(spark, root)).withColumnRenamed("day", "date"), f"{work}/feed_quality"
    )
    if read_by_date(spark, f"{work}/feed_quality").where(F.col("date") == F.lit(day).cast("date")).isEmpty():
        raise ValueError(f"nothing landed on {day}")
    history = _advance_to(spark, root, day, f"{work}/history")
    if is_weekend(day):
        return I.facts(history, day, day).limit(0)
    day_facts = bounded_daily_facts(spark, root, day, work)
    write_dated_csv(day_facts, f"{work}/facts_csv", decimals=FACT_DECIMALS)
    upsert_facts(spark, day_facts, f"{work}/data_fact")
    insert_dates(spark, date_rows(day_facts.select("date")), f"{work}/date_dim")
    return day_facts


def replay_daily_runs(spark: SparkSession, root: str, start: str = REPLAY_START, end: str = REPLAY_END,
                      work: str | None = None, landed: DataFrame | None = None) -> DataFrame:
    """The facts the daily runs from ``start`` to ``end`` emitted, each run
    seeing only the files landed by its day (see :mod:`bourse.operators.replay`).

    Under ``work``: ``before``, the history that the first run found; ``arrived``, what each run added to it, by the
    run's day, so that the history after any run is one filter; ``facts`` by date; and ``finished``, with a mark for the last
    day of each call.  A call goes on after the last finished day; a stopped one is repeated and leaves the same tables.
    ``landed`` are the valid landing rows, or the last fetch of each landing day, if the caller has them.
    """
    work = work or new_work_dir(spark, "replay")
    before, arrived, out = f"{work}/before", f"{work}/arrived", f"{work}/facts"
    finished = [datetime.date.fromisoformat(p.rsplit("/", 1)[-1]) for p in files_like(spark, f"{work}/finished/*")]
    first = max([start, *((d + datetime.timedelta(days=1)).isoformat() for d in finished)])
    if first <= end:
        if not table_exists(spark, before):
            starting_history(inputs.raw_history(spark, root)).write.mode("overwrite").parquet(before)
        known = spark.read.parquet(before)
        schema, day = known.schema, F.col("arrived")
        if table_exists(spark, arrived):
            known = known.unionByName(read_by_date(spark, arrived, schema).where(day < F.lit(first).cast("date")))
        landed = inputs.dealt_quotes(spark, root) if landed is None else landed
        write_by_date(arrivals(known, landed, first, end), arrived, "arrived")
        new = read_by_date(spark, arrived, schema).where(day.between(F.lit(first).cast("date"), F.lit(end).cast("date")))
        write_by_date(facts_of_runs(known.unionByName(new), first, end, inputs.series_parts(spark, root)), out)
        touch(spark, f"{work}/finished/{end}")
    emitted = read_by_date(spark, out, FACTS_SCHEMA).select(*FACT_COLUMNS)
    return emitted.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def late_data_restatements(spark: SparkSession, root: str, start: str = REPLAY_START,
                           end: str = REPLAY_END) -> DataFrame:
    """Facts the day-by-day runs got wrong because quotes landed late: keys
    present in only one of replay and backfill, or with differing values.

    Both need no more of the feed than the last fetch of each landing day, so it is read and reduced once."""
    landed = stored_copy(last_fetches(inputs.dealt_quotes(spark, root)))
    replay = replay_daily_runs(spark, root, start, end, landed=landed)
    series = H.build_series(inputs.raw_history(spark, root), clean_quotes(landed), SERIES_END, inputs.series_parts(spark, root))
    backfill = I.facts(series, start, end)
    values = FACT_COLUMNS[2:]
    # Presence is read from the value structs, which are never NULL for a
    # present row; literal flags could be folded through the outer join.
    r = replay.select("symbol", "date", F.struct(*values).alias("rv"))
    b = backfill.select("symbol", "date", F.struct(*values).alias("bv"))
    j = r.join(b, ["symbol", "date"], "full_outer")
    in_replay = F.col("rv").isNotNull()
    in_backfill = F.col("bv").isNotNull()
    differs = in_replay & in_backfill & ~F.col("rv").eqNullSafe(F.col("bv"))
    out = j.select(
        "symbol",
        "date",
        in_replay.alias("in_replay"),
        in_backfill.alias("in_backfill"),
        differs.alias("differs"),
    )
    return out.where(~(F.col("in_replay") & F.col("in_backfill")) | F.col("differs"))


# ---------------------------------------------------------------------------
# SQL statements of the same results, for tests against DuckDB.

_CHANGES_SQL = f"WITH {series_cte()},{facts_cte()}"

MOVING_AVERAGES_SQL = f"""WITH {series_cte()},
t AS (SELECT * FROM series WHERE dayoff = 'No')
SELECT symbol, date, close,
  {ratio_sql('sum(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)', 'count(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)')} AS ma10,
  {ratio_sql('sum(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)', 'count(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)')} AS ma20,
  {ratio_sql('sum(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 50 PRECEDING AND CURRENT ROW)', 'count(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 50 PRECEDING AND CURRENT ROW)')} AS ma50
FROM t
"""


def _change_sql(n: int) -> str:
    base = f"coalesce(lag(close, {n}) OVER (PARTITION BY symbol ORDER BY date), first_value(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"
    return ratio_sql(f"100 * (close - {base})", base)


PRICE_CHANGES_SQL = f"""WITH {series_cte()}
SELECT symbol, date,
  {_change_sql(1)} AS price_change_in_day,
  {_change_sql(7)} AS price_change_in_week,
  {_change_sql(31)} AS price_change_in_month,
  {_change_sql(183)} AS price_change_in_6month,
  {_change_sql(365)} AS price_change_in_year
FROM series
"""

CUSTOM_HORIZON_CHANGE_SQL = f"""WITH {series_cte()}
SELECT symbol, date, {_change_sql(20)} AS change FROM series
"""

BACKFILL_FACTS_SQL = f"{_CHANGES_SQL}\nSELECT * FROM facts"

SYMBOL_FACTS_SQL = f"""{_CHANGES_SQL}
SELECT * FROM facts WHERE symbol IN ('QIX') AND date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
"""

WEEKDAY_INDICATOR_JOB_SQL = f"{_CHANGES_SQL}\nSELECT * FROM facts WHERE date = DATE '{SERIES_END}'"

DAILY_RUN_SQL = WEEKDAY_INDICATOR_JOB_SQL

CALENDAR_FACTS_SQL = f"""WITH {series_cte()},
spans AS (
  SELECT *, coalesce(lead(date) OVER (PARTITION BY symbol ORDER BY date) - 1, date) AS until FROM series
),
filled AS (
  SELECT symbol, CAST(d AS DATE) AS date, close, volume,
         CASE WHEN CAST(d AS DATE) = date THEN dayoff ELSE 'Yes' END AS dayoff
  FROM spans, LATERAL unnest(generate_series(CAST(date AS TIMESTAMP), CAST(until AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
),{facts_cte('filled')}
SELECT * FROM facts
"""

HOLIDAY_AWARE_FACTS_SQL = f"""WITH {series_cte()},
marked AS (
  SELECT symbol, date, close, volume,
         CASE WHEN dayoff = 'Yes' OR date IN (SELECT holiday FROM holidays WHERE market = 'XSA') THEN 'Yes' ELSE 'No' END
           AS dayoff
  FROM series
),{facts_cte('marked')}
SELECT * FROM facts
"""


def replay_in_order(spark: SparkSession, root: str, work: str, start: str = REPLAY_START,
                    end: str = REPLAY_END) -> DataFrame:
    """Run the daily jobs literally, one landing day after another.

    Each run adds the keys its landing folder brings that the stored history
    lacks, stores the history (only the touched dates), and on a weekday
    stores that day's facts.  A finished day is recorded in
    ``{work}/finished``; a restart resumes after the last finished day.
    Returns the stored facts.  :func:`replay_daily_runs` gives the same rows
    in one pass and is what batch reports use.
    """
    hist, out, finished = f"{work}/history", f"{work}/facts", f"{work}/finished"
    if not table_exists(spark, hist):
        write_by_date(H.clean_history(inputs.raw_history(spark, root)), hist)
    day = datetime.date.fromisoformat(start)
    if table_exists(spark, finished):
        last = spark.read.parquet(finished).agg(F.max("day")).first()[0]
        if last is not None:
            day = max(day, last + datetime.timedelta(days=1))
    per_day = quotes_by_landing_day(inputs.valid_quotes(spark, root))
    stop = datetime.date.fromisoformat(end)
    while day <= stop:
        arriving = per_day.where(F.col("landing_day") == F.lit(day)).drop("landing_day")
        current = partitions_for(spark, hist, arriving, HISTORY_SCHEMA).select(*HISTORY_COLUMNS)
        new = arriving.join(current.select("symbol", "date"), ["symbol", "date"], "left_anti")
        merge_by_date(current.unionByName(new.withColumn("dayoff", dayoff_of("date"))), hist)
        if not is_weekend(day.isoformat()):
            write_by_date(I.facts(I.recent_rows(read_history(spark, hist, day.isoformat())), day.isoformat(), day.isoformat()), out)
        spark.createDataFrame([(day,)], "day date").write.mode("append").parquet(finished)
        day += datetime.timedelta(days=1)
    if not table_exists(spark, out):
        return I.facts(read_history(spark, hist)).limit(0)
    return read_by_date(spark, out).select(*FACT_COLUMNS)
