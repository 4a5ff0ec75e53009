"""Daily quotes: reduce landing rows to one close per symbol and day.

The landing feed repeats every symbol 24 times a session and the flagship
symbol on every board, so one key can hold a large share of the rows.  All
reductions here are ``groupBy(...).agg(max(struct(...)))``: Spark combines each
map task's rows before the shuffle, so a hot key sends at most one row per
task instead of all its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import dayoff_of, fetch_hhmm, folder_day

# Order deciding which landed row of a (symbol, date) wins: the fetch time in
# the file name, then when the line was written, then line number, then path.
QUOTE_ORDER = ["fetch_hhmm", "landed_at", "line_no", "path"]


def with_quote_order(valid: DataFrame) -> DataFrame:
    return valid.withColumn("fetch_hhmm", fetch_hhmm("path"))


def reduce_quotes(valid: DataFrame, by: list[str] | None = None, keep_order: bool = False) -> DataFrame:
    """One row per ``by + [symbol, date]`` from typed valid landing rows, the
    last fetch winning.  ``keep_order`` keeps the winning row's order columns,
    which stream merges compare against later arrivals."""
    by = list(by or [])
    w = F.max(F.struct(*[F.col(c) for c in QUOTE_ORDER], F.col("close"), F.col("volume"))).alias("w")
    out = with_quote_order(valid).groupBy(*by, "symbol", "date").agg(w)
    cols = [F.col(c) for c in by] + [
        F.col("symbol"),
        F.col("date"),
        F.col("w.close").alias("close"),
        F.col("w.volume").alias("volume"),
    ]
    if keep_order:
        cols += [F.col(f"w.{c}").alias(c) for c in QUOTE_ORDER]
    return out.select(*cols)


def clean_quotes(valid: DataFrame) -> DataFrame:
    """One quote per (symbol, date): the row of the latest fetch time wins, then
    the later ``landed_at``, the higher ``line_no`` and the greater ``path``.

    The landing folder does not matter: a late file counts for its rows' date.
    """
    return reduce_quotes(valid).withColumn("dayoff", dayoff_of("date"))


def session_fetches(valid: DataFrame) -> DataFrame:
    """One row per symbol, session and fetch time, the last landed one; a close of 0 is no price."""
    return reduce_quotes(valid.where((F.col("close") > 0) & (dayoff_of("date") == "No")), by=["fetch_hhmm"])


def session_candles(valid: DataFrame) -> DataFrame:
    """Open, high, low, close and volume per symbol and session, from all fetches of the day.

    Each fetch counts once.  The volume is that of the last fetch, as the feed's volumes are cumulative.
    """
    return session_fetches(valid).groupBy("symbol", "date").agg(
        F.min_by("close", "fetch_hhmm").alias("open"),
        F.max("close").alias("high"),
        F.min("close").alias("low"),
        F.max_by("close", "fetch_hhmm").alias("close"),
        F.max_by("volume", "fetch_hhmm").alias("volume"),
        F.count(F.lit(1)).alias("fetches"),
    )


def volume_surges(valid: DataFrame, holidays: DataFrame, market: str, n: int = 20, factor: float = 3) -> DataFrame:
    """The first fetch of each session at which a symbol has traded at least ``factor`` times its usual volume.

    Usual is the mean volume at that time of day on the ``n`` latest earlier sessions that have such a fetch; with fewer
    there is no surge.  The market's holidays are left out, as the feed repeats the last session's volume on them.
    """
    open_days = session_fetches(valid).join(F.broadcast(holiday_days(holidays, market)), "date", "left_anti")
    before = Window.partitionBy("symbol", "fetch_hhmm").orderBy("date").rowsBetween(-n, -1)
    usual = open_days.select(
        "*", F.sum("volume").over(before).alias("traded"), F.count("volume").over(before).alias("sessions")
    )
    surges = usual.where((F.col("sessions") == n) & (F.col("traded") > 0) & (F.col("volume") * n >= F.col("traded") * factor))
    first = surges.groupBy("symbol", "date").agg(F.min(F.struct("fetch_hhmm", "close", "volume", "traded")).alias("s"))
    return first.select(
        "symbol",
        "date",
        F.lpad(F.col("s.fetch_hhmm").cast("string"), 4, "0").alias("fetch_time"),
        "s.close",
        "s.volume",
        (F.col("s.traded") / n).alias("usual"),
        (F.col("s.volume") / (F.col("s.traded") / n)).alias("ratio"),
    )


def quote_versions(valid: DataFrame, open_versions: DataFrame | None = None) -> DataFrame:
    """Every close and volume that each (symbol, date) has had, with the time from which and until which it held.

    At any moment the quote is the one that :func:`clean_quotes` gives from the rows landed until then.  A span begins
    with ``known_from`` and ends before ``known_to``, NULL while it lasts; ``latest`` is the row that stands for it.
    ``open_versions`` are lasting spans found earlier: rows landed after their start may prolong or end them, other
    rows have had their effect and are left out.  A key's window holds the fetches of one symbol on one day.
    """
    row = F.struct(*QUOTE_ORDER, "close", "volume")
    rows = with_quote_order(valid).groupBy("symbol", "date", F.col("landed_at").alias("known_from")).agg(
        F.max(row).alias("latest")
    )
    key = Window.partitionBy("symbol", "date")
    if open_versions is not None:
        begun = open_versions.select(*rows.columns, F.lit(True).alias("_begun"))
        rows = rows.withColumn("_begun", F.lit(False)).unionByName(begun)
        rows = rows.withColumn("_since", F.max(F.when(F.col("_begun"), F.col("known_from"))).over(key))
        rows = rows.where(F.col("_begun") | F.col("_since").isNull() | (F.col("known_from") > F.col("_since")))
    in_time = key.orderBy("known_from")
    until_now = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = rows.select("symbol", "date", "known_from", F.max("latest").over(until_now).alias("latest"))
    value = F.struct("latest.close", "latest.volume")
    turns = held.withColumn("_turn", F.when(value.eqNullSafe(F.lag(value).over(in_time)), 0).otherwise(1))
    spans = turns.withColumn("_span", F.sum("_turn").over(until_now)).groupBy("symbol", "date", "_span").agg(
        F.min("known_from").alias("known_from"), F.max("latest").alias("latest")
    )
    return spans.select(
        "symbol",
        "date",
        F.col("latest.close").alias("close"),
        F.col("latest.volume").alias("volume"),
        "known_from",
        F.lead("known_from").over(in_time).alias("known_to"),
        "latest",
    )


def quotes_by_landing_day(valid: DataFrame) -> DataFrame:
    """The clean-quote reduction done separately for each landing folder day.

    This is what a day-by-day run sees: only the files that landed that day.
    """
    return reduce_quotes(valid.withColumn("landing_day", folder_day("path")), by=["landing_day"])


def last_fetches(valid: DataFrame) -> DataFrame:
    """The landing rows that win a symbol and date among the files of their landing day.

    Every reduction to daily quotes, whether of single landing days or of the whole feed, gives the same from these few
    rows as from all.
    """
    won = reduce_quotes(valid.withColumn("landing_day", folder_day("path")), by=["landing_day"], keep_order=True)
    return won.drop("landing_day", "fetch_hhmm")


def index_members(listings: DataFrame, index: str) -> DataFrame:
    """Symbols whose trimmed, upper-cased ``index_code`` equals ``index``."""
    return listings.where(F.upper(F.trim("index_code")) == F.lit(index.strip().upper())).select("symbol")


def universe_filter(quotes: DataFrame, listings: DataFrame, index: str = "IXA") -> DataFrame:
    """Quotes of one index's members.  Listing and delisting dates are not consulted.

    The member list is a semi-join; Spark broadcasts it when its measured size
    is under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    return quotes.join(index_members(listings, index), "symbol", "left_semi")


def holiday_days(holidays: DataFrame, market: str) -> DataFrame:
    """Distinct closed days of one market."""
    return holidays.where(F.col("market") == F.lit(market)).select(F.col("holiday").alias("date")).distinct()


def tag_dayoff(quotes: DataFrame, holidays: DataFrame, market: str = "XSA") -> DataFrame:
    """Mark each quote as a trading day or a day off.

    ``dayoff`` is Yes on weekends only (weekday holidays trade, as the
    original crawler assumed); ``dayoff_holidays`` also marks the market's
    holidays.  The holiday calendar is a few rows per year.
    """
    closed = holiday_days(holidays, market).withColumn("closed", F.lit(True))
    j = quotes.join(F.broadcast(closed), "date", "left")
    return j.select(
        "symbol",
        "date",
        dayoff_of("date").alias("dayoff"),
        F.when((dayoff_of("date") == "Yes") | F.col("closed").isNotNull(), F.lit("Yes"))
        .otherwise(F.lit("No"))
        .alias("dayoff_holidays"),
    )


def board_snapshot(valid: DataFrame, at: str | None = None) -> DataFrame:
    """Each symbol's latest landed valid quote at or before ``at``.

    Ties on ``landed_at`` go to the higher ``line_no``, then the greater path.
    """
    rows = valid if at is None else valid.where(F.col("landed_at") <= F.lit(at).cast("timestamp_ntz"))
    w = F.max(F.struct("landed_at", "line_no", "path", "date", "close", "volume")).alias("w")
    return rows.groupBy("symbol").agg(w).select(
        "symbol",
        F.col("w.date").alias("date"),
        F.col("w.close").alias("close"),
        F.col("w.volume").alias("volume"),
        F.col("w.landed_at").alias("landed_at"),
    )
