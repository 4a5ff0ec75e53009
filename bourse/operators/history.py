"""The daily history: one row per symbol and calendar day.

The stored snapshot is dirty (header lines read back as rows, exact repeats,
repeated keys whose close differs by a tick, missing days), so every consumer
goes through :func:`clean_history` or :func:`build_series`, which repair it in
the same aggregation that merges in new quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import dayoff_of

SOURCE_HISTORY = 0
SOURCE_QUOTE = 1


def usable_history(history: DataFrame) -> DataFrame:
    """History rows with a date and a close; header lines have neither."""
    return history.where(F.col("date").isNotNull() & F.col("close").isNotNull())


def _best_row(rows: DataFrame, extra_first: list[str] | None = None) -> DataFrame:
    """One row per (symbol, date): greatest ``extra_first`` columns, then close,
    then volume (NULL lowest).  ``max`` of a struct compares field by field."""
    fields = [F.col(c) for c in (extra_first or [])] + [F.col("close"), F.col("volume")]
    return (
        rows.groupBy("symbol", "date")
        .agg(F.max(F.struct(*fields)).alias("w"))
        .select(
            "symbol",
            "date",
            F.col("w.close").alias("close"),
            F.col("w.volume").alias("volume"),
        )
    )


def clean_history(history: DataFrame) -> DataFrame:
    """Repair the stored history.

    Rows without a date or close are dropped; each (symbol, date) keeps the
    greatest close, then the greatest volume; ``dayoff`` is recomputed from the
    date (Saturday and Sunday are days off).  Symbols are taken as stored.
    """
    return _best_row(usable_history(history)).withColumn("dayoff", dayoff_of("date"))


def history_duplicates(history: DataFrame) -> DataFrame:
    """Keys held by two or more rows, with the number of distinct closes.

    Few keys repeat, so the rows are dealt by key before they are counted: counting where they are read would hold a whole
    file's keys in one task.
    """
    return (
        history.where(F.col("date").isNotNull())
        .repartition("symbol", "date")
        .groupBy("symbol", "date")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("close").alias("distinct_closes"))
        .where(F.col("copies") > 1)
        .withColumn("conflicting", F.col("distinct_closes") > 1)
    )


def by_symbol(rows: DataFrame, parts: int | None = None) -> DataFrame:
    """All rows of a symbol in one partition, of ``parts`` or as many as the session sets."""
    return rows.repartition(parts, "symbol") if parts else rows.repartition("symbol")


def build_series(history: DataFrame, quotes: DataFrame, as_of: str | None = None, parts: int | None = None) -> DataFrame:
    """The series every indicator reads: the repaired history plus clean quotes.

    ``history`` is the raw stored snapshot and ``quotes`` the output of
    :func:`bourse.operators.quotes.clean_quotes` (one row per key).  Rows dated
    after ``as_of`` are left out.  Where both have a key the quote wins; among
    history rows the clean-history rule applies.  Both rules are one
    ``max(struct(source, close, volume))``, so repairing and merging cost a
    single aggregation.

    The rows are hash-partitioned by symbol before that aggregation.  Grouping
    by (symbol, date) accepts that layout, and so do the per-symbol windows of
    the indicators, so the series and its indicators share one exchange.  A
    symbol's series is bounded by the number of calendar days, however large
    the feed.  ``parts`` is the number of partitions, which otherwise the session sets.
    """
    h = usable_history(history).select(
        "symbol", "date", "close", "volume", F.lit(SOURCE_HISTORY).alias("source")
    )
    q = quotes.select("symbol", "date", "close", "volume", F.lit(SOURCE_QUOTE).alias("source"))
    if as_of is not None:
        cutoff = F.lit(as_of).cast("date")
        h = h.where(F.col("date") <= cutoff)
        q = q.where(F.col("date") <= cutoff)
    rows = by_symbol(h.unionByName(q), parts)
    return _best_row(rows, ["source"]).withColumn("dayoff", dayoff_of("date"))


def latest_fetches(rows: DataFrame, as_of: str, parts: int | None = None) -> DataFrame:
    """The series through ``as_of`` from history rows and quotes that each carry ``fetch``, their place in the order of quotes.

    History rows have none and give way to any quote, so the result is that of :func:`build_series`.  It keeps
    ``fetch``, and later quotes can be merged into it without the earlier ones.
    """
    known = by_symbol(rows.where(F.col("date") <= F.lit(as_of).cast("date")), parts)
    best = known.groupBy("symbol", "date").agg(F.max(F.struct("fetch", "close", "volume")).alias("w"))
    return best.select("symbol", "date", "w.close", "w.volume", "w.fetch").withColumn("dayoff", dayoff_of("date"))


def fill_calendar(series: DataFrame) -> DataFrame:
    """A row for every calendar day between each symbol's first and last row.

    Existing rows are kept with ``filled`` false.  A missing day repeats the
    latest earlier close and volume, is a day off, and has ``filled`` true.
    Each row expands to the days up to the symbol's next row, so the work is
    proportional to the output.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    nxt = F.lead("date").over(w)
    spans = series.select(
        "symbol",
        "date",
        "close",
        "volume",
        "dayoff",
        F.coalesce(F.date_sub(nxt, 1), F.col("date")).alias("until"),
    )
    days = spans.select(
        "symbol",
        "close",
        "volume",
        F.col("date").alias("first_day"),
        "dayoff",
        F.explode(F.sequence(F.col("date"), F.col("until"))).alias("date"),
    )
    filled = F.col("date") != F.col("first_day")
    return days.select(
        "symbol",
        "date",
        "close",
        "volume",
        F.when(filled, F.lit("Yes")).otherwise(F.col("dayoff")).alias("dayoff"),
        filled.alias("filled"),
    )


def _weekdays_between(start, end):
    """Number of Monday-Friday days in ``[start, end]``, in closed form."""
    # Days since a Monday (1970-01-05 was a Monday).
    s = F.datediff(start, F.lit("1970-01-05").cast("date"))
    e = F.datediff(end, F.lit("1970-01-05").cast("date")) + 1

    def upto(n):  # weekdays in [0, n) counted from a Monday
        return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))

    return (upto(e) - upto(s)).cast("bigint")


def history_gaps(series: DataFrame) -> DataFrame:
    """Each maximal run of calendar days with no row inside a symbol's history,
    with its length and how many of its days are weekdays."""
    w = Window.partitionBy("symbol").orderBy("date")
    nxt = F.lead("date").over(w)
    g = series.select("symbol", F.date_add("date", 1).alias("gap_start"), F.date_sub(nxt, 1).alias("gap_end"))
    g = g.where(F.col("gap_end") >= F.col("gap_start"))
    return g.select(
        "symbol",
        "gap_start",
        "gap_end",
        (F.datediff("gap_end", "gap_start") + 1).cast("bigint").alias("days"),
        _weekdays_between(F.col("gap_start"), F.col("gap_end")).alias("weekdays"),
    )
