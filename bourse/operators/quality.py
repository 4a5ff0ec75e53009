"""Feed quality of the landing rows, per landing folder day.

The counts are built in two aggregation steps.  First the rows collapse to one
row per landed line ``(day, path, line_no)`` with its number of copies; copies
of a line are identical, so its flags are those of any copy.  Then the lines
are counted by day, symbol and quote date, and all columns follow from these
counts.  Both steps combine map-side, so a day with a huge number of copies
ships one partial row per line and task, and the feed is read once.  The streaming
version gets the same counts from sums that batches can add to (:func:`row_counts`)
and from the numbers of each file's lines (:func:`line_numbers`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import folder_day
from bourse.sources.landing import typed_rows
from bourse.storage import stored_copy

QUALITY_COLUMNS = [
    "day",
    "rows",
    "header_rows",
    "invalid_rows",
    "repeated_rows",
    "late_rows",
    "unknown_rows",
    "missing_symbols",
]


def line_summary(raw: DataFrame) -> DataFrame:
    """One row per landed line: folder day, copies, and the line's flags and
    typed symbol and date.  Rows whose path has no folder day are left out."""
    rows = typed_rows(raw).withColumn("day", folder_day("path")).where(F.col("day").isNotNull())
    return rows.groupBy("day", "path", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("header").alias("header"),
        F.max("valid").alias("valid"),
        F.max(F.when(~F.col("header"), F.col("symbol"))).alias("symbol"),
        F.max("date").alias("date"),
    )


def _live_listings_per_day(days: DataFrame, listings: DataFrame) -> DataFrame:
    """How many listings are live on each of ``days`` (listed on or before the
    day, not delisted before it), without pairing every day with every listing.

    Listings become +1 on their listing day and -1 the day after delisting;
    the deltas are summed per calendar date (bounded by the calendar, not the
    number of listings) and a running total gives the live count.
    """
    starts = listings.select(F.col("listed_on").alias("date"), F.lit(1).alias("delta"))
    ends = listings.where(F.col("delisted_on").isNotNull()).select(
        F.date_add("delisted_on", 1).alias("date"), F.lit(-1).alias("delta")
    )
    deltas = starts.unionByName(ends).groupBy("date").agg(F.sum("delta").alias("delta"))
    marks = deltas.unionByName(days.select(F.col("day").alias("date"), F.lit(0).cast("bigint").alias("delta")))
    marks = marks.groupBy("date").agg(F.sum("delta").alias("delta"))
    running = F.sum("delta").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    live = marks.select("date", running.alias("live"))
    return live.join(days, live["date"] == days["day"], "inner").select("day", F.col("live").cast("bigint").alias("live"))


def symbol_counts(lines: DataFrame) -> DataFrame:
    """The lines of each landing day counted by symbol and quote date: as many rows as
    quotes, however often a board was fetched or a symbol repeated."""
    copies = lambda flag: F.sum(F.when(flag, F.col("copies")).otherwise(0)).cast("bigint")
    keyed = lines.withColumn("symbol", F.when(F.col("valid"), F.col("symbol"))).withColumn("date", F.when(F.col("valid"), F.col("date")))
    return keyed.groupBy("day", "symbol", "date").agg(
        F.count(F.lit(1)).alias("lines"),
        copies(F.lit(True)).alias("rows"),
        copies(F.col("header")).alias("headers"),
        copies(F.col("valid")).alias("valid"),
    )


def row_counts(raw: DataFrame) -> DataFrame:
    """The landed rows counted like :func:`symbol_counts`, but without telling copies of a line apart: ``lines`` is 0."""
    rows = typed_rows(raw).withColumn("day", folder_day("path")).where(F.col("day").isNotNull())
    when_valid = lambda c: F.when(F.col("valid"), F.col(c)).alias(c)
    return rows.groupBy("day", when_valid("symbol"), when_valid("date")).agg(
        F.lit(0).cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("header").alias("headers"),
        F.count_if("valid").alias("valid"),
    )


def line_numbers(raw: DataFrame) -> DataFrame:
    """Which lines of each landing file there are: a bit for each of the 64 lines of a block."""
    bit = F.expr("shiftleft(1L, line_no & 63)")
    files = raw.groupBy("path", F.shiftright("line_no", 6).alias("block")).agg(F.bit_or(bit).alias("lines"))
    return files.withColumn("day", folder_day("path"))


def line_counts(numbers: DataFrame) -> DataFrame:
    """How many different lines landed on each day, from :func:`line_numbers` of one or more batches."""
    files = numbers.groupBy("day", "path", "block").agg(F.bit_or("lines").alias("lines"))
    return files.groupBy("day").agg(F.sum(F.bit_count("lines")).cast("bigint").alias("lines"))


def quality_from_counts(counts: DataFrame, listings: DataFrame, quoted: DataFrame | None = None) -> DataFrame:
    """Per folder day quality counts from :func:`symbol_counts`, which are stored first, as
    the feed is far larger than they are and they are used more than once.

    ``quoted`` names the symbols with a valid row dated on each day, in any folder; without it the counts hold all folders.
    """
    counts = stored_copy(counts)
    known = listings.select("symbol").distinct().withColumn("known", F.lit(True))
    tagged = counts.join(known, "symbol", "left")
    total = lambda c, flag=None: F.sum(F.col(c) if flag is None else F.when(flag, F.col(c)).otherwise(0)).cast("bigint")
    per_day = tagged.groupBy("day").agg(
        total("rows").alias("rows"),
        total("headers").alias("header_rows"),
        (total("rows") - total("headers") - total("valid")).alias("invalid_rows"),
        (total("rows") - total("lines")).alias("repeated_rows"),
        total("valid", F.col("date") < F.col("day")).alias("late_rows"),
        total("valid", F.col("known").isNull()).alias("unknown_rows"),
    )
    live = _live_listings_per_day(per_day.select("day"), listings)
    # Listed symbols live on a date that have a valid row dated that date, in any folder.
    quoted = counts.where("valid > 0").select("symbol", "date").distinct() if quoted is None else quoted
    live_quoted = (
        quoted.join(listings.select("symbol", "listed_on", "delisted_on"), "symbol", "inner")
        .where(
            (F.col("listed_on") <= F.col("date"))
            & (F.col("delisted_on").isNull() | (F.col("delisted_on") >= F.col("date")))
        )
        .groupBy(F.col("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("quoted"))
    )
    missing = live.join(live_quoted, "day", "left").select(
        "day", (F.col("live") - F.coalesce(F.col("quoted"), F.lit(0))).cast("bigint").alias("missing_symbols")
    )
    return per_day.join(missing, "day", "left").select(
        *QUALITY_COLUMNS[:-1], F.coalesce(F.col("missing_symbols"), F.lit(0)).cast("bigint").alias("missing_symbols")
    )


def feed_quality(raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Per landing folder day: rows, repeated headers, invalid rows, repeats,
    late rows, unknown symbols, and live listed symbols with no quote."""
    return quality_from_counts(symbol_counts(line_summary(raw)), listings)
