"""Indicators: moving averages over trading rows and percent changes over all rows.

Definitions kept from the original job:

* ``maN`` averages the row and up to N trading rows before it (N + 1 rows),
  skipping days off.
* A change over ``n`` compares the close with the close ``n`` rows back in the
  symbol's series, days off included, or with the symbol's first close when
  fewer rows precede (a partial frame, so the first row's change is 0).

Values are rounded half away from zero to two decimals from exact integer
ratios (:func:`bourse.functions.round_ratio`).

Everything is computed with native window functions sharing one
``partitionBy(symbol).orderBy(date)`` specification: the changes, then the
trading-row filter, then the averages.  Spark plans that as one exchange and one
sort, and the filter between the two window families keeps the sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import pct_change, round_ratio
from bourse.schemas import AVERAGES, CHANGE_HORIZONS, FACT_COLUMNS

def by_symbol() -> Window:
    """The window every indicator shares: a symbol's rows in date order."""
    return Window.partitionBy("symbol").orderBy("date")

def _first_close() -> Column:
    return F.first("close").over(by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow))

def trailing_change(n: int, close: str = "close") -> Column:
    """First-to-last percent change over the row and up to ``n`` rows before it."""
    base = F.coalesce(F.lag(close, n).over(by_symbol()), _first_close())
    return pct_change(F.col(close), base)

def long_averages(trading: DataFrame, spans: list[int]) -> DataFrame:
    """``symbol, date, close`` and ``ma<n>`` for each span."""
    return with_averages(trading.select("symbol", "date", "close"), [(f"ma{n}", n) for n in spans])

def with_changes(series: DataFrame, horizons=CHANGE_HORIZONS) -> DataFrame:
    return series.select("*", *[trailing_change(n).alias(name) for name, n in horizons])

def with_averages(trading: DataFrame, averages=AVERAGES) -> DataFrame:
    """Mean close of each row and up to ``n`` rows before it, exactly rounded.

    Differences of running sums give all averages, so the work does not grow with the spans.  The upper and the
    lower 32 bits of the closes are summed apart, as the sum of a long series can pass 64 bits where no average does.
    """
    so_far = by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = {"_upper": F.sum(F.shiftright("close", 32)), "_lower": F.sum(F.col("close").bitwiseAND(0xFFFFFFFF)), "_rows": F.count("close")}
    summed = trading.select("*", *[F.coalesce(total.over(so_far), F.lit(0)).alias(name) for name, total in parts.items()])

    def within(name: str, n: int) -> Column:
        return F.col(name) - F.lag(name, n + 1, 0).over(by_symbol())

    means = [
        round_ratio(within("_upper", n) * F.lit(1 << 32) + within("_lower", n), within("_rows", n)).alias(name)
        for name, n in averages
    ]
    return summed.select(*trading.columns, *means)

def price_changes(series: DataFrame) -> DataFrame:
    """Percent change against 1, 7, 31, 183 and 365 rows back, for every series row."""
    cols = ["symbol", "date"] + [name for name, _ in CHANGE_HORIZONS]
    return with_changes(series).select(*cols)

def moving_averages(series: DataFrame, dayoff_col: str = "dayoff") -> DataFrame:
    """MA10, MA20 and MA50 over trading rows (``dayoff`` = No) only."""
    trading = series.where(F.col(dayoff_col) == "No")
    return with_averages(trading).select("symbol", "date", "close", "ma10", "ma20", "ma50")

def horizon_change(series: DataFrame, n: int = 20) -> DataFrame:
    """First-to-last percent change over a trailing frame of ``n + 1`` rows."""
    if n < 1:
        raise ValueError("n must be a positive integer")
    return series.select("symbol", "date", trailing_change(n).alias("change"))

def facts(
    series: DataFrame,
    start: str | None = None,
    end: str | None = None,
    dayoff_col: str = "dayoff",
) -> DataFrame:
    """The twelve-column facts of every trading row dated in ``[start, end]``.

    The changes see every row; the averages see trading rows only; the date
    range is applied last, so rows before ``start`` still feed the windows.
    Every value depends only on rows dated on or before its own date.
    """
    if start is not None:
        series = within_reach(series, start, dayoff_col)
    out = with_averages(with_changes(series).where(F.col(dayoff_col) == "No"))
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    return out.select(*FACT_COLUMNS)

def indicator_join(raw_history: DataFrame) -> DataFrame:
    """The original job's shape: averages and changes computed as two branches
    of the unrepaired history and joined on (symbol, date).

    Repeated keys multiply (k copies give k x k rows) and header lines, whose
    key is NULL, drop out of the inner join.  Kept to audit what the original
    loaded; production jobs use :func:`facts`, which has one branch and no join.
    """
    base = raw_history.select("symbol", "date", "close", "volume", "dayoff")
    averages = with_averages(base.where(F.col("dayoff") == "No")).select(
        "symbol", "date", "close", "volume", "ma10", "ma20", "ma50"
    )
    changes = with_changes(base).select("symbol", "date", *[n for n, _ in CHANGE_HORIZONS])
    return averages.join(changes, ["symbol", "date"], "inner").select(*FACT_COLUMNS)


# Rows the windows reach back from a day: the change over 365 rows needs 366
# rows, the 50-row average 51 trading rows.
CHANGE_SPAN = max(n for _, n in CHANGE_HORIZONS) + 1
AVERAGE_SPAN = max(n for _, n in AVERAGES) + 1


def within_reach(series: DataFrame, start: str, dayoff_col: str = "dayoff") -> DataFrame:
    """The rows from ``start`` on and all earlier ones that their facts depend on.

    A row stays unless the 365 rows after it are all older than ``start`` and 50 of them are trading rows.  The rows are
    looked at in the order of the indicators' windows, so they are sorted once.
    """
    so_far = by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = series.withColumn("_trading", F.count_if(F.col(dayoff_col) == "No").over(so_far))
    ahead = counted.select(
        "*",
        F.lead("date", CHANGE_SPAN - 1).over(by_symbol()).alias("_later"),
        (F.lead("_trading", CHANGE_SPAN - 1).over(by_symbol()) - F.col("_trading")).alias("_between"),
    )
    unreached = (F.col("_later") < F.lit(start).cast("date")) & (F.col("_between") >= AVERAGE_SPAN - 1)
    return ahead.where(~F.coalesce(unreached, F.lit(False))).select(*series.columns)


def recent_rows(series: DataFrame) -> DataFrame:
    """Each symbol's last 366 rows and last 51 trading rows.

    The facts of a symbol's last day, and of every later day, depend on no
    other rows; a shorter series is kept whole.
    """
    back = Window.partitionBy("symbol").orderBy(F.desc("date"))
    trading = F.count_if(F.col("dayoff") == "No").over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = series.withColumn("_row", F.row_number().over(back)).withColumn("_trading", trading)
    reach = (F.col("_row") <= CHANGE_SPAN) | ((F.col("dayoff") == "No") & (F.col("_trading") <= AVERAGE_SPAN))
    return ranked.where(reach).drop("_row", "_trading")
