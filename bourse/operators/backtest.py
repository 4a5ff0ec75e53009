"""Trading on the market's direction, tested on past sessions.

The rule: be in the market from the session after an uptrend shows until the session after the next downtrend.
A position depends on the path that led to it, but only through the last direction that was not neutral, so
windows over the sessions express it.  A date's own direction never counts for that date.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.reports import breadth, market_direction

#: Calendar days after which a signal is judged.
EVIDENCE_HORIZONS = {"day": 1, "week": 7, "month": 31, "6month": 183, "year": 365}
#: Two growths closer than this part of the greater one are equal.
TIE = 1e-9


def market_returns(facts: DataFrame, listings: DataFrame) -> DataFrame:
    """``date, market_return``: the mean relative change of the listed symbols since each one's latest earlier price.

    A close of 0 is no price.  Every date of ``facts`` has a row, 0 where no symbol has two prices.
    """
    listed = listings.select("symbol").distinct().withColumn("_listed", F.lit(True))
    price = F.when(F.col("_listed") & (F.col("close") > 0), F.col("close"))
    earlier = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    priced = facts.join(listed, "symbol", "left").select("symbol", "date", price.alias("price"))
    previous = F.last("price", ignorenulls=True).over(earlier)
    changes = priced.select("date", ((F.col("price") - previous) / previous).alias("change"))
    return changes.groupBy("date").agg(F.coalesce(F.avg("change"), F.lit(0.0)).alias("market_return"))


def invested(directions: DataFrame, by: tuple[str, ...] = ("ma",)) -> DataFrame:
    """``directions`` (date, direction) of each rule in ``by`` with whether it is in the market on each date."""
    before = Window.partitionBy(*by).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    signal = F.last(F.when(F.col("direction") != "neutral", F.col("direction")), ignorenulls=True).over(before)
    return directions.withColumn("invested", F.coalesce(signal == "up", F.lit(False)))


def timing_backtest(facts: DataFrame, listings: DataFrame, threshold: float = 0.75) -> DataFrame:
    """What 1 has grown to on each date by the rule for each average, and by staying in the market.

    The windows hold one row a session for each average, bounded by the calendar.
    """
    held = invested(market_direction(breadth(facts), threshold)).join(market_returns(facts, listings), "date")
    so_far = Window.partitionBy("ma").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factor = 1 + F.col("market_return")
    return held.select(
        "date",
        "ma",
        "invested",
        "market_return",
        F.product(F.when(F.col("invested"), factor).otherwise(1.0)).over(so_far).alias("growth"),
        F.product(factor).over(so_far).alias("hold_growth"),
    )


def walk_forward(averages: DataFrame, listings: DataFrame, spans: list[int], thresholds: list[float]) -> DataFrame:
    """For each year but the first, the rule that had earned most before it and what it earned in that year.

    ``averages`` holds ``symbol, date, close`` and ``ma<n>`` for each span.  A rule is a span and a threshold.  Of rules that
    earned the same, the shortest span and then the lowest threshold is chosen.  All but the first aggregation works
    on a row for each date and rule, bounded by the calendar.
    """
    rules = breadth(averages, averages=[f"ma{n}" for n in spans]).select(
        "date",
        F.substring("ma", 3, 9).cast("int").alias("n"),
        "greater",
        "lesser",
        F.explode(F.array(*map(F.lit, thresholds))).alias("threshold"),
    )
    held = invested(market_direction(rules, F.col("threshold")), ("n", "threshold"))
    factor = 1 + F.col("market_return")
    years = held.join(market_returns(averages, listings), "date").groupBy("n", "threshold", F.year("date").alias("year")).agg(
        F.product(F.when(F.col("invested"), factor).otherwise(1.0)).alias("growth"), F.product(factor).alias("hold_growth")
    )
    earlier = Window.partitionBy("n", "threshold").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    judged = years.withColumn("past_growth", F.product("growth").over(earlier)).where(F.col("past_growth").isNotNull())
    best = F.max("past_growth").over(Window.partitionBy("year"))
    chosen = judged.withColumn("_best", best).where(F.col("past_growth") >= F.col("_best") * (1 - TIE))
    rule = F.min(F.struct("n", "threshold", "past_growth", "growth", "hold_growth")).alias("rule")
    return chosen.groupBy("year").agg(rule).select("year", "rule.*")


def trend_evidence(facts: DataFrame, listings: DataFrame, last_date: datetime.date, threshold: float = 0.75) -> DataFrame:
    """What prices did after each market direction: how many rose and fell, and their mean percent change.

    A listed symbol's price is compared with its latest later one within each horizon.  Prices whose horizon ends
    after ``last_date``, the latest of ``facts``, are left out.  Each price meets its later ones by looking back from the
    end of the horizon, in one pass over the symbol's dates.  The cases are added up by date before they meet the directions.
    """
    prices = facts.where(F.col("close") > 0).join(listings.select("symbol"), "symbol", "left_semi")
    ends = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.lit(n).alias("days")) for h, n in {"": 0, **EVIDENCE_HORIZONS}.items()]))
    looks = prices.select("symbol", "date", "close", ends.alias("h")).select(
        "symbol", "date", "close", "h.horizon", F.date_add("date", F.col("h.days")).alias("until")
    )
    # A price itself has no horizon and comes first among the rows of its day.
    so_far = Window.partitionBy("symbol").orderBy("until", "horizon").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    price = F.when(F.col("horizon") == "", F.struct("date", "close"))
    cases = looks.withColumn("later", F.last(price, ignorenulls=True).over(so_far)).where(
        (F.col("horizon") != "") & (F.col("later.date") > F.col("date")) & (F.col("until") <= F.lit(last_date))
    )
    rise = F.col("later.close") - F.col("close")
    daily = cases.groupBy("date", "horizon").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(rise > 0).alias("rising"),
        F.count_if(rise < 0).alias("falling"),
        F.sum(rise * 100 / F.col("close")).alias("change"),
    )
    total = F.sum("cases")
    return daily.join(market_direction(breadth(facts), threshold), "date").groupBy("ma", "direction", "horizon").agg(
        F.count(F.lit(1)).alias("sessions"),
        total.alias("cases"),
        (F.sum("rising") / total).alias("rising"),
        (F.sum("falling") / total).alias("falling"),
        (F.sum("change") / total).alias("mean_change"),
    )
