"""Reports over the facts: latest rows and sessions, movers, breadth, direction.

Rankings run within a date (and horizon), never over the whole table, so they
parallelise across dates; breadth is one conditional aggregation per date with
map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import color_of

# Horizons the movers report shows, as (label, fact column).  Six months is not
# reported.
MOVER_HORIZONS = [
    ("day", "price_change_in_day"),
    ("week", "price_change_in_week"),
    ("month", "price_change_in_month"),
    ("year", "price_change_in_year"),
]

BREADTH_AVERAGES = ["ma10", "ma20", "ma50"]


def latest_rows(facts: DataFrame, n: int = 30) -> DataFrame:
    """The newest ``n`` rows by date descending, then symbol ascending (a top-k)."""
    return facts.orderBy(F.col("date").desc(), F.col("symbol").asc()).limit(n)


def latest_dates(facts: DataFrame, k: int) -> DataFrame:
    """The ``k`` latest distinct dates; at most ``k`` rows."""
    return facts.select("date").distinct().orderBy(F.col("date").desc()).limit(k)


def latest_sessions(facts: DataFrame, k: int = 10) -> DataFrame:
    """Every row dated on one of the ``k`` latest sessions.

    The session list has at most ``k`` rows, so broadcasting it is safe.
    """
    return facts.join(F.broadcast(latest_dates(facts, k)), "date", "left_semi")


def unpivot_horizons(facts: DataFrame) -> DataFrame:
    """One row per (date, horizon, symbol) with that horizon's change."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(c).alias("change")) for h, c in MOVER_HORIZONS])
    )
    return facts.select("date", "symbol", stacked.alias("h")).select(
        "date", F.col("h.horizon").alias("horizon"), "symbol", F.col("h.change").alias("change")
    )


def rank_movers(changes: DataFrame) -> DataFrame:
    """0-based position by ascending change within (date, horizon), NULLs last,
    ties by symbol; coloured red below zero and green otherwise."""
    w = Window.partitionBy("date", "horizon").orderBy(F.col("change").asc_nulls_last(), F.col("symbol").asc())
    return changes.select(
        "date",
        "horizon",
        "symbol",
        "change",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        color_of("change").alias("color"),
    )


def movers_all_dates(facts: DataFrame) -> DataFrame:
    return rank_movers(unpivot_horizons(facts))


def movers(facts: DataFrame) -> DataFrame:
    """The latest session's symbols ranked and coloured for each horizon."""
    return movers_all_dates(latest_sessions(facts, 1))


def top_movers(ranked: DataFrame, k: int = 5) -> DataFrame:
    """Per (date, horizon): the ``k`` biggest fallers (side ``down``) and risers
    (side ``up``), ties to the smaller symbol.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per group before
    the shuffle (a window group limit), so a group never ships all its rows.
    """
    rows = ranked.where(F.col("change").isNotNull()).select("date", "horizon", "symbol", "change")
    down_w = Window.partitionBy("date", "horizon").orderBy(F.col("change").asc(), F.col("symbol").asc())
    up_w = Window.partitionBy("date", "horizon").orderBy(F.col("change").desc(), F.col("symbol").asc())
    down = rows.withColumn("rank", F.row_number().over(down_w)).where(F.col("rank") <= k)
    up = rows.withColumn("rank", F.row_number().over(up_w)).where(F.col("rank") <= k)
    cols = ["date", "horizon", "side", F.col("rank").cast("int").alias("rank"), "symbol", "change"]
    return down.withColumn("side", F.lit("down")).select(*cols).unionByName(
        up.withColumn("side", F.lit("up")).select(*cols)
    )


def breadth(facts: DataFrame, by: list[str] | None = None, averages: list[str] = BREADTH_AVERAGES) -> DataFrame:
    """Per date (and ``by`` groups) and average: rows closing at or above it
    (``greater``, a tie counts as above) and minus the rows closing below it
    (``lesser``).  Every (date, ma) of a group with rows gets a row; counts are
    0 when nothing qualifies.
    """
    by = list(by or [])
    aggs = []
    for ma in averages:
        aggs.append(F.count_if(F.col("close") >= F.col(ma)).alias(f"{ma}_ge"))
        aggs.append(F.count_if(F.col("close") < F.col(ma)).alias(f"{ma}_lt"))
    counts = facts.groupBy("date", *by).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(ma).alias("ma"),
                    F.col(f"{ma}_ge").cast("bigint").alias("greater"),
                    (-F.col(f"{ma}_lt")).cast("bigint").alias("lesser"),
                )
                for ma in averages
            ]
        )
    )
    return counts.select("date", *by, stacked.alias("b")).select(
        "date", *by, F.col("b.ma").alias("ma"), F.col("b.greater").alias("greater"), F.col("b.lesser").alias("lesser")
    )


def market_breadth(facts: DataFrame, sessions: int = 10) -> DataFrame:
    """Breadth on each of the latest ``sessions`` dates.

    The facts are reduced to three rows a date before the dates are ranked, so
    they are computed once and the ranking sees only the calendar.
    """
    newest = Window.orderBy(F.desc("date"))
    return breadth(facts).withColumn("_session", F.dense_rank().over(newest)).where(F.col("_session") <= sessions).drop("_session")


def breadth_left_join_shape(breadth_rows: DataFrame) -> DataFrame:
    """Breadth as the original report's left join shaped it: a (date, ma) row
    only when something is below the average, and ``greater`` NULL (not 0) when
    nothing is at or above it."""
    return breadth_rows.where(F.col("lesser") < 0).select(
        "date", "ma", F.when(F.col("greater") > 0, F.col("greater")).alias("greater"), "lesser"
    )


def market_direction(breadth_rows: DataFrame, threshold: float | Column = 0.75) -> DataFrame:
    """``up`` when at least ``threshold`` of the rows close at or above the
    average, ``down`` when at least ``threshold`` close below it, else ``neutral``."""
    total = F.col("greater") - F.col("lesser")
    share_above = F.try_divide(F.col("greater").cast("double"), total.cast("double"))
    share_below = F.try_divide((-F.col("lesser")).cast("double"), total.cast("double"))
    direction = (
        F.when(share_above >= threshold, F.lit("up"))
        .when(share_below >= threshold, F.lit("down"))
        .otherwise(F.lit("neutral"))
    )
    keys = [c for c in breadth_rows.columns if c not in ("greater", "lesser")]
    return breadth_rows.select(*keys, share_above.alias("share_above"), direction.alias("direction"))


def trend_turns(direction_rows: DataFrame) -> DataFrame:
    """Sessions whose direction for an average differs from the previous session's.

    One window per average over its dates: the partition holds one row per
    session, bounded by the calendar, not by the number of symbols.
    """
    w = Window.partitionBy("ma").orderBy("date")
    prev = F.lag("direction").over(w)
    return (
        direction_rows.select("date", "ma", prev.alias("previous"), "direction", "share_above")
        .where(F.col("previous").isNotNull() & (F.col("previous") != F.col("direction")))
    )
