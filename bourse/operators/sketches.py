"""Approximate summaries: quantiles, distinct counts and heavy hitters.

All of them are mergeable aggregates that Spark computes partially on each
map task and combines after the shuffle, so their cost per group is the size
of a sketch, not the number of rows in the group.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions import folder_day


def change_quantiles(facts: DataFrame, column: str = "price_change_in_day", accuracy: int = 10000) -> DataFrame:
    """Per date, approximate 10th, 50th and 90th percentiles of ``column``.

    ``percentile_approx`` returns values that occur in the data; with the
    default accuracy its rank error is at most 1/10000 of the group size.
    """
    q = F.percentile_approx(F.col(column), [0.1, 0.5, 0.9], accuracy)
    return (
        facts.where(F.col(column).isNotNull())
        .groupBy("date")
        .agg(q.alias("q"))
        .select("date", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def distinct_symbols_per_day(valid: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per landing folder day, the approximate number of distinct symbols.

    HyperLogLog sketches (lgK 12, relative error about 1.6%) are merged across
    tasks; for small sets the sketch keeps exact coupons, so counts under a
    few hundred are exact.
    """
    return (
        valid.withColumn("day", folder_day("path"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("symbol", lg_config_k)).cast("bigint").alias("symbols"))
    )


def heavy_hitters(valid: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Per landing folder day, the symbols holding at least ``min_share`` of
    that day's valid rows, with their row counts.

    Counting per (day, symbol) combines map-side, so a dominant symbol costs
    one partial count per task; the day totals are a second small aggregate.
    """
    share = Fraction(str(min_share))  # compared exactly, in integers
    rows = valid.withColumn("day", folder_day("path")).where(F.col("day").isNotNull())
    per_symbol = rows.groupBy("day", "symbol").agg(F.count(F.lit(1)).alias("rows"))
    totals = per_symbol.groupBy("day").agg(F.sum("rows").alias("total"))
    return (
        per_symbol.join(totals, "day")
        .where(F.col("rows") * F.lit(share.denominator) >= F.col("total") * F.lit(share.numerator))
        .select("day", "symbol", F.col("rows").cast("bigint").alias("rows"))
    )
