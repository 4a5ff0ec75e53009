"""Trading signals built on the indicators: RSI and a next-session direction model.

RSI uses Cutler's form: the mean gain and mean loss over the last ``n`` close
changes of trading rows, ``RSI = 100 - 100 / (1 + mean gain / mean loss)``.
Being a plain trailing window, it runs in the same per-symbol window plan as
the other indicators.

The direction model is a logistic regression (Spark ML) from the indicators
to whether the next trading row closes higher.  Training and scoring are
distributed; rows before ``cutoff`` train it and the later rows are scored,
so every score is out of sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rsi(series: DataFrame, n: int = 14) -> DataFrame:
    """``rsi`` per trading row: NULL until ``n`` changes exist, 100 when the
    window has gains and no loss, 50 when it has neither."""
    trading = series.where(F.col("dayoff") == "No")
    w = Window.partitionBy("symbol").orderBy("date")
    diff = F.col("close") - F.lag("close").over(w)
    frame = w.rowsBetween(-(n - 1), Window.currentRow)
    step = trading.select("symbol", "date", "close", diff.alias("diff"))
    gains = step.select(
        "symbol",
        "date",
        "close",
        F.avg(F.greatest(F.col("diff"), F.lit(0))).over(frame).alias("gain"),
        F.avg(F.greatest(-F.col("diff"), F.lit(0))).over(frame).alias("loss"),
        F.count("diff").over(frame).alias("changes"),
    )
    value = (
        F.when(F.col("changes") < n, F.lit(None).cast("double"))
        .when((F.col("loss") == 0) & (F.col("gain") == 0), F.lit(50.0))
        .when(F.col("loss") == 0, F.lit(100.0))
        .otherwise(100.0 - 100.0 / (1.0 + F.col("gain") / F.col("loss")))
    )
    return gains.select("symbol", "date", "close", F.round(value, 2).alias("rsi"))


FEATURES = ["gap_ma10", "gap_ma20", "gap_ma50", "change_day", "change_week", "change_month", "rsi"]


def direction_features(facts: DataFrame, rsi_rows: DataFrame) -> DataFrame:
    """Indicator features per fact row and the label: does the next trading
    row of the symbol close higher?  The last row of each symbol has no label."""
    w = Window.partitionBy("symbol").orderBy("date")
    nxt = F.lead("close").over(w)
    f = facts.join(rsi_rows.select("symbol", "date", "rsi"), ["symbol", "date"], "left")
    return f.select(
        "symbol",
        "date",
        (F.try_divide("close", "ma10") - 1).alias("gap_ma10"),
        (F.try_divide("close", "ma20") - 1).alias("gap_ma20"),
        (F.try_divide("close", "ma50") - 1).alias("gap_ma50"),
        F.col("price_change_in_day").alias("change_day"),
        F.col("price_change_in_week").alias("change_week"),
        F.col("price_change_in_month").alias("change_month"),
        (F.col("rsi") / 100).alias("rsi"),
        F.when(nxt.isNotNull(), (nxt > F.col("close")).cast("double")).alias("label"),
    ).na.fill(0.0, subset=FEATURES)


def direction_forecast(features: DataFrame, cutoff: str, max_iter: int = 50) -> DataFrame:
    """Train on labelled rows dated before ``cutoff``; score the rows from it on.

    Output: symbol, date, prob_up, predicted_up and, where known, actual_up.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    cut = F.lit(cutoff).cast("date")
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep").transform(features)
    train = assembled.where((F.col("date") < cut) & F.col("label").isNotNull())
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(train)
    model = LogisticRegression(maxIter=max_iter, regParam=0.01, labelCol="label").fit(scaler.transform(train))
    scored = model.transform(scaler.transform(assembled.where(F.col("date") >= cut)))
    return scored.select(
        "symbol",
        "date",
        F.round(vector_to_array("probability")[1], 4).alias("prob_up"),
        (F.col("prediction") == 1.0).alias("predicted_up"),
        (F.col("label") == 1.0).alias("actual_up"),
    )
