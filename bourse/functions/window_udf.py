"""User-defined indicators as pandas window functions.

Built-in indicators are native window expressions.  A user indicator that
needs arbitrary Python over a trailing frame can be a Series-to-scalar pandas
UDF evaluated over the same per-symbol window; Spark ships each frame to
Python in Arrow batches.  It is the slow path, kept for indicators the
built-in functions cannot express.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, Window
from pyspark.sql import functions as F


@F.pandas_udf("double")
def first_to_last_change(v: pd.Series) -> float:
    """Percent change from the frame's first value to its last, rounded half
    away from zero to two decimals from exact integers; NULL on a zero base."""
    first, last = int(v.iloc[0]), int(v.iloc[-1])
    if first == 0:
        return None
    a, b = 100 * (last - first), first
    q = (200 * abs(a) + abs(b)) // (2 * abs(b))
    return (-q if (a < 0) != (b < 0) else q) / 100


def trailing(udf, n: int, column: str = "close") -> Column:
    """Evaluate a Series-to-scalar pandas UDF over each row and up to ``n``
    rows before it in its symbol's date order."""
    w = Window.partitionBy("symbol").orderBy("date").rowsBetween(-n, Window.currentRow)
    return udf(F.col(column)).over(w)
