"""Column lists and schemas of the datasets the jobs exchange."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Daily history: one row per symbol and calendar day.
HISTORY_COLUMNS = ["symbol", "date", "close", "volume", "dayoff"]

# The change horizons, as (column, rows back).  Rows count, not calendar days.
CHANGE_HORIZONS = [
    ("price_change_in_day", 1),
    ("price_change_in_week", 7),
    ("price_change_in_month", 31),
    ("price_change_in_6month", 183),
    ("price_change_in_year", 365),
]

# The moving averages, as (column, trading rows before the current one).
AVERAGES = [("ma10", 10), ("ma20", 20), ("ma50", 50)]

# The twelve fact columns, in the warehouse's order.
FACT_COLUMNS = (
    ["symbol", "date", "close", "volume"]
    + [name for name, _ in AVERAGES]
    + [name for name, _ in CHANGE_HORIZONS]
)

FACT_TYPES = {
    "symbol": StringType(),
    "date": DateType(),
    "close": LongType(),
    "volume": LongType(),
}

# Landing rows as stored: every CSV field is text.
LANDING_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("symbol", StringType()),
        StructField("close", StringType()),
        StructField("volume", StringType()),
        StructField("date", StringType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)

PAYLOAD_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("stored_at", TimestampNTZType()),
        StructField("source", StringType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

# One price-board record.  Values are read as text so that JSON numbers and
# strings are both accepted and keep the digits exactly as written.
BOARD_RECORD = ArrayType(
    StructType(
        [
            StructField("sym", StringType()),
            StructField("lastPrice", StringType()),
            StructField("lot", StringType()),
        ]
    )
)

FLAG = BooleanType()
