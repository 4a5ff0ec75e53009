"""Landing rows: CSV lines written by the crawler into ``new_data/Y/M/D/`` folders.

The raw table holds one row per CSV data line with every field as text
(``path, line_no, symbol, close, volume, date, landed_at``).  The functions
here type those rows, flag and quarantine the ones that cannot become quotes,
and select rows by their landing folder.  All of them are narrow projections
and filters: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions import folder_day, normalise_symbol, strict_date, valid_symbol, whole_number
from bourse.sources.csv_files import day_folders, records_by_header

HEADER = ("Symbol", "Close", "Volume", "Date")


def is_header(raw_symbol: Column, raw_close: Column, raw_volume: Column, raw_date: Column) -> Column:
    """A repeated CSV header line read back as a data row."""
    return F.coalesce(
        (raw_symbol == HEADER[0])
        & (raw_close == HEADER[1])
        & (raw_volume == HEADER[2])
        & (raw_date == HEADER[3]),
        F.lit(False),
    )


def header_flag(raw: DataFrame) -> Column:
    return is_header(raw["symbol"], raw["close"], raw["volume"], raw["date"])


def typed_rows(raw: DataFrame) -> DataFrame:
    """Every landing row typed, repeated header lines marked by ``header`` and never ``valid``."""
    others = [c for c in raw.columns if c not in ("symbol", "close", "volume", "date", "landed_at")]
    typed = raw.select(
        *others,
        normalise_symbol("symbol").alias("symbol"),
        whole_number("close").alias("close"),
        whole_number("volume").alias("volume"),
        strict_date("date").alias("date"),
        *(c for c in raw.columns if c == "landed_at"),
        header_flag(raw).alias("header"),
    )
    valid = (
        valid_symbol("symbol")
        & F.col("close").isNotNull()
        & F.col("volume").isNotNull()
        & F.col("date").isNotNull()
    )
    return typed.withColumn("valid", valid)


def read_landing_quotes(raw: DataFrame) -> DataFrame:
    """Type every landing row.

    Repeated header lines are dropped; every other row is kept, repeats
    included.  ``symbol`` is trimmed and upper-cased; ``close`` and ``volume``
    are whole numbers (``22400.0`` reads as 22400); ``date`` must be exactly
    ``yyyy-MM-dd``.  ``valid`` says whether the row can become a quote.
    Unknown tickers and zero closes are valid here.
    """
    return typed_rows(raw.where(~header_flag(raw))).drop("header")


def valid_landing_quotes(raw: DataFrame) -> DataFrame:
    """Typed landing rows that can become quotes.

    A filter on the typed columns would be moved before them and parse each text a second time, so the valid rows are
    taken out of arrays of at most one row.
    """
    typed = read_landing_quotes(raw)
    row = F.struct(*(c for c in typed.columns if c != "valid"))
    return typed.select(F.inline(F.when(F.col("valid"), F.array(row))))


def rejection_reason(raw: DataFrame) -> Column:
    """The first reason a raw landing row cannot become a quote, or NULL."""
    sym = normalise_symbol(raw["symbol"])
    return (
        F.when(header_flag(raw), F.lit("header"))
        .when(~valid_symbol(sym), F.lit("symbol"))
        .when(whole_number(raw["close"]).isNull(), F.lit("close"))
        .when(whole_number(raw["volume"]).isNull(), F.lit("volume"))
        .when(strict_date(raw["date"]).isNull(), F.lit("date"))
    )


def quarantine_landing_rows(raw: DataFrame) -> DataFrame:
    """Every raw row that cannot become a quote, text fields unchanged, with the
    first failing check as ``reason`` (header, symbol, close, volume, date)."""
    return (
        raw.withColumn("reason", rejection_reason(raw))
        .where(F.col("reason").isNotNull())
        .select(*raw.columns, "reason")
    )


def scan_dates(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Raw landing rows whose folder date (``new_data/Y/M/D/``) is in ``[start, end]``.

    The rows' own ``date`` is not consulted, so a late file is selected by the
    day it landed.  Paths without such a folder are never selected.
    """
    day = folder_day("path")
    return raw.where(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def read_landing_folders(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Raw landing rows of the CSV files in the folders ``{path}/Y/M/D`` of the days from ``start`` to ``end``.

    Only these folders are listed and read; a day without one is skipped.  Fields are bound by each file's own header.
    The rows have the columns of a landing table without line numbers and times, and ``landed_on``, the folder's day.
    """
    folders = day_folders(spark, path, start, end)
    fields = [h.lower() for h in HEADER]
    if not folders:
        return spark.createDataFrame([], "path string, symbol string, close string, volume string, date string, landed_on date")
    day = F.try_to_date(F.regexp_extract("file", "/([0-9]+/[0-9]+/[0-9]+)/[^/]*$", 1), "y/M/d")
    return records_by_header(spark, folders, fields).select(F.col("file").alias("path"), *fields, day.alias("landed_on"))
