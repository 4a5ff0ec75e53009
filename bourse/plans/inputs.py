"""Shared inputs of the jobs: the given tables and what Spark derives from them.

``root`` is a folder holding ``<table>.parquet`` files: ``landed_quotes``,
``payloads``, ``price_history``, ``listings``, ``index_members`` and ``holidays``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.operators.history import build_series
from bourse.operators.indicators import facts
from bourse.operators.quotes import clean_quotes
from bourse.schemas import AVERAGES, CHANGE_HORIZONS
from bourse.sources.landing import read_landing_quotes, valid_landing_quotes
from bourse.storage import read_table, table_parts

# Last day of the landing period: the series "as of" this day holds every row.
SERIES_END = "2026-12-31"

# Rows of the landing table and of the history that one task takes.
LANDING_PART, HISTORY_PART = 400_000, 250_000


def landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_quotes")


def typed_landing(spark: SparkSession, root: str) -> DataFrame:
    return read_landing_quotes(landing(spark, root))


def valid_quotes(spark: SparkSession, root: str) -> DataFrame:
    return valid_landing_quotes(landing(spark, root))


def dealt_quotes(spark: SparkSession, root: str, landed: DataFrame | None = None) -> DataFrame:
    """The valid landing rows, or those among ``landed``, dealt by symbol and date for steps that group or order them by
    these.  Grouping them where they are read would sort all rows of a file in one task."""
    landed = landing(spark, root) if landed is None else landed
    parts = table_parts(spark, root, "landed_quotes", LANDING_PART)
    return valid_landing_quotes(landed).repartition(parts, "symbol", "date")


def quotes(spark: SparkSession, root: str) -> DataFrame:
    return clean_quotes(dealt_quotes(spark, root))


def raw_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_history")


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def index_members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_members")


def holidays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "holidays")


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payloads")


def series_parts(spark: SparkSession, root: str) -> int:
    """Into how many parts the symbols of the series are dealt."""
    return table_parts(spark, root, "price_history", HISTORY_PART)


def series(spark: SparkSession, root: str, as_of: str | None = SERIES_END) -> DataFrame:
    """Repaired history plus clean quotes through ``as_of``."""
    return build_series(raw_history(spark, root), quotes(spark, root), as_of, series_parts(spark, root))


def backfill(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Facts of every trading row of the whole series in ``[start, end]``."""
    return facts(series(spark, root), start, end)


# ---------------------------------------------------------------------------
# The same inputs stated in DuckDB SQL over views named like the tables.  Each
# query's SQL test starts from these common table expressions.


def ratio_sql(a: str, b: str) -> str:
    """``a / b`` rounded half away from zero to 2 decimals from exact integers."""
    return (
        f"(CASE WHEN ({b}) = 0 THEN NULL ELSE CAST(CASE WHEN (({a}) < 0) <> (({b}) < 0) THEN -1 ELSE 1 END"
        f" * ((200 * abs({a}) + abs({b})) // (2 * abs({b}))) AS DOUBLE) / 100 END)"
    )


def whole_sql(x: str) -> str:
    d = f"TRY_CAST(trim({x}) AS DECIMAL(38,10))"
    return f"(CASE WHEN {d} >= 0 AND {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def dayoff_sql(d: str) -> str:
    return f"(CASE WHEN isodow({d}) >= 6 THEN 'Yes' ELSE 'No' END)"


FOLDER_DAY_SQL = (
    "TRY_CAST(regexp_extract(path, '^new_data/([0-9]{1,4})/([0-9]{1,2})/([0-9]{1,2})/', 1) || '-' ||"
    " lpad(regexp_extract(path, '^new_data/([0-9]{1,4})/([0-9]{1,2})/([0-9]{1,2})/', 2), 2, '0') || '-' ||"
    " lpad(regexp_extract(path, '^new_data/([0-9]{1,4})/([0-9]{1,2})/([0-9]{1,2})/', 3), 2, '0') AS DATE)"
)

# Typed landing rows without repeated headers (``typed``), their valid rows
# (``valid``) and the clean quotes (``clean``).
CLEAN_QUOTES_CTE = f"""
typed AS (
  SELECT path, line_no, upper(trim(symbol)) AS symbol,
         {whole_sql('close')} AS close, {whole_sql('volume')} AS volume,
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END AS date,
         landed_at,
         {FOLDER_DAY_SQL} AS folder_day,
         CAST(NULLIF(regexp_extract(path, '_([0-9]{{4}})[.]csv$', 1), '') AS INTEGER) AS hhmm
  FROM landed_quotes
  WHERE NOT coalesce(symbol = 'Symbol' AND close = 'Close' AND volume = 'Volume' AND date = 'Date', false)
),
valid AS (
  SELECT * FROM typed
  WHERE coalesce(regexp_full_match(symbol, '[A-Z0-9]{{1,10}}'), false)
    AND close IS NOT NULL AND volume IS NOT NULL AND date IS NOT NULL
),
clean AS (
  SELECT symbol, date, close, volume, {dayoff_sql('date')} AS dayoff FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date
              ORDER BY hhmm DESC NULLS LAST, landed_at DESC, line_no DESC, path DESC) AS rn
    FROM valid) WHERE rn = 1
)"""

CLEAN_HISTORY_CTE = f"""
clean_hist AS (
  SELECT symbol, date, close, volume, {dayoff_sql('date')} AS dayoff FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY close DESC, volume DESC NULLS LAST) AS rn
    FROM price_history WHERE date IS NOT NULL AND close IS NOT NULL) WHERE rn = 1
)"""


def series_cte(as_of: str = SERIES_END) -> str:
    """``series``: clean history and clean quotes through ``as_of``, the quote winning."""
    return f"""{CLEAN_QUOTES_CTE},{CLEAN_HISTORY_CTE},
series AS (
  SELECT symbol, date, close, volume, dayoff FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY src DESC) AS rn FROM (
      SELECT symbol, date, close, volume, dayoff, 0 AS src FROM clean_hist WHERE date <= DATE '{as_of}'
      UNION ALL
      SELECT symbol, date, close, volume, dayoff, 1 AS src FROM clean WHERE date <= DATE '{as_of}'))
  WHERE rn = 1
)"""


CHANGE_OFFSETS_SQL = CHANGE_HORIZONS
AVERAGE_SPANS_SQL = AVERAGES


def facts_cte(source: str = "series", name: str = "facts", dayoff: str = "dayoff") -> str:
    """``<name>``: the twelve fact columns of every trading row of ``source``."""
    changes = ",\n         ".join(
        f"{ratio_sql(f'100 * (close - coalesce(lag(close, {n}) OVER w, first_value(close) OVER wf))', f'coalesce(lag(close, {n}) OVER w, first_value(close) OVER wf)')} AS {c}"
        for c, n in CHANGE_OFFSETS_SQL
    )
    averages = ",\n         ".join(
        f"{ratio_sql(f'sum(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)', f'count(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)')} AS {c}"
        for c, n in AVERAGE_SPANS_SQL
    )
    cols = ", ".join(c for c, _ in CHANGE_OFFSETS_SQL)
    return f"""
{name}_chg AS (
  SELECT symbol, date, close, volume, {dayoff} AS dayoff_flag,
         {changes}
  FROM {source}
  WINDOW w AS (PARTITION BY symbol ORDER BY date),
         wf AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
{name} AS (
  SELECT symbol, date, close, volume,
         {averages},
         {cols}
  FROM {name}_chg WHERE dayoff_flag = 'No'
)"""


SERIES_SQL = f"WITH {series_cte()}\nSELECT * FROM series"
BACKFILL_FACTS_SQL = f"WITH {series_cte()},{facts_cte()}\nSELECT * FROM facts"
