"""Landing-feed jobs: typing, cleaning, selecting, auditing and summarising.

Each job takes the Spark session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import quality, quotes, sketches
from bourse.plans import inputs
from bourse.plans.inputs import CLEAN_QUOTES_CTE, FOLDER_DAY_SQL, whole_sql
from bourse.sources import landing
from bourse.sources.stored import finish_merge, merge_by_date, partitions_for, read_by_date, table_exists, write_by_date
from bourse.storage import new_work_dir


def read_landing_quotes(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every landing row typed and flagged valid or not; repeated headers dropped.

    Invalid rows are also set aside under ``{work}/quarantine``, with their path, line number and first reason.
    """
    rejected = landing.quarantine_landing_rows(inputs.landing(spark, root)).where("reason <> 'header'")
    rejected.write.mode("overwrite").parquet(f"{work or new_work_dir(spark, 'landing')}/quarantine")
    return inputs.typed_landing(spark, root)


def clean_quotes(spark: SparkSession, root: str) -> DataFrame:
    """One quote per (symbol, date), the last fetch of the day winning."""
    return inputs.quotes(spark, root)


def session_candles(spark: SparkSession, root: str) -> DataFrame:
    """Open, high, low, close and volume of every symbol and session."""
    return quotes.session_candles(inputs.dealt_quotes(spark, root))


def volume_surges(spark: SparkSession, root: str, n: int = 20, factor: float = 3, market: str = "XSA") -> DataFrame:
    """The first moment of each session at which a symbol trades far more than usual by that time of day."""
    return quotes.volume_surges(inputs.dealt_quotes(spark, root), inputs.holidays(spark, root), market, n, factor)


def quote_versions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every version of each daily quote with the time during which it held, kept as a table at ``path``.

    A run takes in the rows landed since the latest one that the table knows.  They add versions and end
    lasting ones; only the dates they quote are read and rewritten, and ended versions stay as they are.
    """
    path = path or new_work_dir(spark, "versions")
    landed = inputs.dealt_quotes(spark, root)
    versions = quotes.quote_versions(landed)
    schema = versions.schema  # a table without rows has no file to read it from
    if table_exists(spark, path):
        finish_merge(spark, path)
        known = read_by_date(spark, path, schema).agg(F.max("latest.landed_at")).first()[0]
        arrived = landed.where(F.col("landed_at") > F.lit(known)) if known is not None else landed
        stored = partitions_for(spark, path, arrived, schema)
        lasting = F.col("known_to").isNull()
        changed = quotes.quote_versions(arrived, stored.where(lasting))
        merge_by_date(stored.where(~lasting).unionByName(changed), path)
    else:
        write_by_date(versions, path)
    return read_by_date(spark, path, schema).select("symbol", "date", "close", "volume", "known_from", "known_to")


def scan_dates(spark: SparkSession, root: str, start: str = "2026-11-02", end: str = "2026-11-08") -> DataFrame:
    """Landing rows of the landing days ``[start, end]``, chosen by folder path."""
    return landing.scan_dates(inputs.landing(spark, root), start, end)


def quarantine_landing_rows(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Landing rows that cannot become quotes, with the first reason, as stored under ``{work}/quarantine``."""
    path = f"{work or new_work_dir(spark, 'landing')}/quarantine"
    landing.quarantine_landing_rows(inputs.landing(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: volume, repeats, headers, invalid, late and unknown rows,
    and live listed symbols without a quote."""
    return quality.feed_quality(inputs.landing(spark, root), inputs.listings(spark, root))


def import_landing_folders(spark: SparkSession, path: str, start: str = "2026-10-01", end: str = "2026-12-31",
                           work: str | None = None) -> DataFrame:
    """Quotes from the landing CSV files in the ``{path}/Y/M/D`` folders of a range of days.

    Lines that cannot become quotes are stored under ``{work}/quarantine`` by their folder's day, with the
    first reason; importing a day again replaces them.
    """
    raw = landing.read_landing_folders(spark, path, start, end)
    rejected = landing.quarantine_landing_rows(raw).where("reason <> 'header'")
    write_by_date(rejected, f"{work or new_work_dir(spark, 'import')}/quarantine", "landed_on")
    return landing.valid_landing_quotes(raw).select("landed_on", "symbol", "close", "volume", "date")


def universe_filter(spark: SparkSession, root: str, index: str = "IXA") -> DataFrame:
    """Clean quotes of one index's members."""
    return quotes.universe_filter(inputs.quotes(spark, root), inputs.listings(spark, root), index)


def tag_dayoff(spark: SparkSession, root: str, market: str = "XSA") -> DataFrame:
    """Clean quotes marked as trading day or day off, with and without holidays."""
    return quotes.tag_dayoff(inputs.quotes(spark, root), inputs.holidays(spark, root), market)


def board_snapshot_asof(spark: SparkSession, root: str, at: str = "2026-11-05 11:00:00") -> DataFrame:
    """Each symbol's latest landed quote at or before ``at``."""
    return quotes.board_snapshot(inputs.valid_quotes(spark, root), at)


def approx_distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day, the approximate number of distinct symbols in valid rows."""
    return sketches.distinct_symbols_per_day(inputs.valid_quotes(spark, root))


def feed_heavy_hitters(spark: SparkSession, root: str, min_share: float = 0.05) -> DataFrame:
    """Symbols holding at least ``min_share`` of a landing day's valid rows."""
    return sketches.heavy_hitters(inputs.valid_quotes(spark, root), min_share)


# ---------------------------------------------------------------------------
# SQL statements of the same results, for tests against DuckDB.

READ_LANDING_QUOTES_SQL = f"""WITH {CLEAN_QUOTES_CTE}
SELECT path, line_no, symbol, close, volume, date, landed_at,
       coalesce(regexp_full_match(symbol, '[A-Z0-9]{{1,10}}'), false)
         AND close IS NOT NULL AND volume IS NOT NULL AND date IS NOT NULL AS valid
FROM typed
"""

CLEAN_QUOTES_SQL = f"WITH {CLEAN_QUOTES_CTE}\nSELECT * FROM clean"

SESSION_CANDLES_SQL = f"""WITH {CLEAN_QUOTES_CTE},
fetched AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date, hhmm ORDER BY landed_at DESC, line_no DESC, path DESC) AS rn
    FROM valid WHERE close > 0 AND isodow(date) <= 5) WHERE rn = 1
)
SELECT symbol, date, arg_min(close, hhmm) AS open, max(close) AS high, min(close) AS low,
       arg_max(close, hhmm) AS close, arg_max(volume, hhmm) AS volume, count(*) AS fetches
FROM fetched GROUP BY symbol, date
"""

VOLUME_SURGES_SQL = f"""WITH {CLEAN_QUOTES_CTE},
fetched AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date, hhmm ORDER BY landed_at DESC, line_no DESC, path DESC) AS rn
    FROM valid WHERE close > 0 AND isodow(date) <= 5) WHERE rn = 1
),
u AS (
  SELECT *, avg(volume) OVER w AS usual, count(*) OVER w AS sessions FROM fetched
  WHERE date NOT IN (SELECT holiday FROM holidays WHERE market = 'XSA')
  WINDOW w AS (PARTITION BY symbol, hhmm ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, date, lpad(CAST(hhmm AS VARCHAR), 4, '0') AS fetch_time, close, volume, usual, volume / usual AS ratio
FROM u WHERE sessions = 20 AND usual > 0 AND volume >= 3 * usual
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY hhmm) = 1
"""

# The quote at each moment at which a row of its key landed, looked up anew among all rows landed until then.
QUOTE_VERSIONS_SQL = f"""WITH {CLEAN_QUOTES_CTE},
v AS (SELECT DISTINCT symbol, date, close, volume, landed_at, coalesce(hhmm, -1) AS hhmm, line_no, path FROM valid),
moments AS (SELECT DISTINCT symbol, date, landed_at AS moment FROM v),
held AS (
  SELECT m.symbol, m.date, m.moment, arg_max({{'c': v.close, 'v': v.volume}}, (v.hhmm, v.landed_at, v.line_no, v.path)) AS q
  FROM moments m JOIN v ON v.symbol = m.symbol AND v.date = m.date AND v.landed_at <= m.moment GROUP BY ALL
),
turns AS (SELECT * FROM held QUALIFY q IS DISTINCT FROM lag(q) OVER (PARTITION BY symbol, date ORDER BY moment))
SELECT symbol, date, q.c AS close, q.v AS volume, moment AS known_from,
       lead(moment) OVER (PARTITION BY symbol, date ORDER BY moment) AS known_to
FROM turns
"""

SCAN_DATES_SQL = f"""
SELECT * FROM landed_quotes
WHERE {FOLDER_DAY_SQL} BETWEEN DATE '2026-11-02' AND DATE '2026-11-08'
"""

IMPORT_LANDING_FOLDERS_SQL = f"""WITH {CLEAN_QUOTES_CTE}
SELECT folder_day AS landed_on, symbol, close, volume, date FROM valid
WHERE folder_day BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'
"""

_REASON_SQL = f"""CASE
  WHEN coalesce(symbol = 'Symbol' AND close = 'Close' AND volume = 'Volume' AND date = 'Date', false) THEN 'header'
  WHEN NOT coalesce(regexp_full_match(upper(trim(symbol)), '[A-Z0-9]{{1,10}}'), false) THEN 'symbol'
  WHEN {whole_sql('close')} IS NULL THEN 'close'
  WHEN {whole_sql('volume')} IS NULL THEN 'volume'
  WHEN NOT coalesce(regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), false)
       OR TRY_CAST(date AS DATE) IS NULL THEN 'date'
END"""

QUARANTINE_LANDING_ROWS_SQL = f"""
SELECT * FROM (SELECT path, line_no, symbol, close, volume, date, landed_at, {_REASON_SQL} AS reason FROM landed_quotes)
WHERE reason IS NOT NULL
"""

FEED_QUALITY_SQL = f"""WITH {CLEAN_QUOTES_CTE},
raw AS (
  SELECT *, {FOLDER_DAY_SQL} AS day,
         coalesce(symbol = 'Symbol' AND close = 'Close' AND volume = 'Volume' AND date = 'Date', false) AS header
  FROM landed_quotes
),
flags AS (
  SELECT r.day, r.path, r.line_no, r.header, coalesce(t.valid_flag, false) AS valid, t.symbol, t.date
  FROM raw r LEFT JOIN (
    SELECT DISTINCT path, line_no, symbol, date,
           coalesce(regexp_full_match(symbol, '[A-Z0-9]{{1,10}}'), false)
             AND close IS NOT NULL AND volume IS NOT NULL AND date IS NOT NULL AS valid_flag
    FROM typed) t
  ON r.path = t.path AND r.line_no = t.line_no AND NOT r.header
  WHERE r.day IS NOT NULL
),
per_day AS (
  SELECT day, count(*) AS rows,
         count(*) FILTER (WHERE header) AS header_rows,
         count(*) FILTER (WHERE NOT header AND NOT valid) AS invalid_rows,
         count(*) - count(DISTINCT (path, line_no)) AS repeated_rows,
         count(*) FILTER (WHERE valid AND date < day) AS late_rows,
         count(*) FILTER (WHERE valid AND symbol NOT IN (SELECT symbol FROM listings)) AS unknown_rows
  FROM flags GROUP BY day
),
quoted AS (SELECT DISTINCT symbol, date FROM valid)
SELECT p.day, p.rows, p.header_rows, p.invalid_rows, p.repeated_rows, p.late_rows, p.unknown_rows,
       (SELECT count(*) FROM listings l
        WHERE l.listed_on <= p.day AND (l.delisted_on IS NULL OR l.delisted_on >= p.day)
          AND NOT EXISTS (SELECT 1 FROM quoted q WHERE q.symbol = l.symbol AND q.date = p.day)) AS missing_symbols
FROM per_day p
"""

UNIVERSE_FILTER_SQL = f"""WITH {CLEAN_QUOTES_CTE}
SELECT * FROM clean WHERE symbol IN (SELECT symbol FROM listings WHERE upper(trim(index_code)) = 'IXA')
"""

TAG_DAYOFF_SQL = f"""WITH {CLEAN_QUOTES_CTE}
SELECT symbol, date, dayoff,
       CASE WHEN dayoff = 'Yes' OR date IN (SELECT holiday FROM holidays WHERE market = 'XSA') THEN 'Yes' ELSE 'No' END
         AS dayoff_holidays
FROM clean
"""

BOARD_SNAPSHOT_ASOF_SQL = f"""WITH {CLEAN_QUOTES_CTE}
SELECT symbol, date, close, volume, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY landed_at DESC, line_no DESC, path DESC) AS rn
  FROM valid WHERE landed_at <= TIMESTAMP '2026-11-05 11:00:00') WHERE rn = 1
"""

# Exact distinct counts: the approximate answer must lie within 5% of them.
APPROX_DISTINCT_SYMBOLS_SQL = f"""WITH {CLEAN_QUOTES_CTE}
SELECT folder_day AS day, count(DISTINCT symbol) AS symbols FROM valid
WHERE folder_day IS NOT NULL GROUP BY folder_day
"""

FEED_HEAVY_HITTERS_SQL = f"""WITH {CLEAN_QUOTES_CTE},
c AS (SELECT folder_day AS day, symbol, count(*) AS rows FROM valid WHERE folder_day IS NOT NULL GROUP BY 1, 2),
t AS (SELECT day, sum(rows) AS total FROM c GROUP BY day)
SELECT c.day, c.symbol, c.rows FROM c JOIN t USING (day)
WHERE c.rows * 20 >= t.total
"""
