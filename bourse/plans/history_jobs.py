"""History jobs: repair, advance, snapshot, calendar filling and gap reports.

Each job takes the Spark session and the folder holding the input tables.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import history as H
from bourse.plans import inputs
from bourse.plans.inputs import CLEAN_HISTORY_CTE, SERIES_END, series_cte
from bourse.schemas import HISTORY_COLUMNS
from bourse.sources.stored import HISTORY_SCHEMA, merge_by_date, partitions_for, read_history, table_exists, write_by_date
from bourse.storage import new_work_dir


def clean_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history repaired: one row per (symbol, date), weekend days off."""
    return H.clean_history(inputs.raw_history(spark, root))


def history_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the stored history held by several rows and whether their closes disagree."""
    return H.history_duplicates(inputs.raw_history(spark, root))


def store_history(spark: SparkSession, path: str, new_quotes: DataFrame | None = None,
                  initial: DataFrame | None = None, as_of: str | None = None) -> DataFrame:
    """Advance the history table at ``path`` with ``new_quotes`` and return it.

    When the table does not exist yet it is first created from ``initial``, a
    repaired history.  Then the quotes that differ from the stored rows are
    merged in (the quote wins), whatever their dates, so a run after skipped
    days or late files catches up.  Only the dates of these quotes are replaced.
    Running it again with the same quotes, or after a stop midway, gives the same
    table.
    """
    if not table_exists(spark, path):
        if initial is None:
            raise ValueError(f"no history table at {path} and no initial history given")
        write_by_date(initial, path)
    if new_quotes is not None:
        q = new_quotes
        if as_of is not None:
            q = q.where(F.col("date") <= F.lit(as_of).cast("date"))
        q = q.select("symbol", "date", "close", "volume").persist()
        held = partitions_for(spark, path, q, HISTORY_SCHEMA)
        same = [q[c].eqNullSafe(held[c]) for c in ("symbol", "date", "close", "volume")]
        new = q.join(held, same, "left_anti").persist()
        current = partitions_for(spark, path, new, HISTORY_SCHEMA).select(*HISTORY_COLUMNS)
        merge_by_date(H.build_series(current, new), path)
        new.unpersist()
        q.unpersist()
    return read_history(spark, path, as_of)


def advance_history(spark: SparkSession, root: str, as_of: str = SERIES_END, path: str | None = None) -> DataFrame:
    """Append the clean quotes to the repaired history and store it by date.

    Returns the stored table as of ``as_of``: the series every indicator reads.
    """
    path = path or new_work_dir(spark, "history")
    initial = H.clean_history(inputs.raw_history(spark, root))
    return store_history(spark, path, inputs.quotes(spark, root), initial, as_of)


def is_weekend(day: str) -> bool:
    return datetime.date.fromisoformat(day).weekday() >= 5


def weekend_history_job(spark: SparkSession, root: str, day: str = "2026-11-07", path: str | None = None) -> DataFrame:
    """The weekend run for ``day``: advance the history with the quotes up to
    that day; no facts and no calendar row.  Returns the history after the run.

    A new table starts as the history of the day before (the repaired
    snapshot plus every quote dated before ``day``).
    """
    if not is_weekend(day):
        raise ValueError(f"{day} is not a Saturday or Sunday")
    path = path or new_work_dir(spark, "history")
    before = (datetime.date.fromisoformat(day) - datetime.timedelta(days=1)).isoformat()
    initial = inputs.series(spark, root, before)
    return store_history(spark, path, inputs.quotes(spark, root), initial, as_of=day)


def fill_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day between each symbol's first and last row, gaps carried forward."""
    return H.fill_calendar(inputs.series(spark, root))


def history_snapshot(spark: SparkSession, root: str, as_of: str = "2026-10-15") -> DataFrame:
    """The series as it stood at the end of ``as_of``."""
    return inputs.series(spark, root, as_of)


def history_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Each run of missing calendar days inside a symbol's history."""
    return H.history_gaps(inputs.series(spark, root))


# ---------------------------------------------------------------------------
# SQL statements of the same results, for tests against DuckDB.

CLEAN_HISTORY_SQL = f"WITH {CLEAN_HISTORY_CTE.strip()}\nSELECT * FROM clean_hist"

HISTORY_DUPLICATES_SQL = """
SELECT symbol, date, count(*) AS copies, count(DISTINCT close) AS distinct_closes,
       count(DISTINCT close) > 1 AS conflicting
FROM price_history WHERE date IS NOT NULL
GROUP BY symbol, date HAVING count(*) > 1
"""

ADVANCE_HISTORY_SQL = f"WITH {series_cte()}\nSELECT * FROM series"

HISTORY_SNAPSHOT_SQL = f"WITH {series_cte('2026-10-15')}\nSELECT * FROM series"

WEEKEND_HISTORY_JOB_SQL = f"WITH {series_cte('2026-11-07')}\nSELECT * FROM series"

FILL_CALENDAR_SQL = f"""WITH {series_cte()},
spans AS (
  SELECT *, coalesce(lead(date) OVER (PARTITION BY symbol ORDER BY date) - 1, date) AS until FROM series
)
SELECT symbol, CAST(d AS DATE) AS date, close, volume,
       CASE WHEN CAST(d AS DATE) = date THEN dayoff ELSE 'Yes' END AS dayoff,
       CAST(d AS DATE) <> date AS filled
FROM spans, LATERAL unnest(generate_series(CAST(date AS TIMESTAMP), CAST(until AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
"""

HISTORY_GAP_REPORT_SQL = f"""WITH {series_cte()},
g AS (
  SELECT symbol, date + 1 AS gap_start, lead(date) OVER (PARTITION BY symbol ORDER BY date) - 1 AS gap_end
  FROM series
)
SELECT symbol, gap_start, gap_end, CAST(gap_end - gap_start + 1 AS BIGINT) AS days,
       (SELECT count(*) FROM generate_series(CAST(gap_start AS TIMESTAMP), CAST(gap_end AS TIMESTAMP), INTERVAL 1 DAY) t(d)
        WHERE isodow(d) <= 5) AS weekdays
FROM g WHERE gap_end >= gap_start
"""
