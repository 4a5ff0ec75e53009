"""Stored writes can be rerun: a second run leaves the same tables."""

from __future__ import annotations

import datetime as dt

from bourse.plans import history_jobs, indicator_jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_advance_history_rerun(spark, small, scratch):
    path = f"{scratch}/history"
    first = _rows(history_jobs.advance_history(spark, small, path=path))
    again = _rows(history_jobs.advance_history(spark, small, path=path))
    assert first == again


def test_backfill_rerun_replaces_only_its_range(spark, small, scratch):
    path = f"{scratch}/facts"
    full = _rows(indicator_jobs.backfill_facts(spark, small, path=path))
    indicator_jobs.backfill_facts(spark, small, "2026-12-01", "2026-12-31", path=path)
    assert _rows(spark.read.parquet(path).select(*indicator_jobs.FACT_COLUMNS)) == full


def test_daily_run_twice_and_weekend_routing(spark, small, scratch):
    work = f"{scratch}/daily"
    first = _rows(indicator_jobs.daily_run(spark, small, "2026-12-31", work=work))
    again = _rows(indicator_jobs.daily_run(spark, small, "2026-12-31", work=work))
    assert first == again and len(first) > 0
    assert spark.read.parquet(f"{work}/date_dim").count() == 1
    assert spark.read.parquet(f"{work}/data_fact").count() == len(first)
    assert indicator_jobs.daily_run(spark, small, "2026-12-27", work=f"{scratch}/weekend").count() == 0
