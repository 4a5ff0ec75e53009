"""Every query with a SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from bourse.plans import history_jobs as hj
from bourse.plans import indicator_jobs as ij
from tests.oracle import assert_same


def test_backfill_matches_sql(spark, small):
    assert_same(ij.backfill_facts(spark, small), small, ij.BACKFILL_FACTS_SQL)


def test_weekday_job_matches_sql(spark, small):
    assert_same(ij.weekday_indicator_job(spark, small), small, ij.WEEKDAY_INDICATOR_JOB_SQL)


def test_bounded_facts_match_sql(spark, small):
    assert_same(ij.bounded_daily_facts(spark, small), small, ij.WEEKDAY_INDICATOR_JOB_SQL)


def test_weekend_job_matches_sql(spark, small):
    assert_same(hj.weekend_history_job(spark, small), small, hj.WEEKEND_HISTORY_JOB_SQL)
