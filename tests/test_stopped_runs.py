"""A run that stopped at a bad moment costs no rows: the next one ends as if nothing had happened."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse.plans import history_jobs
from bourse.sources import stored
from bourse.sources.stored import merge_by_date, partitions_for, read_by_date, write_by_date


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_half_written_first_table_is_written_again(spark, small, scratch):
    whole = _rows(history_jobs.advance_history(spark, small, path=f"{scratch}/whole"))
    started = f"{scratch}/started"
    spark.createDataFrame([("AAA", 1, 1, "No", dt.date(2020, 1, 1))], stored.HISTORY_SCHEMA).write.partitionBy("date").parquet(f"{started}/.spark-staging-x")
    assert _rows(history_jobs.advance_history(spark, small, path=started)) == whole


def test_merge_stopped_while_it_replaces_partitions(spark, scratch, monkeypatch):
    path, day = f"{scratch}/t", dt.date(2026, 1, 5)
    table = lambda rows: spark.createDataFrame(rows, "symbol string, close long, date date")
    write_by_date(table([("AAA", 1, day), ("BBB", 2, day), ("AAA", 3, dt.date(2026, 1, 6))]), path)
    merged = read_by_date(spark, path).where(F.col("date") == day).unionByName(table([("CCC", 9, day)]))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(stored, "write_by_date", stop)
        with pytest.raises(RuntimeError):
            merge_by_date(merged, path)
    # What is left when the old partition is gone and the new one not yet there.
    write_by_date(table([("lost", 0, day)]), path)
    assert {r.symbol for r in partitions_for(spark, path, table([("x", 0, day)])).collect()} == {"AAA", "BBB", "CCC"}
    assert read_by_date(spark, path).count() == 4


def test_partitions_for_thousands_of_dates(spark, scratch):
    path, first = f"{scratch}/t", dt.date(2000, 1, 1)
    write_by_date(spark.createDataFrame([("AAA", first), ("BBB", dt.date(1999, 1, 1))], "symbol string, date date"), path)
    many = spark.range(6000).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    assert [r.symbol for r in partitions_for(spark, path, many).collect()] == ["AAA"]
