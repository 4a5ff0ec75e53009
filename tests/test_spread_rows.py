"""Rows are dealt by key before they are reduced, so that no task holds the keys of all rows it reads."""

from __future__ import annotations

import datetime as dt

from bourse.operators.history import history_duplicates
from bourse.plans import inputs
from bourse.schemas import LANDING_SCHEMA
from bourse.sources.landing import valid_landing_quotes
from bourse.sources.stored import write_by_date, write_parallelism
from bourse.storage import files_like, table_parts


def _dealt_before_grouping(df, capsys) -> bool:
    df.explain()
    plan = capsys.readouterr().out  # the last step comes first
    return plan.rindex("Aggregate") < plan.rindex("Exchange hashpartitioning(symbol")


def test_history_duplicates(spark, capsys):
    rows = spark.createDataFrame([("AAA", "2026-01-05", 1)] * 2, "symbol string, date string, close long")
    found = history_duplicates(rows)
    assert _dealt_before_grouping(found, capsys)
    assert [tuple(r) for r in found.collect()] == [("AAA", "2026-01-05", 2, 1, False)]


def test_landing_rows(spark, scratch, capsys):
    path, at = "new_data/2026/9/1/board00000_20260901_1500.csv", dt.datetime(2026, 9, 1, 15, 1)
    rows = [(path, 2, "AAA", "1100", "9", "2026-09-01", at)]
    spark.createDataFrame(rows, LANDING_SCHEMA).write.parquet(f"{scratch}/landed_quotes.parquet")
    found = inputs.quotes(spark, scratch)
    assert _dealt_before_grouping(found, capsys)
    assert [r.close for r in found.collect()] == [1100]


def test_one_large_partition_is_written_by_all_tasks(spark, scratch):
    rows = spark.range(0, 100, 1, 4).selectExpr("id", "date'2026-09-01' AS day")
    write_by_date(rows, f"{scratch}/t", "day", dealt=False)
    assert len(files_like(spark, f"{scratch}/t/day=*/part-*")) == 4
    assert spark.read.parquet(f"{scratch}/t").count() == 100


def test_parts_follow_the_rows_of_a_table(spark, scratch):
    spark.range(1000).selectExpr("1 AS same").write.parquet(f"{scratch}/t.parquet")  # a few bytes a file
    assert table_parts(spark, scratch, "t", 10) == 101


def test_landing_texts_are_parsed_once(spark, capsys):
    path, at = "new_data/2026/9/1/board00000_20260901_1500.csv", dt.datetime(2026, 9, 1, 15, 1)
    rows = [(path, 2, " aaa", "1100.0", "9", "2026-09-01", at), (path, 3, "BBB", "N/A", "9", "2026-09-01", at), (path, 4, None, "1", "1", "2026-09-01", at)]
    found = valid_landing_quotes(spark.createDataFrame(rows, LANDING_SCHEMA))
    found.explain()
    assert not [line for line in capsys.readouterr().out.split("+- ") if line.startswith("Filter") and "decimal" in line]
    assert [(r.symbol, r.close, r.line_no) for r in found.collect()] == [("AAA", 1100, 2)]


def test_dates_are_written_by_as_many_tasks_as_a_shuffle_has(spark):
    assert write_parallelism(spark.range(1)) == max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
