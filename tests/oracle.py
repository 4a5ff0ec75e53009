"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["landed_quotes", "payloads", "price_history", "listings", "index_members", "holidays"]


def duckdb_rows(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, datetime.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    return v


def normal_rows(pdf: pd.DataFrame) -> list[tuple]:
    recs = pdf.astype(object).where(pd.notna(pdf), None).itertuples(index=False, name=None)
    rows = [tuple(_norm(x) for x in r) for r in recs]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, sf_dir: str, sql: str) -> None:
    got = df.toPandas()
    want = duckdb_rows(sf_dir, sql)
    assert list(got.columns) == list(want.columns)
    a, b = normal_rows(got), normal_rows(want)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in Spark: {sorted(sa - sb, key=str)[:3]}; "
            f"only in SQL: {sorted(sb - sa, key=str)[:3]}"
        )
