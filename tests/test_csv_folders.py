"""CSV files in plain dated folders: written one a day, and read by each file's own header."""

from __future__ import annotations

import datetime as dt
import os
import pathlib

from bourse.plans.quote_jobs import import_landing_folders

D1, D2 = dt.date(2026, 1, 5), dt.date(2026, 11, 30)


def _put(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pathlib.Path(path).write_bytes(text.encode())


def test_landing_folders(spark, scratch):
    # Made-up landing files with odd quoting, column orders and line ends.
    _put(f"{scratch}/in/2026/10/1/a.csv", 'Symbol,Close,Volume,Date\r\n" aaa ",22400.0,5,2026-10-01\r\n"B,B",1,1,2026-10-01\r\nSymbol,Close,Volume,Date\r\nAAA,7,5,2026-10-01\r\n')
    _put(f"{scratch}/in/2026/10/1/b.csv", 'Date,Volume,Symbol,Close\n2026-09-30,3,"CC\n",4\n2026-10-01,3,"line\nbreak ""x""",4\n2026-10-01,3,CC,\n')
    _put(f"{scratch}/in/2026/10/3/a.csv", "close,date,symbol,volume,board\n1,2026-10-03,AAA,2,x\n")
    _put(f"{scratch}/in/2026/10/3/empty.csv", "Symbol,Close,Volume,Date\n")
    _put(f"{scratch}/in/2026/10/5/outside.csv", "Symbol,Close,Volume,Date\nAAA,1,1,2026-10-05\n")
    got = import_landing_folders(spark, f"{scratch}/in", "2026-10-01", "2026-10-04", work=f"{scratch}/w")
    assert got.columns == ["landed_on", "symbol", "close", "volume", "date"]
    d = lambda n: dt.date(2026, 10, n)
    assert sorted(map(tuple, got.collect())) == [
        (d(1), "AAA", 7, 5, d(1)),
        (d(1), "AAA", 22400, 5, d(1)),
        (d(1), "CC", 4, 3, dt.date(2026, 9, 30)),
        (d(3), "AAA", 1, 2, d(3)),
    ]
    aside = spark.read.parquet(f"{scratch}/w/quarantine").select("landed_on", "symbol", "reason")
    assert sorted(map(tuple, aside.collect())) == [(d(1), "B,B", "symbol"), (d(1), "CC", "close"), (d(1), 'line\nbreak "x"', "symbol")]
    assert not any("/10/5/" in f for f in got.inputFiles())
    assert import_landing_folders(spark, f"{scratch}/in", "2025-01-01", "2025-01-05").isEmpty()
