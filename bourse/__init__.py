"""bourse: daily market-price analytics on Spark DataFrames.

The package turns raw price-board captures (stored JSON responses and landed CSV
rows) into a clean per-symbol daily history, computes moving averages and percent
changes, and reports movers, market breadth and market direction.  Every
operator takes and returns DataFrames; nothing is collected to the driver.

Layout:

* ``functions`` - Column-level helpers (parsing, exact rounding, calendar).
* ``sources``   - readers and writers: landing rows, payloads, CSV, warehouse.
* ``operators`` - DataFrame-to-DataFrame steps: quotes, history, indicators,
  reports, feed quality, sketches, signals.
* ``plans``     - end-to-end jobs that read a folder of tables and return a
  result: daily runs, backfills, replays and reports.
* ``streaming`` - Structured Streaming jobs over landing rows and payloads.
"""

__version__ = "0.1.0"
