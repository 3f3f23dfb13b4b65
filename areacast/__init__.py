"""Incident analytics on Spark.

Takes city incident records from landed JSON feeds or tables, validates, types
and deduplicates them, loads them idempotently into an incident store with an
audit trail, aggregates them into daily counts and rates per community area,
derives calendar, lag and rolling features, tunes and evaluates a boosted-tree
regressor, and forecasts the coming days for every area in one job.

Sub-packages:

- ``functions``: column expressions (lenient parsing, calendar parts, rounding).
- ``sources``: reading and writing tables, landed batches, JSON responses, JDBC.
- ``operators``: ``DataFrame -> DataFrame`` building blocks (cleaning, windows,
  panel, features, forecast features, loading, evaluation, monitoring).
- ``plans``: whole jobs over a folder of tables (backfill, incremental runs,
  replays, training, forecasting, reports).
- ``streaming``: the same runs as Structured Streaming queries.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
