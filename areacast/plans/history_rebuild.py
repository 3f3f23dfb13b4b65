"""Rebuild the outcome of a whole run history in one pass.

Running the backfill and every daily run one after another costs a handful
of small jobs per run; over years of daily batches that is thousands of
sequential jobs. When the landed batches are all available (a rebuild after
a logic change, or the first load of a new deployment), the same tables
follow from one distributed plan:

- every run's window and cleaning are computed for all runs at once (the
  windows' newest rows found by counting per batch, the cleaning with the grouped first-delivery rule per batch);
- a run key orders the runs (the backfill first, then daily batches by
  name), and "first write wins" becomes a grouped minimum by run key: per id
  for the store, per (day, area) for the daily table;
- the audit rows of every run and stage are computed from the same plan.

The result equals the sequential replay's, row for row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areacast.functions.parsing import parse_timestamp
from areacast.operators.cleaning import coerce_types, drop_incomplete, drop_location, first_delivered
from areacast.operators.extract import (
    BACKFILL_DAYS, INCREMENTAL_HOURS, RUN_HOUR, backfill_window, newest_rows)
from areacast.operators.loading import absent_rows, first_run_counts, first_run_rows, touched_days
from areacast.operators.panel import daily_counts
from areacast.plans.audit import AuditLog
from areacast.plans.jobs import BACKFILL_AS_OF, BACKFILL_BATCH
from areacast.plans.lake import Lake
from areacast.schemas import AREA, INCIDENT_SCHEMA
from areacast.session import stored

BACKFILL_KEY = "0"


def daily_windows(feed: DataFrame, hours: int = INCREMENTAL_HOURS,
                  limit: int | None = None, run_hour: int = RUN_HOUR) -> DataFrame:
    """Every daily batch's extract at once: rows dated in the 24 hours before
    06:00 of the batch's day, the newest ``limit`` per batch."""
    daily = feed.where(F.col("batch").rlike(r"^\d{8}$"))
    run = (F.to_date("batch", "yyyyMMdd").cast("timestamp_ntz")
           + F.make_dt_interval(F.lit(0), F.lit(run_hour)))
    ts = parse_timestamp(F.col("date").cast("string"))
    picked = daily.withColumn("_ts", ts).where(
        (F.col("_ts") >= run - F.make_dt_interval(F.lit(0), F.lit(hours))) & (F.col("_ts") < run))
    return newest_rows(picked, "_ts", limit).drop("_ts")


def clean_per_batch(bronze: DataFrame) -> DataFrame:
    """Cleaned rows of several batches at once, keeping ``batch``."""
    typed = drop_location(coerce_types(bronze))
    firsts = first_delivered(typed, group_cols=("batch",))
    return drop_incomplete(firsts).select(
        "batch", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in INCIDENT_SCHEMA.fields])


def run_rows(feed: DataFrame, include_backfill: bool = True,
             as_of: datetime = BACKFILL_AS_OF, backfill_limit: int | None = None,
             limit: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(extracted rows, cleaned rows) of every run, each with its ``run_key``."""
    windows = daily_windows(feed, limit=limit)
    if include_backfill:
        initial = backfill_window(feed.where(F.col("batch") == BACKFILL_BATCH), as_of,
                                  BACKFILL_DAYS, backfill_limit)
        windows = initial.unionByName(windows)
    key = F.when(F.col("batch") == BACKFILL_BATCH, F.lit(BACKFILL_KEY)).otherwise(F.col("batch"))
    extracted = windows.withColumn("run_key", key)
    cleaned = clean_per_batch(windows).withColumn("run_key", key)
    return extracted, cleaned


def _audit_rows(extracted: DataFrame, cleaned: DataFrame) -> list[tuple]:
    ext = extracted.groupBy("batch").agg(F.count(F.lit(1)).alias("n_extracted"))
    cln = cleaned.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_clean"),
        F.count_distinct(F.col("date").cast("date"), F.col(AREA)).alias("n_keys"))
    # One row per run: as many as there are batches, not incidents.
    rows = ext.join(cln, "batch", "left").orderBy(
        F.when(F.col("batch") == BACKFILL_BATCH, F.lit(BACKFILL_KEY)).otherwise(F.col("batch"))
    ).collect()
    out = []
    for r in rows:
        n_clean, n_keys = r["n_clean"] or 0, r["n_keys"] or 0
        extract = "extract_initial" if r["batch"] == BACKFILL_BATCH else "extract_incremental"
        out += [(extract, r["n_extracted"], 0), ("transform", n_clean, n_clean),
                ("load_raw_crimes", n_clean, n_clean), ("load_daily_crimes", n_clean, n_keys)]
    return out


def rebuild_history(spark: SparkSession, lake: Lake, feed: DataFrame, daily_mode: str = "insert",
                    include_backfill: bool = True, backfill_limit: int | None = None,
                    limit: int | None = None) -> None:
    """Apply the backfill and every daily run to the lake in one pass.

    The store must hold its starting rows; in ``insert`` mode the daily
    table's existing keys are kept and new keys get their first run's count,
    in ``recompute`` mode every touched day is rebuilt from the final store.
    """
    extracted, cleaned = run_rows(feed, include_backfill, backfill_limit=backfill_limit, limit=limit)
    cleaned = stored(cleaned, "cleaned")
    lake.append_store(first_run_rows(absent_rows(cleaned, lake.read_store(spark), ["id"])))
    if daily_mode == "insert":
        lake.append_daily(absent_rows(first_run_counts(cleaned), lake.read_daily(spark),
                                      ["date", AREA]))
    else:
        days = [r[0] for r in touched_days(cleaned).collect()]  # bounded by the calendar
        if days:
            months = sorted({d.strftime("%Y-%m") for d in days})
            final = lake.read_store_months(spark, months)
            recount = daily_counts(final.where(F.col("date").cast("date").isin(days)))
            lake.replace_daily_days(spark, recount, days)
    audit = AuditLog(spark, lake.audit, buffered=True)
    for process, fetched, loaded in _audit_rows(extracted, cleaned):
        audit.record(process, "success", fetched, loaded)
    audit.flush()
