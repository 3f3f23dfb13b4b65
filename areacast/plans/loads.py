"""Extract, load and replay queries: runs against a fresh lake.

Every function that writes takes its own fresh folder below the shared work
root (``spark.checkpoint.dir``), starts the store as a copy of the given
``raw_crimes`` table, runs the jobs and returns the resulting table read back
from storage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areacast.operators import cleaning, loading, monitoring, panel
from areacast.operators.extract import (
    BACKFILL_DAYS, backfill_window, incremental_window,
    run_time_of_batch)
from areacast.plans.audit import AuditLog, audit_summary, run_stage
from areacast.plans.jobs import (
    BACKFILL_AS_OF, BACKFILL_BATCH, backfill_run, extract_stage, incremental_run,
    load_daily_stage, load_incidents_stage, replay_history, transform_stage)
from areacast.plans import sql_parts as sql
from areacast.plans.history_rebuild import rebuild_history
from areacast.plans.lake import Lake
from areacast.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, INCIDENT_COLUMNS, INCIDENT_SCHEMA
from areacast.sources.batches import read_batch, write_batch
from areacast.sources.tables import read_incidents, read_table


#: The most records that one request to the city's feed returns, for a
#: backfill and for a daily run. Reports of what such runs load keep to them;
#: the runs themselves have no limit of their own.
BACKFILL_LIMIT, INCREMENTAL_LIMIT = 50_000, 10_000


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crime_feed")


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_incidents(spark, tables_dir, "raw_crimes")


def new_lake(spark: SparkSession, tables_dir: str, label: str) -> Lake:
    """A fresh lake whose store starts as the given ``raw_crimes``."""
    lake = Lake.fresh(spark, label)
    lake.init_store(_store(spark, tables_dir))
    return lake


def _cleaned(spark: SparkSession, tables_dir: str, batch: str) -> DataFrame:
    return cleaning.clean_batch(_feed(spark, tables_dir).where(F.col("batch") == batch))


# -- extracts -------------------------------------------------------------

def extract_backfill(spark: SparkSession, tables_dir: str,
                     as_of: datetime | str = BACKFILL_AS_OF, days: int = BACKFILL_DAYS,
                     limit: int | None = BACKFILL_LIMIT) -> DataFrame:
    """The backfill window of the ``initial`` landing, written as its bronze
    batch (with an audit row) and read back."""
    lake = Lake.fresh(spark, "extract-backfill")
    feed = _feed(spark, tables_dir).where(F.col("batch") == BACKFILL_BATCH)
    window = backfill_window(feed, as_of, days, limit)
    _extract_and_audit(spark, lake, window, BACKFILL_BATCH, "extract_initial")
    return read_batch(spark, lake.bronze, BACKFILL_BATCH, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


def extract_incremental(spark: SparkSession, tables_dir: str, batch: str = "20240628",
                        limit: int | None = INCREMENTAL_LIMIT) -> DataFrame:
    """One daily batch's 24-hour window, written as its bronze batch and read back."""
    lake = Lake.fresh(spark, "extract-incremental")
    feed = _feed(spark, tables_dir).where(F.col("batch") == batch)
    window = incremental_window(feed, run_time_of_batch(batch), limit=limit)
    _extract_and_audit(spark, lake, window, batch, "extract_incremental")
    return read_batch(spark, lake.bronze, batch, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


def _extract_and_audit(spark: SparkSession, lake: Lake, window: DataFrame, batch: str,
                       process: str) -> None:
    run_stage(AuditLog(spark, lake.audit), process, lambda: extract_stage(lake, window, batch))


def batch_roundtrip(spark: SparkSession, tables_dir: str, batch: str = "initial") -> DataFrame:
    """Write a landed batch to its bronze folder twice and read it back."""
    lake = Lake.fresh(spark, "batch-roundtrip")
    rows = _feed(spark, tables_dir).where(F.col("batch") == batch)
    write_batch(rows, lake.bronze, batch)
    write_batch(rows, lake.bronze, batch)
    return read_batch(spark, lake.bronze, batch, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


# -- single loads -----------------------------------------------------------

def _land_whole_batch(spark: SparkSession, tables_dir: str, lake: Lake, batch: str) -> AuditLog:
    """Land batch ``batch`` of the feed, unwindowed, as its bronze batch and
    clean it into its silver batch (an audited transform stage)."""
    write_batch(_feed(spark, tables_dir).where(F.col("batch") == batch), lake.bronze, batch)
    audit = AuditLog(spark, lake.audit)
    run_stage(audit, "transform", lambda: transform_stage(spark, lake, batch))
    return audit


def clean_batch(spark: SparkSession, tables_dir: str, batch: str = "initial") -> DataFrame:
    """One landed batch cleaned into its silver batch (with a transform audit
    row) and read back; an empty batch writes no silver and reads empty."""
    lake = Lake.fresh(spark, "clean-batch")
    _land_whole_batch(spark, tables_dir, lake, batch)
    return read_batch(spark, lake.silver, batch, INCIDENT_SCHEMA).select(*INCIDENT_COLUMNS)


def load_incidents(spark: SparkSession, tables_dir: str, batch: str = "initial") -> DataFrame:
    """The store after inserting batch ``batch``'s new ids (first write wins),
    with a load_raw_crimes audit row counting the rows offered."""
    lake = new_lake(spark, tables_dir, "load-incidents")
    audit = _land_whole_batch(spark, tables_dir, lake, batch)
    run_stage(audit, "load_raw_crimes", lambda: load_incidents_stage(spark, lake, batch))
    return lake.read_store(spark)


def load_daily_insert(spark: SparkSession, tables_dir: str, batch: str = "initial") -> DataFrame:
    """The daily table (the store's counts) after inserting the batch's new keys."""
    lake = Lake.fresh(spark, "load-daily-insert")
    lake.append_daily(panel.daily_counts(_store(spark, tables_dir)))
    audit = _land_whole_batch(spark, tables_dir, lake, batch)
    run_stage(audit, "load_daily_crimes", lambda: load_daily_stage(spark, lake, batch, "insert"))
    return lake.read_daily(spark)


def load_daily_recompute(spark: SparkSession, tables_dir: str, batch: str = "initial") -> DataFrame:
    """The daily table after loading the batch into the store and rebuilding
    every day it touches from the store."""
    lake = new_lake(spark, tables_dir, "load-daily-recompute")
    lake.append_daily(panel.daily_counts(lake.read_store(spark)))
    audit = _land_whole_batch(spark, tables_dir, lake, batch)
    run_stage(audit, "load_raw_crimes", lambda: load_incidents_stage(spark, lake, batch))
    run_stage(audit, "load_daily_crimes",
              lambda: load_daily_stage(spark, lake, batch, "recompute"))
    return lake.read_daily(spark)


def merge_incidents_latest(spark: SparkSession, tables_dir: str, batch: str = "initial") -> DataFrame:
    """Opt-in upsert into a store copy: the most recently updated version of
    each record wins; only months with replaced rows are rewritten."""
    lake = new_lake(spark, tables_dir, "merge-latest")
    lake.upsert_latest(spark, _cleaned(spark, tables_dir, batch))
    return lake.read_store(spark)


def resent_record_changes(spark: SparkSession, tables_dir: str, batch: str = "initial") -> DataFrame:
    """Stored records whose re-sent version differs in updated_on or arrest."""
    return loading.changed_records(_store(spark, tables_dir), _cleaned(spark, tables_dir, batch))


# -- whole runs -------------------------------------------------------------

def backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after one backfill run."""
    lake = new_lake(spark, tables_dir, "backfill")
    backfill_run(spark, lake, _feed(spark, tables_dir), limit=BACKFILL_LIMIT)
    return lake.read_store(spark)


def incremental_job(spark: SparkSession, tables_dir: str, batch: str = "20240628") -> DataFrame:
    """The store after one daily run."""
    lake = new_lake(spark, tables_dir, "incremental")
    incremental_run(spark, lake, _feed(spark, tables_dir), batch, limit=INCREMENTAL_LIMIT)
    return lake.read_store(spark)


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit rows one backfill run appends."""
    lake = new_lake(spark, tables_dir, "run-audit")
    backfill_run(spark, lake, _feed(spark, tables_dir), limit=BACKFILL_LIMIT)
    return audit_summary(AuditLog(spark, lake.audit).read())


def replayed_lake(spark: SparkSession, tables_dir: str, daily_mode: str = "insert") -> Lake:
    """A lake after the backfill and every daily run in order.

    In ``insert`` mode the daily table starts empty, as a new
    deployment's does. In ``recompute`` mode it starts as the counts of the
    initial store, so that it always equals the store's counts, including
    days no run touches.
    """
    lake = new_lake(spark, tables_dir, f"replay-{daily_mode}")
    if daily_mode == "recompute":
        lake.append_daily(panel.daily_counts(lake.read_store(spark)))
    replay_history(spark, lake, _feed(spark, tables_dir), daily_mode=daily_mode,
                   backfill_limit=BACKFILL_LIMIT, limit=INCREMENTAL_LIMIT)
    return lake


def rebuilt_lake(spark: SparkSession, tables_dir: str, daily_mode: str = "insert",
                 backfill_limit: int | None = BACKFILL_LIMIT,
                 limit: int | None = INCREMENTAL_LIMIT) -> Lake:
    """A lake holding the outcome of the backfill and every daily run,
    computed in one pass instead of run by run (same tables)."""
    lake = new_lake(spark, tables_dir, f"rebuild-{daily_mode}")
    if daily_mode == "recompute":
        lake.append_daily(panel.daily_counts(lake.read_store(spark)))
    rebuild_history(spark, lake, _feed(spark, tables_dir), daily_mode=daily_mode,
                    backfill_limit=backfill_limit, limit=limit)
    return lake


def full_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily table after replaying every run (first write wins)."""
    lake = replayed_lake(spark, tables_dir)
    return lake.read_daily(spark)


def full_history_replay_recompute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily table after replaying every run in recompute mode."""
    lake = replayed_lake(spark, tables_dir, "recompute")
    return lake.read_daily(spark)


def replay_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident store after every run (rebuilt in one pass)."""
    lake = rebuilt_lake(spark, tables_dir)
    return lake.read_store(spark)


def area_panel_from_loaded_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training panel read from the stored daily table: the stored counts
    after every run joined with rates from the store after every run."""
    lake = rebuilt_lake(spark, tables_dir)
    return panel.panel_from_daily(lake.read_daily(spark), lake.read_store(spark))


def area_panel_from_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel of all incidents in the store after every run, added up from
    the small tallies that each load leaves, without reading an incident."""
    lake = rebuilt_lake(spark, tables_dir)
    return panel.panel_from_tallies(lake.read_tallies(spark))


def daily_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily counts that disagree with the incidents actually loaded."""
    lake = rebuilt_lake(spark, tables_dir)
    actual = panel.daily_counts(lake.read_store(spark))
    return monitoring.count_reconciliation(lake.read_daily(spark), actual)


def store_month_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store partitioned by month of occurrence; rows and ids per month."""
    lake = new_lake(spark, tables_dir, "store-months")
    written = spark.read.parquet(lake.store)
    return written.groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"),
                                             F.count_distinct("id").alias("ids"))


# -- expected results as SQL (DuckDB, tables registered as views by name) ----

_FEED_COLS = ("id, case_number, date, block, iucr, primary_type, description, "
              "location_description, arrest, domestic, beat, district, ward, community_area, "
              "fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, "
              "location, batch, _seq")

EXTRACT_BACKFILL_SQL = f"SELECT {_FEED_COLS} FROM ({sql.backfill_window()})"

EXTRACT_INCREMENTAL_SQL = f"SELECT {_FEED_COLS} FROM ({sql.daily_window('20240628')})"

BATCH_ROUNDTRIP_SQL = f"SELECT {_FEED_COLS} FROM crime_feed WHERE batch = 'initial'"


def _store_after(cleaned_rows: str) -> str:
    return f"""SELECT {sql.INCIDENT_COLS} FROM raw_crimes UNION ALL
SELECT {sql.INCIDENT_COLS} FROM ({cleaned_rows}) WHERE id NOT IN (SELECT id FROM raw_crimes)"""


_CLEAN_INITIAL = f"SELECT * FROM ({sql.cleaned()}) WHERE batch = 'initial'"

CLEAN_BATCH_SQL = f"SELECT {sql.INCIDENT_COLS} FROM ({_CLEAN_INITIAL})"

LOAD_INCIDENTS_SQL = _store_after(_CLEAN_INITIAL)

LOAD_DAILY_INSERT_SQL = f"""WITH target AS ({sql.daily_counts('raw_crimes')}),
incoming AS ({sql.daily_counts('(' + _CLEAN_INITIAL + ')')})
SELECT * FROM target UNION ALL
SELECT * FROM incoming i WHERE NOT EXISTS (
  SELECT 1 FROM target t WHERE t.date = i.date AND t.community_area = i.community_area)"""

LOAD_DAILY_RECOMPUTE_SQL = sql.daily_counts(f"({LOAD_INCIDENTS_SQL})")

BACKFILL_JOB_SQL = _store_after(sql.cleaned(f"({sql.backfill_window()})"))

INCREMENTAL_JOB_SQL = _store_after(sql.cleaned(f"({sql.daily_window('20240628')})"))

RESENT_RECORD_CHANGES_SQL = f"""SELECT s.id, s.updated_on AS stored_updated_on,
  c.updated_on AS feed_updated_on, s.arrest AS stored_arrest, c.arrest AS feed_arrest
FROM raw_crimes s JOIN ({_CLEAN_INITIAL}) c ON s.id = c.id
WHERE s.updated_on IS DISTINCT FROM c.updated_on OR s.arrest IS DISTINCT FROM c.arrest"""

MERGE_INCIDENTS_LATEST_SQL = f"""WITH c AS ({_CLEAN_INITIAL}),
wins AS (SELECT c.* FROM c LEFT JOIN raw_crimes s ON s.id = c.id
         WHERE s.id IS NULL OR (c.updated_on IS NOT NULL AND
               (s.updated_on IS NULL OR c.updated_on > s.updated_on)))
SELECT {sql.INCIDENT_COLS} FROM raw_crimes WHERE id NOT IN (SELECT id FROM wins)
UNION ALL SELECT {sql.INCIDENT_COLS} FROM wins"""

RUN_AUDIT_SQL = f"""WITH w AS ({sql.backfill_window()}),
c AS ({sql.cleaned('(SELECT * FROM w)')})
SELECT 'extract_initial' AS process, 'success' AS status, (SELECT COUNT(*) FROM w) AS rows_fetched,
  0 AS rows_loaded, CAST(NULL AS VARCHAR) AS error_message
UNION ALL SELECT 'transform', 'success', (SELECT COUNT(*) FROM c), (SELECT COUNT(*) FROM c), NULL
UNION ALL SELECT 'load_raw_crimes', 'success', (SELECT COUNT(*) FROM c), (SELECT COUNT(*) FROM c), NULL
UNION ALL SELECT 'load_daily_crimes', 'success', (SELECT COUNT(*) FROM c),
  (SELECT COUNT(*) FROM ({sql.daily_counts('c')})), NULL"""

FULL_HISTORY_REPLAY_SQL = sql.replay_daily_insert()

REPLAY_STORE_SQL = sql.replay_store()

FULL_HISTORY_REPLAY_RECOMPUTE_SQL = sql.daily_counts(f"({sql.replay_store()})")

AREA_PANEL_FROM_LOADED_COUNTS_SQL = f"""SELECT d.date, d.community_area, d.crime_count,
  coalesce(r.arrest_rate, 0.0) AS arrest_rate, coalesce(r.domestic_rate, 0.0) AS domestic_rate
FROM ({sql.replay_daily_insert()}) d
LEFT JOIN ({sql.panel('(' + sql.replay_store() + ')')}) r
  ON d.date = r.date AND d.community_area = r.community_area"""

AREA_PANEL_FROM_TALLIES_SQL = sql.panel(f"({sql.replay_store()})")

DAILY_COUNT_RECONCILIATION_SQL = f"""SELECT coalesce(s.date, a.date) AS date,
  coalesce(s.community_area, a.community_area) AS community_area,
  s.crime_count AS stored_count, a.crime_count AS actual_count,
  coalesce(a.crime_count, 0) - coalesce(s.crime_count, 0) AS difference
FROM ({sql.replay_daily_insert()}) s
FULL OUTER JOIN ({sql.daily_counts('(' + sql.replay_store() + ')')}) a
  ON s.date = a.date AND s.community_area = a.community_area
WHERE s.crime_count IS DISTINCT FROM a.crime_count"""

STORE_MONTH_PARTITIONS_SQL = """SELECT strftime(date, '%Y-%m') AS year_month, COUNT(*) AS rows,
  COUNT(DISTINCT id) AS ids FROM raw_crimes GROUP BY 1"""
