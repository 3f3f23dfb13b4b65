"""Load jobs: the backfill run, the daily run and the replay of history.

Each run has four audited stages over one batch name:

1. extract: take the run's time window from the landed feed and write it as
   the bronze batch (replacing an earlier write of that batch);
2. transform: clean the bronze batch into the silver batch; an empty batch
   succeeds and writes no silver. The loads skip a silver batch that was made
   from an earlier bronze write than the one there is now;
3. load_raw_crimes: append the silver rows whose id is not stored yet;
4. load_daily_crimes: update the daily table from the silver rows, either
   inserting only keys the table lacks (``insert``, first write wins) or
   rebuilding every touched day from the store (``recompute``).

Every stage reads its input from the previous stage's written output, so a
run that stops anywhere is finished by running it again from the start: the
writes of stages 1-2 are replacements and those of stages 3-4 are
insert-if-absent or day replacements, all idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from areacast.operators.cleaning import clean_batch
from areacast.operators.extract import (
    BACKFILL_DAYS, INCREMENTAL_HOURS, backfill_window, incremental_window, run_time_of_batch)
from areacast.operators.loading import (
    absent_rows, first_run_counts, first_run_rows, recount_days, touched_days)
from areacast.plans.audit import AuditLog, StageHook, run_stage
from areacast.plans.lake import Lake
from areacast.schemas import AREA, BRONZE_COLUMNS, BRONZE_SCHEMA, INCIDENT_COLUMNS, INCIDENT_SCHEMA
from areacast.sources.batches import GENERATION, batch_exists, land_batches, read_batch, read_layer, write_batch

BACKFILL_BATCH = "initial"
BACKFILL_AS_OF = datetime(2024, 5, 31, 6, 0, 0)
DAILY_MODES = ("insert", "recompute")
#: Runs that are extracted and cleaned at a time while earlier ones load.
RUNS_AHEAD = 4
#: Daily runs that are loaded in one go.
RUNS_TOGETHER = 4


def _feed_batch(feed: DataFrame, batch: str) -> DataFrame:
    return feed.where(F.col("batch") == batch)


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter that fills in when ``df`` is written."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def extract_stage(lake: Lake, window: DataFrame, batch: str) -> tuple[int, int, None]:
    counted, obs = _counted(window.withColumn(GENERATION.name, F.lit(uuid.uuid4().hex)), "extract")
    write_batch(counted, lake.bronze, batch)
    return int(obs.get["rows"]), 0, None


def _landed(spark: SparkSession, lake: Lake, batch: str) -> tuple[DataFrame, Row | None]:
    """The bronze batch, and the write that made it: None if it is empty."""
    bronze = read_batch(spark, lake.bronze, batch, StructType(BRONZE_SCHEMA.fields + [GENERATION]))
    return bronze.select(*BRONZE_COLUMNS), bronze.select(GENERATION.name).first()


def transform_stage(spark: SparkSession, lake: Lake, batch: str) -> tuple[int, int, str | None]:
    bronze, generation = _landed(spark, lake, batch)
    if generation is None:
        return 0, 0, "empty batch, nothing to clean"
    cleaned = clean_batch(bronze).withColumn(GENERATION.name, F.lit(generation[0]).cast("string"))
    counted, obs = _counted(cleaned, "transform")
    write_batch(counted, lake.silver, batch)
    n = int(obs.get["rows"])
    return n, n, None


@dataclass(frozen=True)
class CleanedBatches:
    """Silver batches to load in one go: their rows, each with the place of its batch in the order of loading
    (``run_key``), and by batch its number of rows and of (day, area) keys."""
    rows: DataFrame
    counts: dict[str, tuple[int, int]]


def cleaned_batches(spark: SparkSession, lake: Lake, batches: list[str]) -> CleanedBatches:
    """The silver batches of these names, to be loaded in this order. Left out are those that
    were never written and those whose bronze batch was written anew since."""
    def layer(root: str, schema: StructType) -> DataFrame:
        written = [read_batch(spark, root, batch, StructType(schema.fields + [GENERATION])) for batch in batches]
        return reduce(DataFrame.unionByName, written)

    silver = layer(lake.silver, INCIDENT_SCHEMA)
    made_from = F.coalesce(GENERATION.name, F.lit("")).alias("made_from")
    landed = layer(lake.bronze, BRONZE_SCHEMA).select("batch", made_from).distinct().withColumn("current", F.lit(True))
    found = silver.groupBy("batch", made_from).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col("date").cast("date"), F.col(AREA)).alias("keys")
    ).join(landed, ["batch", "made_from"], "left").collect()  # one row a batch
    counts = {row["batch"]: (row["rows"], row["keys"]) for row in found if row["current"]}
    empty = set(batches) - {row["batch"] for row in found}
    counts |= {batch: (0, 0) for batch in empty if batch_exists(spark, lake.silver, batch)}
    order = F.array_position(F.array(*map(F.lit, batches)), F.col("batch"))
    return CleanedBatches(silver.where(F.col("batch").isin([*counts])).select(*INCIDENT_COLUMNS, order.alias("run_key")), counts)


def load_incidents(spark: SparkSession, lake: Lake, cleaned: CleanedBatches) -> None:
    """Add the incidents that the store lacks. One in several batches keeps the row of the first."""
    if cleaned.counts:
        new = absent_rows(cleaned.rows, lake.known_ids(spark, cleaned.rows), ["id"])
        lake.append_store(first_run_rows(new) if len(cleaned.counts) > 1 else new)


def load_daily(spark: SparkSession, lake: Lake, cleaned: CleanedBatches, mode: str) -> None:
    """Update the daily table. In ``insert`` mode a new key gets its count in the first batch that has it."""
    if mode not in DAILY_MODES:
        raise ValueError(f"daily mode must be one of {DAILY_MODES}")
    if not cleaned.counts:
        return
    if mode == "insert":
        lake.append_daily(absent_rows(first_run_counts(cleaned.rows), lake.read_daily(spark), ["date", AREA]))
    else:
        recompute_touched_days(spark, lake, cleaned.rows)


def _outcome(cleaned: CleanedBatches, batch: str, keys: bool = False) -> tuple[int, int, str | None]:
    """What a load reports of one batch: its rows, and its rows again or its keys."""
    if batch not in cleaned.counts:
        return 0, 0, "File not found, skipped"
    return cleaned.counts[batch][0], cleaned.counts[batch][keys], None


def load_incidents_stage(spark: SparkSession, lake: Lake, batch: str) -> tuple[int, int, str | None]:
    cleaned = cleaned_batches(spark, lake, [batch])
    load_incidents(spark, lake, cleaned)
    return _outcome(cleaned, batch)


def load_daily_stage(spark: SparkSession, lake: Lake, batch: str,
                     mode: str) -> tuple[int, int, str | None]:
    cleaned = cleaned_batches(spark, lake, [batch])
    load_daily(spark, lake, cleaned, mode)
    return _outcome(cleaned, batch, keys=True)


def recompute_touched_days(spark: SparkSession, lake: Lake, cleaned: DataFrame) -> None:
    """Rebuild the daily rows of every day ``cleaned`` touches from the store.

    The touched days are a calendar-bounded list, so they are fetched and used
    as a partition filter on the store's months; only those months are read.
    """
    days = [r[0] for r in touched_days(cleaned).collect()]
    if not days:
        return
    months = sorted({d.strftime("%Y-%m") for d in days})
    store = lake.read_store_months(spark, months)
    day_frame = spark.createDataFrame([(d,) for d in days], "date date")
    lake.replace_daily_days(spark, recount_days(store, day_frame), days)


@dataclass(frozen=True)
class Run:
    """One run: the name of its extract stage, its batch and what gives the landed rows it takes."""
    extract: str
    batch: str
    window: Callable[[], DataFrame]


def _load_groups(runs: list[Run]) -> list[list[Run]]:
    """Consecutive runs of a kind, up to ``RUNS_TOGETHER`` in a group."""
    groups: list[list[Run]] = []
    for run in runs:
        if groups and groups[-1][0].extract == run.extract and len(groups[-1]) < RUNS_TOGETHER:
            groups[-1].append(run)
        else:
            groups.append([run])
    return groups


def apply_runs(spark: SparkSession, lake: Lake, runs: list[Run], daily_mode: str = "insert",
               after_stage: StageHook | None = None) -> list[dict]:
    """The four stages of each run; returned are each run's row counts by stage.

    What a run extracts and cleans doesn't depend on the store, so stages 1-2
    of several runs go side by side, ahead of the loads. Stages 3-4 follow in
    the order given. A load of a day's records spends its time on overheads,
    so a few consecutive runs are loaded in one go, with the outcome of one
    load after another; the audit has the time of that load in the row of its
    first run. When a run fails, the runs before it are loaded and those after
    it are not.
    """
    audit = AuditLog(spark, lake.audit, buffered=True)

    def stage(name: str, work: Callable) -> tuple[int, int]:
        return run_stage(audit, name, work, after_stage)

    def prepare(run: Run) -> dict:
        return {run.extract: stage(run.extract, lambda: extract_stage(lake, run.window(), run.batch)),
                "transform": stage("transform", lambda: transform_stage(spark, lake, run.batch))}

    def load(group: list[Run]) -> list[dict]:
        cleaned: list[CleanedBatches] = []

        def incidents(run: Run) -> tuple[int, int, str | None]:
            if run is group[0]:
                cleaned.append(cleaned_batches(spark, lake, [r.batch for r in group]))
                load_incidents(spark, lake, cleaned[0])
            return _outcome(cleaned[0], run.batch)

        def daily(run: Run) -> tuple[int, int, str | None]:
            if run is group[0]:
                load_daily(spark, lake, cleaned[0], daily_mode)
            return _outcome(cleaned[0], run.batch, keys=True)

        loaded = [{"load_raw_crimes": stage("load_raw_crimes", lambda: incidents(run))} for run in group]
        return [counts | {"load_daily_crimes": stage("load_daily_crimes", lambda: daily(run))} for run, counts in zip(group, loaded)]

    ahead = ThreadPoolExecutor(RUNS_AHEAD)
    try:
        waiting = iter([ahead.submit(prepare, run) for run in runs])
        counts: list[dict] = []
        for group in _load_groups(runs):
            prepared, failure = [], None
            for ready in islice(waiting, len(group)):
                failure = ready.exception()
                if failure:
                    break
                prepared.append(ready.result())
            if prepared:
                counts += [done | loads for done, loads in zip(prepared, load(group[:len(prepared)]))]
            if failure:
                raise failure
        return counts
    finally:
        ahead.shutdown(cancel_futures=True)
        audit.flush()


def backfill_of(feed: DataFrame, as_of: datetime | str = BACKFILL_AS_OF, days: int = BACKFILL_DAYS,
                limit: int | None = None) -> Run:
    """The backfill takes ``[as_of - days, ...)`` of the ``initial`` landing."""
    return Run("extract_initial", BACKFILL_BATCH, lambda: backfill_window(_feed_batch(feed, BACKFILL_BATCH), as_of, days, limit))


def daily_run_of(feed: DataFrame, batch: str, hours: int = INCREMENTAL_HOURS, limit: int | None = None) -> Run:
    """The run of a day takes the 24 hours before 06:00 that day from the batch of that name (``yyyyMMdd``)."""
    return Run("extract_incremental", batch,
               lambda: incremental_window(_feed_batch(feed, batch), run_time_of_batch(batch), hours, limit))


def backfill_run(spark: SparkSession, lake: Lake, feed: DataFrame,
                 as_of: datetime | str = BACKFILL_AS_OF, days: int = BACKFILL_DAYS,
                 limit: int | None = None, daily_mode: str = "insert",
                 after_stage: StageHook | None = None) -> dict:
    """The backfill: extract its window, clean it and load it."""
    return apply_runs(spark, lake, [backfill_of(feed, as_of, days, limit)], daily_mode, after_stage)[0]


def incremental_run(spark: SparkSession, lake: Lake, feed: DataFrame, batch: str,
                    hours: int = INCREMENTAL_HOURS, limit: int | None = None,
                    daily_mode: str = "insert", after_stage: StageHook | None = None) -> dict:
    """One daily run: extract its window, clean it and load it."""
    return apply_runs(spark, lake, [daily_run_of(feed, batch, hours, limit)], daily_mode, after_stage)[0]


def daily_batch_names(feed: DataFrame) -> list[str]:
    """The landed daily batch names (``yyyyMMdd``), oldest first. One name per
    run day, so the list is small whatever the data volume."""
    rows = (feed.select("batch").where(F.col("batch").rlike(r"^\d{8}$")).distinct()
            .orderBy("batch").collect())
    return [r[0] for r in rows]


def replay_history(spark: SparkSession, lake: Lake, feed: DataFrame,
                   daily_mode: str = "insert", batches: list[str] | None = None,
                   backfill_limit: int | None = None, limit: int | None = None) -> None:
    """The backfill, then every daily run in batch-name order.

    The daily batches are landed in a folder each first, so that a run reads
    its own batch and not the whole feed.
    """
    names = batches if batches is not None else daily_batch_names(feed)
    landing = lake.path("landing")
    land_batches(feed.where(F.col("batch").isin(names)), landing)
    landed = read_layer(spark, landing, BRONZE_SCHEMA)
    apply_runs(spark, lake, [backfill_of(feed, limit=backfill_limit), *[daily_run_of(landed, batch, limit=limit) for batch in names]],
               daily_mode)
