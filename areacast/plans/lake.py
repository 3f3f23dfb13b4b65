"""The folder layout one deployment writes to.

::

    <root>/bronze/batch=<name>/     landed feed rows, as delivered
    <root>/silver/batch=<name>/     cleaned rows of that batch
    <root>/store/year_month=<m>/    the incident store, one row per id
    <root>/keys/id_block=<b>/       the ids in the store
    <root>/tallies/year_month=<m>/  partial daily counts of the store's rows
    <root>/daily/year_month=<m>/    stored daily counts per area
    <root>/commits/                 one small record per load
    <root>/audit/                   one row per stage attempt
    <root>/models/<name>/           saved models
    <root>/checkpoints/<name>/      streaming progress

Files of the store, its keys and tallies, and of the daily table never change.
Every row carries the number of the load that wrote it (its start in
nanoseconds, so numbers rise), and a load counts only once its record is in
``commits``. So its rows appear in all tables at once, readers never see half a
load, and one that stopped halfway leaves nothing. A load that rewrites a month
writes its rows anew and names the month in its record; rows of earlier loads
no longer count there. Loads run one at a time.

Tables are partitioned by month of occurrence: rebuilding a day's counts reads
only that month of the store. (Day partitions would replace days directly, but
a table of hundreds of tiny day folders costs a parallel listing job on every
read.) Feed ids rise with time, so the ids of a daily run lie in a few blocks,
and only those are read to find which are known.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areacast.operators.loading import latest_winners
from areacast.operators.panel import daily_tallies, merged_tallies
from areacast.schemas import DAILY_COLUMNS, DAILY_SCHEMA, INCIDENT_COLUMNS, INCIDENT_SCHEMA, TALLY_COLUMNS, TALLY_SCHEMA
from areacast.session import checkpointed, new_run_folder

#: Ids in one block of the store's keys.
KEY_BLOCK = 100_000

_LOAD = T.StructField("load", T.LongType())
_MONTH = T.StructField("year_month", T.StringType())
STORE_SCHEMA = T.StructType(INCIDENT_SCHEMA.fields + [_LOAD, _MONTH])
DAILY_FILE_SCHEMA = T.StructType(DAILY_SCHEMA.fields + [_LOAD, _MONTH])
TALLY_FILE_SCHEMA = T.StructType(TALLY_SCHEMA.fields + [_LOAD, _MONTH])
KEY_SCHEMA = T.StructType([T.StructField("id", T.StringType()), _LOAD, T.StructField("id_block", T.LongType())])
COMMIT_SCHEMA = "load long, store_months array<string>, daily_months array<string>"


def read_if_written(spark: SparkSession, schema: T.StructType | str, path: str, form: str = "parquet") -> DataFrame:
    """The files below ``path``; no rows if nothing was ever written there."""
    try:
        return spark.read.schema(schema).format(form).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
            raise
        return spark.createDataFrame([], schema)


def _month() -> Column:
    return F.date_format("date", "yyyy-MM")


def _id_block() -> Column:
    """Ids that aren't numbers share the block -1."""
    return F.coalesce(F.floor(F.col("id").try_cast("long") / KEY_BLOCK), F.lit(-1))


@dataclass(frozen=True)
class Lake:
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Lake":
        """A new lake in a uniquely named folder below the shared work root."""
        return cls(new_run_folder(spark, label))

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def store(self) -> str:
        return f"{self.root}/store"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- commits ----------------------------------------------------------
    def _commits(self, spark: SparkSession) -> list:
        """The records of all loads, oldest first; one small row each."""
        commits = read_if_written(spark, COMMIT_SCHEMA, self.path("commits"), "json").collect()
        return sorted(commits, key=lambda commit: commit["load"])

    def commit(self, spark: SparkSession, load: int, store_months: list[str] = (), daily_months: list[str] = ()) -> None:
        """Make the rows of ``load`` count, and those of earlier loads no longer in the months it rewrote."""
        def months(names: list[str]) -> Column:
            return F.array(*map(F.lit, names)).cast("array<string>")
        spark.range(1, numPartitions=1).select(
            F.lit(load).alias("load"), months(store_months).alias("store_months"), months(daily_months).alias("daily_months")
        ).write.mode("append").json(self.path("commits"))

    def _read(self, spark: SparkSession, table: str, schema: T.StructType, rewritten: str | None = None) -> DataFrame:
        """The rows of ``table`` that count; ``rewritten`` names the records' list of its rewritten months."""
        commits = self._commits(spark)
        if not commits:
            return spark.createDataFrame([], schema)
        counts = F.col("load").isin([c["load"] for c in commits])
        latest = {month: i for i, c in enumerate(commits) for month in (c[rewritten] if rewritten else None) or ()}
        for month, i in latest.items():
            counts &= (F.col("year_month") != month) | F.col("load").isin([c["load"] for c in commits[i:]])
        return read_if_written(spark, schema, self.path(table)).where(counts)

    def _append(self, rows: DataFrame, table: str, load: int) -> None:
        name, value = ("id_block", _id_block()) if table == "keys" else ("year_month", _month())
        rows = rows.withColumns({"load": F.lit(load).cast("long"), name: value})
        if table == "keys":  # blocks grow in number with the store: every task would add a file to each of them
            rows = rows.hint("rebalance", name)
        rows.write.mode("append").partitionBy(name).parquet(self.path(table))

    # -- incident store -------------------------------------------------
    def read_store(self, spark: SparkSession) -> DataFrame:
        """The incident store in store column order (empty if never written)."""
        return self._read(spark, "store", STORE_SCHEMA, "store_months").select(*INCIDENT_COLUMNS)

    def read_store_months(self, spark: SparkSession, months: list[str]) -> DataFrame:
        """The store rows of the given ``yyyy-MM`` months; other month folders
        are pruned and never read."""
        store = self._read(spark, "store", STORE_SCHEMA, "store_months")
        return store.where(F.col("year_month").isin(months)).select(*INCIDENT_COLUMNS)

    def read_tallies(self, spark: SparkSession) -> DataFrame:
        """The store's incidents, arrests and domestic incidents per day and area, added up from its loads."""
        return merged_tallies(self._read(spark, "tallies", TALLY_FILE_SCHEMA))

    def known_ids(self, spark: SparkSession, incoming: DataFrame) -> DataFrame:
        """The stored ids in the blocks that the ids of ``incoming`` lie in; other blocks are never read."""
        blocks = [row[0] for row in incoming.select(_id_block()).distinct().collect()]  # few, as ids rise with time
        return self._read(spark, "keys", KEY_SCHEMA).where(F.col("id_block").isin(blocks)).select("id")

    def append_store(self, rows: DataFrame) -> None:
        """Load new incidents, whose ids the store must lack. No rows, no load.

        Their tallies and ids are taken from the rows as written, so that a
        large load need not be kept in memory or worked out again.
        """
        load = time.time_ns()
        self._append(rows.select(*INCIDENT_COLUMNS), "store", load)
        new = read_if_written(rows.sparkSession, STORE_SCHEMA, self.store).where(F.col("load") == load)
        if not new.isEmpty():
            self._finish_load(load, daily_tallies(new), new.select("id"))

    def init_store(self, incidents: DataFrame) -> None:
        """The first rows of a new store (one row per id)."""
        self.append_store(incidents)

    def _finish_load(self, load: int, tallies: DataFrame, ids: DataFrame, months: list[str] = ()) -> None:
        """Write the tallies and ids that go with the incidents of ``load``, then commit it."""
        with ThreadPoolExecutor() as pool:  # small loads spend their time on overheads, which these jobs share
            list(pool.map(lambda part: self._append(*part, load), [(tallies, "tallies"), (ids, "keys")]))
        self.commit(ids.sparkSession, load, store_months=months)

    def upsert_latest(self, spark: SparkSession, cleaned: DataFrame) -> None:
        """Merge ``cleaned`` into the store, the latest ``updated_on`` winning.

        Only the months holding a replaced row are rewritten; winners for
        other months are added to them.
        """
        store = self._read(spark, "store", STORE_SCHEMA, "store_months")
        winners = checkpointed(latest_winners(store.select(*INCIDENT_COLUMNS), cleaned))
        if winners.isEmpty():
            return
        replaced = winners.where("_stored").select("id")
        gone = checkpointed(store.join(replaced, "id", "left_semi"))
        months = [r[0] for r in gone.select("year_month").distinct().collect()]  # bounded by the calendar
        kept = store.where(F.col("year_month").isin(months)).join(replaced, "id", "left_anti").select(*INCIDENT_COLUMNS)
        load, new = time.time_ns(), winners.drop("_stored")
        self._append(kept.unionByName(new), "store", load)
        less = daily_tallies(gone).select("date", "community_area", *[(-F.col(c)).alias(c) for c in TALLY_COLUMNS[2:]])
        self._finish_load(load, merged_tallies(daily_tallies(new).unionByName(less)),
                          new.select("id").join(gone, "id", "left_anti"), months)

    # -- daily table ----------------------------------------------------
    def read_daily(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "daily", DAILY_FILE_SCHEMA, "daily_months").select(*DAILY_COLUMNS)

    def _load_daily(self, rows: DataFrame, months: list[str] = ()) -> None:
        load = time.time_ns()
        self._append(rows.select(*DAILY_COLUMNS), "daily", load)
        self.commit(rows.sparkSession, load, daily_months=months)

    def append_daily(self, rows: DataFrame) -> None:
        """Add counts of days and areas that the daily table lacks."""
        self._load_daily(rows)

    def replace_daily_days(self, spark: SparkSession, rows: DataFrame, days: list) -> None:
        """Replace the stored rows of ``days`` with ``rows``; every other day
        keeps its rows. Only the months holding ``days`` are rewritten."""
        months = sorted({d.strftime("%Y-%m") for d in days})
        current = self.read_daily(spark).where(_month().isin(months))
        self._load_daily(current.where(~F.col("date").isin(days)).unionByName(rows.select(*DAILY_COLUMNS)), months)
