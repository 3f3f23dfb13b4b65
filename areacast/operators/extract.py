"""Extract windows: which landed records a run takes.

A backfill takes everything dated at or after ``as_of - days`` (no upper
bound); a daily run takes ``[as_of - 24 h, as_of)``. Both take the whole
window, with no sort. A feed that hands out so many records at most can be
imitated with ``limit``: it keeps the newest ones by ``date``, ties broken by
the smaller id (as text) and then the smaller delivery position. They are found
by counting, so only rows of the very last timestamp that fits are ever ranked.

The window predicate is on the parsed timestamp, so text that does not parse
is never extracted. Both accepted forms start with the day, so a range on the
text itself comes first: the scan can skip files by it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areacast.functions.parsing import parse_timestamp

BACKFILL_DAYS = 150
INCREMENTAL_HOURS = 24
RUN_HOUR = 6


def as_timestamp(value: datetime | str) -> datetime:
    """A run time as a naive datetime truncated to the second."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return value.replace(microsecond=0, tzinfo=None)


def run_time_of_batch(batch: str, hour: int = RUN_HOUR) -> datetime:
    """The scheduled run time of a daily batch named ``yyyyMMdd``."""
    return datetime.strptime(batch, "%Y%m%d").replace(hour=hour)


def _ts_literal(value: datetime):
    return F.lit(value).cast("timestamp_ntz")


def _cutoff(counts: DataFrame, group: list[str], unit: str) -> DataFrame:
    """Per group, the newest ``unit`` whose rows no longer all fit into ``room``, with the room left for them.

    ``counts`` has a row per group and unit; a group in which everything fits has no row in the result.
    """
    newer = Window.partitionBy(*group).orderBy(F.desc(unit)).rowsBetween(Window.unboundedPreceding, -1)
    taken = counts.withColumn("_taken", F.coalesce(F.sum("count").over(newer), F.lit(0)))
    return taken.where((F.col("_taken") <= F.col("_room")) & (F.col("_taken") + F.col("count") > F.col("_room"))).select(
        *group, unit, (F.col("_room") - F.col("_taken")).alias("_room"))


def newest_rows(df: DataFrame, ts: str, limit: int | None, by: str = "batch") -> DataFrame:
    """For each value of ``by``, the ``limit`` rows with the newest ``ts``; all rows when ``limit`` is None.

    Rows are counted by day, and on the day that no longer fits by timestamp.
    Newer rows pass; only those at the last timestamp are ranked, by id and
    delivery position.
    """
    if limit is None:
        return df
    rows = df.withColumns({"_group": F.coalesce(F.col(by), F.lit("")), "_day": F.to_date(ts)})
    days = rows.groupBy("_group", "_day").count().withColumn("_room", F.lit(limit))
    # One row per group, so small enough to send to every task.
    last_day = F.broadcast(_cutoff(days, ["_group"], "_day"))
    times = rows.join(last_day, ["_group", "_day"]).groupBy("_group", "_room", ts).count()
    last = F.broadcast(_cutoff(times, ["_group"], ts).select("_group", F.col(ts).alias("_last"), F.col("_room").alias("_left")))
    judged = rows.join(last, "_group", "left")
    newer = judged.where(F.col("_last").isNull() | (F.col(ts) > F.col("_last")))
    rank = F.row_number().over(Window.partitionBy("_group").orderBy("id", "_seq"))
    tied = judged.where(F.col(ts) == F.col("_last")).withColumn("_rank", rank).where(F.col("_rank") <= F.col("_left"))
    return newer.select(*df.columns).unionByName(tied.select(*df.columns))


def time_window(feed: DataFrame, lower: datetime, upper: datetime | None,
                limit: int | None) -> DataFrame:
    """Landed rows whose parsed ``date`` lies in ``[lower, upper)``, the newest
    ``limit`` of each batch; the columns are returned unchanged."""
    text = F.col("date").cast("string")
    ts = parse_timestamp(text)
    cond = (text >= lower.date().isoformat()) & (ts >= _ts_literal(lower))
    if upper is not None:
        cond = cond & (text < (upper.date() + timedelta(days=1)).isoformat()) & (ts < _ts_literal(upper))
    return newest_rows(feed.where(cond).withColumn("_ts", ts), "_ts", limit).drop("_ts")


def backfill_window(feed: DataFrame, as_of: datetime | str = "2024-05-31 06:00:00",
                    days: int = BACKFILL_DAYS, limit: int | None = None) -> DataFrame:
    """The backfill extract: dated at or after ``as_of - days``, newest ``limit``."""
    start = as_timestamp(as_of) - timedelta(days=days)
    return time_window(feed, start, None, limit)


def incremental_window(feed: DataFrame, as_of: datetime | str,
                       hours: int = INCREMENTAL_HOURS,
                       limit: int | None = None) -> DataFrame:
    """A daily extract: dated in ``[as_of - hours, as_of)``, newest ``limit``."""
    end = as_timestamp(as_of)
    return time_window(feed, end - timedelta(hours=hours), end, limit)
