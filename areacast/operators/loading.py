"""Idempotent loads into the incident store and the daily table.

Plain Parquet has no unique index, no ``MERGE`` and no transactions, so
"insert if absent" is an anti-join of the incoming rows against the target's
keys, followed by an append. Replaying a load finds every key present and
appends nothing; a load that died mid-write is finished by the rerun, because
only committed files are visible and each id is written once.

Keys are compared null-safely, so a NULL id matches a stored NULL id and a
replay stays idempotent even for such rows.

Before the anti-join, the target's keys are semi-joined to the incoming keys.
That is the same result, but it lets Spark push a runtime Bloom filter built
from the (small) incoming batch into the scan of the (large) target, so only
keys that can match are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areacast.operators.panel import daily_counts
from areacast.schemas import AREA, DAILY_COLUMNS, INCIDENT_COLUMNS


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def existing_keys(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Target keys that also occur in ``incoming`` (one row per match)."""
    t = target.select(*keys)
    i = incoming.select(*keys).distinct()
    return t.join(i, _null_safe(t, i, keys), "left_semi")


def absent_rows(incoming: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose key the target does not hold."""
    hits = existing_keys(target, incoming, keys)
    return incoming.join(hits, _null_safe(incoming, hits, keys), "left_anti")


def insert_if_absent(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """The target after an insert-if-absent load: first write wins."""
    return target.unionByName(absent_rows(incoming, target, keys))


def new_incidents(store: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Cleaned rows whose id is not stored yet, in store column order."""
    return absent_rows(cleaned.select(*INCIDENT_COLUMNS), store, ["id"])


def new_daily_rows(daily: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The batch's (day, area) counts for keys the daily table lacks."""
    counts = daily_counts(cleaned)
    return absent_rows(counts, daily, ["date", AREA]).select(*DAILY_COLUMNS)


def first_run_rows(cleaned: DataFrame) -> DataFrame:
    """Each id's row from the first run that holds it."""
    rest = [c for c in INCIDENT_COLUMNS if c != "id"]
    packed = F.struct(F.col("run_key"), *[F.col(c) for c in rest])
    return (cleaned.groupBy("id").agg(F.min(packed).alias("_r"))
            .select("id", *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*INCIDENT_COLUMNS))


def first_run_counts(cleaned: DataFrame) -> DataFrame:
    """Each (day, area) key's count in the first run whose cleaned rows hold it."""
    per_run = (cleaned.select(F.col("date").cast("date").alias("date"), AREA, "run_key")
               .where(F.col("date").isNotNull() & F.col(AREA).isNotNull())
               .groupBy("run_key", "date", AREA).agg(F.count(F.lit(1)).alias("crime_count")))
    first = per_run.groupBy("date", AREA).agg(
        F.min(F.struct("run_key", "crime_count")).alias("_f"))
    return first.select("date", AREA, F.col("_f.crime_count").alias("crime_count"))


def touched_days(cleaned: DataFrame) -> DataFrame:
    """The distinct calendar days a cleaned batch has incidents on."""
    return cleaned.select(F.col("date").cast("date").alias("date")).where(
        F.col("date").isNotNull()).distinct()


def recount_days(store: DataFrame, days: DataFrame) -> DataFrame:
    """The store's counts per area for the given days."""
    keyed = store.withColumn("_day", F.col("date").cast("date"))
    picked = keyed.join(days.withColumnRenamed("date", "_day"), "_day", "left_semi")
    return daily_counts(picked.drop("_day"))


def recompute_daily(daily: DataFrame, store: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The daily table after a recompute-mode load: days the batch touches are
    rebuilt from the store (which must already hold the batch), other days
    keep the table's rows."""
    days = touched_days(cleaned)
    kept = daily.join(days, "date", "left_anti")
    return kept.unionByName(recount_days(store, days).select(*DAILY_COLUMNS))


def latest_winners(store: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Incoming rows that win against the store: new ids, and ids whose
    incoming ``updated_on`` is later than the stored one (a NULL
    ``updated_on`` is older than any value; a tie keeps the stored row).
    ``_stored`` tells whether the id was stored before."""
    s = store.select(*INCIDENT_COLUMNS)
    c = cleaned.select(*INCIDENT_COLUMNS)
    stored = s.select("id", F.col("updated_on").alias("_stored_updated_on")).join(
        c.select("id"), _null_safe(s, c, ["id"]), "left_semi").withColumn("_stored", F.lit(True))
    pair = c.join(stored, _null_safe(c, stored, ["id"]), "left").select(
        *[c[x] for x in INCIDENT_COLUMNS], "_stored_updated_on",
        F.coalesce(stored["_stored"], F.lit(False)).alias("_stored"))
    newer = F.col("updated_on").isNotNull() & (
        F.col("_stored_updated_on").isNull() | (F.col("updated_on") > F.col("_stored_updated_on")))
    return pair.where(~F.col("_stored") | newer).select(*INCIDENT_COLUMNS, "_stored")


def merge_latest(store: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Upsert where the most recently updated version of a record wins.

    For an id in both inputs the incoming row replaces the stored one only if
    its ``updated_on`` is later; a NULL ``updated_on`` is older than any value
    and a tie keeps the stored row. Ids in one input keep that row.

    Only the store rows whose id arrives are looked at to decide; the rest of
    the store passes through an anti-join against the replaced ids.
    """
    s = store.select(*INCIDENT_COLUMNS)
    winners = latest_winners(s, cleaned)
    replaced = winners.where(F.col("_stored")).select("id")
    kept = s.join(replaced, _null_safe(s, replaced, ["id"]), "left_anti")
    return kept.unionByName(winners.select(*INCIDENT_COLUMNS))


def changed_records(store: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Ids in both inputs whose ``updated_on`` or ``arrest`` differs
    (null-safely), with the stored and the incoming values."""
    s = store.select("id", F.col("updated_on").alias("stored_updated_on"),
                     F.col("arrest").alias("stored_arrest"))
    c = cleaned.select("id", F.col("updated_on").alias("feed_updated_on"),
                       F.col("arrest").alias("feed_arrest"))
    joined = s.join(c, "id")
    differs = (~F.col("stored_updated_on").eqNullSafe(F.col("feed_updated_on"))
               | ~F.col("stored_arrest").eqNullSafe(F.col("feed_arrest")))
    return joined.where(differs).select("id", "stored_updated_on", "feed_updated_on",
                                        "stored_arrest", "feed_arrest")
