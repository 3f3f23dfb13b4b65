"""Monitoring reports over landed batches and loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areacast.functions.parsing import parse_timestamp
from areacast.schemas import AREA

#: Relative standard deviation of the distinct-id sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile sketch; its rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def window_start_of_batch(batch: F.Column, run_hour: int = 6, hours: int = 24) -> F.Column:
    """Start of a daily batch's extract window: its run time minus ``hours``."""
    day = F.to_date(batch, "yyyyMMdd").cast("timestamp_ntz")
    return day + F.make_dt_interval(F.lit(0), F.lit(run_hour - hours))


def late_records(feed: DataFrame) -> DataFrame:
    """Per daily batch: rows dated before the batch's window (missed by its
    run), their distinct ids, rows whose date does not parse, and the oldest
    late date."""
    daily = feed.where(F.col("batch").rlike(r"^\d{8}$"))
    ts = parse_timestamp(F.col("date").cast("string"))
    marked = daily.select("batch", "id", ts.alias("_ts"),
                          window_start_of_batch(F.col("batch")).alias("_start"))
    late = F.col("_ts") < F.col("_start")
    return marked.groupBy("batch").agg(
        F.count_if(late).alias("late_rows"),
        F.count_distinct(F.when(late, F.col("id"))).alias("late_ids"),
        F.count_if(F.col("_ts").isNull()).alias("unparsed_rows"),
        F.min(F.when(late, F.col("_ts"))).alias("oldest_late_date"))


def count_reconciliation(stored: DataFrame, actual: DataFrame) -> DataFrame:
    """(day, area) keys whose stored and actual counts differ; a key missing
    on one side has NULL there and counts as 0 in ``difference``."""
    s = stored.select("date", AREA, F.col("crime_count").alias("stored_count"))
    a = actual.select("date", AREA, F.col("crime_count").alias("actual_count"))
    both = s.join(a, ["date", AREA], "full_outer")
    diff = F.coalesce("actual_count", F.lit(0)) - F.coalesce("stored_count", F.lit(0))
    return (both.where(~F.col("stored_count").eqNullSafe(F.col("actual_count")))
            .select("date", AREA, "stored_count", "actual_count", diff.alias("difference")))


def count_quantiles(daily: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per area: number of days, and approximate median and 90th percentile
    of the daily count (rank error at most ``n / accuracy``)."""
    q = F.percentile_approx(F.col("crime_count").cast("double"), [0.5, 0.9], accuracy)
    return (daily.groupBy(AREA).agg(F.count(F.lit(1)).alias("n_days"), q.alias("_q"))
            .select(AREA, "n_days", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def distinct_ids_per_batch(feed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per batch: exact rows and an estimate of distinct ids (HyperLogLog++)."""
    return feed.groupBy("batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids"))


def month_partition_counts(store: DataFrame) -> DataFrame:
    """Per ``yyyy-MM`` month of occurrence: rows and distinct ids."""
    return store.groupBy(F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"))


def area_trend(daily: DataFrame, end_day, days: int = 28) -> DataFrame:
    """Per area: incidents in the ``days`` days ending on ``end_day``
    against the ``days`` days before them, with the change and the ratio
    (NULL when the earlier period had none)."""
    ref = F.lit(end_day).cast("date")
    age = F.datediff(ref, F.col("date"))
    recent = F.sum(F.when((age >= 0) & (age < days), F.col("crime_count")).otherwise(0))
    prior = F.sum(F.when((age >= days) & (age < 2 * days), F.col("crime_count")).otherwise(0))
    window = daily.where((age >= 0) & (age < 2 * days))
    out = window.groupBy(AREA).agg(recent.alias("recent_count"), prior.alias("prior_count"))
    return out.select(AREA, "recent_count", "prior_count",
                      (F.col("recent_count") - F.col("prior_count")).alias("change"),
                      F.when(F.col("prior_count") > 0,
                             F.col("recent_count") / F.col("prior_count")).alias("ratio"))


def offence_mix(store: DataFrame) -> DataFrame:
    """Per month, area and offence type: incidents and their share of the
    area's incidents that month. Offence text is taken as stored."""
    counted = (store.where(F.col("date").isNotNull() & F.col(AREA).isNotNull())
               .groupBy(F.date_format("date", "yyyy-MM").alias("year_month"), AREA,
                        "primary_type").agg(F.count(F.lit(1)).alias("incidents")))
    total = F.sum("incidents").over(Window.partitionBy("year_month", AREA))
    return counted.withColumn("share", F.col("incidents") / total)
