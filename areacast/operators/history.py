"""Recent history and the features of forecast days.

A forecast starts from each area's newest 60 panel rows. From them, one
grouped aggregation per area gives the lag, trailing-mean and rate features,
which stay the same at every forecast step (no prediction is fed back into
the history); only the calendar features follow the forecast date.

For an area with n history rows and counts c1 (newest) to cn:

- ``lag_1 = c1``; ``lag_k = ck`` if ``n >= k``, else the history's mean;
- ``rolling_avg_k`` is the mean of the newest ``min(k, n)`` counts;
- the rates are those of the newest row.

The history is cut with ``row_number`` over ``partitionBy(area)``, which Spark
plans as a per-partition group limit before the shuffle, so at most 60 rows
per area and input partition ever move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areacast.functions.calendar import calendar_columns
from areacast.schemas import AREA, CALENDAR_FEATURES, LABEL

HISTORY_ROWS = 60
FORECAST_DAYS = 7


def recent_history(panel: DataFrame, rows: int = HISTORY_ROWS) -> DataFrame:
    """Each area's ``rows`` panel rows with the latest dates."""
    w = Window.partitionBy(AREA).orderBy(F.col("date").desc())
    return (panel.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= rows).drop("_rn"))


def history_summary(history: DataFrame) -> DataFrame:
    """Per area: history length, mean count and last date."""
    return history.groupBy(AREA).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(LABEL).alias("mean_count"),
        F.max("date").alias("last_date"))


def history_state(history: DataFrame) -> DataFrame:
    """One row per area with the step-independent forecast features."""
    w = Window.partitionBy(AREA).orderBy(F.col("date").desc())
    ranked = history.withColumn("_rn", F.row_number().over(w))
    c = F.col(LABEL).cast("double")
    rn = F.col("_rn")
    mean = F.avg(c)

    def kth_newest(k: int):
        return F.coalesce(F.max(F.when(rn == k, c)), mean)

    return ranked.groupBy(AREA).agg(
        F.max("date").alias("last_date"),
        F.max(F.when(rn == 1, c)).alias("lag_1"),
        kth_newest(7).alias("lag_7"),
        kth_newest(30).alias("lag_30"),
        F.avg(F.when(rn <= 7, c)).alias("rolling_avg_7"),
        F.avg(F.when(rn <= 30, c)).alias("rolling_avg_30"),
        F.max_by("arrest_rate", "date").alias("arrest_rate"),
        F.max_by("domestic_rate", "date").alias("domestic_rate"))


def forecast_features(history: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """The 15 model features for steps 1..``days`` after each area's last
    day; ``days < 1`` gives no rows."""
    state = history_state(history)
    if days < 1:
        state = state.where(F.lit(False))
        days = 1
    stepped = state.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(days))))
    dated = stepped.withColumn("date", F.date_add("last_date", F.col("step")))
    return (dated.withColumns(calendar_columns(F.col("date")))
            .select("date", F.col("step").cast("int").alias("step"), AREA,
                    *CALENDAR_FEATURES, "lag_1", "lag_7", "lag_30", "rolling_avg_7",
                    "rolling_avg_30", "arrest_rate", "domestic_rate"))
