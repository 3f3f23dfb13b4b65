"""Panel, feature, history and evaluation queries over the incident store.

Each function takes a session and the folder holding the tables, and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areacast.functions.rounding import clamp_forecast
from areacast.operators import evaluation, features, history, monitoring, panel
from areacast.plans import sql_parts as sql
from areacast.schemas import (
    AREA, CALENDAR_FEATURES, LAG_FEATURES, ROLLING_FEATURES)
from areacast.sources.tables import read_incidents

HOLDOUT_ORDER = ["community_area", "date"]
CHRONOLOGICAL_ORDER = ["date", "community_area"]


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_incidents(spark, tables_dir, "raw_crimes")


def area_panel_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.panel_from_incidents(store(spark, tables_dir))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per (day, area) in the store."""
    return panel.daily_counts(store(spark, tables_dir))


def daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest and domestic shares per (day, area), 4 places, half up."""
    return panel.daily_rates(store(spark, tables_dir))


def area_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts with that day's rates: the modelling panel."""
    return area_panel_frame(spark, tables_dir)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of each panel day."""
    p = area_panel_frame(spark, tables_dir)
    return features.with_calendar(p).select("date", AREA, *CALENDAR_FEATURES)


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts 1, 7 and 30 panel rows earlier within each area."""
    p = area_panel_frame(spark, tables_dir)
    return features.with_lags(p).select("date", AREA, *LAG_FEATURES)


def rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means of the previous 7 and 30 panel rows within each area."""
    p = area_panel_frame(spark, tables_dir)
    return features.with_rolling(p).select("date", AREA, *ROLLING_FEATURES)


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table with same-day rates."""
    return features.training_features(area_panel_frame(spark, tables_dir))


def lagged_rate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table with the previous row's rates (no label leak)."""
    return features.training_features(area_panel_frame(spark, tables_dir), rate_lag=1)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows: the last fifth of training rows in (area, date) order."""
    t = training_features(spark, tables_dir)
    return evaluation.mark_holdout(t, HOLDOUT_ORDER).select("date", AREA, "is_test")


def chronological_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows: the last fifth of training rows in (date, area) order."""
    t = training_features(spark, tables_dir)
    return evaluation.mark_holdout(t, CHRONOLOGICAL_ORDER).select("date", AREA, "is_test")


def cv_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three contiguous folds of the training rows in (area, date) order."""
    t = training_features(spark, tables_dir)
    train = evaluation.mark_holdout(t, HOLDOUT_ORDER).where(~F.col("is_test"))
    return evaluation.assign_folds(train, HOLDOUT_ORDER).select("date", AREA, "fold")


def baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout MAE, RMSE and R squared of predicting the 7-row trailing mean."""
    t = training_features(spark, tables_dir)
    test = evaluation.mark_holdout(t, HOLDOUT_ORDER).where(F.col("is_test"))
    return evaluation.regression_metrics(test.withColumn("prediction", F.col("rolling_avg_7")))


def recent_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's newest 60 panel rows."""
    return history.recent_history(area_panel_frame(spark, tables_dir))


def history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: history length, mean count, last date."""
    return history.history_summary(recent_history(spark, tables_dir))


def forecast_features(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Model features of the next ``days`` days after each area's last day."""
    return history.forecast_features(recent_history(spark, tables_dir), days)


def forecast_clamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounding and flooring applied to stand-in raw forecasts
    ``(lag_1 - lag_7) / 8``, which include negatives and exact ties."""
    f = forecast_features(spark, tables_dir)
    raw = ((F.col("lag_1") - F.col("lag_7")) / 8).alias("raw")
    return f.select("date", AREA, raw).withColumn("predicted_crimes", clamp_forecast(F.col("raw")))


def daily_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: days, approximate median and 90th percentile of daily counts."""
    return monitoring.count_quantiles(daily_counts(spark, tables_dir))


def area_trend_report(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Per area: the last ``days`` days' incidents against the ``days``
    before, ending on the store's latest day, to flag rising areas."""
    daily = daily_counts(spark, tables_dir)
    last = daily.agg(F.max("date")).first()[0]
    return monitoring.area_trend(daily, last, days)


def primary_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and area, each offence type's incidents and share."""
    return monitoring.offence_mix(store(spark, tables_dir))


# -- expected results as SQL (DuckDB, tables registered as views by name) ----

DAILY_COUNTS_SQL = sql.daily_counts("raw_crimes")

DAILY_RATES_SQL = f"SELECT date, community_area, arrest_rate, domestic_rate FROM ({sql.panel()})"

AREA_PANEL_SQL = sql.panel()

CALENDAR_FEATURES_SQL = f"""SELECT date, community_area,
  CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
  CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(weekofyear(date) AS INTEGER) AS week_of_year,
  CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend,
  CAST((month(date) % 12) // 3 + 1 AS INTEGER) AS season
FROM ({sql.panel()})"""

LAG_FEATURES_SQL = f"""SELECT date, community_area,
  lag(crime_count, 1) OVER w AS lag_1, lag(crime_count, 7) OVER w AS lag_7,
  lag(crime_count, 30) OVER w AS lag_30
FROM ({sql.panel()}) WINDOW w AS (PARTITION BY community_area ORDER BY date)"""

ROLLING_FEATURES_SQL = f"""SELECT date, community_area,
  CASE WHEN count(crime_count) OVER w7 = 7 THEN avg(crime_count) OVER w7 END AS rolling_avg_7,
  CASE WHEN count(crime_count) OVER w30 = 30 THEN avg(crime_count) OVER w30 END AS rolling_avg_30
FROM ({sql.panel()})
WINDOW w7 AS (PARTITION BY community_area ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
  w30 AS (PARTITION BY community_area ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)"""

TRAINING_FEATURES_SQL = sql.features()

LAGGED_RATE_FEATURES_SQL = sql.features(rate_lag=True)

HOLDOUT_SPLIT_SQL = (f"SELECT date, community_area, is_test FROM "
                     f"({sql.holdout('community_area, date')})")

CHRONOLOGICAL_HOLDOUT_SQL = (f"SELECT date, community_area, is_test FROM "
                             f"({sql.holdout('date, community_area')})")

CV_FOLDS_SQL = f"""WITH train AS (
  SELECT date, community_area, row_number() OVER (ORDER BY community_area, date) - 1 AS i,
         COUNT(*) OVER () AS m
  FROM ({sql.holdout('community_area, date')}) WHERE NOT is_test)
SELECT date, community_area, CAST(CASE
  WHEN i < (m % 3) * (m // 3 + 1) THEN i // (m // 3 + 1)
  ELSE (m % 3) + (i - (m % 3) * (m // 3 + 1)) // (m // 3) END AS INTEGER) AS fold
FROM train"""

BASELINE_METRICS_SQL = f"""WITH t AS (
  SELECT CAST(crime_count AS DOUBLE) AS y, rolling_avg_7 AS p
  FROM ({sql.holdout('community_area, date')}) WHERE is_test),
s AS (SELECT avg(abs(p - y)) AS mae, sqrt(avg((p - y) * (p - y))) AS rmse,
             sum((p - y) * (p - y)) AS sse, sum((y - (SELECT avg(y) FROM t)) ^ 2) AS sst FROM t)
SELECT round(mae, 4) AS mae, round(rmse, 4) AS rmse,
  round(CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END, 4) AS r2 FROM s"""

RECENT_HISTORY_SQL = sql.history()

HISTORY_SUMMARY_SQL = f"""SELECT community_area, COUNT(*) AS n_rows,
  avg(crime_count) AS mean_count, max(date) AS last_date
FROM ({sql.history()}) GROUP BY community_area"""

FORECAST_FEATURES_SQL = f"""WITH h AS (
  SELECT *, row_number() OVER (PARTITION BY community_area ORDER BY date DESC) AS rn
  FROM ({sql.history()})),
s AS (
  SELECT community_area, max(date) AS last_date,
    CAST(max(CASE WHEN rn = 1 THEN crime_count END) AS DOUBLE) AS lag_1,
    coalesce(max(CASE WHEN rn = 7 THEN crime_count END), avg(crime_count)) AS lag_7,
    coalesce(max(CASE WHEN rn = 30 THEN crime_count END), avg(crime_count)) AS lag_30,
    avg(CASE WHEN rn <= 7 THEN crime_count END) AS rolling_avg_7,
    avg(CASE WHEN rn <= 30 THEN crime_count END) AS rolling_avg_30,
    max(CASE WHEN rn = 1 THEN arrest_rate END) AS arrest_rate,
    max(CASE WHEN rn = 1 THEN domestic_rate END) AS domestic_rate
  FROM h GROUP BY community_area),
d AS (SELECT s.*, CAST(step AS INTEGER) AS step, CAST(last_date + step * INTERVAL 1 DAY AS DATE) AS date
      FROM s, range(1, 8) r(step))
SELECT date, step, community_area,
  CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
  CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(weekofyear(date) AS INTEGER) AS week_of_year,
  CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend,
  CAST((month(date) % 12) // 3 + 1 AS INTEGER) AS season,
  lag_1, CAST(lag_7 AS DOUBLE) AS lag_7, CAST(lag_30 AS DOUBLE) AS lag_30,
  rolling_avg_7, rolling_avg_30, arrest_rate, domestic_rate
FROM d"""

FORECAST_CLAMP_SQL = f"""SELECT date, community_area, (lag_1 - lag_7) / 8 AS raw,
  greatest(round_even((lag_1 - lag_7) / 8, 2), 0.0) AS predicted_crimes
FROM ({FORECAST_FEATURES_SQL})"""

AREA_TREND_REPORT_SQL = f"""WITH d AS ({sql.daily_counts('raw_crimes')}),
r AS (SELECT max(date) AS ref FROM d),
a AS (SELECT d.*, date_diff('day', d.date, r.ref) AS age FROM d, r)
SELECT community_area,
  sum(CASE WHEN age < 28 THEN crime_count ELSE 0 END) AS recent_count,
  sum(CASE WHEN age >= 28 THEN crime_count ELSE 0 END) AS prior_count,
  sum(CASE WHEN age < 28 THEN crime_count ELSE 0 END)
    - sum(CASE WHEN age >= 28 THEN crime_count ELSE 0 END) AS change,
  CASE WHEN sum(CASE WHEN age >= 28 THEN crime_count ELSE 0 END) > 0 THEN
    sum(CASE WHEN age < 28 THEN crime_count ELSE 0 END)
    / sum(CASE WHEN age >= 28 THEN crime_count ELSE 0 END) END AS ratio
FROM a WHERE age >= 0 AND age < 56 GROUP BY community_area"""

PRIMARY_TYPE_MIX_SQL = """SELECT year_month, community_area, primary_type, incidents,
  incidents / sum(incidents) OVER (PARTITION BY year_month, community_area) AS share
FROM (SELECT strftime(date, '%Y-%m') AS year_month, community_area, primary_type,
             COUNT(*) AS incidents
      FROM raw_crimes WHERE date IS NOT NULL AND community_area IS NOT NULL GROUP BY ALL)"""
