"""Training features: calendar parts, lags and trailing means per area.

All windows are ``partitionBy(area).orderBy(date)`` over panel rows and count
rows, not days (``rowsBetween``): gaps between dates are ignored, as in the
model's training data. Spark evaluates every window of one spec in a single
``Window`` node after one shuffle by area. The panel grows with days x areas,
not with incidents, so a window partition never holds more than an area's
days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areacast.functions.calendar import calendar_columns
from areacast.schemas import (
    AREA, CALENDAR_FEATURES, FEATURES, LABEL, LAG_FEATURES, RATE_FEATURES,
    ROLLING_FEATURES)

LAGS = (1, 7, 30)
ROLLING = (7, 30)


def area_window():
    return Window.partitionBy(AREA).orderBy("date")


def with_calendar(df: DataFrame, day_col: str = "date") -> DataFrame:
    return df.withColumns(calendar_columns(F.col(day_col)))


def with_lags(df: DataFrame, lags=LAGS, value: str = LABEL) -> DataFrame:
    """``lag_k``: the count k rows earlier in the same area, NULL if none."""
    w = area_window()
    return df.withColumns({f"lag_{k}": F.lag(value, k).over(w) for k in lags})


def with_rolling(df: DataFrame, sizes=ROLLING, value: str = LABEL) -> DataFrame:
    """``rolling_avg_k``: mean of the k previous rows of the area, excluding
    the current one; NULL unless all k rows exist."""
    w = area_window()
    cols = {}
    for k in sizes:
        frame = w.rowsBetween(-k, -1)
        cols[f"rolling_avg_{k}"] = F.when(F.count(value).over(frame) == k,
                                          F.avg(value).over(frame))
    return df.withColumns(cols)


def with_previous_rates(df: DataFrame) -> DataFrame:
    """Replace the rates with those of the area's previous panel row, so a
    row's features never include its own label's day."""
    w = area_window()
    return df.withColumns({c: F.lag(c, 1).over(w) for c in RATE_FEATURES})


def feature_table(panel: DataFrame, rate_lag: int = 0) -> DataFrame:
    """Panel rows with every feature, before warm-up rows are removed."""
    df = with_rolling(with_lags(with_calendar(panel)))
    if rate_lag:
        if rate_lag != 1:
            raise ValueError("rate_lag must be 0 or 1")
        df = with_previous_rates(df)
    return df


def training_features(panel: DataFrame, rate_lag: int = 0) -> DataFrame:
    """The training table: rows with every feature set (each area's first 30
    rows drop out, and areas with 30 rows or fewer vanish) plus the label.

    With ``rate_lag=1`` the rates come from the previous row; the set of rows
    stays that of ``rate_lag=0``.
    """
    df = feature_table(panel, rate_lag=0)
    if rate_lag:
        df = with_previous_rates(df)
    required = [c for c in FEATURES if c not in RATE_FEATURES] + [LABEL]
    return (df.dropna(subset=required)
            .select("date", AREA, *CALENDAR_FEATURES, *LAG_FEATURES, *ROLLING_FEATURES,
                    *RATE_FEATURES, LABEL))
