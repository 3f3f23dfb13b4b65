"""Calendar parts of a day, as model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def season(day: Column) -> Column:
    """December-February 1, March-May 2, June-August 3, September-November 4."""
    return (F.floor((F.month(day) % 12) / 3) + 1).cast("int")


def calendar_columns(day: Column) -> dict[str, Column]:
    """The seven calendar features of a date, as ``int`` columns.

    ``day_of_week`` runs Monday 0 to Sunday 6 (``weekday``, not ``dayofweek``,
    whose week starts on Sunday 1). ``week_of_year`` is the ISO week.
    """
    weekday = F.weekday(day)
    return {
        "day_of_week": weekday.cast("int"),
        "month": F.month(day).cast("int"),
        "day": F.dayofmonth(day).cast("int"),
        "quarter": F.quarter(day).cast("int"),
        "week_of_year": F.weekofyear(day).cast("int"),
        "is_weekend": (weekday >= 5).cast("int"),
        "season": season(day),
    }
