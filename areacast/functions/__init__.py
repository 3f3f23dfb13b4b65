"""Column expressions built from Spark's built-in functions only."""

from areacast.functions.calendar import calendar_columns, season
from areacast.functions.parsing import (
    parse_double, parse_timestamp)
from areacast.functions.rounding import clamp_forecast, half_even, rate_4dp

__all__ = [
    "calendar_columns", "season", "parse_double", 
    "parse_timestamp", "clamp_forecast", "half_even",
    "rate_4dp",
]
