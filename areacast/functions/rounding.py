"""Exact rounding rules.

Rates are rounded half up from the exact fraction with integer arithmetic, so
no floating-point or decimal intermediate can round twice. Forecasts and
metrics are rounded half to even on the exact binary value of the double, as
Python's ``round`` does: ``java.text.DecimalFormat`` (behind
``format_number``) decides ties on the exact value, whereas ``bround`` and
``x * 100`` decide them on a decimal approximation (2.675 would become 2.68).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_4dp(hits: Column, total: Column) -> Column:
    """``hits / total`` rounded half up to 4 places, as a double; NULL when
    ``total`` is 0 or NULL."""
    hits = hits.cast("long")
    total = total.cast("long")
    numerator = hits * 20000 + total
    denominator = total * 2
    # Integer floor division: the difference below is an exact multiple.
    scaled = ((numerator - numerator % denominator) / denominator).cast("long")
    return F.when(total > 0, scaled / F.lit(10000.0))


def half_even(value: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even on the exact value.

    NaN and infinities pass through unchanged.
    """
    text = F.regexp_replace(F.format_number(value, places), ",", "")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(finite, text.cast("double")).otherwise(value)


def clamp_forecast(raw: Column) -> Column:
    """A raw forecast rounded to 2 places (ties to even), then floored at 0."""
    rounded = half_even(raw, 2)
    return F.when(rounded > 0, rounded).when(rounded.isNotNull(), F.lit(0.0))
