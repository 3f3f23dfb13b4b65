"""Daily counts, daily rates and the modelling panel.

The panel has one row per (day, area) with at least one incident; days
without incidents have no row and are never filled. However many incidents
arrive, the panel grows only with days x areas, so everything downstream of
it (windows, features, models) stays small; the heavy step is the grouped
count here, which Spark aggregates partially before the shuffle, so a hot area
costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areacast.functions.rounding import rate_4dp
from areacast.schemas import AREA, TALLY_COLUMNS


def incident_day(ts: Column) -> Column:
    """The wall-clock calendar day of a naive timestamp (no zone shift)."""
    return ts.cast("date")


def _keyed(incidents: DataFrame) -> DataFrame:
    return (incidents.select(incident_day(F.col("date")).alias("date"), AREA, "arrest",
                             "domestic")
            .where(F.col("date").isNotNull() & F.col(AREA).isNotNull()))


def daily_counts(incidents: DataFrame) -> DataFrame:
    """``crime_count`` per (day, area); rows with a NULL key are skipped."""
    return (incidents.select(incident_day(F.col("date")).alias("date"), AREA)
            .where(F.col("date").isNotNull() & F.col(AREA).isNotNull())
            .groupBy("date", AREA).agg(F.count(F.lit(1)).alias("crime_count")))


def daily_tallies(incidents: DataFrame) -> DataFrame:
    """Incidents, arrests and domestic incidents per (day, area).

    Tallies of different incidents add up (:func:`merged_tallies`). A NULL
    flag counts as false; rows with a NULL key are skipped.
    """
    return _keyed(incidents).groupBy("date", AREA).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("arrest")).alias("arrests"),
        F.count_if(F.col("domestic")).alias("domestics"))


def merged_tallies(tallies: DataFrame) -> DataFrame:
    """One row per (day, area) from any number of tallies; days left without incidents have none."""
    return tallies.groupBy("date", AREA).agg(*[F.sum(c).alias(c) for c in TALLY_COLUMNS[2:]]).where(
        "incidents != 0 OR arrests != 0 OR domestics != 0")


def panel_from_tallies(tallies: DataFrame) -> DataFrame:
    """The panel of the incidents behind ``tallies`` (one row per day and area)."""
    return tallies.select("date", AREA, F.col("incidents").alias("crime_count"),
                          rate_4dp(F.col("arrests"), F.col("incidents")).alias("arrest_rate"),
                          rate_4dp(F.col("domestics"), F.col("incidents")).alias("domestic_rate"))


def daily_rates(incidents: DataFrame) -> DataFrame:
    """Share of the day's incidents with an arrest and that were domestic,
    per (day, area), rounded half up to 4 places from the exact fraction."""
    return panel_from_incidents(incidents).drop("crime_count")


def panel_from_incidents(incidents: DataFrame) -> DataFrame:
    """The panel straight from incidents: counts and rates in one aggregation.

    Equivalent to joining :func:`daily_counts` with :func:`daily_rates` of the
    same incidents, without the second aggregation and the join.
    """
    return panel_from_tallies(daily_tallies(incidents))


def panel_from_daily(daily: DataFrame, incidents: DataFrame) -> DataFrame:
    """The panel from a stored daily table: each stored row, with its stored
    count, left-joined with the rates of ``incidents``; no rates means 0.

    The rates are aggregated before the join, so the join is between two
    tables of days x areas and never touches incident rows.
    """
    rates = daily_rates(incidents)
    joined = daily.select("date", AREA, "crime_count").join(rates, ["date", AREA], "left")
    return joined.select("date", AREA, "crime_count",
                         F.coalesce("arrest_rate", F.lit(0.0)).alias("arrest_rate"),
                         F.coalesce("domestic_rate", F.lit(0.0)).alias("domestic_rate"))
