"""Totals of incidents by area, offence, weekday and hour, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areacast.functions.rounding import rate_4dp
from areacast.schemas import AREA

DIMENSIONS = [AREA, "primary_type", "weekday", "hour"]


def time_cube(incidents: DataFrame) -> DataFrame:
    """One row per combination of area, offence type, weekday (Monday 0) and hour, for every subset of the four.

    A dimension outside the subset is null and stands for all its values. Per
    combination: incidents, distinct non-null blocks (``places``) and the
    shares with an arrest and of domestic incidents, where a null flag counts
    as false. Incidents are first counted per block, so the 16 subsets
    multiply those counts and not the incidents.
    """
    # The hour is read from the text, as converting a wall-clock time to a zone can shift it.
    blocks = incidents.select(
        AREA, "primary_type", F.weekday(F.col("date").cast("date")).alias("weekday"),
        F.substring(F.col("date").cast("string"), 12, 2).cast("int").alias("hour"), "block", "arrest", "domestic"
    ).groupBy(*DIMENSIONS, "block").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("arrest").alias("arrests"), F.count_if("domestic").alias("domestics"))
    return blocks.cube(*DIMENSIONS).agg(
        F.sum("n").alias("incidents"), F.count_distinct("block").alias("places"),
        rate_4dp(F.sum("arrests"), F.sum("n")).alias("arrest_rate"),
        rate_4dp(F.sum("domestics"), F.sum("n")).alias("domestic_rate"))
