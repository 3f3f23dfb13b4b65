"""Exact quantiles of panel values, and how far a distribution has moved.

The values are those of panel rows, at most one per area and day, so ranking a
feature's distinct values is small work however many incidents lie behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bins of the stability index, and the least share that a bin counts with.
DRIFT_BINS, LEAST_SHARE = 10, 0.0001


def quantile_cuts(rows: DataFrame, value: str, steps: list[int], parts: int,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Per group of ``by``, the array ``cuts``: for each step k the smallest
    value with at least k / ``parts`` of the group's rows at or below it.
    Null values are left out."""
    counted = rows.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*by)
    ranked = counted.withColumns({"_upto": F.sum("_n").over(group.orderBy(value)),
                                  "_all": F.sum("_n").over(group)})
    return ranked.groupBy(*by).agg(F.array(*[
        F.min(F.when(F.col("_upto") * parts >= F.col("_all") * k, F.col(value))) for k in steps]).alias("cuts"))


def feature_drift(base: DataFrame, recent: DataFrame, names: list[str]) -> DataFrame:
    """Per feature: its mean in both sets of rows and the population stability
    index of ``recent`` against the tenths of ``base``.

    Equal tenths count once, and a value equal to a cut lies below it. A mean
    without rows is NULL, and so is the index then.
    """
    def tall(rows: DataFrame, recent: bool) -> DataFrame:
        return rows.select(F.lit(recent).alias("recent"), F.inline(F.array(*[
            F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names])))

    cuts = quantile_cuts(tall(base, False), "value", list(range(1, DRIFT_BINS)), DRIFT_BINS, ("feature",))
    values = tall(base, False).unionByName(tall(recent, True)).where(F.col("value").isNotNull())
    bin_ = F.size(F.filter(F.array_distinct("cuts"), lambda cut: cut < F.col("value")))
    in_base, in_recent = (F.when(F.col("recent") == side, F.col("value")) for side in (False, True))
    bins = values.join(cuts, "feature", "left").groupBy("feature", bin_.alias("bin")).agg(
        F.count(in_base).alias("b"), F.count(in_recent).alias("r"),
        F.sum(in_base).alias("b_sum"), F.sum(in_recent).alias("r_sum"))
    totals = bins.groupBy("feature").agg(
        F.sum("b").alias("b_all"), F.sum("r").alias("r_all"),
        F.sum("b_sum").alias("b_sum"), F.sum("r_sum").alias("r_sum"),
        F.collect_list(F.struct("b", "r")).alias("bins"))

    def term(one):
        b = F.greatest(one["b"] / F.col("b_all"), F.lit(LEAST_SHARE))
        r = F.greatest(one["r"] / F.col("r_all"), F.lit(LEAST_SHARE))
        return (r - b) * F.log(r / b)

    index = F.aggregate(F.transform("bins", term), F.lit(0.0), lambda total, x: total + x)
    measured = totals.select(
        "feature", F.when(F.col("b_all") > 0, F.col("b_sum") / F.col("b_all")).alias("base_mean"),
        F.when(F.col("r_all") > 0, F.col("r_sum") / F.col("r_all")).alias("recent_mean"),
        F.when((F.col("b_all") > 0) & (F.col("r_all") > 0), index).alias("psi"))
    every = base.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    return every.join(measured, "feature", "left")
