"""Ordered holdout, contiguous folds and regression metrics.

The holdout is the last ``ceil(0.2 n)`` rows in a total order, and the folds
are contiguous blocks of the remaining rows. Both need each row's global
position in that order. A window without ``partitionBy`` would pull every row
into one task, so the position is built in two parts instead: the number of
rows per leading key (areas, or days) is aggregated, turned into running
offsets over that small table, and added to the row's rank within its key.
The offset table has one row per distinct leading key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areacast.functions.rounding import half_even
from areacast.schemas import AREA, LABEL
from areacast.session import checkpointed

TEST_FRACTION = 0.2
N_FOLDS = 3


def with_position(df: DataFrame, order_cols: list[str]) -> tuple[DataFrame, int]:
    """Add ``_pos``, the 0-based position of each row in ``order_cols`` order
    (which must be a total order), and return the row count."""
    lead, rest = order_cols[0], order_cols[1:]
    sizes = df.groupBy(lead).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy(lead).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = offsets.select(lead, "_offset", "_size").cache()
    total = offsets.agg(F.sum("_size")).first()[0] or 0
    within = Window.partitionBy(lead).orderBy(*rest) if rest else Window.partitionBy(lead).orderBy(lead)
    ranked = df.withColumn("_rank", F.row_number().over(within) - 1)
    placed = ranked.join(offsets.select(lead, "_offset"), lead)
    return placed.withColumn("_pos", F.col("_offset") + F.col("_rank")).drop("_offset", "_rank"), int(total)


def mark_holdout(df: DataFrame, order_cols: list[str], test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``is_test``: true for the last ``ceil(test_fraction * n)`` rows in
    ``order_cols`` order (an unshuffled split). The rows are worked out once,
    however many steps follow."""
    placed, n = with_position(checkpointed(df), order_cols)
    n_test = math.ceil(test_fraction * n)
    return placed.withColumn("is_test", F.col("_pos") >= F.lit(n - n_test)).drop("_pos")


def fold_of(position: Column, m: int, k: int = N_FOLDS) -> Column:
    """Contiguous fold of a 0-based position among ``m`` rows: ``k`` blocks,
    the first ``m % k`` one row longer."""
    q, r = divmod(m, k)
    big = r * (q + 1)
    if q == 0:
        return (position / F.lit(1)).cast("int")
    return F.when(position < big, F.floor(position / (q + 1))).otherwise(
        F.floor((position - big) / q) + r).cast("int")


def assign_folds(train_rows: DataFrame, order_cols: list[str], k: int = N_FOLDS) -> DataFrame:
    """Add ``fold`` (0..k-1): contiguous, unshuffled blocks in ``order_cols`` order."""
    placed, m = with_position(train_rows, order_cols)
    return placed.withColumn("fold", fold_of(F.col("_pos"), m, k)).drop("_pos")


def regression_metrics(scored: DataFrame, label: str = "crime_count",
                       prediction: str = "prediction", places: int | None = 4) -> DataFrame:
    """One row: ``mae``, ``rmse`` and ``r2``.

    ``r2`` is ``1 - SSE / SST``; when every label is equal (SST = 0) it is 1
    for a perfect fit and 0 otherwise, instead of minus infinity.
    """
    y = F.col(label).cast("double")
    e = F.col(prediction).cast("double") - y
    stats = scored.agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        (F.count(y) * F.var_pop(y)).alias("_sst"))
    r2 = (F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
          .when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    out = stats.select("mae", "rmse", r2.alias("r2"))
    if places is None:
        return out
    return out.select(*[half_even(F.col(c), places).alias(c) for c in ("mae", "rmse", "r2")])


def errors_by_area(forecasts: DataFrame, known: DataFrame) -> DataFrame:
    """Per area: forecast days with and without an actual count, the mean
    absolute error and the bias over the former, and the error of predicting
    the area's mean count in ``known`` instead. Errors are NULL for an area
    without scored days."""
    error = F.col("predicted_crimes") - F.col("actual_count")
    means = known.groupBy(AREA).agg(F.avg(LABEL).alias("mean_count"))
    return forecasts.join(means, AREA, "left").groupBy(AREA).agg(
        F.count("actual_count").alias("scored_days"),
        F.count_if(F.col("actual_count").isNull()).alias("unscored_days"),
        F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("mean_count") - F.col("actual_count"))).alias("baseline_mae"))
