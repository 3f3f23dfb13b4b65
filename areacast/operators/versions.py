"""Every known version of each incident, with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areacast.operators.cleaning import coerce_types, drop_incomplete

VALUES = ["date", "primary_type", "community_area", "arrest", "domestic"]


def version_history(store: DataFrame, feed: DataFrame, first_batch: str = "initial") -> DataFrame:
    """One row per id and distinct ``updated_on`` over the store and all landed rows.

    A NULL ``updated_on`` is one version, older than any other. Of several
    rows of a version the last delivered one counts: the store's first, then
    ``first_batch``, then the daily batches by name, each in delivery order.
    Landed rows that lack a date, offence type or area are left out.
    Copies of a row are reduced before the shuffle, so the rows ranked within
    an id are its versions and not its deliveries.
    """
    landed = drop_incomplete(coerce_types(feed.select("batch", "_seq", "id", "updated_on", *VALUES)))
    batch = F.when(F.col("batch") == first_batch, "").otherwise(F.col("batch"))
    rows = store.select("id", "updated_on", F.struct(
        F.lit(0).alias("source"), F.lit("").alias("batch"), F.lit(0).cast("long").alias("_seq"), *VALUES).alias("row")
    ).unionByName(landed.select("id", "updated_on", F.struct(
        F.lit(1).alias("source"), batch.alias("batch"), F.col("_seq").cast("long").alias("_seq"), *VALUES).alias("row")))
    versions = rows.groupBy("id", "updated_on").agg(F.max("row").alias("row"))
    order = Window.partitionBy("id").orderBy(F.col("updated_on").asc_nulls_first())
    newer = F.lead(F.lit(True)).over(order)
    return versions.select(
        "id", F.row_number().over(order).alias("version"), F.col("updated_on").alias("valid_from"),
        F.lead("updated_on").over(order).alias("valid_to"), newer.isNull().alias("is_current"),
        *[F.col(f"row.{c}").alias(c) for c in VALUES])
