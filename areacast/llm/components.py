"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areacast.llm.shared import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node can reach, by alternating large-star and small-star steps.

    ``edges`` has two columns, ``a`` and ``b``, of one orderable type. Returned:
    ``node`` and ``component``, for every node with an edge to another. Each
    step hangs neighbours under the smallest node of their star, so the number
    of edges never grows, and a chain of n nodes takes about log n rounds. All
    steps are grouped minima and joins; nothing gathers a star in one place.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    stars = written(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "stars")
    before, now = None, state(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(smallest(both), "a").filter("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b"))
        large = large.unionByName(stars.join(smallest(stars), "a").select("a", F.col("least").alias("b"))).distinct()
        small = large.join(smallest(large), "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge"))
        stars = written(small.select("edge.*").filter("a <> b").distinct(), "stars")
        before, now = now, state(stars)
    tops = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
