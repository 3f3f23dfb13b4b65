"""Relational store tables over JDBC.

The incident store and the daily table can live in a relational database
instead of Parquet. Spark's JDBC writer has no "insert if absent", so the
load first anti-joins the batch against the table's keys (read back over the
same connection) and then appends only the new rows, in statement batches of
1,000 rows. Tables are read in parallel slices by ``community_area`` ranges; NTZ
timestamps are requested so that no session time zone shifts dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areacast.operators.loading import new_incidents
from areacast.operators.panel import panel_from_daily
from areacast.schemas import INCIDENT_COLUMNS

WRITE_BATCH_ROWS = 1000


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, slices: int = 8) -> DataFrame:
    """Read a table or a parenthesised query, optionally in parallel slices."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(slices)))
    return reader.load()


def read_panel(spark: SparkSession, url: str, daily_table: str = "daily_crimes_by_area",
               incident_table: str = "raw_crimes", properties: dict | None = None,
               lower_area: int = 1, upper_area: int = 78, slices: int = 8) -> DataFrame:
    """The modelling panel from the two stored tables, read in area slices.

    Only the columns that the panel needs are read. The slice bounds only
    decide how rows are split between tasks; every row is read exactly once
    whatever they are.
    """
    daily, incidents = (
        read_table(spark, url, table, properties, "community_area", lower_area, upper_area, slices)
        for table in (daily_table, incident_table))
    return panel_from_daily(daily, incidents.select("date", "community_area", "arrest", "domestic"))


def write_rows(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "append") -> None:
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(WRITE_BATCH_ROWS)).mode(mode))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def insert_new_incidents(spark: SparkSession, cleaned: DataFrame, url: str,
                         table: str = "raw_crimes", properties: dict | None = None) -> None:
    """Append the cleaned rows whose id the table does not hold yet.

    Only the table's ids are read back for the anti-join. Missing values are
    written as SQL NULL. Assumes a single writer per table, as the runs do.
    """
    stored = read_table(spark, url, f"(SELECT id FROM {table}) ids", properties)
    write_rows(new_incidents(stored, cleaned).select(*INCIDENT_COLUMNS), url, table, properties)
