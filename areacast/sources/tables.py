"""The input tables: one Parquet dataset per table name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areacast.schemas import INCIDENT_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def conform_incidents(df: DataFrame) -> DataFrame:
    """Project any incident table onto the store's columns and types.

    Absent columns become typed NULLs, so stores and batches from different
    sources always share one schema and can be appended to each other.
    """
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in INCIDENT_SCHEMA.fields])


def read_incidents(spark: SparkSession, tables_dir: str, name: str = "raw_crimes") -> DataFrame:
    """The incident store table, conformed to the store schema."""
    return conform_incidents(read_table(spark, tables_dir, name))
