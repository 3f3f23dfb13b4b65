"""What several operators need: words, keys of rows, and tables written once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areacast.session import new_run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but the six ASCII white-space characters."""
    blanks = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", " " * 5)
    return F.filter(F.split(blanks, " "), lambda word: word != "")


def version_of(text: Column) -> Column:
    """A hash that tells apart different texts under one repeated or null id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written once to the shared work folder and read back.

    Later steps start from the files, so a lost executor costs a re-read and
    not the work that made the rows.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
