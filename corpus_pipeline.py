"""From raw documents to training sequences.

Each stage takes the documents that its predecessor kept, written as Parquet
and read again, so a stage that fails is repeated from files and not from the
start. ``run`` applies all stages to the table ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from areacast.llm.exact_dedup import drop_copies
from areacast.llm.near_dedup import drop_near_copies
from areacast.llm.packing import pack_documents
from areacast.llm.quality_rules import drop_low_quality
from areacast.llm.shared import read_table, written
from areacast.llm.surrogates import replace_private

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the rules learned from the table ``labels`` accept."""
    return drop_low_quality(docs, read_table(spark, tables, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def anonymous_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with surrogates for personal data."""
    return replace_private(docs).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("personal data", anonymous_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in a folder of tables; returns what the last one gives."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
