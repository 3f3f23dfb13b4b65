"""Cleaning a landed batch into silver incident rows.

The steps, in order: check the required columns, type the text leniently,
keep the first delivered row of each id, drop rows that lack an occurrence
time, an offence type or an area, and project onto the store's columns.

Deduplication runs before the completeness filter on purpose: if the first
delivered copy of an id is incomplete, the id is lost even when a later copy
is complete: the first delivery decides, whatever arrives after it.

"First delivered" is the smallest ``_seq`` (delivery position) within a batch.
It is computed with a grouped ``min`` over a struct that leads with ``_seq``,
which Spark aggregates partially on the map side, so an id repeated millions
of times is reduced before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areacast.functions.parsing import integer_from_number, parse_double, parse_timestamp
from areacast.schemas import (
    COMPLETE_COLUMNS, DOUBLE_COLUMNS, INCIDENT_SCHEMA, INTEGER_COLUMNS,
    REQUIRED_COLUMNS, TIMESTAMP_COLUMNS)


class BatchValidationError(ValueError):
    """A batch is structurally unusable and must not be cleaned."""


def missing_required_columns(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> list[str]:
    """Names in ``required`` that ``df`` lacks, sorted."""
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def validate_columns(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> bool:
    """True when every required column exists."""
    return not missing_required_columns(df, required)


def validate_rows(df: DataFrame) -> bool:
    """True when the batch has at least one row."""
    return not df.isEmpty()


def coerce_types(df: DataFrame) -> DataFrame:
    """Replace the text columns with their typed versions; others unchanged.

    The columns of a kind are typed as one array, by one expression. A copy of
    it for each column would give a projection so long that the JVM never
    compiles it, which takes more than twice the time. A non-whole code fails
    the query when evaluated.
    """
    def code(column: Column) -> Column:
        return integer_from_number(column["text"], parse_double(column["text"]), column["name"])

    def text(c: str) -> Column:
        return F.col(c).cast("string")

    def named(c: str) -> Column:
        return F.struct(F.lit(c).alias("name"), text(c).alias("text"))

    kinds = [(TIMESTAMP_COLUMNS, text, parse_timestamp), (DOUBLE_COLUMNS, text, parse_double), (INTEGER_COLUMNS, named, code)]
    arrays: dict[str, Column] = {}
    typed: dict[str, Column] = {}
    for columns, given, parse in kinds:
        present = [c for c in columns if c in df.columns]
        if present:
            kind = f"_typed_{len(arrays)}"
            arrays[kind] = F.transform(F.array(*map(given, present)), parse)
            typed |= {c: F.get(kind, F.lit(i)) for i, c in enumerate(present)}
    return df.withColumns(arrays).withColumns(typed).drop(*arrays)


def drop_location(df: DataFrame) -> DataFrame:
    """Drop the nested ``location`` point; the flat coordinates carry it."""
    return df.drop("location")


def incomplete(df: DataFrame) -> Column:
    """True for a typed row lacking date, primary_type or community_area."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in COMPLETE_COLUMNS])


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep typed rows whose date, primary_type and community_area are set.
    Empty or blank text is a value, not a missing one."""
    return df.where(~incomplete(df))


def first_delivered(df: DataFrame, group_cols: tuple[str, ...] = ("batch",),
                    id_col: str = "id", order_col: str = "_seq") -> DataFrame:
    """One row per (``group_cols``, ``id_col``): the row with the smallest
    ``order_col``. NULL ids form one group, as any other value."""
    keys = [c for c in group_cols if c in df.columns] + [id_col]
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_first"))
            .select(*keys, "_first.*")
            .select(*df.columns))


def to_silver(df: DataFrame) -> DataFrame:
    """Project onto the store's columns in storage order, with typed NULLs
    for absent columns, so every batch appends with one schema."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in INCIDENT_SCHEMA.fields])


def clean_batch(bronze: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Clean one landed batch into silver rows, one per surviving id.

    Raises :class:`BatchValidationError` when a required column is absent.
    A non-whole number in a code column fails the query when it runs.
    """
    missing = missing_required_columns(bronze, required)
    if missing:
        raise BatchValidationError(f"batch lacks required columns: {', '.join(missing)}")
    typed = drop_location(coerce_types(bronze))
    if "_seq" not in typed.columns:
        raise BatchValidationError("batch lacks its delivery positions (_seq)")
    firsts = first_delivered(typed.drop("batch"), group_cols=())
    return to_silver(drop_incomplete(firsts))


def rejection_reasons(bronze: DataFrame) -> DataFrame:
    """Every landed row with the reason cleaning removes it, or NULL if kept.

    ``reason`` is ``duplicate`` when an earlier row of the same batch and id
    exists, else the first of ``missing_date``, ``missing_primary_type`` and
    ``missing_community_area`` that applies after typing.
    """
    typed = coerce_types(bronze.select("batch", "_seq", "id", "date", "primary_type",
                                       "community_area"))
    firsts = (bronze.groupBy("batch", "id").agg(F.min("_seq").alias("_first_seq")))
    joined = typed.join(firsts, typed["batch"].eqNullSafe(firsts["batch"])
                        & typed["id"].eqNullSafe(firsts["id"]), "left").select(
        typed["batch"], typed["_seq"], typed["id"], typed["date"], typed["primary_type"],
        typed["community_area"], firsts["_first_seq"])
    reason = (F.when(F.col("_seq") != F.col("_first_seq"), F.lit("duplicate"))
              .when(F.col("date").isNull(), F.lit("missing_date"))
              .when(F.col("primary_type").isNull(), F.lit("missing_primary_type"))
              .when(F.col("community_area").isNull(), F.lit("missing_community_area")))
    return joined.select("batch", "_seq", "id", reason.alias("reason"))


def cleaning_report(bronze: DataFrame) -> DataFrame:
    """Row accounting of cleaning per batch.

    ``rows_read = duplicates_dropped + incomplete_dropped + rows_clean``.
    """
    typed = coerce_types(bronze.select("batch", "_seq", "id", *COMPLETE_COLUMNS))
    deliveries = typed.groupBy("batch", "id", "_seq").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(incomplete(typed)).alias("lacking"))
    ids = deliveries.groupBy("batch", "id").agg(
        F.sum("n").alias("n"), F.min(F.struct("_seq", "n", "lacking")).alias("first"))
    return ids.groupBy("batch").agg(
        F.sum("n").alias("rows_read"),
        F.sum(F.col("n") - F.col("first.n")).alias("duplicates_dropped"),
        F.sum("first.lacking").alias("incomplete_dropped"),
        F.sum(F.col("first.n") - F.col("first.lacking")).alias("rows_clean"),
    )


__all__ = [
    "BatchValidationError", "missing_required_columns", "validate_columns",
    "validate_rows", "coerce_types", "drop_location", "incomplete",
    "drop_incomplete", "first_delivered", "to_silver", "clean_batch",
    "rejection_reasons", "cleaning_report",
]
