"""Exact deduplication by a tree merge of digest runs.

Every row is reduced to the digest of its text and dealt to one of many runs.
A run holds each digest once, with the row that would stay and the number of
rows behind it. Runs then merge in rounds, ``FAN_IN`` at a time: each round
shuffles by (run, digest), so one very frequent text is never more than
``FAN_IN`` rows for any task, however many copies it has. What the last round
finds goes back to the rows through the first runs, which spread the copies
of a frequent text in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areacast.llm.shared import ascii_lower, read_table, written

#: Runs that one round merges into one.
FAN_IN = 16


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest", runs: int | None = None) -> DataFrame:
    """One row per input row, telling which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; equality is that of
    the SHA-256 digest and the length in bytes. ``keep`` names the id that
    stays, ``smallest`` or ``largest``.

    Returned: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    A null text counts as empty. A null id loses to any other id. Repeated
    rows count as copies of each other, but share an id and so are all marked
    ``kept`` or all not; ``drop_copies`` leaves one of them. Other columns
    are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    runs = runs or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = F.min if keep == "smallest" else F.max
    text = ascii_lower(F.col(text_col))
    rows = written(
        docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
            "id", F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("bytes"),
            F.pmod(F.xxhash64("id"), F.lit(runs)).alias("leaf")), "digests")

    merged = rows.groupBy(F.col("leaf").alias("run"), "digest", "bytes").agg(
        best("id").alias("keep_id"), F.count("*").alias("group_size"))
    while runs > 1:
        runs = -(-runs // FAN_IN)
        merged = merged.groupBy(F.floor(F.col("run") / FAN_IN).alias("run"), "digest", "bytes").agg(
            best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))

    leaves = rows.select("leaf", "digest", "bytes").distinct().join(
        merged.drop("run"), ["digest", "bytes"])
    return rows.join(leaves, ["leaf", "digest", "bytes"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """The rows that stay, with all their columns; one row of each group of equal texts.

    Nulls and ties are treated as in ``mark_copies``.
    """
    kept = mark_copies(docs, id_col, text_col, keep).filter("kept").select(
        F.xxhash64(id_col).alias("__id"), F.col("text_sha256").alias("__digest")).distinct()
    marked = docs.withColumns({"__key": F.xxhash64(id_col),
                               "__own": F.sha2(ascii_lower(F.col(text_col)), 256)})
    return (marked.join(kept, (F.col("__key") == F.col("__id")) & (F.col("__own") == F.col("__digest")))
            .dropDuplicates(["__key", "__own"]).select(*[F.col(f"`{c}`") for c in docs.columns]))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the document that stands for its text; the newest id stays."""
    return mark_copies(read_table(spark, tables, "documents"), keep="largest")
