"""Removal of lines that many documents share, by sorted runs of line hashes.

The hashes of all lines are dealt to range partitions and sorted by hash,
newest document and position, so all places of a line are one run that a task
reads in order: its first document keeps the line, the others lose it. A line
that is frequent enough to fill several partitions is cut between documents;
the runs at both ends of a partition are therefore settled afterwards, from
their totals over all partitions. What comes back is a compressed bitmap of
the lines that stay for each document that loses any, not its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areacast.llm.shared import ascii_lower, read_table, version_of, written

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _settled_runs(min_docs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads sorted places of lines and passes on those that are lost or still open."""
    def settle(rows: pa.Table, first_open: bool, last_open: bool) -> pa.Table:
        high, low, version = (rows[name].to_numpy() for name in ("high", "low", "version"))
        ids = rows["id"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        new_run = np.ones(len(high), bool)
        new_run[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        new_doc = new_run.copy()
        new_doc[1:] |= (ids[1:] != ids[:-1]) | (version[1:] != version[:-1])
        starts, run = np.flatnonzero(new_run), np.cumsum(new_run) - 1
        lost = (np.add.reduceat(new_doc.astype(np.int64), starts) >= min_docs)[run] & (ids != ids[starts][run])
        is_open = ((run == 0) & first_open) | ((run == run[-1]) & last_open)
        passed = np.flatnonzero(lost | is_open)
        return rows.take(pa.array(passed)).append_column("new_doc", pa.array(new_doc[passed])).append_column(
            "open", pa.array(is_open[passed]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run: list[pa.RecordBatch] = []  # the rows read since the last settled run
        first = True
        for batch in batches:
            if not batch.num_rows:
                continue
            last = [batch[name][-1].as_py() for name in ("high", "low")]
            run.append(batch)
            if last == [run[0][name][0].as_py() for name in ("high", "low")]:
                continue
            rows = pa.Table.from_batches(run)
            same = (batch["high"].to_numpy() == last[0]) & (batch["low"].to_numpy() == last[1])
            tail = int(same.sum())
            yield from settle(rows.slice(0, len(rows) - tail), first, False).to_batches()
            run, first = [batch.slice(batch.num_rows - tail)], False
        if run:
            yield from settle(pa.Table.from_batches(run), first, True).to_batches()
    return read


@F.arrow_udf(T.BinaryType())
def _bitmap(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    bitmaps = []
    for n, lines in zip(n_lines.to_pylist(), dropped):
        keep = np.ones(n, bool)
        keep[lines.values.to_numpy()] = False
        bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(bitmaps, pa.binary())


def line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines stay in each document that loses any.

    Lines are equal when they are so after stripping ASCII white space and
    lower-casing A-Z. A line of at least ``min_chars`` code points found in
    ``min_docs`` documents or more stays in the one with the largest id, as
    often as it occurs there, and is lost in all others.

    Returned: ``id``, ``version`` (``version_of`` the text, as ids may repeat),
    ``n_lines``, ``n_dropped`` and ``keep``: a bit for each line, 1 if it
    stays, from the highest bit of the first byte on, compressed by zlib. A
    null or empty text is one empty line. A null id is smaller than all
    others. Rows with one id but different texts count as different documents
    and keep or lose a line together; repeated rows count once.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    lines = docs.select(
        F.col(id_col).alias("id"), version_of(F.col(text_col)).alias("version"),
        F.split(F.coalesce(F.col(text_col), F.lit("")), "\n").alias("lines")).select(
        "id", "version", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("line_no", "line"))
    keys = lines.withColumn("key", ascii_lower(F.btrim("line", F.lit(WHITE_SPACE)))).filter(
        F.char_length("key") >= min_chars)
    places = written(keys.select(F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"),
                                 "id", "version", "line_no", "n_lines"), "line-places")

    order = ["high", "low", F.desc_nulls_last("id"), "version"]
    runs = written(places.repartitionByRange(*order).sortWithinPartitions(*order, "line_no").mapInArrow(
        _settled_runs(min_docs), f"high long, low long, id {id_type}, version long, line_no int, n_lines int, "
                                 "new_doc boolean, open boolean"), "line-runs")
    # At most two runs of a partition are open, so their totals are small enough to broadcast.
    totals = runs.filter("open").groupBy("high", "low").agg(
        F.max("id").alias("newest"), F.count_if("new_doc").alias("docs")).filter(F.col("docs") >= min_docs)
    opened = runs.filter("open").join(F.broadcast(totals), ["high", "low"]).filter(
        ~F.col("id").eqNullSafe(F.col("newest")))
    dropped = runs.filter("not open").select("id", "version", "n_lines", "line_no").unionByName(
        opened.select("id", "version", "n_lines", "line_no"))
    return dropped.groupBy("id", "version", "n_lines").agg(F.collect_set("line_no").alias("dropped")).select(
        "id", "version", F.col("n_lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"), _bitmap("n_lines", "dropped").alias("keep"))


@F.arrow_udf(T.StringType())
def _kept_lines(text: pa.Array, keep: pa.Array) -> pa.Array:
    kept = []
    for row, bits in zip(text, keep):
        lines = None if row.as_py() is None else row.as_py().split("\n")
        kept.append(lines and "\n".join(
            line for line, stays in zip(lines, np.unpackbits(np.frombuffer(zlib.decompress(bits.as_py()), np.uint8)).tolist())
            if stays))
    return pa.array(kept, pa.string())


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that the bitmap keeps, joined by line feeds; all of them if it is null."""
    changed = _kept_lines(F.when(keep.isNotNull(), text), keep)
    return F.when(keep.isNull(), text).otherwise(changed)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """The documents without the lines that they lose by ``line_bitmaps``.

    Returned, one row per input row: the id, ``n_lines`` (before), ``n_dropped``,
    the bitmap ``keep`` (null if every line stays) and the text that is left
    under ``text_col``, empty for a null one. Other columns are ignored.
    """
    bitmaps = line_bitmaps(docs, id_col, text_col, min_chars, min_docs).select(
        F.col("id").alias("own_id"), F.col("version").alias("own_version"), "n_dropped", "keep")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        version_of(F.col(text_col)).alias("version"))
    return texts.join(
        bitmaps, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("version") == F.col("own_version")), "left").select(
        F.col("id").alias(id_col), F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"), "keep", kept_lines(F.col("text"), F.col("keep")).alias(text_col))


def documents_without_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines every document loses because others have them too, and the digest of what is left."""
    return drop_shared_lines(read_table(spark, tables, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
