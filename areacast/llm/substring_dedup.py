"""Removal of passages that occur more than once in a corpus.

Seeds: in every window of words the eight-word gram of smallest hash is its
anchor, so two equal windows always have the same anchor. Each anchor keeps
the run of windows that chose it, its context. Only anchors found at two or
more places go on. Where their contexts are equal, all windows repeat.
Elsewhere the match is extended to the left and right within the contexts by
comparing their windows, which gives the first and last window that repeats.
Both steps group by hash, so a passage shared by very many documents costs a
row for each place and never a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areacast.llm.shared import read_table, version_of, written
from areacast.llm.word_hashes import RangeHash, row_of, sequence_hashes, word_blocks

WINDOW_WORDS = 35
#: Words of an anchor. Shorter ones repeat by chance, longer ones need more anchors.
ANCHOR_WORDS = 8


def last_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in each ``width`` neighbours, the last of equal ones."""
    best, at, span = values, np.arange(len(values), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        later = best[step:] <= best[:-step]
        best, at = np.where(later, best[step:], best[:-step]), np.where(later, at[step:], at[:-step])
        span += step
    return at


def _anchors(window: int, anchor: int):
    """From (id, version, text) to a row for each anchor and its context."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, words in word_blocks(batch.column(2)):
                if len(words) < window:
                    continue
                rows = row_of(bounds)
                starts = np.arange(len(words) - window + 1)
                grams = sequence_hashes(words, anchor)
                at = last_smallest(grams, window - anchor + 1)
                inside = rows[starts] == rows[starts + window - 1]
                starts, at = starts[inside], at[inside]
                if not len(starts):
                    continue
                new = np.flatnonzero(np.diff(at, prepend=-1))
                first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
                context = RangeHash(words)(first, last + window)
                owner = pa.array(rows[first] + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner),
                     pa.array(grams[at[new]].view(np.int64)), pa.array(context.view(np.int64)),
                     pa.array((first - bounds[rows[first]]).astype(np.int32)),
                     pa.array((last - first + 1).astype(np.int16))],
                    ["id", "version", "anchor", "context", "first", "windows"])
    return find


def _context_windows(window: int):
    """From (text, contexts) to a row for each window of each context."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts = batch.column(1)
            sizes = np.diff(contexts.offsets.to_numpy())
            ends = np.concatenate([[0], np.cumsum(sizes)])
            parts = contexts.flatten()
            anchor, context, first, count = (parts.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            for row, bounds, words in word_blocks(batch.column(0)):
                own = slice(ends[row], ends[row + len(bounds) - 1])
                begin = first[own] + np.repeat(bounds[:-1], sizes[row:row + len(bounds) - 1])
                each = count[own].astype(np.int64)
                shift = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                starts = np.repeat(begin, each) + shift
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(anchor[own], each)), pa.array(np.repeat(context[own], each)),
                     pa.array(shift.astype(np.int16)),
                     pa.array(RangeHash(words)(starts, starts + window).view(np.int64))],
                    ["anchor", "context", "shift", "window"])
    return extend


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, text, spans) to the text without the words in the spans."""
    for batch in batches:
        n_words, n_removed, texts, spans = [], [], [], []
        for text, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = (text or "").encode().split()
            merged: list[list[int]] = []
            for begin, end in sorted((span["begin"], span["end"]) for span in own or ()):
                if merged and begin <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([begin, end])
            n_words.append(len(words))
            for begin, end in reversed(merged):
                del words[begin:end]
            n_removed.append(n_words[-1] - len(words))
            texts.append(b" ".join(words).decode())
            spans.append([{"begin": begin, "end": end} for begin, end in merged])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.string()),
             pa.array(spans, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))],
            ["id", "n_words", "n_removed", "text", "spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word inside a run of ``window`` words that also starts anywhere else.

    Words are runs of anything but ASCII white space, unchanged. A run counts
    wherever else it starts, the same document included, and every copy goes,
    the first too. Runs are judged on the input, not on what is left of it.

    Returned, one row per input row: the id, ``n_words``, ``n_removed``, the
    text that is left (words joined by one space) under ``text_col`` and
    ``spans``, the maximal repeats as word positions. A null or short text
    has no repeats. Repeated rows repeat each other's text and both lose it.
    Rows may share an id or have none. Other columns are ignored.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"window must be at least {ANCHOR_WORDS} words")
    texts = docs.select(F.col(id_col).alias("id"), version_of(F.col(text_col)).alias("version"),
                        F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    same_row = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["version"] == b["version"])

    seeds = written(texts.mapInArrow(
        _anchors(window, ANCHOR_WORDS),
        f"id {id_type}, version long, anchor long, context long, first int, windows short"), "anchors")
    twice = seeds.groupBy("anchor").agg(F.count("*").alias("places")).filter("places > 1").select("anchor")
    seeds = written(seeds.join(twice, "anchor"), "shared-anchors")

    contexts = seeds.groupBy("anchor", "context").agg(
        F.count("*").alias("places"), F.first("windows").alias("windows"),
        F.min(F.struct("id", "version", "first")).alias("at"))
    differing = contexts.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    examples = contexts.join(differing, "anchor").groupBy("at.id", "at.version").agg(
        F.collect_list(F.struct("anchor", "context", "at.first", "windows")).alias("contexts"))
    windows = written(
        texts.join(examples, same_row(texts, examples)).dropDuplicates(["id", "version"])
        .select("text", "contexts").mapInArrow(
            _context_windows(window), "anchor long, context long, shift short, window long"), "windows")
    found = windows.join(
        windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).filter("n > 1").drop("n"),
        ["anchor", "window"])
    extended = found.groupBy("anchor", "context").agg(
        F.min("shift").alias("left"), F.max("shift").alias("right"))
    whole = contexts.filter("places > 1").select(
        "anchor", "context", F.lit(0).cast("short").alias("left"), (F.col("windows") - 1).cast("short").alias("right"))
    repeats = whole.unionByName(extended).groupBy("anchor", "context").agg(
        F.min("left").alias("left"), F.max("right").alias("right"))
    spans = seeds.join(repeats, ["anchor", "context"]).groupBy("id", "version").agg(F.collect_list(F.struct(
        (F.col("first") + F.col("left")).alias("begin"),
        (F.col("first") + F.col("right") + window).alias("end"))).alias("spans"))
    return (texts.join(spans, same_row(texts, spans), "left").select(texts["id"], "text", "spans")
            .mapInArrow(_without, f"id {id_type}, n_words long, n_removed long, text string, "
                                  "spans array<struct<begin int, end int>>")
            .withColumnsRenamed({"id": id_col, "text": text_col}))


def unrepeated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is passages found elsewhere, and the digest of what is left."""
    return remove_repeats(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
