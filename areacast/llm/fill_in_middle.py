"""Fill-in-the-middle training texts from a piece table.

A document's text and the sentinels are two buffers that never change. What a
document looks like is a list of pieces, each a range of bytes in one of them:
cutting a text splits its one piece in three, and an arrangement puts them in
another order with sentinels between. Digests are taken piece by piece,
without building the text. To restore a text, the arranged one is cut at its
sentinels and its pieces are put back by the inverse permutation.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areacast.llm.shared import read_table

#: What stands before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
SENTINEL_BUFFER = "".join(SENTINELS)
#: Order of prefix (0), suffix (1) and middle (2) in each form.
ARRANGEMENTS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}
#: Order of prefix, middle and suffix in the text itself.
READING_ORDER = (0, 2, 1)


def _piece(start: Column, end: Column, sentinel: bool = False) -> Column:
    return F.struct(F.lit(sentinel).alias("sentinel"), start.cast("int").alias("start"),
                    (end - start).cast("int").alias("length"))


def _sentinel(part: int) -> Column:
    start = sum(len(s) for s in SENTINELS[:part])
    return _piece(F.lit(start), F.lit(start + len(SENTINELS[part])), sentinel=True)


def _bytes_before(text: Column, chars: Column) -> Column:
    return F.octet_length(F.substring(text, F.lit(1), chars))


def arranged_pieces(text: Column, form: Column, first: Column, second: Column) -> Column:
    """The pieces of ``text`` cut after ``first`` and ``second`` code points, in the order of ``form``.

    A form other than ``psm`` and ``spm`` leaves the text in one piece.
    """
    end = F.octet_length(text)
    cuts = _bytes_before(text, first), _bytes_before(text, second)
    parts = _piece(F.lit(0), cuts[0]), _piece(cuts[1], end), _piece(*cuts)
    pieces = F.array(_piece(F.lit(0), end))
    for name, order in ARRANGEMENTS.items():
        moved = F.array(*[piece for part in order for piece in (_sentinel(part), parts[part])])
        pieces = F.when(form == name, moved).otherwise(pieces)
    return pieces


def restored_pieces(arranged: Column, form: Column) -> Column:
    """The pieces of an arranged text that make up the original one, in its reading order."""
    starts = [F.octet_length(F.substring_index(arranged, sentinel, 1)) for sentinel in SENTINELS]
    pieces = F.array(_piece(F.lit(0), F.octet_length(arranged)))
    for name, order in ARRANGEMENTS.items():
        ends = dict(zip(order, [*(starts[part] for part in order[1:]), F.octet_length(arranged)]))
        back = F.array(*[_piece(starts[part] + len(SENTINELS[part]), ends[part]) for part in READING_ORDER])
        pieces = F.when(form == name, back).otherwise(pieces)
    return pieces


def joined(text: Column, pieces: Column) -> Column:
    """The text that a list of pieces over ``text`` stands for."""
    buffers = F.encode(text, "utf-8"), F.encode(F.lit(SENTINEL_BUFFER), "utf-8")
    return F.array_join(F.transform(pieces, lambda piece: F.decode(F.substring(
        F.when(piece["sentinel"], buffers[1]).otherwise(buffers[0]), piece["start"] + 1, piece["length"]), "utf-8")), "")


@F.arrow_udf(T.StringType())
def piece_digest(text: pa.Array, pieces: pa.Array) -> pa.Array:
    """SHA-256, as lower-case hex, of the text that a list of pieces over ``text`` stands for."""
    sentinels, digests = memoryview(SENTINEL_BUFFER.encode()), []
    bounds = np.asarray(pieces.offsets).tolist()
    parts = pieces.values
    ranges = list(zip(*(parts.field(name).to_pylist() for name in ("sentinel", "start", "length"))))
    for row, (begin, end) in enumerate(zip(bounds, bounds[1:])):
        buffer = memoryview(text[row].as_buffer())
        digest = hashlib.sha256()
        for sentinel, start, length in ranges[begin:end]:
            digest.update((sentinels if sentinel else buffer)[start:start + length])
        digests.append(digest.hexdigest())
    return pa.array(digests, pa.string())


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """Cut documents into prefix, middle and suffix and choose the order of the parts.

    The cuts and the form follow from the id and ``seed`` alone, so a repeated
    run gives the same texts. About ``percent`` of the documents are
    rearranged, ``spm_percent`` of those with the suffix first. Cuts fall
    between code points, and any part may be empty. A text that is empty or
    holds a sentinel stays ``plain``.

    Returned, one row per input row: the id, ``n`` (code points), ``form``
    (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars``
    (null if plain), the unchanged text under ``text_col`` and its ``pieces``;
    ``joined`` makes them a text. A null text counts as empty, a null id as
    an empty one. Repeated rows are treated alike. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cuts = [draws[0] % (F.col("n") + 1), draws[1] % (F.col("n") + 1)]
    marked = F.lit(False)
    for sentinel in SENTINELS:
        marked |= F.col("text").contains(sentinel)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "id", "text", digest.alias("digest"), F.char_length("text").cast("long").alias("n"))
    rows = rows.select(
        "id", "text", "n", F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"),
        F.when((F.col("n") == 0) | marked | (draws[2] % 100 >= percent), "plain")
        .when(draws[3] % 100 < spm_percent, "spm").otherwise("psm").alias("form"))
    cut = F.col("form") != "plain"
    return rows.select(
        F.col("id").alias(id_col), "n", "form", F.when(cut, F.col("first")).alias("prefix_chars"),
        F.when(cut, F.col("second") - F.col("first")).alias("middle_chars"), F.col("text").alias(text_col),
        arranged_pieces(F.col("text"), F.col("form"), F.col("first").cast("int"), F.col("second").cast("int")).alias("pieces"))


def rearranged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How every document is cut and arranged, with digests of its new text and of the text restored from it."""
    docs = fill_in_middle(read_table(spark, tables, "documents")).withColumn(
        "arranged", joined(F.col("text"), F.col("pieces")))
    return docs.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        piece_digest("text", "pieces").alias("output_sha256"),
        piece_digest("arranged", restored_pieces(F.col("arranged"), F.col("form"))).alias("restored_sha256"))
