"""Packing documents into training sequences of a fixed number of tokens.

The packing is planned on how many pieces there are of each length, a table
with one row per length however many documents there are. The plan is a list
of patterns, each a set of lengths that share a sequence and the number of
sequences built like it. Pieces then find their place by their rank among the
pieces of their length, so the plan is as tight as if one machine had seen
every document, and no document passes through the driver.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areacast.llm.shared import read_table, written

SEQUENCE_TOKENS = 4096
#: Id that ends every document.
END_ID = 1
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Marks that the tokenizer always parts from a letter or digit beside them.
MARKS = b".,;:!?*#%$&()"


class WordIds(dict):
    """The token ids of a word as little-endian 32-bit numbers, worked out once per worker.

    The tokenizer drops white space and never joins what white space divides,
    so a text's ids are those of its words in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        plain = word.lower()
        bare = plain.strip(MARKS)
        if plain != word:
            out = self[plain]
        elif bare != word and bare[:1].isalnum() and bare[-1:].isalnum():
            before, _, after = word.partition(bare)
            out = (self[before] if before else b"") + self[bare] + (self[after] if after else b"")
        else:
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
            out = np.array(ids, "<u4").tobytes()
        self[word] = out
        return out

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


_word_ids: dict[str, WordIds] = {}


def text_ids(path: str, text: str | None) -> bytes:
    """Token ids of a whole text, four bytes each; none for a null text."""
    if path not in _word_ids:
        _word_ids[path] = WordIds(path)
    return _word_ids[path].of_text((text or "").encode())


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """Best-two-fit over a table of lengths: (number of sequences, their lengths) pairs.

    A sequence starts with the longest piece left and is filled with the
    longest piece that fits, again and again. Then its shortest piece is
    replaced by the two pieces that fill the gap it leaves more tightly, if
    there are such. The finished pattern is repeated while its lengths last.
    """
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    plan = []
    while lengths:
        used: Counter[int] = Counter()
        gap = size

        def longest(limit: int) -> int:
            """The longest length of at most ``limit`` of which a piece is left, else 0."""
            i = bisect.bisect_right(lengths, limit)
            while i and left[lengths[i - 1]] <= used[lengths[i - 1]]:
                i -= 1
            return lengths[i - 1] if i else 0

        while piece := longest(gap):
            used[piece] += 1
            gap -= piece
        if gap and len(used) + max(used.values()) > 2:
            shortest = min(used)
            used[shortest] -= 1
            room, best = gap + shortest, (shortest, 0, 0)
            for larger in lengths[bisect.bisect_left(lengths, -(-room // 2)):bisect.bisect_left(lengths, room)]:
                if left[larger] > used[larger]:
                    used[larger] += 1
                    other = longest(min(larger, room - larger))
                    used[larger] -= 1
                    if other and larger + other > best[0]:
                        best = (larger + other, larger, other)
                        if best[0] == room:
                            break
            for piece in best[1:] if best[1] else (shortest,):
                used[piece] += 1
            used = +used
        times = min(left[piece] // n for piece, n in used.items())
        plan.append((times, sorted(used.elements(), reverse=True)))
        for piece, n in used.items():
            left[piece] -= n * times
            if not left[piece]:
                del left[piece]
                lengths.pop(bisect.bisect_left(lengths, piece))
    return plan


def _places(plan: list[tuple[int, list[int]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """By length: first rank, first sequence, pieces a sequence, and offset of the first, by pattern."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: Counter[int] = Counter()
    sequence = 0
    for times, pieces in plan:
        offset = 0
        for length, n in sorted(Counter(pieces).items(), reverse=True):
            rows.setdefault(length, []).append((ranks[length], sequence, n, offset))
            ranks[length] += n * times
            offset += n * length
        sequence += times
    return {length: tuple(np.array(x, np.int64) for x in zip(*own)) for length, own in rows.items()}


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer_path: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document in a sequence of at most ``size`` tokens, in as few sequences as it can.

    A document's tokens are those of ``tokenizer_path`` (by default the word
    tokenizer in the folder TOKENIZER_DIR), then one end id. Only a document
    longer than ``size`` is cut, into pieces of ``size`` and a shorter last one.

    Returned, one row per piece: the id, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (checksum of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``. A null or
    empty text is its end id alone. Each input row is packed, so repeated rows
    and null ids are too. Other columns are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        seen: Counter[int] = Counter()
        task = TaskContext.get().partitionId()
        for batch in batches:
            rows, piece, start, length, crc, rank = [], [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = text_ids(path, text.as_py()) + END_ID.to_bytes(4, "little")
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(n := len(part) // 4)
                    crc.append(zlib.crc32(part))
                    rank.append(seen[n])
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                 pa.array([task] * len(rows), pa.int32()), pa.array(rank, pa.int64())],
                ["id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    id_type = docs.schema[id_col].dataType.simpleString()
    pieces = written(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long, task int, rank long"), "pieces")

    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    totals = by_task.groupBy("length").agg(F.sum("n").alias("n"))
    places = _places(plan_sequences({row.length: row.n for row in totals.collect()}, size))
    before = by_task.select("length", "task", (F.sum("n").over(
        Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 5))
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            for own in np.unique(length):
                first, start, each, base = places[int(own)]
                at = np.flatnonzero(length == own)
                pattern = np.searchsorted(first, rank[at], "right") - 1
                turn, slot = np.divmod(rank[at] - first[pattern], each[pattern])
                sequence[at] = start[pattern] + turn
                offset[at] = base[pattern] + slot * own
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return (pieces.join(before, ["length", "task"])
            .select("id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
            .mapInArrow(place, f"id {id_type}, piece int, start long, length long, ids_crc32 long, "
                               "sequence_id long, offset long")
            .withColumnRenamed("id", id_col))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document's tokens lie in the training sequences."""
    return pack_documents(read_table(spark, tables, "documents"))
