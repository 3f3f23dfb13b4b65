"""Byte-level BPE encoding and decoding as a tree reduction.

A piece of text is encoded by halves, down to single bytes, and the halves are
joined by encoding the bytes around the seam again. A sequence of tokens is the
encoding of its bytes exactly when each pair of neighbours is what its own
bytes encode to, so a seam is settled as soon as the pairs at both ends of the
encoded window hold; until then the window grows. Joining is associative, and
the work for a piece of n bytes is about n log n however long it is. Decoding
concatenates the tokens' bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areacast.llm.shared import read_table

#: Divides a text into pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as a regular expression's character class holds it.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Divides a text into words, each with the space before it, and white space;
#: no piece of SPLIT_PATTERN crosses from one into the next.
WORD_PATTERN = rf" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Short parts of words and short windows whose ids a worker remembers, and the bytes that such a part has at most.
REMEMBERED_PARTS, PART_BYTES = 1 << 17, 16
#: Tokens whose bytes are put together at once.
DECODED_TOKENS = 1024


class BytePairs(dict):
    """Encoder and decoder for one table of ranks; as a dictionary, the ids of words met so far."""

    def __init__(self, path: str):
        import regex
        import tiktoken
        with open(path, "rb") as lines:
            self._ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bytes = {rank: token for token, rank in self._ranks.items()}
        self._words = re.compile(WORD_PATTERN).findall
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        # The library takes text, and a window of bytes may start inside a character. So each byte
        # stands for the character of that number; those from 128 on are two bytes in UTF-8.
        as_text = {token.decode("latin-1").encode(): rank for token, rank in self._ranks.items()}
        for lone in range(128, 256):
            as_text.setdefault(bytes([lone]), len(as_text) + 256)
        self._whole = tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=as_text, special_tokens={})
        self._short_window = lru_cache(REMEMBERED_PARTS)(self._merged)
        self._pair_holds = lru_cache(REMEMBERED_PARTS)(self._is_encoded)
        self._short_part = lru_cache(REMEMBERED_PARTS)(self.encode_piece)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = array("i")
        for piece in self._pieces(word):
            ids.extend(self.encode_piece(piece.encode()))
        self[word] = out = ids.tobytes()
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each."""
        return b"".join(map(self.__getitem__, self._words(text)))

    def decode(self, ids: Sequence[int]) -> bytes:
        """The bytes of the tokens, concatenated."""
        if len(ids) <= DECODED_TOKENS:
            return b"".join(map(self._bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        if len(piece) == 1:
            return (self._ranks[piece],)
        middle = len(piece) // 2
        half = self._short_part if middle < PART_BYTES else self.encode_piece
        return self.join(half(piece[:middle]), half(piece[middle:]))

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two encoded byte strings put together."""
        if not left or not right or self._pair_holds(left[-1], right[0]):
            return left + right
        before = after = 1
        while True:
            before, after = min(before, len(left)), min(after, len(right))
            kept, rest = left[:len(left) - before], right[after:]
            window = self._window(self.decode(left[len(left) - before:] + right[:after]))
            left_holds = not kept or self._pair_holds(kept[-1], window[0])
            right_holds = not rest or self._pair_holds(window[-1], rest[0])
            if left_holds and right_holds:
                return kept + window + rest
            before, after = before if left_holds else 2 * before, after if right_holds else 2 * after

    def _is_encoded(self, first: int, second: int) -> bool:
        return self._merged(self._bytes[first] + self._bytes[second]) == (first, second)

    def _window(self, window: bytes) -> tuple[int, ...]:
        return self._short_window(window) if len(window) <= PART_BYTES else self._merged(window)

    def _merged(self, window: bytes) -> tuple[int, ...]:
        return tuple(self._whole.encode_ordinary(window.decode("latin-1")))


@lru_cache(4)
def byte_pairs(path: str) -> BytePairs:
    """The coder for a file of ranks, loaded once per worker."""
    return BytePairs(path)


def ranks_file() -> str:
    """The table of ranks in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _encoded(coder: BytePairs, texts: pa.Array) -> pa.Array:
    ids = [coder.encode(text.as_py() or "") for text in texts]
    offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _decoded(coder: BytePairs, rows: pa.Array) -> pa.Array:
    # One row's ids at a time: as Python numbers, those of a whole batch would fill the worker's memory.
    return pa.array((None if row.values is None else coder.decode(row.values.to_numpy().tolist()) for row in rows), pa.binary())


def encode_text(text: Column | str, path: str | None = None) -> Column:
    """Token ids of a text as ``array<int>``; empty for a null or empty text.

    No string in a text is special. Texts of any length are encoded whole.
    """
    path = path or ranks_file()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _encoded(byte_pairs(path), texts)

    return encode(text)


def decode_ids(ids: Column | str, path: str | None = None) -> Column:
    """Bytes of a list of token ids; null for null. An unknown id is an error."""
    path = path or ranks_file()

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield _decoded(byte_pairs(path), rows)

    return decode(ids)


def encode_and_decode(text: Column | str, path: str | None = None) -> Column:
    """The ids of a text, as ``encode_text`` gives them, and the bytes that they decode to, in one pass."""
    path = path or ranks_file()

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids = _encoded(byte_pairs(path), texts)
            yield pa.StructArray.from_arrays([ids, _decoded(byte_pairs(path), ids)], ["ids", "decoded"])

    return both(text)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to, to verify a tokenised corpus."""
    docs = read_table(spark, tables, "documents").select("doc_id", encode_and_decode("text").alias("coded"))
    return docs.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))
