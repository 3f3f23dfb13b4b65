"""Hashes of words and word sequences for whole Arrow batches of texts.

Words are runs of anything but ASCII white space. All arithmetic is modulo
2**64 on NumPy arrays, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer text is hashed alone.
BLOCK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(0x5EED)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE_LOWER = _VALUE.copy()
_VALUE_LOWER[65:91] = _VALUE[97:123]
_STEPS = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to n of the base and of its inverse."""
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class RangeHash:
    """Hash of any range of a sequence, equal for equal ranges wherever they lie."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse = _powers_up_to(len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def word_blocks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bounds, hashes) for runs of rows of about BLOCK_BYTES.

    The words of row ``first + i`` have the hashes ``hashes[bounds[i]:bounds[i + 1]]``.
    A null text has no words. With ``lower``, A-Z count as a-z.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    values = _VALUE_LOWER if lower else _VALUE
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        block = data[offsets[row]:offsets[end]]
        rows = offsets[row:end + 1] - offsets[row]
        inside = ~_IS_SPACE[block]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = rows[:-1][rows[:-1] < len(block)]
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        yield row, np.searchsorted(starts, rows), RangeHash(values[block])(starts, ends)
        row = end


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, by the position of its first word."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total += words[i:i + n] * _STEPS[i]
    return mixed(total)


def row_of(bounds: np.ndarray) -> np.ndarray:
    """For each word, the index of its row in the block."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
