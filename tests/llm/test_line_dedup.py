"""Shared lines against a brute-force version, on made-up documents."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from areacast.llm.line_dedup import drop_shared_lines, line_bitmaps


def brute_force(rows, min_chars, min_docs):
    """For each row, its number of lines and the lines that stay."""
    def key(line):
        stripped = line.strip(" \t\n\x0b\x0c\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in stripped)
    split = [(i, (text or "").split("\n")) for i, text in rows]
    holders = defaultdict(set)
    for (i, lines), (_, text) in zip(split, rows):
        for line in lines:
            holders[key(line)].add((i, text))
    def stays(i, line):
        found = holders[key(line)]
        ids = [other for other, _ in found if other is not None]
        newest = max(ids) if ids else None
        return len(key(line)) < min_chars or len(found) < min_docs or i == newest
    return [(i, len(lines), "\n".join(line for line in lines if stays(i, line))) for i, lines in split]


def made_up_rows(n, seed=3):
    rng = random.Random(seed)
    lines = ["", " ", "short", "é" * 9, "a common line of ten or more", " A COMMON line of ten or more\t", "ÉCLAIR und noch mehr",
             "éclair und noch mehr", "\x0bpadded line of text\x0c", "PADDED line of text"] + [f"line number {i} of many" for i in range(30)]
    return [(i, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for i in range(n)]


def found(docs, **options):
    return [(r.doc_id, r.n_lines, r.text) for r in drop_shared_lines(docs, **options).collect()]


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_lines_equal_brute_force(spark, documents, odd_rows, partitions):
    rows = made_up_rows(200) + odd_rows + [(None, "a common line of ten or more"), (3, "line number 1 of many")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # more partitions cut the runs of frequent lines
    try:
        got = found(documents(rows), min_chars=10, min_docs=3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    key = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted(got, key=key) == sorted(brute_force(rows, 10, 3), key=key)


def test_a_line_in_every_document_stays_once(documents):
    rows = [(i, f"the one line that all have\nonly in {i}") for i in range(3000)]
    texts = {i: text for i, _, text in found(documents(rows))}
    assert texts.pop(2999) == rows[2999][1]
    assert all(text == f"only in {i}" for i, text in texts.items())


def test_bitmaps_mark_the_lines_that_stay(documents):
    shared = "a line of more than twenty characters"
    rows = [(1, f"x\n{shared}\ny\n{shared}"), (2, shared), (3, shared)]
    bitmaps = {r.id: r for r in line_bitmaps(documents(rows)).collect()}
    assert set(bitmaps) == {1, 2} and bitmaps[1].n_dropped == 2 and bitmaps[1].n_lines == 4
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmaps[1].keep), np.uint8))[:4]
    assert bits.tolist() == [1, 0, 1, 0]
    assert found(documents([])) == []
