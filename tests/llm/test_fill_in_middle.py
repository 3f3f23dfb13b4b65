"""Rearranged texts against a plain version, and exact round trips; all texts are made up."""

import hashlib

from pyspark.sql import functions as F

from areacast.llm.fill_in_middle import fill_in_middle, joined, piece_digest, restored_pieces


def plain_version(doc_id, text, percent=90, spm_percent=20):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    n = len(text)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= percent:
        return n, "plain", None, None, text
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if h4 % 100 < spm_percent:
        return n, "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_cuts_and_restored_texts(documents, odd_rows):
    rows = odd_rows + [(i, f"<S é😀 日本 >{i}<P\n<" * (i % 5) + "M>") for i in range(10, 300)] + [(300, "a <M> b"), (301, "ab")]
    docs = fill_in_middle(documents(rows)).withColumn("arranged", joined(F.col("text"), F.col("pieces")))
    back = restored_pieces(F.col("arranged"), F.col("form"))
    got = docs.select("*", joined(F.col("arranged"), back).alias("restored"), piece_digest("text", "pieces").alias("digest"),
                      piece_digest("arranged", back).alias("restored_digest")).collect()
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.arranged) for r in got), key=repr) == sorted(
        ((i, *plain_version(i, text)) for i, text in rows), key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert r.restored == r.text
        assert r.digest == hashlib.sha256(r.arranged.encode()).hexdigest()
        assert r.restored_digest == hashlib.sha256(r.text.encode()).hexdigest()


def test_shares_are_parameters(documents):
    docs = documents([(i, "some text") for i in range(200)])
    assert {r.form for r in fill_in_middle(docs, percent=0).collect()} == {"plain"}
    assert {r.form for r in fill_in_middle(docs, percent=100, spm_percent=100).collect()} == {"spm"}
    assert fill_in_middle(documents([])).count() == 0
