"""Token ids against the tokenizers' own libraries, and packing against its rules."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from areacast.llm.byte_bpe import SPLIT_PATTERN, byte_pairs, decode_ids, encode_and_decode, encode_text, ranks_file
from areacast.llm.packing import pack_documents, plan_sequences, text_ids

PARTS = ["a", "the", "ing", " ", "  ", "\n", "12", "é", "ß", "日本", "'s", "!", "...", "\x1c", "\xa0", "😀", "====", "<|endoftext|>", "İ"]


def made_up_texts(n):
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randrange(80))) for _ in range(n)] + ["ab" * 5000 + "x" * 3000, ""]


def test_tree_encoding_equals_direct_encoding():
    coder = byte_pairs(ranks_file())
    direct = tiktoken.Encoding("direct", pat_str=SPLIT_PATTERN, special_tokens={},
                               mergeable_ranks={token: rank for rank, token in coder._bytes.items()})
    for text in made_up_texts(500):
        ids = np.frombuffer(coder.encode(text), np.int32).tolist()
        assert ids == direct.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_encoding_and_decoding_columns(documents, odd_rows):
    docs = documents(odd_rows).withColumn("ids", encode_text("text"))
    rows = docs.withColumn("again", decode_ids("ids")).withColumn("both", encode_and_decode("text")).collect()
    assert len(rows) == len(odd_rows) and all(bytes(r.again).decode() == (r.text or "") for r in rows)
    assert all(r.both.ids == r.ids and r.both.decoded == r.again for r in rows)
    assert documents([]).select(encode_and_decode("text")).count() == 0


def test_word_ids_equal_the_tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for text in made_up_texts(500):
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(text_ids(path, text), "<u4").tolist() == want


@pytest.mark.parametrize("counts", [{}, {4096: 3}, {1: 10_000}, {3000: 5, 1000: 5, 96: 5}, {2049: 7, 2047: 6, 1: 1}])
def test_plan_uses_every_piece_once(counts):
    plan, used = plan_sequences(counts), Counter()
    for times, pieces in plan:
        assert sum(pieces) <= 4096
        used.update({length: times * n for length, n in Counter(pieces).items()})
    assert used == counts


def test_plan_is_tight():
    rng = random.Random(2)
    counts = Counter(min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    needed = sum(length * n for length, n in counts.items()) / 4096
    assert sum(times for times, _ in plan_sequences(counts)) <= 1.002 * needed + 1


def test_packed_sequences_have_no_gaps(documents, odd_rows):
    size = 64
    pieces = pack_documents(documents(odd_rows), size=size).collect()
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for own in sequences.values():
        ends = 0
        for offset, length in sorted(own):
            assert offset == ends
            ends += length
        assert ends <= size
    assert sum(p.piece == 0 for p in pieces) == len(odd_rows)
    assert all(p.length == 1 for p in pieces if p.doc_id in (1, 2, 3))
    assert pack_documents(documents([])).count() == 0
