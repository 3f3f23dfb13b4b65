"""Exact, near and passage deduplication against brute force on small made-up rows."""

import random
from collections import Counter

import pytest

from areacast.llm import near_dedup
from areacast.llm.components import connected_components
from areacast.llm.exact_dedup import drop_copies, mark_copies
from areacast.llm.near_dedup import drop_near_copies, mark_near_copies
from areacast.llm.substring_dedup import remove_repeats


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_equal_texts_share_the_row_that_stays(documents, odd_rows):
    for keep, same in (("smallest", 5), ("largest", 6)):
        rows = mark_copies(documents(odd_rows), keep=keep, runs=40).collect()
        assert len(rows) == len(odd_rows)
        found = {r.doc_id: r for r in rows if r.doc_id is not None}
        assert found[5].keep_id == found[6].keep_id == same and found[5].group_size == 2
        assert found[4].group_size == 2 and found[4].kept
        assert found[1].keep_id == found[2].keep_id and found[1].group_size == 3
        assert found[8].kept and found[9].kept


def test_one_row_of_each_text_is_left_with_its_columns(documents, odd_rows):
    docs = documents(odd_rows)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter([1, 3, 4, 5, None, 7, 8, 9])


def test_unknown_choice_of_the_row_that_stays(documents):
    with pytest.raises(ValueError):
        mark_copies(documents([]), keep="newest")


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(101, 120)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 31)}, **{i: 100 for i in range(100, 120)}}


def test_near_copies_are_those_of_the_full_sets(documents):
    base = words(1, 200)
    rows = [(1, " ".join(base)), (2, " ".join(base).upper()), (3, "a b"), (4, "A  b"), (5, None), (6, "")]
    for i in range(10, 40):
        changed = list(base)
        for at in random.Random(i).sample(range(200), i % 9):
            changed[at] = f"new{i}"
        rows.append((i, " ".join(changed)))
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (text or "").lower().split()) else set()
            for i, text in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in mark_near_copies(documents(rows)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_comparing_whole_buckets_block_by_block_gives_the_same_groups(documents, monkeypatch):
    base = words(2, 120)
    rows = [(i, " ".join(base[:i] + [f"own{i}"] + base[i + 1:100 + i % 20])) for i in range(0, 90, 3)]
    rows += [(200 + i, " ".join(words(i, 60))) for i in range(5)]
    found = {r.doc_id: r.component_id for r in mark_near_copies(documents(rows)).collect()}
    monkeypatch.setattr(near_dedup, "LEADER_ROUNDS", 0)
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 4)
    assert {r.doc_id: r.component_id for r in mark_near_copies(documents(rows)).collect()} == found
    assert found[87] == 0 and found[204] == 204


def test_long_variants_are_linked_in_their_buckets(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "LEADER_ROUNDS", 0)
    rows, sets = [], {}
    for i in range(0, 24, 2):
        base = words(i, 40_000)
        for own, text in ((i, base), (i + 1, base[:36_100] + words(i + 1, 3_900))):
            rows.append((own, " ".join(text)))
            sets[own] = set(zip(*(text[k:] for k in range(5))))
    group = {b: min(a for a in sets if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])) for b in sets}
    assert group == {i: i - i % 2 for i in sets}
    assert {r.doc_id: r.component_id for r in mark_near_copies(documents(rows)).collect()} == group


def test_rows_without_id_stay_unless_they_are_near_copies(documents):
    rows = [(None, " ".join(words(i, 50))) for i in range(4)]
    left = drop_near_copies(documents(rows + rows[:2] + [(7, rows[3][1] + " end"), (8, "")]))
    assert Counter(r.doc_id for r in left.collect()) == Counter([None, None, None, 7, 8])


def test_near_copies_of_odd_and_no_rows(documents, odd_rows):
    docs = documents(odd_rows)
    assert mark_near_copies(docs).count() == len(odd_rows)
    left = drop_near_copies(docs)
    ids = Counter(r.doc_id for r in left.collect())
    assert left.columns == docs.columns and ids[4] == 1 and ids[5] == 1 and ids[6] == 0 and ids[1] == ids[2] == 1
    assert mark_near_copies(documents([])).count() == 0


def test_repeated_windows_lose_exactly_their_words(documents):
    window, rng, rows = 10, random.Random(7), []
    passages = [words(s, 25) for s in range(4)]
    for i in range(40):
        text = words(100 + i, rng.randrange(30))
        for passage in rng.sample(passages, rng.randrange(3)):
            begin = rng.randrange(16)
            text += passage[begin:begin + rng.randrange(8, 25)] + words(200 + i, rng.randrange(4))
        rows.append((i, " ".join(text)))
    rows += [(90, "la " * 50), (91, None), (92, "")]
    texts = {i: (text or "").split() for i, text in rows}
    seen = Counter(tuple(w[k:k + window]) for w in texts.values() for k in range(len(w) - window + 1))
    want = {}
    for i, w in texts.items():
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(window)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(documents(rows), window=window).collect()}
    assert found == want


def test_repeats_in_odd_and_no_rows(documents, odd_rows):
    rows = remove_repeats(documents(odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    assert [r.n_removed for r in rows if r.doc_id == 4] == [30_000, 30_000]
    assert remove_repeats(documents([])).count() == 0
