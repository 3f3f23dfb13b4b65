"""Whole-history replays and streams against their closed forms in SQL.

The jobs run the backfill and every daily run one after another (or as a
stream), writing and reading real tables; the SQL states the same result as
one query over the landed feed: each id's row and each daily key's count come
from the first run that holds them.
"""

import os

import pytest

import oracle
from areacast.plans import loads

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, SCALE)


@pytest.mark.parametrize("name", ["full_history_replay", "full_history_replay_recompute",
                                  "replay_store"])
def test_replay_matches_closed_form(spark, tables, name):
    con = oracle.duck(tables)
    got, want = oracle.compare(getattr(loads, name)(spark, tables), con,
                               getattr(loads, f"{name.upper()}_SQL"))
    assert not got and not want, (list(got)[:3], list(want)[:3])
