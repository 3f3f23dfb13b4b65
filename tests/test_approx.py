"""Approximate reports within their stated error of the exact values."""

import math
import os
from collections import defaultdict

import pytest

import oracle
from areacast.plans import panel_reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_quantiles_within_rank_tolerance(spark, tables):
    con = oracle.duck(tables)
    counts = defaultdict(list)
    for area, c in con.sql("SELECT community_area, crime_count FROM "
                           f"({panel_reports.DAILY_COUNTS_SQL})").fetchall():
        counts[area].append(c)
    for r in panel_reports.daily_count_quantiles(spark, tables).collect():
        values = sorted(counts[r["community_area"]])
        n = len(values)
        assert r["n_days"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact = next(c for c in values if sum(v <= c for v in values) >= q * n)
            rank = sum(v <= got for v in values)
            exact_rank = sum(v <= exact for v in values)
            if n < 100:
                assert got == exact, (r["community_area"], q, got, exact)
            else:
                assert got in values and abs(rank - exact_rank) <= math.ceil(0.01 * n)
