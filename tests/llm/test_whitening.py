"""Whitened embeddings against a direct decomposition; all vectors are made up."""

import math

import numpy as np
import pytest

from areacast.llm.whitening import Spectrum, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, component string, x string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, "a", "b") for i, v in rows], SCHEMA)


def direct(rows):
    """Distinct stepped vectors as exact integers."""
    return np.array(sorted({tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v) for _, v in rows}), dtype=object)


def test_updates_give_the_spectrum_of_the_sum():
    rng = np.random.default_rng(2)
    for vectors in (np.floor(rng.normal(size=(200, 12)) * 3), np.repeat(np.eye(6), 3, axis=0), np.ones((5, 4)), np.zeros((3, 4)),
                    rng.normal(size=(50, 8)) * 10.0 ** -np.arange(8)):
        spectrum = Spectrum(vectors.shape[1])
        for vector in vectors:
            spectrum.add(vector)
        total = vectors.T @ vectors
        again = spectrum.directions * spectrum.scatter @ spectrum.directions.T
        assert np.abs(again - total).max() <= 1e-9 * max(1, np.abs(total).max())
        assert np.abs(spectrum.directions.T @ spectrum.directions - np.eye(len(spectrum.scatter))).max(initial=0) < 1e-10


def test_components_equal_a_direct_decomposition(spark):
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20)) / 9
    rows = [(i, v.tolist()) for i, v in enumerate(mixed)]
    rows += [(1000 + i, rows[0][1]) for i in range(300)] + [(None, rows[1][1]), (5, rows[2][1])]  # a frequent vector, odd ids
    dropped = [(2000, None), (2001, [None] * 20), (2002, [math.nan] * 20), (2003, [math.inf] * 20), (2004, []), (2005, [1.0])]
    got = whiten(table(spark, rows + dropped)).collect()
    x = direct(rows)
    n, sums = len(x), x.sum(axis=0)
    centred = ((x * n - sums) / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 16 * len(rows) and {r.n for r in got} == {n}
    own = {i: np.array([math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v], dtype=object) for i, v in rows if i != 5}
    for r in got:
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
        if r.vec_id != 5:
            off = own[r.vec_id] * n - sums
            assert r.deviation == (off ** 2).sum()
            want = (off / n).astype(float) @ vectors[:, r.component - 1] / np.sqrt(values[r.component - 1])
            assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-8)


def test_few_or_equal_vectors(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)])).count() == 0
    line = whiten(table(spark, [(i, [float(i), 2.0 * i, 0.0]) for i in range(5)])).collect()
    assert {r.component for r in line} == {1} and len(line) == 5 and all(r.explained == pytest.approx(1) for r in line)
