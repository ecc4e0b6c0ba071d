"""Whitening against a direct solution in double precision."""

import numpy as np
import pytest

from fleetsnap.llm.whitening import eigen, identity_error, whiten

SCHEMA = "vec_id long, embedding array<double>, vector string, whitened int"  # the last two clash with inner names


@pytest.mark.parametrize("values", [np.linspace(1, 2, 30), np.ones(30), np.r_[3, np.zeros(29)],
                                    np.r_[5, 5, 5, 1, 1 + 1e-9, 1 + 2e-9, np.linspace(0.1, 0.9, 24)]])
def test_eigenvectors_also_of_clustered_values(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(30, 30)))[0]
    given = turn * values @ turn.T * 1000
    given = (given + given.T) / 2
    found, vectors = eigen(given)
    assert np.abs(found - np.sort(values)[::-1] * 1000).max() < 1e-11
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-14
    assert np.abs(given @ vectors - vectors * found).max() < 1e-11


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    rows = np.floor(rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 100) + 1e6
    rows[50:80] = rows[50]  # repeated vectors
    odd = [None, [], [1.0, 2.0], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    table = spark.createDataFrame([(i, r.tolist(), "", 0) for i, r in enumerate(rows)]
                                  + [(1000 + i, r, None, None) for i, r in enumerate(odd)] + [(None, rows[0].tolist(), "", 0)], SCHEMA)
    out, model = whiten(table, components=5)
    found = {r.id: r.whitened for r in out.collect()}
    assert set(found) == {*range(700), None} and model.moments.count == 701
    every = np.vstack([rows, rows[:1]])
    assert (model.moments.sums == every.sum(axis=0)).all()
    values, vectors = np.linalg.eigh(np.cov(every.T, bias=True))
    direct = (every - every.mean(axis=0)) @ vectors[:, :-6:-1] / np.sqrt(values[:-6:-1])
    got = np.array([found[i] for i in [*range(700), None]])
    assert np.abs(np.abs(direct) - np.abs(got)).max() < 1e-8
    assert identity_error(out) < 1e-10
    assert np.allclose(model.explained, values[::-1] / values.sum())


def test_nothing_to_whiten(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0], "", 0), (2, [2.0, 3.0], "", 0)], SCHEMA)
    out, _ = whiten(table)
    assert [r.whitened for r in out.collect()] == [[], []] and identity_error(out) == 0
    out, model = whiten(table.limit(0))
    assert out.count() == 0 and model is None
