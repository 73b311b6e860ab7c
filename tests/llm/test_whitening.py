"""Whitening: exact sums, agreement with plain numpy, and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rosterforge.llm.whitening import cross_products, fit, identity_error, whiten

VECTORS = "vec_id long, embedding array<float>, label string, total long"


def plain(rows, components):
    """Whole-number entries, covariance and whitened rows by plain numpy."""
    x = np.array([[math.floor(1024 * float(np.float32(c))) for c in row] for row in rows], float)
    centred = x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    axes, variances = axes[:, ::-1], variances[::-1]
    return x, variances, centred @ axes[:, :components] / np.sqrt(variances[:components])


@pytest.mark.parametrize("top", [1, 2, 700, 2**20, 2**40])
def test_sums_of_products_are_exact(top):
    x = np.random.default_rng(top).integers(0, top, (131, 5))
    wanted = x.astype(object).T @ x.astype(object)
    assert (cross_products(x) == wanted).all()


def test_matches_plain_numpy(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(700, 6)) * [0.9, 0.5, 0.3, 0.2, 0.1, 0.05]).tolist()
    rows += rows[:40]
    table = spark.createDataFrame([(i, row, "x", 1) for i, row in enumerate(rows)], VECTORS).repartition(5)
    model = fit(table, components=4)
    got = whiten(table, model).orderBy("vec_id").collect()
    x, variances, wanted = plain(rows, 4)
    assert model.n == 740 and model.sums == tuple(int(s) for s in x.sum(axis=0))
    assert np.allclose(model.explained, variances[:4] / variances.sum(), rtol=1e-12)
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(wanted), atol=1e-9)
    exact = ((740 * x.astype(object) - np.array(model.sums, object)) ** 2).sum(axis=1)
    assert [int(r.deviation) for r in got] == [int(v) for v in exact]
    assert identity_error(whiten(table, model), 4) < 1e-9


def test_unusable_rows_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0]), (2, [-0.5, 0.25]), (2, [-0.5, 0.25]), (None, [0.1, 0.0]), (3, None), (4, []),
            (5, [1.0, None]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [1.0, 2.0, 3.0]), (9, [1e30, 0.0]),
            (10, [-300.0, 200.0])]
    table = spark.createDataFrame([(i, v, None, None) for i, v in rows], VECTORS)
    model = fit(table)
    assert model.n == 5 and len(model.explained) == 2
    got = whiten(table, model).collect()
    assert sorted(str(r.vec_id) for r in got) == ["1", "10", "2", "2", "None"]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 1.0])], [(1, [0.5, 1.0])] * 3])
def test_tables_without_variance(spark, rows):
    table = spark.createDataFrame([(i, v, None, None) for i, v in rows], VECTORS)
    model = fit(table)
    assert len(model.explained) == 0
    got = whiten(table, model)
    assert [r.whitened for r in got.collect()] == [[]] * model.n
    assert identity_error(got, 0) == 0
