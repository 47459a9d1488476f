"""Whitening against numpy, on vectors made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from visionlab.llm.whitening import characteristic_polynomial, largest_roots, null_space, whiten_vectors

VECTORS = "vec_id bigint, embedding array<float>"


def test_polynomial_is_exact(spark):
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 10**12]], object)
    # (t - 1)(t - 3)(t - 10^12)
    assert characteristic_polynomial(spark, matrix) == [-3 * 10**12, 3 + 4 * 10**12, -(10**12 + 4), 1]


def test_equal_and_close_roots():
    assert largest_roots([-4, 8, -5, 1], 3) == [2, 2, 1]
    a, b = 10**15, 10**15 + 1
    assert largest_roots([a * b, -(a + b), 1], 2) == [b, a]
    assert largest_roots([0, 0, -5, 1], 3) == [5]


def test_null_space_of_a_double_root():
    matrix = np.diag([5, 5, 1]).astype(object)
    axes = null_space(matrix, Decimal(5), 2)
    assert np.allclose(axes @ axes.T, np.eye(2)) and np.allclose(axes[:, 2], 0)


def test_whitened_vectors_equal_those_of_numpy(spark):
    draw = np.random.default_rng(1)
    rows = (draw.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.1]).astype(np.float32)
    rows = np.concatenate((rows, rows[:50]))  # repeated vectors count once
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], VECTORS)
    found = whiten_vectors(table).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(256 * rows.astype(float))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    wanted = (x - fit.mean(axis=0)) @ axes / np.sqrt(values)
    got = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.abs(np.abs(got) - np.abs(wanted)).max() < 1e-9
    assert np.all(np.abs((got * wanted).sum(axis=0)) > 100)  # one sign for a whole component
    assert np.allclose(found["explained"][:4], values / np.trace(np.cov(fit.T, bias=True)))
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {len(fit)}
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert found["deviation"].to_numpy()[::4].tolist() == deviation.astype(int).tolist()


def test_vectors_without_direction_or_of_other_length(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 1.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, []), (7, [float("inf"), 0.0]),
            (8, [1.0, 2.0, 3.0]), (9, [3e38, 3.0, 1.0]), (None, [1.0, 2.0]), (1, [1.0, 2.0])]
    found = whiten_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in found) == [(0, 1), (1, 1), (1, 1), (2, 1), (8, 1), (9, 1)]
    assert all(abs(abs(r["whitened"]) - 1) < 1e-9 and abs(r["explained"] - 1) < 1e-9 for r in found)
    assert {r["vec_id"] for r in found if r["deviation"] is None} == {8, 9}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_tell_apart_gives_no_rows(spark, rows):
    assert whiten_vectors(spark.createDataFrame(rows, VECTORS)).collect() == []
