"""Comparisons of scenarios by coin tosses and in feature space; global positions."""

from __future__ import annotations

from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from visionlab.operators import comparisons
from visionlab.operators.ranking import global_positions


def test_sign_test_equals_the_exact_sum():
    for a, b in ((0, 0), (1, 0), (3, 9), (40, 61), (700, 640)):
        exact = min(1.0, 2 * sum(comb(a + b, i) for i in range(min(a, b) + 1)) / 2 ** (a + b))
        assert comparisons.sign_test(a, b) == pytest.approx(exact, rel=1e-9)
    assert comparisons.sign_test(0, 60) == 0.0 and comparisons.sign_test(10**6, 10**6) == 1.0


def test_distances_equal_numpy_over_all_rows(spark):
    rng = np.random.default_rng(7)
    rows = [(s, c, (rng.standard_normal(4) * (1 + j) + i).tolist())
            for i, s in enumerate(("train_real", "train_synthetic", "test_fixed")) for j, c in enumerate("ab") for _ in range(30 - 10 * i)]
    rows += [("train_real", "alone", [1.0] * 4), ("test_fixed", "alone", [2.0] * 4), ("other", "a", [9.0] * 4), ("train_real", "a", None)]
    table = spark.createDataFrame(rows, "split string, class_name string, embedding array<float>").repartition(5)
    got = {(r["class_name"], r["split_a"], r["split_b"]): r for r in comparisons.real_synthetic_distance(table).collect()}
    assert len(got) == 3 * 3 + 1 and got["alone", "train_real", "test_fixed"]["frechet"] is None
    x, y = (np.array([e for s, c, e in rows if s == side and e], np.float32).astype(float) for side in ("train_real", "test_fixed"))
    product = np.cov(x.T) @ np.cov(y.T)
    want = np.sum((x.mean(0) - y.mean(0)) ** 2) + np.trace(np.cov(x.T)) + np.trace(np.cov(y.T)) - 2 * np.sqrt(np.linalg.eigvals(product)).real.sum()
    row = got[None, "train_real", "test_fixed"]
    assert row["frechet"] == pytest.approx(want) and row["mean_distance"] == pytest.approx(np.linalg.norm(x.mean(0) - y.mean(0)))


def test_global_positions_are_exact_with_other_columns(spark):
    rows = spark.range(0, 60000, 1, 7).select(F.hash("id").alias("key"), "id", F.repeat(F.lit("x"), 20).alias("payload"))
    found = global_positions(rows, ["key", "id"], "place", 9).agg(F.count_distinct("place"), F.min("place"), F.max("place")).first()
    assert tuple(found) == (60000, 1, 60000)
