"""Scoring of prediction logs: edge cases, stored study results and partitioning."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from visionlab.operators import metrics

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)


def _pairs(spark, rows, run="r1"):
    data = [(run, f"s{i}", l, p, T0) for i, (l, p) in enumerate(rows)]
    return spark.createDataFrame(data, "run_id string, sample_id string, label int, prediction int, scored_at timestamp")


def _expand(matrix_digits: str):
    """Rows of a square count matrix written as groups of digits into (label, prediction) pairs."""
    rows = matrix_digits.split()
    out = []
    for i, row in enumerate(rows):
        for j, ch in enumerate(row):
            out += [(i, j)] * int(ch)
    return out


def test_imbalanced_macro_f1_is_unweighted(spark):
    pred = _pairs(spark, [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 2)])
    acc = metrics.accuracy(pred).first()
    f1 = metrics.macro_f1(pred).first()
    assert acc["test_accuracy"] == pytest.approx(0.666667, abs=1e-6)
    assert f1["test_macro_f1"] == pytest.approx(0.452381, abs=1e-6)
    assert f1["n_classes"] == 3


def test_confusion_covers_all_cells_for_unseen_classes(spark):
    pred = _pairs(spark, [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 2)])
    cells = metrics.confusion_matrix(pred, 5).collect()
    assert len(cells) == 25
    assert sum(r["n"] for r in cells) == 6
    assert metrics.macro_f1(pred).first()["test_macro_f1"] == pytest.approx(0.452381, abs=1e-6)


@pytest.mark.parametrize("matrix,acc,f1", [
    ("40000 04000 00400 00040 00004", 1.0, 1.0),
    ("40000 04000 00310 00040 00004", 0.95, 0.949206),
    ("00220 02110 00040 00040 00040", 0.3, 0.217544),
    ("00040 04000 00040 00040 00040", 0.4, 0.28),
    ("20200 04000 00400 00220 00004", 0.8, 0.8),
])
def test_stored_study_matrices(spark, matrix, acc, f1):
    pred = _pairs(spark, _expand(matrix))
    row = metrics.score_runs(pred).first()
    assert row["test_accuracy"] == pytest.approx(acc, abs=1e-6)
    assert row["test_macro_f1"] == pytest.approx(f1, abs=1e-6)
    assert row["n_scored"] == 20 and row["n_dropped"] == 0


def test_repeats_nulls_and_out_of_range(spark):
    later = T0 + datetime.timedelta(minutes=5)
    data = [("r", "a", 0, 1, T0), ("r", "a", 0, 0, later),      # the later score wins
            ("r", "b", 1, None, later), ("r", "b", 1, 1, T0),   # latest is null: dropped
            ("r", "c", 2, -1, T0),                               # out of range counts as wrong
            ("r", "d", 1, 1, T0), ("r", "d", 1, 1, T0)]          # exact repeat
    pred = spark.createDataFrame(data, "run_id string, sample_id string, label int, prediction int, scored_at timestamp")
    row = metrics.score_runs(pred).first()
    assert row["n_scored"] == 3 and row["n_correct"] == 2 and row["n_dropped"] == 4
    cells = metrics.confusion_matrix(pred, 3).filter("n > 0").collect()
    assert sum(r["n"] for r in cells) == 2
    classes = {r["class_label"] for r in metrics.per_class_report(pred).collect()}
    assert classes == {0, 1, 2, -1}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    pred = spark.read.parquet(f"{sf001}/predictions.parquet")
    a = sorted(tuple(r) for r in metrics.score_runs(pred).collect())
    b = sorted(tuple(r) for r in metrics.score_runs(pred.repartition(13, F.rand(7))).collect())
    assert a == b


def test_top_confusions_rank_ties_by_cell(spark):
    pred = _pairs(spark, [(0, 1), (0, 1), (1, 0), (1, 0), (2, 0), (0, 0)])
    rows = [(r["rank"], r["label"], r["prediction"], r["n"]) for r in
            metrics.top_confusions(pred, 3, 3).orderBy("rank").collect()]
    assert rows == [(1, 0, 1, 2), (2, 1, 0, 2), (3, 2, 0, 1)]


def _brute_force_scores(rows):
    """score_runs by hand: latest score per (run, sample), then smallest prediction, nulls last."""
    kept, n_input = {}, {}
    for run, sample, label, pred, t in rows:
        n_input[run] = n_input.get(run, 0) + 1
        key = (-t.timestamp(), pred is None, pred if pred is not None else 0, label)
        if (run, sample) not in kept or key < kept[(run, sample)][0]:
            kept[(run, sample)] = (key, label, pred)
    out = {}
    for run in n_input:
        pairs = [(l, p) for (r, _), (_, l, p) in kept.items() if r == run and p is not None]
        correct = sum(l == p for l, p in pairs)
        classes = {l for l, _ in pairs} | {p for _, p in pairs}
        f1s = []
        for c in classes:
            tp = sum(l == c and p == c for l, p in pairs)
            sup = sum(l == c for l, _ in pairs)
            pred = sum(p == c for _, p in pairs)
            f1s.append(0.0 if tp == 0 else 2 * tp / (sup + pred))
        out[run] = (len(pairs), correct, correct / len(pairs) if pairs else None,
                    sum(f1s) / len(f1s) if f1s else None, n_input[run] - len(pairs))
    return out


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_score_runs_matches_brute_force(spark, seed):
    """Random logs with repeated scores, null and out-of-range predictions, one dominant run."""
    import random

    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        run = "hot" if rnd.random() < 0.5 else f"r{rnd.randrange(5)}"
        sample = f"s{rnd.randrange(60)}"
        label = rnd.randrange(4)
        pred = rnd.choice([None, -1, 0, 1, 2, 3, 3, label, label])
        t = T0 + datetime.timedelta(minutes=rnd.randrange(3))
        rows.append((run, sample, label, pred, t))
    df = spark.createDataFrame(rows, "run_id string, sample_id string, label int, prediction int, "
                                     "scored_at timestamp").repartition(5)
    got = {r["run_id"]: r for r in metrics.score_runs(df).collect()}
    want = _brute_force_scores(rows)
    assert set(got) == set(want)
    for run, (n, correct, acc, f1, dropped) in want.items():
        r = got[run]
        assert (r["n_scored"], r["n_correct"], r["n_dropped"]) == (n, correct, dropped)
        assert r["test_accuracy"] == pytest.approx(acc) if acc is not None else r["test_accuracy"] is None
        assert r["test_macro_f1"] == pytest.approx(f1) if f1 is not None else r["test_macro_f1"] is None


def test_class_scores_average_runs_that_hold_the_class(spark):
    """Two E2 runs and one oddly named run; class 1 is absent from the second run's labels."""
    rows = [("m__e2__A1", "s0", 0, 0), ("m__e2__A1", "s1", 1, 0), ("m__e2__A1", "s2", 1, 1),
            ("x__E2__A3", "s0", 0, 1), ("x__E2__A3", "s1", 0, 0), ("x__E2__A3", "s2", 0, -1),
            ("no-scenario", "s0", 0, 0)]
    df = spark.createDataFrame([(r, s, l, p, T0) for r, s, l, p in rows],
                               "run_id string, sample_id string, label int, prediction int, scored_at timestamp")
    got = {(r["experiment"], r["class_label"]): r for r in metrics.class_scores_by_scenario(df, 4).collect()}
    assert set(got) == {("E2", 0), ("E2", 1), (None, 0)}
    c0 = got[("E2", 0)]
    assert (c0["n_runs"], c0["support"]) == (2, 4)
    assert c0["mean_recall"] == pytest.approx((1.0 + 1 / 3) / 2)
    assert c0["mean_f1"] == pytest.approx((2 / 3 + 0.5) / 2)
    c1 = got[("E2", 1)]
    assert (c1["n_runs"], c1["support"], c1["mean_recall"]) == (1, 2, 0.5)
