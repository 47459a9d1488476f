"""Intervals, calibration and factor tests against plain calculations on small tables made up for the tests."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from visionlab.operators import uncertainty


def test_bounds_equal_those_of_a_plain_bootstrap(spark):
    draw, now, rows = np.random.default_rng(1), datetime.datetime(2026, 1, 1), []
    label = draw.integers(0, 3, 80)
    guess = np.where(draw.random(80) < 0.7, label, draw.integers(0, 3, 80))
    rows += [("some", str(i), int(a), int(b), now) for i, (a, b) in enumerate(zip(label, guess))]
    rows += [("none", str(i), int(a), int(a), now) for i, a in enumerate(label)]
    table = spark.createDataFrame(rows, "run_id string, sample_id string, label int, prediction int, scored_at timestamp")
    found = {r["run_id"]: r for r in uncertainty.score_intervals(table).collect()}
    again = {r["run_id"]: r for r in uncertainty.score_intervals(table.union(table).repartition(5)).collect()}
    assert found == again and set(list(found["none"])[2:]) == {1.0}
    accuracy, f1 = [], []
    for _ in range(4000):
        pick = draw.integers(0, 80, 80)
        a, b = label[pick], guess[pick]
        accuracy.append((a == b).mean())
        f1.append(np.mean([2 * ((a == c) & (b == c)).sum() / ((a == c).sum() + (b == c).sum()) for c in set(a) | set(b)]))
    for scores, low, high in ((accuracy, "accuracy_low", "accuracy_high"), (f1, "macro_f1_low", "macro_f1_high")):
        for bound, (first, last) in ((low, (0.01, 0.05)), (high, (0.95, 0.99))):
            assert np.quantile(scores, first) - 1 / 80 <= found["some"][bound] <= np.quantile(scores, last) + 1 / 80


def mean_loss(z, y, scale):
    z = scale * (z - z.max(axis=1, keepdims=True))
    return (np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(y)), y]).mean()


def test_overconfident_runs_are_corrected(spark):
    draw, rows, kept = np.random.default_rng(3), [], {}
    for run, factor in (("bold", 5.0), ("shy", 0.2), ("huge", 900.0), ("right", 1.0)):
        z = 2 * draw.standard_normal((500, 4))
        chance = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
        y = np.array([draw.choice(4, p=p) for p in chance]) if run != "right" else z.argmax(axis=1)
        kept[run] = (factor * z).astype(np.float32).astype(float), y
        rows += [(run, str(i), int(b), a.tolist()) for i, (a, b) in enumerate(zip(kept[run][0], y))]
    rows.append(("bold", "null", 1, None))
    runs, table = uncertainty.calibrate_runs(spark.createDataFrame(rows, "run_id string, sample_id string, label int, logits array<float>"))
    found = {r["run_id"]: r for r in runs.collect()}
    for run, (z, y) in kept.items():
        r, best = found[run], min(mean_loss(z, y, s) for s in np.concatenate((np.geomspace(1e-5, 100, 4000), [100.0])))
        assert r["n"] == 500 and r["calibrated_loss"] <= best + 1e-6 and r["loss"] == pytest.approx(mean_loss(z, y, 1))
    assert found["bold"]["scale"] == pytest.approx(0.2, rel=0.2) and found["shy"]["scale"] == pytest.approx(5, rel=0.2)
    assert abs(found["bold"]["calibrated_confidence"] - found["bold"]["test_accuracy"]) < 0.05 < found["bold"]["confidence"] - found["bold"]["test_accuracy"]
    levels = table.where("run_id = 'bold'").groupBy("calibrated").sum("n").collect()
    assert {tuple(r) for r in levels} == {(False, 500), (True, 500)}


def test_factors_of_a_balanced_table(spark):
    """Two models and two scenarios with fixed effects and known noise; the F values are worked by hand."""
    rows = []
    for m in range(2):
        for e in range(2):
            for i, noise in enumerate((0.01, -0.01)):
                rows.append((f"{m}{e}{i}", f"m{m}", f"E{e + 1}", "A1", 0.5 + 0.1 * m + 0.01 * e + noise, None, datetime.datetime(2026, 1, 1)))
    table = spark.createDataFrame(rows, "run_id string, model string, experiment string, augmentation string, test_accuracy double, "
                                        "test_macro_f1 double, finished_at timestamp")
    found = {r["factor"]: r for r in uncertainty.factor_importance(table).collect()}
    # sums of squares: model 8 * 0.05^2 = 0.02, scenario 8 * 0.005^2 = 0.0002, noise 8 * 0.01^2 = 0.0008 on 8 - 3 = 5 degrees
    assert found["model"]["explained"] == pytest.approx(0.02 / 0.021) and found["model"]["f_value"] == pytest.approx(125)
    assert found["experiment"]["f_value"] == pytest.approx(1.25) and found["experiment"]["p_value"] == pytest.approx(0.3144, abs=1e-3)
    assert (found["augmentation"]["df"], found["augmentation"]["f_value"], found["augmentation"]["p_value"]) == (0, None, None)
    assert all(r["metric"] == "test_accuracy" and r["n_runs"] == 8 for r in found.values())


def test_factors_of_many_models_are_fitted_from_few_cells(spark, monkeypatch):
    """An unbalanced table with 60 models: as plain least squares over its rows, but no model reaches the local fit."""
    draw, rows, now = np.random.default_rng(5), [], datetime.datetime(2026, 1, 1)
    for i in range(400):
        m, e, a = int(draw.integers(0, 60)), int(draw.integers(0, 3)), int(draw.integers(0, 2))
        rows.append((f"r{i}", f"m{m}", f"E{e + 1}", f"A{a + 1}", float(0.5 + 0.002 * m + 0.02 * e + 0.01 * a + 0.05 * draw.standard_normal()), None, now))
    sizes, fit = [], uncertainty._fit
    monkeypatch.setattr(uncertainty, "_fit", lambda cells, factors: sizes.append(len(cells)) or fit(cells, factors))
    table = spark.createDataFrame(rows, "run_id string, model string, experiment string, augmentation string, test_accuracy double, "
                                        "test_macro_f1 double, finished_at timestamp")
    found = {r["factor"]: r for r in uncertainty.factor_importance(table).collect()}
    assert max(sizes) <= 6

    y = np.array([r[4] for r in rows])

    def plain(columns):
        x = np.column_stack([np.ones(len(y)), *((np.array([r[c] for r in rows])[:, None] == sorted({r[c] for r in rows})) for c in columns)]).astype(float)
        effects, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
        return ((y - x @ effects) ** 2).sum(), rank

    rest, effects = plain((1, 2, 3))
    for column, factor in enumerate(("model", "experiment", "augmentation"), 1):
        without, fewer = plain([c for c in (1, 2, 3) if c != column])
        assert found[factor]["df"] == effects - fewer
        assert found[factor]["explained"] == pytest.approx((without - rest) / ((y - y.mean()) ** 2).sum())
        assert found[factor]["f_value"] == pytest.approx((without - rest) / (effects - fewer) / (rest / (len(y) - effects)))


def test_share_of_the_f_distribution():
    # tabled 5 % points of F with (2, 10), (5, 20) and (1, 4) degrees
    for f, a, b in ((4.1028, 2, 10), (2.7109, 5, 20), (7.7086, 1, 4)):
        assert uncertainty.beta_share(b / (b + a * f), b / 2, a / 2) == pytest.approx(0.05, abs=1e-5)
