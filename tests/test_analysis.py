"""Run-table analysis against the study's stored results and hand-worked cases."""

from __future__ import annotations

import datetime

import pytest

from visionlab.operators import analysis
from visionlab.plans import reports, scoring

T0 = datetime.datetime(2026, 2, 1)
MODELS = ("efficientnet_b0", "shufflenet_v2_x1_0")
# Stored test accuracy of the 32 runs of the study: model x scenario E1-E4 x preset A1-A4.
ACCURACY = {
    "efficientnet_b0": [[1.00, 0.95, 1.00, 1.00], [0.80, 0.85, 0.75, 0.55],
                        [0.90, 1.00, 0.95, 1.00], [0.65, 0.80, 0.75, 0.75]],
    "shufflenet_v2_x1_0": [[0.80, 0.75, 0.75, 0.80], [0.55, 0.65, 0.60, 0.45],
                           [0.70, 0.75, 0.80, 0.80], [0.30, 0.40, 0.45, 0.30]],
}
SCHEMA = ("run_id string, model string, experiment string, augmentation string, test_accuracy double, "
          "test_macro_f1 double, train_time_sec double, epochs int, finished_at timestamp")


def study_runs(spark):
    rows = []
    for m in MODELS:
        for e in range(4):
            for a in range(4):
                acc = ACCURACY[m][e][a]
                rows.append((f"{m}__E{e + 1}__A{a + 1}", m, f"E{e + 1}", f"A{a + 1}", acc, acc, 10.0, 20, T0))
    return spark.createDataFrame(rows, SCHEMA)


def test_factor_means_match_stored_summary(spark):
    got = {(r["factor"], r["level"]): (r["test_accuracy"], r["rank"])
           for r in analysis.factor_summary(study_runs(spark)).collect()}
    assert got[("model", "efficientnet_b0")][0] == pytest.approx(0.85625)
    assert got[("model", "shufflenet_v2_x1_0")][0] == pytest.approx(0.615625)
    for level, mean, rank in [("E1", 0.88125, 1), ("E3", 0.8625, 2), ("E2", 0.65, 3), ("E4", 0.55, 4)]:
        assert got[("experiment", level)] == (pytest.approx(mean), rank)
    for level, mean, rank in [("A2", 0.76875, 1), ("A3", 0.75625, 2), ("A1", 0.7125, 3), ("A4", 0.70625, 4)]:
        assert got[("augmentation", level)] == (pytest.approx(mean), rank)


def test_pivot_row_e2(spark):
    row = analysis.pivot_means(study_runs(spark)).filter(
        "metric = 'test_accuracy' AND experiment = 'E2'").first()
    assert [row[a] for a in ("A1", "A2", "A3", "A4")] == pytest.approx([0.675, 0.75, 0.675, 0.5])


def test_best_and_worst_runs_break_ties_by_run_id(spark):
    got = {r["kind"]: r["run_id"] for r in analysis.best_worst_run(study_runs(spark)).collect()}
    assert got == {"best": "efficientnet_b0__E1__A1", "worst": "shufflenet_v2_x1_0__E4__A1"}


def test_best_and_worst_levels(spark):
    got = {(r["factor"], r["kind"]): r["level"] for r in analysis.best_worst_levels(study_runs(spark)).collect()}
    assert got == {("model", "best"): "efficientnet_b0", ("experiment", "best"): "E1",
                   ("experiment", "worst"): "E4", ("augmentation", "best"): "A2",
                   ("augmentation", "worst"): "A4"}
    assert analysis.findings(study_runs(spark)).count() == 7


def test_null_metric_rows_and_single_winner(spark):
    rows = [("r1", "m", "E1", "A1", None, None, 1.0, 1, T0), ("r2", "m", "E1", "A2", 1.0, 1.0, 1.0, 1, T0),
            ("r3", "m", "E1", "A3", 1.0, 1.0, 1.0, 1, T0)]
    got = {r["kind"]: r["run_id"] for r in analysis.best_worst_run(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"best": "r2", "worst": "r2"}


def test_null_key_kept_as_nan_and_nan_metric_skipped(spark):
    rows = [("r1", "m", None, "A1", 0.5, 0.5, 1.0, 1, T0), ("r2", "m", "E1", "A1", 1.0, 1.0, 1.0, 1, T0),
            ("r3", "m", "E1", "A2", float("nan"), 1.0, 1.0, 1, T0)]
    runs = spark.createDataFrame(rows, SCHEMA)
    got = {r["label"]: r["mean"] for r in analysis.grouped_means(runs).collect()}
    assert got == {"m | nan": 0.5, "m | E1": 1.0}
    levels = {r["level"] for r in analysis.factor_summary(runs).filter("factor = 'experiment'").collect()}
    assert levels == {"E1"}
    assert analysis.pivot_means(runs).filter("experiment IS NULL").count() == 0


def test_rerun_keeps_latest_and_names_are_cleaned(spark):
    later = T0 + datetime.timedelta(days=1)
    rows = [("r1", " ResNet ", " e2", "a3 ", 0.2, 0.2, 1.0, 1, T0),
            ("r1", " ResNet ", " e2", "a3 ", 0.9, 0.9, 1.0, 1, later)]
    got = analysis.prepare_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 1
    assert (got[0]["model"], got[0]["experiment"], got[0]["augmentation"], got[0]["test_accuracy"]) == \
        ("resnet", "E2", "A3", 0.9)


def test_rank_runs_is_a_total_order(spark):
    ranked = analysis.rank_runs(study_runs(spark)).orderBy("position").collect()
    assert [r["position"] for r in ranked] == list(range(1, 33))
    values = [r["value"] for r in ranked]
    assert values == sorted(values)
    ties = [r["run_id"] for r in ranked if r["value"] == 1.0]
    assert ties == sorted(ties)


def test_extreme_runs_bring_their_stored_matrices(spark):
    cells = spark.createDataFrame([("r2", "a", "a", 4), ("r3", "a", "b", 9)], "run_id string, true_class string, predicted_class string, n bigint")
    rows = [(f"r{i}", "m", "E1", "A1", acc, acc, 1.0, 1, T0) for i, acc in ((1, 0.1), (2, 0.9), (3, 0.5))]
    got = analysis.extreme_run_confusion(spark.createDataFrame(rows, SCHEMA), cells).collect()
    assert [tuple(r) for r in got] == [("best", "r2", "a", "a", 4)]


def test_approximate_quantiles_are_close(spark, sf001):
    runs = analysis.prepare_runs(spark.read.parquet(f"{sf001}/run_results.parquet")).where(
        "experiment IS NOT NULL AND augmentation IS NOT NULL AND test_accuracy IS NOT NULL").collect()
    for r in reports.approx_accuracy_quantiles(spark, sf001).collect():
        group = sorted(x["test_accuracy"] for x in runs if (x["experiment"], x["augmentation"]) == (r["experiment"], r["augmentation"]))
        assert r["n_runs"] == len(group) and r["q50"] in (group[(len(group) - 1) // 2], group[len(group) // 2])
        assert group[0] <= r["q10"] <= r["q50"] <= r["q90"] <= group[-1]
    losses = {}
    for r in scoring.cross_entropy(spark, sf001).where("loss IS NOT NULL AND NOT isnan(loss)").collect():
        losses.setdefault(r["run_id"], []).append(r["loss"])
    for r in scoring.approx_loss_quantiles(spark, sf001).collect():
        below = sum(x <= r["q75"] for x in losses[r["run_id"]]) / r["n"]
        assert r["n"] == len(losses[r["run_id"]]) and abs(below - 0.75) <= 1 / r["n"] + 1e-3


def test_scenario_gaps_from_stored_study_runs(spark):
    got = {(r["model"], r["augmentation"]): r for r in analysis.scenario_gaps(study_runs(spark)).collect()}
    assert len(got) == 8
    e = got[("efficientnet_b0", "A1")]
    assert (e["E1"], e["E2"], e["E3"], e["E4"]) == (1.0, 0.8, 0.9, 0.65)
    assert (e["synthetic_gap"], e["matched_gap"], e["combined_gain"]) == (-0.1, -0.25, 0.1)
    assert got[("shufflenet_v2_x1_0", "A4")]["synthetic_gap"] == -0.35


def test_scenario_gap_is_null_without_real_runs(spark):
    rows = [("m__E2__A1", "M ", " e2", "a1", 0.5, 0.5, 1.0, 20, T0)]
    r = analysis.scenario_gaps(spark.createDataFrame(rows, SCHEMA)).first()
    assert (r["model"], r["augmentation"], r["E2"]) == ("m", "A1", 0.5)
    assert r["E3"] is None and r["synthetic_gap"] is None
