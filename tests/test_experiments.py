"""Classifier fitting, evaluation and the restartable experiment grid."""

from __future__ import annotations

import os

import numpy as np
import pytest

from visionlab.operators import datasets
from visionlab.plans import experiments, image_jobs


def test_classifier_probabilities_and_accuracy(spark, sf001):
    rows = experiments.fit_classifier(spark, sf001).collect()
    assert rows
    hits = 0
    for r in rows:
        p = np.array(r["probability"])
        assert len(p) == 8 and abs(p.sum() - 1) < 1e-6 and (p >= 0).all() and (p <= 1).all()
        assert r["prediction"] == int(np.argmax(p))
        hits += r["prediction"] == r["label"]
    assert hits / len(rows) > 2 / 8
    assert len({r["train_time_sec"] for r in rows}) == 1 and rows[0]["train_time_sec"] > 0


def test_evaluation_is_self_consistent(spark, sf001):
    r = experiments.evaluate_classifier(spark, sf001).first()
    m = np.array(r["confusion"])
    assert m.shape == (8, 8) and m.sum() == r["n"]
    assert r["test_accuracy"] == pytest.approx(np.trace(m) / r["n"])


@pytest.fixture
def small_plan(spark, sf001, scratch_dir):
    """A folder with the features and a plan of four runs in two scenarios."""
    folder = os.path.join(scratch_dir, "tables")
    spark.read.parquet(f"{sf001}/features.parquet").write.parquet(f"{folder}/features.parquet")
    rows = [(i, "net", e, a, 5, 64, 42, 1e-4) for i, (e, a) in enumerate((e, a) for e in ("E2", "E3") for a in ("A1", "A2"))]
    spark.createDataFrame(rows, "plan_id bigint, model string, experiment string, augmentation string, epochs int, batch_size int, "
                                "seed int, lr double").write.parquet(f"{folder}/experiment_plan.parquet")
    return folder


def test_small_real_split_still_trains_on_everything(spark):
    """With fewer synthetic than real images only the size-matched scenario is impossible."""
    features = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "features.parquet"))
    assert experiments.ScenarioFits(features, ["E1"], 5).scores().first()["n"] > 0
    with pytest.raises(datasets.DataCheckError):
        experiments.ScenarioFits(features, ["E4"], 5)


def test_training_curve_falls(spark, sf001):
    curve = [r["loss"] for r in experiments.training_curve(spark, sf001, 20).orderBy("iteration").collect()]
    assert 1 < len(curve) <= 21 and curve[-1] < curve[0] and min(curve) >= 0


def test_synthetic_share_starts_with_real_images_only(spark, sf001):
    rows = experiments.synthetic_share_curve(spark, sf001, max_iter=10).orderBy("percent").collect()
    assert [r["percent"] for r in rows] == [0, 25, 50, 75, 100] and rows[0]["n_synthetic"] == 0
    assert [r["n_synthetic"] for r in rows] == [rows[-1]["n_synthetic"] * p // 100 for p in (0, 25, 50, 75, 100)]


def test_reports_are_written_and_findings_returned(spark, sf001, scratch_dir):
    found = experiments.analyze_results(spark, sf001, scratch_dir)
    assert found.count() == 7 and spark.read.parquet(f"{scratch_dir}/rank_test_accuracy").count() > 0


def test_scenario_checks_of_training_sets(spark, sf001):
    members = image_jobs.build_training_sets(spark, sf001)
    n = {(r["experiment"], r["role"]): r["count"] for r in members.groupBy("experiment", "role").count().collect()}
    assert n["E1", "train"] == n["E2", "train"] + n["E3", "train"] and n["E4", "train"] == n["E3", "train"]
    assert len({n[e, "test"] for e in ("E1", "E2", "E3", "E4")}) == 1


def test_run_experiments_train_sizes(spark, sf001):
    rows = experiments.run_experiments(spark, sf001).collect()
    size = {r["experiment"]: r["n_train"] for r in rows}
    assert size["E1"] == size["E2"] + size["E3"] and size["E4"] == size["E3"]
