"""Logit scoring and training-loss logs."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from visionlab.functions.logits import cross_entropy, predicted_label
from visionlab.operators import losses

T0 = datetime.datetime(2026, 4, 1)


def test_first_maximum_wins(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],)], "z array<float>")
    assert df.select(predicted_label("z")).first()[0] == 1


def test_cross_entropy_is_stable_for_large_logits(spark):
    df = spark.createDataFrame([([1000.0] * 5, 2), ([0.0, 1000.0], 0)], "z array<float>, y int")
    got = [r[0] for r in df.select(cross_entropy("z", "y")).collect()]
    assert got[0] == pytest.approx(math.log(5), abs=1e-9)
    assert got[1] == pytest.approx(1000.0, abs=1e-9)


def _log(spark, rows):
    return spark.createDataFrame(rows, "run_id string, epoch int, batch bigint, batch_rows int, loss double, logged_at timestamp")


def test_short_last_batch_weighs_like_a_full_one(spark):
    # a full batch of 128 rows with mean loss 1.0, then a short batch of 2 rows with 3.0
    rows = [("r", 1, 0, 128, 1.0, T0), ("r", 1, 1, 2, 3.0, T0)]
    row = losses.epoch_loss(_log(spark, rows)).first()
    assert row["epoch_loss"] == pytest.approx(2.0)
    assert row["sample_loss"] == pytest.approx(1.030769, abs=1e-6)
    assert row["n_rows"] == 130 and row["n_batches"] == 2


def test_restarted_epoch_keeps_last_logged_value(spark):
    later = T0 + datetime.timedelta(hours=1)
    rows = [("r", 1, 0, 4, 9.0, T0), ("r", 1, 0, 4, 1.0, later), ("r", 1, 1, 4, 3.0, T0),
            ("r", 2, 0, 4, float("nan"), T0)]
    clean = losses.clean_loss_log(_log(spark, rows))
    assert clean.count() == 3
    again = losses.clean_loss_log(clean)
    assert sorted(repr(tuple(r)) for r in again.collect()) == sorted(repr(tuple(r)) for r in clean.collect())
    got = {r["epoch"]: r["epoch_loss"] for r in losses.epoch_loss(_log(spark, rows)).collect()}
    assert got[1] == pytest.approx(2.0)
    assert math.isnan(got[2])


def test_epoch_loss_trend_skips_nan_epochs(spark):
    later = T0 + datetime.timedelta(hours=1)
    rows = [("r", 1, 0, 4, 2.0, T0), ("r", 2, 0, 4, 5.0, T0), ("r", 2, 0, 4, 0.5, later),
            ("r", 3, 0, 4, float("nan"), T0), ("r", 4, 0, 4, 0.5, T0), ("r", 5, 0, 4, 0.8, T0),
            ("s", 1, 0, 4, float("nan"), T0)]
    got = {r["run_id"]: r for r in losses.epoch_loss_trend(_log(spark, rows)).collect()}
    r = got["r"]
    assert (r["n_epochs"], r["first_epoch"], r["last_epoch"], r["best_epoch"]) == (5, 1, 5, 2)
    assert (r["first_loss"], r["last_loss"], r["best_loss"]) == (2.0, 0.8, 0.5)
    assert r["improvement"] == pytest.approx(1.2)
    s = got["s"]
    assert s["best_epoch"] is None and s["best_loss"] is None and math.isnan(s["first_loss"])


def test_score_logit_runs_agrees_with_its_parts(spark, sf001):
    logits = spark.read.parquet(f"{sf001}/test_logits.parquet")
    runs = {r["run_id"]: r for r in losses.score_logit_runs(logits).collect()}
    ce = losses.cross_entropy_losses(logits).groupBy("run_id").agg(F.avg("loss").alias("m")).collect()
    for r in ce:
        assert runs[r["run_id"]]["mean_loss"] == pytest.approx(r["m"])
