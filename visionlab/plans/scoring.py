"""Scoring jobs over the prediction log and the raw test logits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import comparisons, losses, metrics, uncertainty
from ..session import work_folder
from ..sources.tables import read_table

NUM_CLASSES = 8


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All 8 x 8 (label, prediction) cells of every run, zeros included."""
    return metrics.confusion_matrix(read_table(spark, folder, "predictions"), NUM_CLASSES)


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of every run."""
    return metrics.accuracy(read_table(spark, folder, "predictions"))


def macro_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Macro-F1 of every run over the classes its pairs mention."""
    return metrics.macro_f1(read_table(spark, folder, "predictions"))


def per_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 per run and class."""
    return metrics.per_class_report(read_table(spark, folder, "predictions"))


def score_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows, accuracy, macro-F1 and dropped rows of every run."""
    return metrics.score_runs(read_table(spark, folder, "predictions"))


def top_confusions(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent mistakes of every run."""
    return metrics.top_confusions(read_table(spark, folder, "predictions"), 3, NUM_CLASSES)


def class_scores_by_scenario(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per-class recall and F1 of each training scenario over its logged runs."""
    return metrics.class_scores_by_scenario(read_table(spark, folder, "predictions"), NUM_CLASSES)


def predict_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Arg-max label of every stored logit vector."""
    return losses.predict_labels(read_table(spark, folder, "test_logits"))


def cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sample cross-entropy of every stored logit vector."""
    return losses.cross_entropy_losses(read_table(spark, folder, "test_logits"))


def score_logit_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, macro-F1 and mean loss of every run from raw logits."""
    return losses.score_logit_runs(read_table(spark, folder, "test_logits"))


def approx_loss_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of test loss per run."""
    return losses.approx_loss_quantiles(read_table(spark, folder, "test_logits"))


def clean_loss_log(spark: SparkSession, folder: str) -> DataFrame:
    """Training-loss log with restarted batches resolved to their last value."""
    return losses.clean_loss_log(read_table(spark, folder, "batch_losses"))


def epoch_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean-of-batches and per-sample training loss per run and epoch."""
    return losses.epoch_loss(read_table(spark, folder, "batch_losses"))


def epoch_loss_trend(spark: SparkSession, folder: str) -> DataFrame:
    """First, last and best epoch loss of every run's training log."""
    return losses.epoch_loss_trend(read_table(spark, folder, "batch_losses"))


def compare_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and preset, whether two training scenarios differ by more than chance."""
    return comparisons.compare_scenarios(read_table(spark, folder, "predictions"))


def image_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """How often each scored image is mistaken, under which scenarios, and for what."""
    return comparisons.image_difficulty(read_table(spark, folder, "predictions"))


def score_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and macro-F1 of every run with 95 % intervals."""
    return uncertainty.score_intervals(read_table(spark, folder, "predictions"))


def calibrate_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each run's confidence and loss before and after the best scale; the reliability table goes to ``<out>/reliability``."""
    runs, table = uncertainty.calibrate_runs(read_table(spark, folder, "test_logits"))
    table.write.mode("overwrite").parquet(f"{out or work_folder(spark, 'calibration')}/reliability")
    return runs
