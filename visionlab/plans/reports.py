"""Run-table reports: the analysis of a finished (or interrupted) grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analysis, uncertainty
from ..sources.tables import read_table


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_results")


def factor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean accuracy and macro-F1 by model, scenario and preset, ranked."""
    return analysis.factor_summary(_runs(spark, folder))


def grouped_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean accuracy per (model, scenario), null keys kept."""
    return analysis.grouped_means(_runs(spark, folder))


def scenario_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and preset: accuracy of E1-E4 and the gaps to real-only training."""
    return analysis.scenario_gaps(_runs(spark, folder))


def pivot_means(spark: SparkSession, folder: str) -> DataFrame:
    """Scenario x preset means of accuracy and macro-F1."""
    return analysis.pivot_means(_runs(spark, folder))


def rank_runs(spark: SparkSession, folder: str) -> DataFrame:
    """All runs ordered by accuracy ascending."""
    return analysis.rank_runs(_runs(spark, folder))


def best_worst_run(spark: SparkSession, folder: str) -> DataFrame:
    """The best and the worst run by accuracy."""
    return analysis.best_worst_run(_runs(spark, folder))


def best_worst_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Best model and best and worst scenario and preset by mean accuracy."""
    return analysis.best_worst_levels(_runs(spark, folder))


def findings(spark: SparkSession, folder: str) -> DataFrame:
    """The headline facts of the study."""
    return analysis.findings(_runs(spark, folder))


def approx_accuracy_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate accuracy quantiles per scenario and preset."""
    return analysis.approx_accuracy_quantiles(_runs(spark, folder))


def factor_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much model, scenario and augmentation each explain of the test scores."""
    return uncertainty.factor_importance(read_table(spark, folder, "run_results"))
