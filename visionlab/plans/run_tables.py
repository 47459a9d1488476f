"""Jobs that read, write and merge run tables, matrices and run records.

Jobs that write take an output folder; without one they write to a fresh
folder below the session's work folder (see ``session.work_folder``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analysis, metrics
from ..operators.datasets import class_names
from ..session import work_folder
from ..sources import matrices, results
from ..sources.tables import read_table



def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_results")


def _matrix_cells(spark: SparkSession, folder: str) -> DataFrame:
    return matrices.read_confusion_matrices(read_table(spark, folder, "matrix_files"))


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """The run table, checked for its required columns and cast by name."""
    return results.read_results(_runs(spark, folder))


def write_results(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save the run table partitioned by run and return the stored table."""
    return results.write_results(_runs(spark, folder), out or work_folder(spark, "runs"))


def append_results(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append every run as a six-column CSV log row and return the log."""
    return results.append_results(_runs(spark, folder), out or work_folder(spark, "run-log"))


def upsert_run_results(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the appended run history into a run table, latest result per run."""
    return results.upsert_run_results(_runs(spark, folder), out or work_folder(spark, "run-table"))


def read_confusion_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All stored matrix files as long (run, true class, predicted class, n) cells."""
    return _matrix_cells(spark, folder)


def metrics_from_matrix_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and macro-F1 of every stored matrix, recomputed from its counts."""
    return matrices.metrics_from_matrix_cells(_matrix_cells(spark, folder))


def extreme_run_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Stored matrices of the best and the worst run."""
    return analysis.extreme_run_confusion(_runs(spark, folder), _matrix_cells(spark, folder))


def _prediction_names(spark: SparkSession, folder: str) -> list[str]:
    """Class names in label order, read from the image features."""
    return class_names(read_table(spark, folder, "features"))


def write_confusion_matrices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One wide CSV matrix per run of the prediction log, read back in long form."""
    names = _prediction_names(spark, folder)
    grid = metrics.confusion_matrix(read_table(spark, folder, "predictions"), len(names))
    return matrices.write_confusion_matrices(grid, names, out or work_folder(spark, "matrices"))


def write_run_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One JSON record per run with metrics, class names and nested matrix."""
    names = _prediction_names(spark, folder)
    preds = read_table(spark, folder, "predictions")
    cells = metrics.pair_cells(metrics.scored_pairs(preds))
    scores = metrics.run_scores(cells).withColumnRenamed("n_scored", "n")
    grid = metrics.confusion_from_cells(cells, len(names))
    records = matrices.run_records(grid, names, scores)
    return matrices.write_run_records(records, out or work_folder(spark, "records"))


def reconcile_run_scores(spark: SparkSession, folder: str, tolerance: float = 1e-9) -> DataFrame:
    """Recorded accuracy and macro-F1 of each run next to those recomputed from its matrix file.

    Runs without a stored matrix are left out; ``agrees`` is false when either
    metric differs by more than ``tolerance`` or is missing on one side.
    """
    runs = analysis.prepare_runs(_runs(spark, folder), ()).select(
        "run_id", "test_accuracy", "test_macro_f1")
    stored = matrices.metrics_from_matrix_cells(_matrix_cells(spark, folder))
    joined = runs.join(stored, "run_id")
    d_acc = F.abs(F.col("test_accuracy") - F.col("accuracy"))
    d_f1 = F.abs(F.col("test_macro_f1") - F.col("macro_f1"))
    return joined.select(
        "run_id", "test_accuracy", "test_macro_f1",
        F.col("accuracy").alias("matrix_accuracy"), F.col("macro_f1").alias("matrix_macro_f1"),
        d_acc.alias("accuracy_diff"), d_f1.alias("macro_f1_diff"),
        F.coalesce((d_acc <= tolerance) & (d_f1 <= tolerance), F.lit(False)).alias("agrees"))


RECONCILE_RUN_SCORES_SQL = "WITH " + analysis.PREPARED_RUNS_SQL + """,
m AS (""" + matrices.METRICS_FROM_MATRIX_FILES_SQL + """)
SELECT p.run_id, p.test_accuracy, p.test_macro_f1, m.accuracy AS matrix_accuracy, m.macro_f1 AS matrix_macro_f1,
       abs(p.test_accuracy - m.accuracy) AS accuracy_diff, abs(p.test_macro_f1 - m.macro_f1) AS macro_f1_diff,
       coalesce(abs(p.test_accuracy - m.accuracy) <= 1e-9 AND abs(p.test_macro_f1 - m.macro_f1) <= 1e-9, false)
         AS agrees
FROM prepared p JOIN m USING (run_id)
"""
