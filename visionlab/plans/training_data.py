"""Jobs that prepare training data from the per-image feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import comparisons, datasets, grid
from ..sources.tables import read_table


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "features")


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label every sample with the position of its class among the test classes."""
    return datasets.encode_labels(_features(spark, folder))


def select_split(spark: SparkSession, folder: str) -> DataFrame:
    """The synthetic split, the training set of E2."""
    return datasets.select_split(_features(spark, folder), datasets.SYNTHETIC)


def union_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Real plus synthetic rows, the training set of E1."""
    return datasets.union_splits(_features(spark, folder))


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Usable images per split with a grand total."""
    return datasets.split_counts(_features(spark, folder))


def check_splits(spark: SparkSession, folder: str) -> DataFrame:
    """The scenario preconditions as a table of checks."""
    return datasets.check_splits(_features(spark, folder))


def class_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Classes missing from a split although present in another."""
    return datasets.class_mismatches(_features(spark, folder))


def size_matched_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The E4 synthetic sample, as large as the real split."""
    return datasets.size_matched_sample(_features(spark, folder)).select(
        "sample_id", "class_name", "position")


def epoch_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per-epoch shuffled batch assignment of the E1 training rows (20 epochs, batch 128)."""
    return datasets.epoch_batches(_features(spark, folder), epochs=20, batch_size=128)


def augmentation_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Flip and rotation draws of preset A2 for every E1 training sample and epoch."""
    return datasets.augmentation_draws(_features(spark, folder), epochs=20)


def build_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Membership of the four training scenarios plus the shared test rows."""
    return datasets.build_scenarios(_features(spark, folder))


def scenario_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Class balance of every scenario and role."""
    return datasets.scenario_class_counts(datasets.build_scenarios(_features(spark, folder)))


def experiment_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, de-duplicated run list of the experiment plan."""
    return grid.experiment_grid(read_table(spark, folder, "experiment_plan"))


def pending_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Planned runs that have no finished row yet."""
    return grid.pending_runs(grid.experiment_grid(read_table(spark, folder, "experiment_plan")),
                             read_table(spark, folder, "run_results"))


def scenario_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest class share of each scenario's training rows."""
    return datasets.scenario_class_balance(datasets.build_scenarios(_features(spark, folder)))


def real_synthetic_distance(spark: SparkSession, folder: str) -> DataFrame:
    """How far synthetic, real and test images lie apart in feature space."""
    return comparisons.real_synthetic_distance(read_table(spark, folder, "features"))
