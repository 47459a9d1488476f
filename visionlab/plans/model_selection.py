"""Choice of the training scenario by cross-validation, without a look at the test images."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import seeded_md5
from ..operators import classifier, datasets
from ..operators.metrics import pair_cells, run_scores
from ..operators.ranking import hash_positions
from ..session import compute_once, work_folder
from ..sources.tables import read_table
from .experiments import labelled_features

EXPERIMENTS = ("E1", "E2", "E3", "E4")
FOLDS = 5
SEED = 42
MAX_ITER = 100


def _training_rows(rows: DataFrame, experiment: str, n_real: int, fold: int | None) -> DataFrame:
    """Training rows of a scenario without the real images of ``fold``; ``n_real`` of these remain.

    ``place`` is a synthetic image's position in the seeded order of the
    size-matched scenario, which takes as many as there are real ones.
    """
    real = (F.col("split") == datasets.REAL) & (F.lit(True) if fold is None else F.col("fold") != fold)
    synthetic = F.col("split") == datasets.SYNTHETIC
    return rows.where({"E1": real | synthetic, "E2": synthetic, "E3": real, "E4": synthetic & (F.col("place") <= n_real)}[experiment])


def select_classifier(spark: SparkSession, folder: str, out: str | None = None, folds: int = FOLDS, seed: int = SEED,
                      max_iter: int = MAX_ITER) -> DataFrame:
    """Cross-validated scores of each scenario on the real training images, and the test accuracy of the best one.

    Each real image is predicted once, by a classifier that did not see it. Only
    the scenario with the highest accuracy (then the smallest name) is fitted on
    all its rows and meets the test images. Its classifier is saved as an MLlib
    model in ``<out>/classifier``, and its class names in ``<out>/classes``.
    Fails if the splits cannot serve all scenarios.
    """
    out = out or work_folder(spark, "selection")
    labelled, names = labelled_features(read_table(spark, folder, "features"))
    sizes = datasets.assert_scenario_checks(labelled)
    ids = labelled.select("sample_id", "split", "class_name")
    real = ids.where(F.col("split") == datasets.REAL).withColumn("_h", seeded_md5(seed, F.col("sample_id"), "fold"))
    dealt = hash_positions(real, "_h", ["sample_id"], "p").select("sample_id", ((F.col("p") - 1) % folds).cast("int").alias("fold"))
    order = datasets.size_matched_sample(ids, seed, sizes["n_synthetic"]).select("sample_id", F.col("position").alias("place"))
    rows = compute_once(labelled.join(dealt, "sample_id", "left").join(order, "sample_id", "left"))
    in_fold = dict(rows.where(F.col("split") == datasets.REAL).groupBy("fold").count().collect())

    def judge(task: tuple[str, int]) -> DataFrame:
        experiment, fold = task
        train = _training_rows(rows, experiment, sizes["n_real"] - in_fold[fold], fold)
        model, _ = classifier.fit_softmax(train, len(names), max_iter)
        own = rows.where((F.col("split") == datasets.REAL) & (F.lit(True) if experiment == "E2" else F.col("fold") == fold))
        return classifier.score(model, own).select(F.lit(experiment).alias("run_id"), "label", "prediction")

    # synthetic images alone are the same for every fold
    tasks = [(e, f) for e in EXPERIMENTS for f in sorted(in_fold) if e != "E2" or f == min(in_fold)]
    with ThreadPoolExecutor(max_workers=4) as pool:
        judged = reduce(DataFrame.unionByName, pool.map(judge, tasks))
    scores = {r["run_id"]: r for r in run_scores(pair_cells(judged)).collect()}  # one row per scenario
    best = min(EXPERIMENTS, key=lambda e: (-scores[e]["test_accuracy"], e))
    model, _ = classifier.fit_softmax(_training_rows(rows, best, sizes["n_real"], None), len(names), max_iter)
    model.write().save(f"{out}/classifier")
    spark.createDataFrame(list(enumerate(names)), "label int, class_name string").write.parquet(f"{out}/classes")
    tested = classifier.score(model, rows.where(F.col("split") == datasets.TEST))
    accuracy = tested.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    n_train = {"E1": sizes["n_real"] + sizes["n_synthetic"], "E2": sizes["n_synthetic"], "E3": sizes["n_real"], "E4": sizes["n_real"]}
    found = [(e, n_train[e], scores[e]["test_accuracy"], scores[e]["test_macro_f1"], e == best, accuracy if e == best else None) for e in EXPERIMENTS]
    return spark.createDataFrame(found, "experiment string, n_train bigint, cv_accuracy double, cv_macro_f1 double, chosen boolean, test_accuracy double")
