"""Experiment jobs: fit the classifier head per scenario, score, record runs.

The stored ``features`` table stands in for backbone output: one embedding
per usable image. It does not depend on the model or preset of a run, so the
classifier of a scenario is fitted once and shared by every run of that
scenario; the fits of different scenarios run concurrently as separate Spark
jobs. Each fit is an MLlib multinomial logistic regression whose gradient is
aggregated across executors.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import run_id as run_id_expr
from ..operators import analysis, classifier, datasets, grid as grid_ops
from ..operators.metrics import confusion_from_cells, pair_cells
from ..session import compute_once, cut_lineage, work_folder
from ..sources import image_files, matrices, results
from ..sources.tables import read_table

SEED = 42
MAX_ITER = 100


def labelled_features(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows with an embedding, labelled by the sorted class names of the table."""
    usable = features.filter(F.col("embedding").isNotNull())
    return datasets.with_labels(usable, datasets.class_labels(features)), datasets.class_names(features)


def training_rows(labelled: DataFrame, experiment: str, seed: int = SEED) -> DataFrame:
    """The training rows of one scenario. E4's sample is drawn on ids; the vectors join it afterwards."""
    splits = {"E1": (datasets.REAL, datasets.SYNTHETIC), "E2": (datasets.SYNTHETIC,), "E3": (datasets.REAL,)}
    if experiment in splits:
        return labelled.filter(F.col("split").isin(*splits[experiment]))
    chosen = datasets.size_matched_sample(labelled.select("sample_id", "split", "class_name"), seed)
    return labelled.join(chosen.select("sample_id"), "sample_id", "left_semi")


class ScenarioFits:
    """Classifier heads of the scenarios asked for, each fitted once and scored on the same test rows."""

    CONCURRENT_FITS = 4

    def __init__(self, features: DataFrame, experiments, max_iter: int = MAX_ITER, seed: int = SEED,
                 reg: float = classifier.DEFAULT_REG):
        labelled, self.names = labelled_features(features)
        self.k = len(self.names)
        self.test = labelled.filter(F.col("split") == datasets.TEST)

        def fit(e):
            train = training_rows(labelled, e, seed)
            return e, (*classifier.fit_softmax(train, self.k, max_iter, reg), train.count())

        with ThreadPoolExecutor(max_workers=self.CONCURRENT_FITS) as pool:
            fitted = dict(pool.map(fit, sorted(set(experiments))))
        self.models = {e: f[0] for e, f in fitted.items()}
        self.seconds = {e: f[1] for e, f in fitted.items()}
        self.sizes = {e: f[2] for e, f in fitted.items()}

    def predictions(self) -> DataFrame:
        """experiment, sample_id, label, prediction, probability of every test row."""
        parts = [classifier.score(model, self.test).select(F.lit(e).alias("experiment"), "*")
                 for e, model in self.models.items()]
        return functools.reduce(DataFrame.unionByName, parts)

    def fits(self, spark: SparkSession) -> DataFrame:
        """experiment, n_train, train_time_sec: one row per scenario."""
        rows = [(e, self.sizes[e], float(s)) for e, s in self.seconds.items()]
        return spark.createDataFrame(rows, "experiment string, n_train bigint, train_time_sec double")

    def scores(self) -> DataFrame:
        """experiment, n, test_accuracy, test_macro_f1, confusion (K x K)."""
        return classifier.evaluate_predictions(self.predictions(), self.k, ("experiment",))

    def confusion_cells(self) -> DataFrame:
        pred = self.predictions().select("experiment", "label", "prediction")
        return confusion_from_cells(pair_cells(pred, ["experiment"]), self.k, ["experiment"])


# ---------------------------------------------------------------- single classifier


def fit_classifier(spark: SparkSession, folder: str, max_iter: int = MAX_ITER) -> DataFrame:
    """Fit on the E1 training rows and score every test row with its probabilities."""
    fits = ScenarioFits(read_table(spark, folder, "features"), ["E1"], max_iter)
    pred = fits.predictions().select("sample_id", "label", "prediction", "probability")
    return pred.withColumn("train_time_sec", F.lit(fits.seconds["E1"]))


def evaluate_classifier(spark: SparkSession, folder: str, max_iter: int = MAX_ITER) -> DataFrame:
    """Accuracy, macro-F1 and the full matrix of the E1 classifier, in one pass."""
    fits = ScenarioFits(read_table(spark, folder, "features"), ["E1"], max_iter)
    return fits.scores().select("n", "test_accuracy", "test_macro_f1", "confusion")


def extract_features(spark: SparkSession, folder: str, backbone: str = "pooled_rgb_4") -> DataFrame:
    """Backbone features of every decodable image of the tree, from normalised 224 x 224 tensors.

    Decoding, resizing, normalising and the backbone share one Python pass per
    partition, so only file bytes go in and feature vectors come out.
    """
    from ..operators import images

    samples = image_files.image_samples(read_table(spark, folder, "image_files"), extra=("content",))
    return images.apply_steps(images.spread(samples), ["decode", "resize", "tensor", "normalize"],
                              ["sample_id"], 224, embed=classifier.backbone(backbone))


# ---------------------------------------------------------------- grids of runs


def run_experiments(spark: SparkSession, folder: str, max_iter: int = MAX_ITER) -> DataFrame:
    """One scored row per run of the experiment plan."""
    grid = grid_ops.experiment_grid(read_table(spark, folder, "experiment_plan"))
    exps = [r[0] for r in grid.select("experiment").distinct().collect()]
    fits = ScenarioFits(read_table(spark, folder, "features"), exps, max_iter)
    per_exp = fits.scores().join(F.broadcast(fits.fits(spark)), "experiment")
    return grid.join(per_exp, "experiment").select(
        "run_id", "run_ord", "model", "experiment", "augmentation", "n_train",
        "test_accuracy", "test_macro_f1", "train_time_sec")


RUNS_DIR, MATRICES_DIR = "runs", "matrices"


def finished_runs(spark: SparkSession, runs_dir: str, matrices_dir: str) -> set[str]:
    """Runs that have both a scored row and a matrix below the output folders."""
    try:
        scored = results.read_run_table(spark, runs_dir).filter(
            F.col("test_accuracy").isNotNull() & ~F.isnan("test_accuracy")).select("run_id")
        stored = matrices.read_matrix_folder(spark, matrices_dir).select(
            matrices.run_id_from_path(F.col("file_path")).alias("run_id"))
        return {r[0] for r in scored.join(stored, "run_id", "left_semi").collect()}
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return set()
        raise


def run_experiment_grid(spark: SparkSession, folder: str, out: str | None = None,
                        max_iter: int = MAX_ITER) -> DataFrame:
    """Run every valid planned run, keeping a restartable run table and matrices.

    Scenarios are fitted, scored and written one after the other. A run's
    matrix goes to ``out/matrices`` first and its row to ``out/runs`` last, so a
    stop at any point leaves finished runs, which a restart skips, and runs that
    it does again. The plan is small by nature (one row per wanted run), and the
    runs still to do are fixed before anything is written.
    """
    out = out or work_folder(spark, "grid")
    runs_dir, mats_dir = f"{out}/{RUNS_DIR}", f"{out}/{MATRICES_DIR}"
    grid = grid_ops.experiment_grid(read_table(spark, folder, "experiment_plan"), keep_config=True)
    done = finished_runs(spark, runs_dir, mats_dir)
    planned = grid.select("run_id", "model", "experiment", "augmentation", "epochs", "lr", "batch_size")
    pending = [r for r in planned.collect() if r["run_id"] not in done]
    for e in sorted({r["experiment"] for r in pending}):
        runs = spark.createDataFrame([r for r in pending if r["experiment"] == e], planned.schema)
        fits = ScenarioFits(read_table(spark, folder, "features"), [e], max_iter)
        cells = runs.select("run_id", "experiment").join(fits.confusion_cells(), "experiment")
        matrices.write_confusion_matrices(cells.select("run_id", "label", "prediction", "n"), fits.names, mats_dir)
        scored = fits.scores().join(F.broadcast(fits.fits(spark)), "experiment")
        results.write_results(runs.join(scored, "experiment").select(
            *planned.columns, "train_time_sec", "test_accuracy", "test_macro_f1",
            F.concat(F.lit(MATRICES_DIR + "/run_id="), F.col("run_id")).alias("confusion_matrix_csv"),
            F.current_timestamp().alias("finished_at"), F.lit(None).cast("string").alias("notes")), runs_dir)
    return results.read_run_table(spark, runs_dir).select(
        "run_id", "model", "experiment", "augmentation", "epochs", "lr", "batch_size",
        "train_time_sec", "test_accuracy", "test_macro_f1", "confusion_matrix_csv")


def training_curve(spark: SparkSession, folder: str, max_iter: int = MAX_ITER) -> DataFrame:
    """Mean cross-entropy of the E1 classifier on its training rows after each iteration.

    The fit has no penalty here, so the solver's objective is the loss itself.
    """
    fits = ScenarioFits(read_table(spark, folder, "features"), ["E1"], max_iter, reg=0.0)
    return spark.createDataFrame(list(enumerate(classifier.training_losses(fits.models["E1"]))), "iteration int, loss double")


def synthetic_share_curve(spark: SparkSession, folder: str, max_iter: int = MAX_ITER, seed: int = SEED) -> DataFrame:
    """Test scores as 0, 25, 50, 75 and 100 % of the synthetic images join the real ones.

    Synthetic images join in a seeded order, so each training set holds the one before.
    """
    labelled, names = labelled_features(read_table(spark, folder, "features"))
    sizes = {r["split"]: r["n_images"] for r in datasets.split_counts(labelled).collect()}
    n_real, n_synthetic, n_test = (sizes[s] for s in datasets.SPLITS)
    if not n_real or not n_test:
        raise datasets.DataCheckError("real training images and test images are needed")
    order = compute_once(datasets.size_matched_sample(labelled.select("sample_id", "split"), seed, n_synthetic).select("sample_id", "position"))
    test = labelled.filter(F.col("split") == datasets.TEST)

    def fit(percent: int) -> tuple:
        n = n_synthetic * percent // 100
        joined = order.where(F.col("position") <= n).select("sample_id")
        train = labelled.filter(F.col("split") == datasets.REAL).unionByName(labelled.join(joined, "sample_id", "left_semi").select(labelled.columns))
        model, _ = classifier.fit_softmax(train, len(names), max_iter)
        pred = classifier.score(model, test).withColumn("run_id", F.lit("r"))
        scores = classifier.evaluate_predictions(pred, len(names)).first()
        return percent, n_real, n, scores["n"], scores["test_accuracy"], scores["test_macro_f1"]

    with ThreadPoolExecutor(max_workers=ScenarioFits.CONCURRENT_FITS) as pool:
        rows = list(pool.map(fit, (0, 25, 50, 75, 100)))
    return spark.createDataFrame(rows, "percent int, n_real bigint, n_synthetic bigint, n_test bigint, test_accuracy double, test_macro_f1 double")


def _single_runs(spark: SparkSession, folder: str, model: str, experiment: str, presets,
                 epochs: int, batch_size: int, lr: float, max_iter: int) -> tuple[DataFrame, "ScenarioFits"]:
    fits = ScenarioFits(read_table(spark, folder, "features"), [experiment], max_iter)
    config = spark.createDataFrame(
        [(model, experiment, p, epochs, batch_size, lr) for p in presets],
        "model string, experiment string, augmentation string, epochs int, batch_size int, lr double")
    rows = (config.join(fits.scores(), "experiment").join(F.broadcast(fits.fits(spark)), "experiment")
            .withColumn("run_id", run_id_expr("model", "experiment", "augmentation")))
    return rows, fits


def run_mini_experiments(spark: SparkSession, folder: str, log: str | None = None,
                         max_iter: int = MAX_ITER) -> DataFrame:
    """Smoke run of resnet_18 on E1 with A1 and A2; appends one log row per run.

    Returns the two rows this call appended; the log itself keeps growing.
    """
    rows, fits = _single_runs(spark, folder, "resnet_18", "E1", ("A1", "A2"), 5, 64, 1e-4, max_iter)
    appended = cut_lineage(rows.select("model", "experiment", "augmentation", "test_accuracy", "test_macro_f1",
                                       "train_time_sec"))
    results.append_results(appended, log or work_folder(spark, "mini-log"))
    out = appended.select("model", "experiment", "augmentation", F.col("test_accuracy").alias("accuracy"),
                          F.col("test_macro_f1").alias("macro_f1"), "train_time_sec")
    return out


SANITY_SCHEMA = ("model string, experiment string, augmentation string, epochs int, batch_size int, "
                 "lr double, train_time_sec double, test_accuracy double, test_macro_f1 double, "
                 "class_names array<string>, confusion_matrix array<array<bigint>>")


def sanity_run(spark: SparkSession, folder: str, out: str | None = None,
               max_iter: int = MAX_ITER) -> DataFrame:
    """One seeded E1/A1 run saved as a nested JSON record, read back."""
    rows, fits = _single_runs(spark, folder, "resnet_18", "E1", ("A1",), 5, 64, 1e-4, max_iter)
    record = rows.select("model", "experiment", "augmentation", "epochs", "batch_size", "lr",
                         "train_time_sec", "test_accuracy", "test_macro_f1",
                         F.array(*[F.lit(n) for n in fits.names]).alias("class_names"),
                         F.col("confusion").alias("confusion_matrix"))
    target = out or work_folder(spark, "sanity")
    record.coalesce(1).write.mode("overwrite").json(target)
    return spark.read.schema(SANITY_SCHEMA).json(target)


# ---------------------------------------------------------------- reports


def train_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean training time and throughput (images per second) per model and scenario."""
    prepared = analysis.prepare_runs(read_table(spark, folder, "run_results"),
                                     ("model", "experiment", "train_time_sec", "epochs")).filter(
        F.col("model").isNotNull() & F.col("experiment").isNotNull())
    sizes = (datasets.build_scenarios(read_table(spark, folder, "features"))
             .filter(F.col("role") == "train").groupBy("experiment")
             .agg(F.count(F.lit(1)).alias("n_train")))
    agg = prepared.groupBy("model", "experiment").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("train_time_sec").alias("mean_train_time_sec"),
        F.avg("epochs").alias("mean_epochs"))
    # four scenarios at most, so the size table is broadcast
    return (agg.join(F.broadcast(sizes), "experiment", "left")
            .select("model", "experiment", "n_runs", "mean_train_time_sec", "mean_epochs",
                    F.try_divide(F.col("n_train") * F.col("mean_epochs"),
                                 F.col("mean_train_time_sec")).alias("throughput")))


def analyze_results(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check the run table, write every report, and return the findings.

    Written below ``out``: rank_<metric>, means_<factors>, pivot_means,
    extreme_matrices and findings, each a Parquet table.
    """
    out = out or work_folder(spark, "analysis")
    runs = results.read_results(read_table(spark, folder, "run_results"))
    cells = matrices.read_confusion_matrices(read_table(spark, folder, "matrix_files"))
    for metric in analysis.METRICS:
        analysis.rank_runs(runs, metric).write.mode("overwrite").parquet(f"{out}/rank_{metric}")
    for cols in (("model",), ("experiment",), ("augmentation",), ("model", "experiment")):
        (analysis.grouped_means(runs, cols).write.mode("overwrite")
         .parquet(f"{out}/means_{'_'.join(cols)}"))
    analysis.pivot_means(runs).write.mode("overwrite").parquet(f"{out}/pivot_means")
    analysis.extreme_run_confusion(runs, cells).write.mode("overwrite").parquet(f"{out}/extreme_matrices")
    analysis.findings(runs).write.mode("overwrite").parquet(f"{out}/findings")
    return spark.read.parquet(f"{out}/findings")


# ------------------------------------------------- DuckDB statements of the same results

TRAIN_TIME_SUMMARY_SQL = "WITH " + analysis.PREPARED_RUNS_SQL + """,
m AS (""" + datasets.BUILD_SCENARIOS_SQL + """),
sizes AS (SELECT experiment, count(*) AS n_train FROM m WHERE role = 'train' GROUP BY experiment),
agg AS (
  SELECT model, experiment, count(*)::BIGINT AS n_runs, avg(train_time_sec) AS mean_train_time_sec,
         avg(epochs) AS mean_epochs
  FROM prepared WHERE model IS NOT NULL AND experiment IS NOT NULL GROUP BY model, experiment
)
SELECT a.model, a.experiment, a.n_runs, a.mean_train_time_sec, a.mean_epochs,
       s.n_train * a.mean_epochs / a.mean_train_time_sec AS throughput
FROM agg a LEFT JOIN sizes s USING (experiment)
"""
