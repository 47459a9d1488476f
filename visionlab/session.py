"""Session helpers: a tuned SparkSession and reliable lineage cuts."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "visionlab",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution re-plans joins and coalesces small shuffle partitions;
    skew-join splitting protects the hot runs of a prediction log. The UI is
    off because batch jobs do not need it. Arrow batches to Python are capped
    by bytes as well as rows: a normalised 224 x 224 tensor is about 600 KB, so
    a row cap alone would let image batches outgrow executor direct memory.
    """
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
         .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 << 20))
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: the one the cluster names, else a new one of a local session."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        d = tempfile.mkdtemp(prefix="visionlab-checkpoints-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder.

    Every later reader sees the same rows in the same partitions, and they
    survive the loss of an executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def compute_once(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder, for several consumers.

    Spark re-evaluates a shared sub-plan in every branch that reads it. Unlike a
    checkpoint, the written table lets each consumer read only its columns.
    """
    folder = work_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spread_folders(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the rows of each ``key`` in one task, and several tasks for every core.

    For tables that are written with a folder per key. Each folder takes its
    time, however few bytes it holds, and adaptive execution would put thousands
    of small ones into a single task.
    """
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, key)


WORK_DIR_KEY = "spark.visionlab.workDir"


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for a job that writes files.

    The base is the folder named by ``spark.visionlab.workDir`` or, failing
    that, the shared checkpoint folder; each call gets its own sub-folder so
    concurrent or repeated jobs never overwrite each other.
    """
    base = spark.conf.get(WORK_DIR_KEY, None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/visionlab-{name}-{uuid.uuid4().hex[:12]}"
