"""Incremental reports over logs that keep growing.

Logs repeat and correct themselves: a sample is scored again, a batch is
logged again after a restart. Spark's own streaming aggregation keeps the row
that counts for each logged item in its state store, checkpointed and
partitioned by item, so late and repeated rows are resolved exactly and a
restart resumes without counting anything twice. Each micro-batch stores the
items that it changed, and the reports are the batch reports over the resolved
log, so both always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators import losses, metrics
from ..sources import image_files

VERSION_PREFIX = "v="


# ---------------------------------------------------------------- versioned summaries


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions below ``root`` (folders 'v=<n>' holding a _SUCCESS marker)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def read_version(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest committed version, or an empty frame."""
    vs = versions(spark, root)
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{VERSION_PREFIX}{vs[-1]}")


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{VERSION_PREFIX}{batch_id}")


def _run_to_end(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


# ---------------------------------------------------------------- resolved logs


def resolve_log(stream: DataFrame, keys: list[str], order: Column, state_root: str) -> DataFrame:
    """The row of each key that comes first by ``order``, and how many rows the key has had.

    Consumes what the stream has now. Spark's state keeps the best row and the
    count of every key; each micro-batch writes the keys that it changed to a
    folder of its own, which a replayed batch replaces. Returns ``keys``,
    ``kept`` (the order struct) and ``n_input``.
    """
    spark, log = stream.sparkSession, f"{state_root}/log"
    best = stream.groupBy(*keys).agg(F.min(order).alias("kept"), F.count(F.lit(1)).alias("n_input"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/{VERSION_PREFIX}{batch_id}")

    _run_to_end(best.writeStream.outputMode("update").foreachBatch(publish), f"{state_root}/checkpoint")
    if not versions(spark, log):
        return spark.createDataFrame([], best.schema)
    changes = spark.read.schema(StructType([*best.schema, StructField("v", LongType())])).parquet(log)
    return (changes.groupBy(*keys).agg(F.max_by(F.struct("kept", "n_input"), "v").alias("last"))
            .select(*keys, "last.kept", "last.n_input"))


def streaming_run_scores(predictions: DataFrame, state_root: str) -> DataFrame:
    """Keep accuracy and macro-F1 of every run current while predictions stream in.

    ``predictions`` is a streaming DataFrame. Returns the scores of all rows
    consumed so far, late and repeated ones resolved as in the batch report.
    """
    resolved = resolve_log(predictions, ["run_id", "sample_id"], metrics.score_order("scored_at"), state_root)
    return metrics.score_reduced(resolved.select("run_id", "kept.label", "kept.prediction", "n_input"))


def streaming_epoch_loss(batch_losses: DataFrame, state_root: str) -> DataFrame:
    """Keep per-run, per-epoch training loss current as batch losses are logged."""
    order = losses.log_order([c for c in batch_losses.columns if c not in losses.LOSS_LOG_KEYS])
    resolved = resolve_log(batch_losses, list(losses.LOSS_LOG_KEYS), order, state_root)
    return losses.epoch_loss_from_clean(resolved.select(*losses.LOSS_LOG_KEYS, "kept.row.*"))


# ---------------------------------------------------------------- split counts

SPLIT_SCHEMA = "split string, class_name string, n_images long, last_modified timestamp"


def streaming_split_counts(files: DataFrame, state_root: str, root: str = image_files.DEFAULT_ROOT,
                           splits=image_files.SPLITS, suffixes=image_files.COUNT_SUFFIXES) -> DataFrame:
    """Count arriving image files per split and class; a file id counts once.

    The result has one row per (split, class), so the complete table is
    rewritten each micro-batch; de-duplication state is kept per file id.
    """
    spark = files.sparkSession
    rel = image_files.relative_path(root)
    tree = r"^([^/]+)/([^/]+)/(.+)$"
    split, cls = F.regexp_extract(rel, tree, 1), F.regexp_extract(rel, tree, 2)
    counted = (files.select("file_id", "path", "modification_time")
               .filter(rel.isNotNull() & rel.rlike(tree) & split.isin(*splits)
                       & image_files.has_suffix(suffixes))
               .dropDuplicates(["file_id"])
               .groupBy(split.alias("split"), cls.alias("class_name"))
               .agg(F.count(F.lit(1)).alias("n_images"),
                    F.max("modification_time").alias("last_modified")))
    result = f"{state_root}/counts"

    written: list[int] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        """Write the whole result, then remove the version before the last one if this run wrote it."""
        write_version(batch, result, batch_id)
        written.append(batch_id)
        if len(written) > 2 and written[-3] < batch_id:
            fs, old = _fs(spark, f"{result}/{VERSION_PREFIX}{written.pop(0)}")
            fs.delete(old, True)

    _run_to_end(counted.writeStream.outputMode("complete").foreachBatch(publish), f"{state_root}/checkpoint")
    return read_version(spark, result, SPLIT_SCHEMA)


# ------------------------------------------------- DuckDB statements of the same results

STREAMING_SPLIT_COUNTS_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (file_id) file_id, substr(path, length('file:/data/prepared/') + 1) AS rel, path,
         modification_time
  FROM image_files WHERE starts_with(path, 'file:/data/prepared/')
),
s AS (
  SELECT regexp_extract(rel, '^([^/]+)/([^/]+)/(.+)$', 1) AS split,
         regexp_extract(rel, '^([^/]+)/([^/]+)/(.+)$', 2) AS class_name, modification_time
  FROM r WHERE regexp_matches(rel, '^([^/]+)/([^/]+)/(.+)$')
    AND regexp_matches(lower(path), '\.(png|jpg|jpeg)$')
)
SELECT split, class_name, count(*)::BIGINT AS n_images, max(modification_time) AS last_modified
FROM s WHERE split IN ('train_real', 'train_synthetic', 'test_fixed') GROUP BY ALL
"""
