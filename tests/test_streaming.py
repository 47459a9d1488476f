"""Streaming reports end equal to the batch reports, with late rows and restarts."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from tests.conftest import same_rows
from visionlab.operators import losses, metrics
from visionlab.plans import streams
from visionlab.streaming import incremental


def _split_into_files(spark, df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files, later files holding some older rows (late data)."""
    bucket = (F.abs(F.xxhash64(order_col)) % parts).alias("_part")
    tagged = df.withColumn("_part", bucket)
    for p in range(parts):
        tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")
    return [f"{folder}/part{p}" for p in range(parts)]


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_run_scores_stream_equals_batch_and_restarts_cleanly(spark, sf001, scratch_dir):
    pred = spark.read.parquet(f"{sf001}/predictions.parquet")
    src = os.path.join(scratch_dir, "pred")
    _split_into_files(spark, pred, src, 4, "sample_id")
    state = os.path.join(scratch_dir, "state")
    got = incremental.streaming_run_scores(_stream(spark, src, pred.schema), state).collect()
    want = metrics.score_runs(pred).collect()
    assert same_rows([tuple(r) for r in got], [tuple(r) for r in want])
    again = incremental.streaming_run_scores(_stream(spark, src, pred.schema), state).collect()
    assert same_rows([tuple(r) for r in again], [tuple(r) for r in want])
    assert len(incremental.versions(spark, f"{state}/log")) >= 4


def test_epoch_loss_stream_equals_batch(spark, sf001, scratch_dir):
    log = spark.read.parquet(f"{sf001}/batch_losses.parquet")
    src = os.path.join(scratch_dir, "log")
    _split_into_files(spark, log, src, 3, "logged_at")
    got = incremental.streaming_epoch_loss(_stream(spark, src, log.schema), os.path.join(scratch_dir, "s")).collect()
    want = losses.epoch_loss(log).collect()
    assert same_rows([tuple(r) for r in got], [tuple(r) for r in want])


def test_an_infinite_loss_can_be_logged_again(spark, scratch_dir):
    schema = "run_id string, epoch int, batch bigint, batch_rows int, loss double, logged_at timestamp"
    start = datetime.datetime(2026, 2, 1)
    for i, loss in enumerate((float("inf"), 1.0)):
        rows = [("r", 1, 0, 10, loss, start + datetime.timedelta(hours=i)), ("r", 1, 1 + i, 10, 2.0, start)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/log/{i}")
    log = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/log")
    got = incremental.streaming_epoch_loss(_stream(spark, f"{scratch_dir}/log", log.schema), f"{scratch_dir}/s").collect()
    assert got == losses.epoch_loss(log).collect() and got[0]["epoch_loss"] == 5 / 3


def test_split_counts_count_each_file_once(spark, sf001, scratch_dir):
    files = spark.read.parquet(f"{sf001}/image_files.parquet").drop("content")
    src = os.path.join(scratch_dir, "files")
    _split_into_files(spark, files, src, 2, "path")
    files.coalesce(1).write.parquet(f"{src}/again")  # every file delivered a second time
    got = incremental.streaming_split_counts(_stream(spark, src, files.schema), os.path.join(scratch_dir, "c"))
    total = sum(r["n_images"] for r in got.collect())
    from visionlab.sources import image_files
    expected = image_files.count_prepared_images(files).filter("split IS NULL").first()["n_images"]
    assert total == expected


def test_small_files_share_a_batch(spark, sf001, scratch_dir):
    for name, run in (("predictions", streams.streaming_run_scores), ("batch_losses", streams.streaming_epoch_loss),
                      ("image_files", streams.streaming_split_counts)):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(4).write.parquet(f"{scratch_dir}/{name}.parquet")
        run(spark, scratch_dir, f"{scratch_dir}/{name}-state")
        folder = "counts" if name == "image_files" else "log"
        assert incremental.versions(spark, f"{scratch_dir}/{name}-state/{folder}") == [0]
