"""Streaming jobs over growing logs of a results folder.

Each job reads a table as a file stream (new files are new rows), runs until
the input available now is consumed, and returns the current report. State
and checkpoints live in a folder of their own, so calling the job again with
the same folder resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_folder
from ..streaming import incremental


#: Bytes of new files that one micro-batch takes in.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table of ``folder`` as a stream of its Parquet files.

    Every micro-batch has a fixed cost and stores its state anew, so batches
    are cut by bytes: a log of many small files needs no more of them.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # A glob path lets the table be a single file as well as a folder of parts.
    glob = f"{folder.rstrip('/')}/{name}.parque[t]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(glob)


def streaming_run_scores(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Running accuracy and macro-F1 per run from the streamed prediction log."""
    return incremental.streaming_run_scores(table_stream(spark, folder, "predictions"),
                                            state or work_folder(spark, "run-scores"))


def streaming_split_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Image files per split and class as listings of the prepared tree arrive."""
    return incremental.streaming_split_counts(table_stream(spark, folder, "image_files"),
                                              state or work_folder(spark, "split-counts"))


def streaming_epoch_loss(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Per-run, per-epoch training loss from the streamed batch-loss log."""
    return incremental.streaming_epoch_loss(table_stream(spark, folder, "batch_losses"),
                                            state or work_folder(spark, "epoch-loss"))
