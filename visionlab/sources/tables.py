"""Parquet tables of an experiment folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown available to every job
    built on top of the returned frame.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
