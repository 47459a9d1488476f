"""Near copies among images: resized, re-encoded or slightly changed versions of one picture.

Images are compared by their 8 x 8 versions. Each version is projected onto
random directions, and the cells that it falls into are its places in several
tables. Near copies share a place in at least one of them with near certainty,
so only images that meet there are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..session import compute_once
from . import images
from .datasets import TEST
from .links import connected_components

SIDE = 8
#: Mean difference per byte up to which two versions are linked.
DISTANCE = 4.0
#: Width of a cell. Projections of different pictures lie some hundreds apart, those of near copies a few dozen.
CELL = 800.0
#: Chance that near copies share a cell along one direction, and the share of near copies that should meet.
SAME_CELL, RECALL = 0.93, 0.998
SEED = 7


def _bytes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1).astype(np.float32)


def file_places(versions: DataFrame, count: int) -> DataFrame:
    """``versions`` with ``places``: one number per table. More images need finer places, and so more tables."""
    directions = max(3, ceil(log2(count + 1) / 1.5))
    tables = ceil(log(1 - RECALL) / log(1 - SAME_CELL**directions))
    draw = np.random.default_rng(SEED)
    axes = draw.choice(np.float32([-1, 1]), (3 * SIDE * SIDE, tables * directions))
    shift = draw.uniform(0, CELL, tables * directions)
    mix = draw.integers(1, 1 << 62, directions) | 1

    @F.arrow_udf("array<bigint>")
    def places(data: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in data:
            cells = np.floor((_bytes(batch) @ axes + shift) / CELL).astype(np.int64) if len(batch) else np.zeros((0, tables * directions), np.int64)
            yield pa.array(list((cells.reshape(len(batch), tables, directions) * mix).sum(axis=2)), pa.list_(pa.int64()))

    return versions.withColumn("places", places.asNondeterministic()("data"))


@F.arrow_udf(DoubleType())
def mean_difference(a: pa.Array, b: pa.Array) -> pa.Array:
    """Mean absolute difference between the bytes of two equally long values."""
    return pa.array(np.abs(_bytes(a) - _bytes(b)).mean(axis=1).astype(float) if len(a) else [], pa.float64())


def shared_places(filed: DataFrame) -> DataFrame:
    """Each pair ``a < b`` of nodes that share a place in a table of ``filed(node, table, place)``, once.

    Only numbers are shuffled here; a pair is joined with its bytes afterwards,
    however many places it shares.
    """
    left, right = (filed.select(F.col("node").alias(n), "table", "place") for n in "ab")
    return left.join(right, ["table", "place"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()


def near_duplicate_images(samples: DataFrame, distance: float = DISTANCE) -> DataFrame:
    """Groups of near copies among ``samples(file_id, sample_id, split, content)``.

    One row per file in a group of two or more: ``group_id`` (the smallest file
    id), ``n_images``, and ``leaked``, whether the group holds test images as
    well as training images. Images that do not decode are left out. Equal
    versions are compared once, however many files have them.
    """
    small = compute_once(images.apply_steps(images.spread(samples), ["decode", "resize"], ["file_id", "sample_id", "split"], SIDE)
                         .drop("height", "width"))
    versions = compute_once(small.groupBy("data").agg(F.min("file_id").alias("node")))
    filed = compute_once(file_places(versions, versions.count())).select("node", F.posexplode("places").alias("table", "place"))
    met = shared_places(filed)
    for n in "ab":
        met = met.join(versions.select(F.col("node").alias(n), F.col("data").alias(f"data_{n}")), n)
    links = met.where(mean_difference("data_a", "data_b") <= distance).select("a", "b")
    groups = versions.join(connected_components(links), "node", "left").select("data", F.coalesce("component", "node").alias("group_id"))
    placed = compute_once(small.join(groups, "data").drop("data"))
    sizes = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_images"), F.bool_or(F.col("split") == TEST).alias("test"),
                                           F.bool_or(F.col("split") != TEST).alias("train")).where("n_images > 1")
    return placed.join(sizes, "group_id").select("file_id", "sample_id", "split", "group_id", "n_images",
                                                 (F.col("test") & F.col("train")).alias("leaked"))
