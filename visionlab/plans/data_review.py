"""Jobs that review the images themselves: near copies across splits, likely label errors, and nearest training images."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import classifier, datasets, near_images
from ..operators.ranking import global_positions
from ..session import compute_once
from ..sources import image_files
from ..sources.tables import read_table

FOLDS = 5
MAX_ITER = 100


def near_duplicate_images(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the prepared tree that are near copies of others, and whether test images leaked into training."""
    samples = image_files.image_samples(read_table(spark, folder, "image_files"), extra=("file_id", "length", "content"))
    return near_images.near_duplicate_images(samples.where((F.col("length") > 0) & F.col("split").isin(*datasets.SPLITS)))


def find_label_errors(spark: SparkSession, folder: str, folds: int = FOLDS, max_iter: int = MAX_ITER) -> DataFrame:
    """All images by how little a classifier believes in their class, the least believed first.

    Each image is judged by a classifier that learned from the other folds only;
    images with equal embeddings share a fold. A class that the classifier never
    saw has probability 0.
    """
    features = read_table(spark, folder, "features").where(F.col("embedding").isNotNull())
    names = datasets.class_names(features)
    labelled = compute_once(datasets.with_labels(features, datasets.class_labels(features)).withColumn("fold", F.pmod(F.xxhash64("embedding"), F.lit(folds))))

    def judge(fold: int) -> DataFrame:
        train = labelled.where(F.col("fold") != fold)
        seen = [r[0] for r in train.select("label").distinct().collect()]  # at most one row per class
        own = labelled.where(F.col("fold") == fold)
        if not seen:  # all images are equal, so there is nothing to learn from
            flat = F.array_repeat(F.lit(1.0 / len(names)), len(names))
            return own.select("sample_id", "split", "class_name", F.lit(0.0).alias("given"), F.struct(flat[0].alias("p"), F.lit(0).alias("i")).alias("best"))
        model, _ = classifier.fit_softmax(train, len(names), max_iter)
        known = F.transform("probability", lambda p, i: F.when(i.isin(seen), p).otherwise(0.0))
        scored = classifier.score(model, own, keep=("sample_id", "split", "class_name", "label")).withColumn("known", known)
        best = F.array_max(F.transform("known", lambda p, i: F.struct(p.alias("p"), (-i).alias("i"))))
        return scored.select("sample_id", "split", "class_name", F.get("known", F.col("label")).alias("given"), best.alias("best"))

    with ThreadPoolExecutor(max_workers=4) as pool:
        judged = compute_once(reduce(DataFrame.unionByName, pool.map(judge, range(folds))))
    return global_positions(judged, ["given", "sample_id"], "rank").select(
        "sample_id", "split", "class_name", F.col("given").alias("given_probability"), F.get(F.lit(names), -F.col("best.i")).alias("suggested_class"),
        F.col("best.p").alias("suggested_probability"), "rank")


# ---------------------------------------------------------------- nearest training images

#: Test images, and training images, that one task compares with each other.
TILE_ROWS = 8192
#: Test images whose distances to a block are estimated at once.
STRIP_ROWS = 128


def _nearest(x: np.ndarray, y: np.ndarray, count: int) -> Iterator[tuple[int, int, float]]:
    """For each row of ``x`` the ``count`` nearest rows of ``y``, ties in their order: both places and the distance.

    Products estimate all distances; those that rounding leaves in the running
    are then computed from differences, so that equal vectors are at distance 0.
    """
    squares = (y**2).sum(axis=1)
    count = min(count, len(y))
    for start in range(0, len(x), STRIP_ROWS):
        strip = x[start:start + STRIP_ROWS]
        own = (strip**2).sum(axis=1)
        about = squares - 2 * strip @ y.T  # the square of the distance, less that of the row itself
        slack = 8 * np.finfo(float).eps * (x.shape[1] + 4) * (own + squares.max())
        limit = np.partition(about, count - 1, axis=1)[:, count - 1] + slack
        for i, vector in enumerate(strip):
            near = np.flatnonzero(~(about[i] > limit[i]))  # keeps what is not a number
            far = np.sqrt(((y[near] - vector) ** 2).sum(axis=1))
            for j in np.argsort(far, kind="stable")[:count]:
                yield start + i, near[j], float(far[j])


def nearest_training_images(features: DataFrame, neighbours: int = 5) -> DataFrame:
    """The training images nearest to each test image by Euclidean distance; ties go to the smaller id.

    Every test image is compared with every training image. Both are dealt into
    blocks of about ``TILE_ROWS``, and a task holds one block of each, whatever the
    size of the tables; it hands on only the nearest ones it found.
    """
    usable = features.where(F.col("embedding").isNotNull()).withColumn("embedding", F.col("embedding").cast("array<double>"))
    sides = [usable.where(F.col("split") == datasets.TEST), usable.where(F.col("split").isin(datasets.REAL, datasets.SYNTHETIC))]
    blocks = [max(1, -(-side.count() // TILE_ROWS)) for side in sides]

    def dealt(side: int) -> DataFrame:
        """Each row with the number of its block, once for every block of the other side."""
        numbers = [F.pmod(F.xxhash64("sample_id", "embedding"), F.lit(blocks[side])), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks[1 - side] - 1).cast("bigint")))]
        test, train = numbers if side == 0 else numbers[::-1]
        return sides[side].select("sample_id", "split", "class_name", "embedding", test.alias("test"), train.alias("train"))

    found = "sample_id string, class_name string, distance double, neighbour_id string, neighbour_split string, neighbour_class string"

    def compare(rows: pa.Table) -> pa.Table:
        own_side = pc.equal(rows["split"], datasets.TEST)
        a, b = rows.filter(own_side), rows.filter(pc.invert(own_side))
        columns = [f.split()[0] for f in found.split(", ")]
        types = [pa.float64() if c == "distance" else pa.string() for c in columns]
        pairs = []
        if a.num_rows and b.num_rows:
            b = b.sort_by("sample_id")
            x, y = (t.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1) for t in (a, b))
            pairs = list(_nearest(x, y, neighbours))
        i, j, far = ([p[k] for p in pairs] for k in range(3))
        own, other = a.take(pa.array(i, pa.int64())), b.take(pa.array(j, pa.int64()))
        values = [own["sample_id"], own["class_name"], pa.array(far, pa.float64()), other["sample_id"], other["split"], other["class_name"]]
        return pa.table([v.cast(t) for v, t in zip(values, types)], columns)

    # Spark keeps only the first rows of each window in every task before it shuffles them
    nearest = Window.partitionBy("sample_id", "class_name").orderBy("distance", "neighbour_id")
    both = dealt(0).unionByName(dealt(1)).repartition(blocks[0] * blocks[1], "test", "train")
    return both.groupBy("test", "train").applyInArrow(compare, found).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours).select(
        "sample_id", "rank", "class_name", "neighbour_id", "neighbour_split", "neighbour_class", "distance")


def nearest_images(spark: SparkSession, folder: str) -> DataFrame:
    """For each test image the five training images it resembles most."""
    return nearest_training_images(read_table(spark, folder, "features"))


NEAREST_IMAGES_SQL = """
WITH f AS (SELECT sample_id, split, class_name, embedding::DOUBLE[] AS v FROM features WHERE embedding IS NOT NULL),
pairs AS (
  SELECT a.sample_id, a.class_name, b.sample_id AS neighbour_id, b.split AS neighbour_split, b.class_name AS neighbour_class,
         list_distance(a.v, b.v) AS distance
  FROM f a, f b WHERE a.split = 'test_fixed' AND b.split IN ('train_real', 'train_synthetic')
)
SELECT sample_id, (row_number() OVER (PARTITION BY sample_id ORDER BY distance, neighbour_id))::INT AS rank, class_name,
       neighbour_id, neighbour_split, neighbour_class, distance
FROM pairs QUALIFY rank <= 5
"""
