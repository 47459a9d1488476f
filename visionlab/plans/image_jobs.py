"""Jobs over the stored listing of the prepared image tree (``image_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import images
from ..operators.datasets import REAL, TEST, class_labels, scenario_membership, with_labels
from ..session import work_folder
from ..sources import image_files as files
from ..sources.tables import read_table

ROOT = files.DEFAULT_ROOT


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "image_files")


def _encoded(spark: SparkSession, folder: str, splits=None) -> DataFrame:
    """Image files of the tree with their bytes, spread over the cores."""
    samples = files.image_samples(_files(spark, folder), ROOT, extra=("content",))
    if splits:
        samples = samples.filter(F.col("split").isin(*splits))
    return images.spread(samples)


def _decoded(spark: SparkSession, folder: str, splits=None) -> DataFrame:
    """Decodable images of the tree; undecodable files are skipped."""
    return files.decode_images(_encoded(spark, folder, splits), mode="flag").filter("ok").drop("ok")


def filter_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files with a png, jpg or jpeg suffix in any letter case."""
    return files.filter_image_files(_files(spark, folder))


def count_prepared_images(spark: SparkSession, folder: str) -> DataFrame:
    """Image files per split of the prepared tree and their total."""
    return files.count_prepared_images(_files(spark, folder), ROOT)


def scan_labeled_images(spark: SparkSession, folder: str) -> DataFrame:
    """The tree as labelled samples: split, class and label per image file."""
    return files.scan_labeled_images(_files(spark, folder), ROOT)


def decode_images(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample decoded to RGB; undecodable files flagged with ok = false."""
    samples = files.image_samples(_files(spark, folder), ROOT, extra=("content",))
    return files.decode_images(samples, mode="flag")


def validate_image_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Classify every file as usable or rejected, writing both lists.

    The usable samples go to ``<out>/catalog/status=ok`` and the rejected files
    to ``<out>/catalog/status=rejected`` (Parquet); the returned frame reads both back.
    """
    out = out or work_folder(spark, "catalog")
    catalog = files.validate_image_catalog(images.spread(_files(spark, folder), key="file_id"), ROOT)
    catalog.write.mode("overwrite").partitionBy("status").parquet(f"{out}/catalog")
    stored = spark.read.parquet(f"{out}/catalog")
    return stored.select("file_id", "sample_id", "status", "reason")


def build_training_sets(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Validated E1-E4 membership with labels, built from the image tree."""
    samples = (files.image_samples(_files(spark, folder), ROOT)
               .filter((F.col("length") > 0) & F.col("split").isin(*files.SPLITS)))
    labelled = with_labels(samples, class_labels(samples))
    return scenario_membership(labelled, seed, extra_cols=("label",)).select(
        "experiment", "role", "sample_id", "class_name", "label")


def flip_images(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded horizontal flips of every decodable image (epoch 1)."""
    x = images.with_draws(_encoded(spark, folder).withColumn("epoch", F.lit(1)), "flip")
    return images.apply_steps(x, ["decode", "flip"], ["sample_id", "flipped"]).select(
        "sample_id", "flipped", "height", "width", "data")


def rotate_images(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded rotations of every decodable image (epoch 1)."""
    x = images.with_draws(_encoded(spark, folder).withColumn("epoch", F.lit(1)), "rotate")
    return images.apply_steps(x, ["decode", "rotate"], ["sample_id", "angle"]).select(
        "sample_id", "angle", "height", "width", "data")


def jitter_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded colour jitter of every decodable image (epoch 1)."""
    x = images.with_draws(_encoded(spark, folder).withColumn("epoch", F.lit(1)), "jitter")
    keep = ["sample_id", "brightness", "contrast", "saturation", "hue"]
    return images.apply_steps(x, ["decode", "jitter"], keep).select(*keep, "data")


def blur_images(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded Gaussian blur of every decodable image (epoch 1)."""
    x = images.with_draws(_encoded(spark, folder).withColumn("epoch", F.lit(1)), "blur")
    return images.apply_steps(x, ["decode", "blur"], ["sample_id", "sigma"]).select(
        "sample_id", "sigma", "height", "width", "data")


def grayscale_images(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded random grayscale of every decodable image (epoch 1)."""
    x = images.with_draws(_encoded(spark, folder).withColumn("epoch", F.lit(1)), "gray")
    return images.apply_steps(x, ["decode", "gray"], ["sample_id", "gray"]).select(
        "sample_id", "gray", "height", "width", "data")


def resize_images(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable image resized to 224 x 224."""
    return images.apply_steps(_encoded(spark, folder), ["decode", "resize"], ["sample_id"], 224).select(
        "sample_id", "height", "width", "data")


def images_to_tensors(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable image as a channel-first [0, 1] tensor at its own size."""
    return images.apply_steps(_encoded(spark, folder), ["decode", "tensor"]).select(
        "sample_id", "height", "width", "values")


def normalize_tensors(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable image as a normalised tensor."""
    return images.apply_steps(_encoded(spark, folder), ["decode", "tensor", "normalize"]).select(
        "sample_id", "height", "width", "values")


def erase_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded random erasing on the tensors of every decodable image (epoch 1)."""
    return images.erase_patches(_decoded(spark, folder))


def augment_images(spark: SparkSession, folder: str, preset: str = "A2", epochs: int = 2) -> DataFrame:
    """Preset A2 on the real training images for two epochs, plain chain on test images."""
    encoded = _encoded(spark, folder, splits=(REAL, TEST))
    with_role = encoded.withColumn(
        "role", F.when(F.col("split") == TEST, F.lit("test")).otherwise(F.lit("train")))
    return images.augment_images(with_role, preset, epochs)
