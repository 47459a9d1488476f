"""The prepared image tree: listing, filtering, validation and decoding.

Input is a file listing with the columns of Spark's ``binaryFile`` source:
``path``, ``modification_time``, ``length`` and ``content`` (plus a
``file_id`` when the listing is stored as a table). ``read_image_tree`` builds
that listing from a folder; the other functions take any such DataFrame.

Layout: ``<root>/<split>/<class>/.../<file>``. The sample id is the path
below the root, exactly as written (no URL encoding), so moving a dataset
does not change any seeded draw.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, BooleanType

from ..functions.codecs import ImageDecodeError, decode_rgb, is_decodable
from ..operators.datasets import SPLITS, class_labels, split_counts, with_labels
from ..session import compute_once

# File suffixes the file-count check accepts.
COUNT_SUFFIXES = ("png", "jpg", "jpeg")
# File suffixes the image loader accepts.
LOADER_SUFFIXES = ("png", "jpg", "jpeg", "bmp", "ppm", "pgm", "tif", "tiff", "webp")
DEFAULT_ROOT = "file:/data/prepared/"


def read_image_tree(spark: SparkSession, folder: str) -> DataFrame:
    """List every file below ``folder`` with its bytes (Spark's binaryFile source).

    Spark itself skips names starting with '.' or '_' and empty files; use a
    stored listing when those must be seen.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .withColumn("file_id", F.xxhash64("path")))


@pandas_udf(BinaryType())
def _to_rgb(data: pd.Series, channels: pd.Series) -> pd.Series:
    """Rows of blue, green, red (and alpha) or gray bytes as red, green, blue."""
    def convert(pixels, n):
        rows = np.frombuffer(pixels, np.uint8).reshape(-1, n)
        return (np.repeat(rows, 3, axis=1) if n == 1 else rows[:, 2::-1]).tobytes()
    return pd.Series([convert(p, n) for p, n in zip(data, channels)], dtype=object)


def read_decoded_images(spark: SparkSession, folder: str) -> DataFrame:
    """path, height, width, data (RGB bytes) of every readable image below ``folder``.

    Spark's image source decodes the files, so JPEG and GIF trees work too; files
    that it cannot read are left out.
    """
    images = (spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", "true")
              .load(folder).select("image.*"))
    return images.select(F.col("origin").alias("path"), "height", "width", _to_rgb("data", "nChannels").alias("data"))


def decode_stored_images(files: DataFrame, key: str, folder: str) -> DataFrame:
    """``key``, height, width, data (RGB bytes) of images whose file bytes lie in the column ``content``.

    Each file is written to the new ``folder``, named for its key, and read back
    by Spark's image source, so JPEG and GIF work too. They lie side by side, as
    a folder for each would take longer than its image. Files that are no
    readable image keep a row with null fields. ``key`` must be a number and unique.
    """
    kind = files.schema[key].dataType
    filled = files.where(F.col(key).isNotNull() & (F.length("content") > 0))
    write_image_files(filled.select(F.col(key).cast("string").alias("path"), "content"), folder)
    images = files.sparkSession.read.format("image").load(folder).where(F.col("image.height") > 0)
    decoded = images.select(F.substring_index("image.origin", "/", -1).cast(kind).alias(key), "image.height", "image.width", _to_rgb("image.data", "image.nChannels").alias("data"))
    return files.select(key).join(decoded, key, "left")


def write_image_files(files: DataFrame, root: str) -> DataFrame:
    """Write ``content`` to ``root`` + ``path`` for each row of ``files(path, content)``; returns the paths written.

    Tasks write the files themselves, so ``root`` must be a folder or address
    that all of them reach. A repeated task writes the same files again.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", root))
        system.create_dir(base, recursive=True)
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                target = f"{base.rstrip('/')}/{path}"
                system.create_dir(os.path.dirname(target), recursive=True)
                with system.open_output_stream(target) as out:
                    out.write(content.as_buffer())
            yield batch.select(["path"])

    return compute_once(files.select("path", "content").mapInArrow(write, "path string"))


def _root(root: str) -> str:
    return root if root.endswith("/") else root + "/"


def relative_path(root: str, path: str | Column = "path") -> Column:
    """Path below ``root``, or null when the file is not under it."""
    r = _root(root)
    p = F.col(path) if isinstance(path, str) else path
    return F.when(p.startswith(r), F.substring(p, len(r) + 1, 1 << 30))


def has_suffix(suffixes, path: str | Column = "path") -> Column:
    """True when the path ends with '.' + one of ``suffixes``, in any letter case."""
    p = F.lower(F.col(path) if isinstance(path, str) else path)
    return functools.reduce(lambda a, b: a | b, [p.endswith("." + s.lower()) for s in suffixes])


_TREE = r"^([^/]+)/([^/]+)/(.+)$"


def _tree_parts(rel: Column) -> tuple[Column, Column, Column]:
    ok = rel.rlike(_TREE)
    return (ok, F.regexp_extract(rel, _TREE, 1), F.regexp_extract(rel, _TREE, 2))


def filter_image_files(files: DataFrame, suffixes=COUNT_SUFFIXES) -> DataFrame:
    """file_id, path of files whose name ends with an accepted suffix (any case)."""
    return files.filter(has_suffix(suffixes)).select("file_id", "path")


def count_prepared_images(files: DataFrame, root: str = DEFAULT_ROOT, splits=SPLITS,
                          suffixes=COUNT_SUFFIXES) -> DataFrame:
    """Image files per expected split at any depth, plus a grand total (split null)."""
    r = _root(root)
    split_of = F.coalesce(*[F.when(F.col("path").startswith(r + s + "/"), F.lit(s)) for s in splits])
    tagged = files.select(split_of.alias("split"), "path").filter(has_suffix(suffixes))
    return split_counts(tagged, splits)


def image_samples(files: DataFrame, root: str = DEFAULT_ROOT, suffixes=LOADER_SUFFIXES,
                  extra: tuple[str, ...] = ("length",)) -> DataFrame:
    """sample_id, split, class_name and the ``extra`` columns of every image file in the tree.

    The class is the first folder below the split, at any file depth.
    """
    rel = relative_path(root)
    ok, split, cls = _tree_parts(rel)
    return (files.filter(rel.isNotNull() & ok & has_suffix(suffixes))
            .select(rel.alias("sample_id"), split.alias("split"), cls.alias("class_name"), *extra))


def scan_labeled_images(files: DataFrame, root: str = DEFAULT_ROOT, suffixes=LOADER_SUFFIXES) -> DataFrame:
    """sample_id, split, class_name, label, length of every image file in the tree.

    Labels number the sorted distinct class names of all kept rows.
    """
    samples = image_samples(files, root, suffixes)
    return with_labels(samples, class_labels(samples)).select("sample_id", "split", "class_name", "label", "length")


@pandas_udf(BooleanType())
def decodable(content: pd.Series) -> pd.Series:
    """True for bytes that decode as a PNG or BMP image."""
    return content.map(lambda b: is_decodable(b if b is None else bytes(b)))


def validate_image_catalog(files: DataFrame, root: str = DEFAULT_ROOT, splits=SPLITS,
                           suffixes=LOADER_SUFFIXES) -> DataFrame:
    """file_id, sample_id, status ('ok' | 'rejected'), reason of every listed file.

    Reasons, first that applies: outside_tree, not_image, empty, undecodable,
    duplicate_content (same bytes as an earlier file_id that passed the other
    checks). Copies are found by grouping on a SHA-256 of the bytes: the
    aggregate keeps one (hash, smallest id) pair per distinct content and is
    combined map-side, so a content copied a million times costs one row; the
    join back is skew-split by adaptive execution. The bytes are read and
    test-decoded once: the per-file result, without the bytes, is computed
    once and shared by the aggregate and the join.
    """
    rel = relative_path(root)
    ok, split, _ = _tree_parts(rel)
    in_tree = rel.isNotNull() & ok & split.isin(*splits)
    base = files.select(
        "file_id", rel.alias("sample_id"),
        F.when(~in_tree, F.lit("outside_tree"))
         .when(~has_suffix(suffixes), F.lit("not_image"))
         .when(F.col("length") == 0, F.lit("empty")).alias("_early"),
        "content")
    # Spark runs a Python function on every row, so files rejected so far are sent without their bytes.
    checked = base.withColumn("content", F.when(F.col("_early").isNull(), F.col("content"))).withColumn(
        "_early", F.coalesce("_early", F.when(~decodable("content"), F.lit("undecodable"))))
    # The byte-level checks run once; both branches below read the small result.
    keyed = compute_once(
        checked.withColumn("_h", F.when(F.col("_early").isNull(), F.sha2("content", 256)))
        .drop("content"))
    first = (keyed.filter(F.col("_h").isNotNull()).groupBy("_h")
             .agg(F.min("file_id").alias("_first")))
    # Rejected files have no hash; a key of their own spreads them instead of gathering them at null.
    spread = F.coalesce(F.col("_h"), F.col("file_id").cast("string"))
    joined = keyed.withColumn("_h", spread).join(first, "_h", "left")
    reason = F.coalesce(F.col("_early"),
                        F.when(F.col("file_id") != F.col("_first"), F.lit("duplicate_content")))
    return joined.select("file_id", "sample_id",
                         F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
                         reason.alias("reason"))


DECODED_SCHEMA = "sample_id string, height int, width int, data binary, ok boolean"


def _decode_batches(fail: bool):
    def run(batches):
        for pdf in batches:
            hs, ws, ds, oks = [], [], [], []
            for sid, content in zip(pdf["sample_id"], pdf["content"]):
                try:
                    img = decode_rgb(bytes(content) if content is not None else b"")
                except ImageDecodeError as exc:
                    if fail:
                        raise ImageDecodeError(f"cannot decode {sid}: {exc}") from exc
                    hs.append(None), ws.append(None), ds.append(None), oks.append(False)
                    continue
                hs.append(img.shape[0]), ws.append(img.shape[1])
                ds.append(img.tobytes()), oks.append(True)
            yield pd.DataFrame({"sample_id": pdf["sample_id"],
                                "height": pd.array(hs, dtype="Int32"),
                                "width": pd.array(ws, dtype="Int32"),
                                "data": ds, "ok": oks})
    return run


def decode_images(samples: DataFrame, mode: str = "fail") -> DataFrame:
    """sample_id, height, width, data (H x W x 3 RGB bytes), ok for every sample.

    ``samples`` needs ``sample_id`` and ``content``. In mode 'fail' the first
    empty or undecodable file fails the job; in mode 'flag' such rows are kept
    with null image fields and ok = false.
    """
    if mode not in ("fail", "flag"):
        raise ValueError("mode must be 'fail' or 'flag'")
    return samples.select("sample_id", "content").mapInPandas(_decode_batches(mode == "fail"),
                                                              DECODED_SCHEMA)


# ------------------------------------------------- DuckDB statements of the same results

FILTER_IMAGE_FILES_SQL = """
SELECT file_id, path FROM image_files
WHERE lower(path) LIKE '%.png' OR lower(path) LIKE '%.jpg' OR lower(path) LIKE '%.jpeg'
"""

COUNT_PREPARED_IMAGES_SQL = """
WITH s(split) AS (VALUES ('train_real'), ('train_synthetic'), ('test_fixed')),
c AS (
  SELECT s.split, count(f.file_id)::BIGINT AS n_images FROM s LEFT JOIN image_files f
    ON starts_with(f.path, 'file:/data/prepared/' || s.split || '/')
   AND (lower(f.path) LIKE '%.png' OR lower(f.path) LIKE '%.jpg' OR lower(f.path) LIKE '%.jpeg')
  GROUP BY s.split
)
SELECT split, n_images FROM c UNION ALL SELECT NULL, sum(n_images)::BIGINT FROM c
"""

SCAN_LABELED_IMAGES_SQL = """
WITH r AS (
  SELECT substr(path, length('file:/data/prepared/') + 1) AS sample_id, length FROM image_files
  WHERE starts_with(path, 'file:/data/prepared/')
    AND regexp_matches(lower(path), '\\.(png|jpg|jpeg|bmp|ppm|pgm|tif|tiff|webp)$')
),
s AS (
  SELECT sample_id, regexp_extract(sample_id, '^([^/]+)/([^/]+)/(.+)$', 1) AS split,
         regexp_extract(sample_id, '^([^/]+)/([^/]+)/(.+)$', 2) AS class_name, length
  FROM r WHERE regexp_matches(sample_id, '^([^/]+)/([^/]+)/(.+)$')
),
k AS (SELECT class_name, (row_number() OVER (ORDER BY class_name) - 1)::INTEGER AS label
      FROM (SELECT DISTINCT class_name FROM s))
SELECT sample_id, split, class_name, label, length FROM s JOIN k USING (class_name)
"""
