"""Decoding, pixel steps and image jobs."""

from __future__ import annotations

import colorsys
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.imagebytes import encode_bmp, encode_png
from visionlab.functions.codecs import ImageDecodeError, decode_rgb
from visionlab.sources import image_files

RNG = np.random.default_rng(5)
IMG = RNG.integers(0, 256, (7, 9, 3), dtype=np.uint8)


@pytest.mark.parametrize("filter_type", [0, 1, 2, 3, 4])
def test_png_filters_round_trip(filter_type):
    assert np.array_equal(decode_rgb(encode_png(IMG, filter_type)), IMG)


def test_color_types_and_bmp():
    rgba = np.zeros((1, 1, 4), np.uint8) + np.array([10, 20, 30, 40], np.uint8)
    gray = np.full((1, 1), 100, np.uint8)
    assert decode_rgb(encode_png(rgba)).tolist() == [[[10, 20, 30]]]
    assert decode_rgb(encode_png(gray)).tolist() == [[[100, 100, 100]]]
    assert np.array_equal(decode_rgb(encode_bmp(IMG)), IMG)
    data = encode_png(IMG)
    for bad in (data[: len(data) // 2], b"", b"not an image"):
        with pytest.raises(ImageDecodeError):
            decode_rgb(bad)


def test_mixed_filters_and_corrupt_headers():
    """Any file with broken bytes is reported as undecodable, whatever breaks inside."""
    wide = RNG.integers(0, 256, (40, 23, 4), dtype=np.uint8)
    for kind in (3, 4):
        assert np.array_equal(decode_rgb(encode_png(wide, kind)), wide[:, :, :3])
    rng, png, bmp = np.random.default_rng(1), encode_png(IMG, 4), encode_bmp(IMG)
    for i in range(600):
        data = bytearray((png, bmp)[i % 2])
        for at in rng.integers(0, 60, 3):
            data[at] = rng.integers(0, 256)
        try:
            assert decode_rgb(bytes(data)).ndim == 3
        except ImageDecodeError:
            pass
    with pytest.raises(ImageDecodeError):
        decode_rgb(b"BM" + bytes(12) + (40).to_bytes(4, "little") + bytes(12))


def _files(spark, entries):
    rows = [(i, p, len(c), bytearray(c)) for i, (p, c) in enumerate(entries)]
    return spark.createDataFrame(rows, "file_id bigint, path string, length bigint, content binary")


ROOT = "file:/data/prepared/"


def test_file_filter_and_tree_scan(spark):
    png = encode_png(IMG)
    files = _files(spark, [(ROOT + "test_fixed/a/a.PNG", png), (ROOT + "test_fixed/a/sub/b.jpeg", png),
                           (ROOT + "test_fixed/a/c.bmp", encode_bmp(IMG)), (ROOT + "test_fixed/a/d.txt", b"x"),
                           (ROOT + "train_real/b/a b.png", png)])
    kept = {r["path"].rsplit("/", 1)[1] for r in image_files.filter_image_files(files).collect()}
    assert kept == {"a.PNG", "b.jpeg", "a b.png"}
    scanned = {r["sample_id"]: (r["split"], r["class_name"], r["label"])
               for r in image_files.scan_labeled_images(files, ROOT).collect()}
    assert scanned["train_real/b/a b.png"] == ("train_real", "b", 1)
    assert scanned["test_fixed/a/sub/b.jpeg"] == ("test_fixed", "a", 0)
    assert "test_fixed/a/d.txt" not in scanned


def test_catalog_reasons(spark):
    png = encode_png(IMG)
    files = _files(spark, [(ROOT + "test_fixed/a/1.png", png), (ROOT + "test_fixed/a/2.png", png),
                           (ROOT + "test_fixed/a/3.png", png[:40]), (ROOT + "test_fixed/a/4.png", b""),
                           (ROOT + "test_fixed/a/5.txt", b"x"), (ROOT + "scratch/a/6.png", png)])
    got = {r["file_id"]: r["reason"] for r in image_files.validate_image_catalog(files, ROOT).collect()}
    assert got == {0: None, 1: "duplicate_content", 2: "undecodable", 3: "empty", 4: "not_image",
                   5: "outside_tree"}


def test_decode_modes(spark):
    samples = spark.createDataFrame([("ok", bytearray(encode_png(IMG))), ("bad", bytearray(b"xx"))],
                                    "sample_id string, content binary")
    flagged = {r["sample_id"]: r["ok"] for r in image_files.decode_images(samples, "flag").collect()}
    assert flagged == {"ok": True, "bad": False}
    with pytest.raises(Exception):
        image_files.decode_images(samples, "fail").collect()


def _decoded(spark, n=6):
    rows = [(f"s{i}", IMG.shape[0], IMG.shape[1], bytearray(np.roll(IMG, i).tobytes())) for i in range(n)]
    return spark.createDataFrame(rows, "sample_id string, height int, width int, data binary")


def test_jpeg_tree_is_read_by_the_image_source(spark, scratch_dir):
    jvm = spark.sparkContext._jvm
    picture = jvm.java.awt.image.BufferedImage(16, 8, 1)  # an RGB image
    for x in range(16):
        for y in range(8):
            picture.setRGB(x, y, 0xC81E0A)
    os.makedirs(f"{scratch_dir}/a/b")
    jvm.javax.imageio.ImageIO.write(picture, "jpg", jvm.java.io.File(f"{scratch_dir}/a/b/red.jpeg"))
    with open(f"{scratch_dir}/a/gray.png", "wb") as f:
        f.write(encode_png(np.full((3, 2), 90, np.uint8)))
    with open(f"{scratch_dir}/a/broken.jpg", "wb") as f:
        f.write(b"no image")
    rows = {r["path"].rsplit("/", 1)[1]: r for r in image_files.read_decoded_images(spark, scratch_dir).collect()}
    assert set(rows) == {"red.jpeg", "gray.png"} and bytes(rows["gray.png"]["data"]) == bytes([90]) * 18
    red = np.frombuffer(rows["red.jpeg"]["data"], np.uint8).reshape(8, 16, 3)
    assert np.abs(red.astype(int) - [200, 30, 10]).max() < 6
