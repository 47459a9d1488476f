"""A later photo collection: decoding JPEG bytes, scoring, and joining the prepared tree."""

from __future__ import annotations

import os

import numpy as np

from tests.imagebytes import encode_png
from visionlab.sources import image_files


def test_stored_images_are_decoded_side_by_side(spark, scratch_dir):
    """Files made up for the test: two images, broken bytes, no bytes and an empty file."""
    pictures = {-3: np.full((4, 5, 3), 9, np.uint8), 12: np.full((2, 3, 3), 200, np.uint8)}
    rows = [(i, bytearray(encode_png(p))) for i, p in pictures.items()] + [(1, bytearray(b"<html>")), (2, None), (4, bytearray())]
    files = spark.createDataFrame(rows, "photo_id bigint, content binary")
    found = {r["photo_id"]: r for r in image_files.decode_stored_images(files, "photo_id", f"{scratch_dir}/files").collect()}
    assert found.keys() == {-3, 12, 1, 2, 4} and all(found[i]["data"] is None for i in (1, 2, 4))
    assert all((found[i]["height"], found[i]["width"], bytes(found[i]["data"])) == (*p.shape[:2], p.tobytes()) for i, p in pictures.items())
    assert not [e.name for e in os.scandir(f"{scratch_dir}/files") if e.is_dir()]
    # a table without any file to write
    assert image_files.decode_stored_images(files.where("content IS NULL"), "photo_id", f"{scratch_dir}/none").first()["data"] is None
