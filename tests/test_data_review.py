"""Near copies, label errors, neighbours and the choice of a scenario."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tests.imagebytes import encode_bmp, encode_png
from visionlab.operators import near_images
from visionlab.plans import data_review, model_selection

FEATURES = "sample_id string, split string, class_name string, embedding array<float>"


def test_changed_copies_of_test_images_are_leaks(spark):
    """Pictures made up for the test: each also at half size, as another format, a little brighter, or unchanged."""
    draw, rows = np.random.default_rng(2), []
    for i in range(60):
        picture = np.kron(draw.integers(20, 230, (8, 8, 3)), np.ones((8, 8, 1))).astype(np.uint8)
        changed = [encode_png(picture[::2, ::2]), encode_bmp(picture), encode_png(picture + 2), encode_png(picture)][i % 4]
        rows += [(2 * i, f"t{i}", "test_fixed", bytearray(encode_png(picture))),
                 (2 * i + 1, f"r{i}", "train_real" if i % 3 else "test_fixed", bytearray(changed))]
    rows += [(900, "bad", "train_real", bytearray(b"no image")), (901, "one", "train_real", bytearray(encode_png(np.zeros((9, 9), np.uint8))))]
    found = near_images.near_duplicate_images(spark.createDataFrame(rows, "file_id bigint, sample_id string, split string, content binary")).collect()
    assert {(r["file_id"], r["group_id"], r["n_images"], r["leaked"]) for r in found} == {
        (i, i - i % 2, 2, bool(i // 2 % 3)) for i in range(120)}


def test_planted_label_errors_come_first(spark):
    draw, rows = np.random.default_rng(4), []
    for i in range(400):
        vector = draw.normal(size=6) + 6 * np.eye(6)[i % 4]
        rows.append((f"{i:04}", "train_real", "abcd"[(i + (i % 20 == 0)) % 4], vector.tolist()))
    rows += [("null", "train_real", "a", None), ("only", "test_fixed", "new", [9.0] * 6)]
    frame = spark.createDataFrame(rows, FEATURES)
    found = {}
    for name, table in (("one", frame), ("other", frame.repartition(7, F.rand(1)))):
        folder = table_folder(table)
        found[name] = {r["sample_id"]: r for r in data_review.find_label_errors(spark, folder).collect()}
    ranked = sorted(found["one"].values(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 402))
    assert ranked[0]["sample_id"] == "only" and ranked[0]["given_probability"] == 0
    assert sum(int(r["sample_id"]) % 20 == 0 for r in ranked[1:21]) >= 18
    assert all(r["suggested_probability"] >= r["given_probability"] for r in ranked)
    assert all(abs(r["given_probability"] - found["other"][i]["given_probability"]) < 1e-6 for i, r in found["one"].items())


def table_folder(features):
    from tempfile import mkdtemp

    folder = mkdtemp(prefix="visionlab-features-")
    features.write.parquet(f"{folder}/features.parquet")
    return folder


def test_neighbours_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(data_review, "TILE_ROWS", 7)
    draw, rows = np.random.default_rng(6), []
    for i in range(90):
        rows.append((f"{i:02}", ("train_real", "train_synthetic", "test_fixed")[i % 3], "ab"[i % 2], draw.integers(0, 3, 4).astype(float).tolist()))
    rows.append(("none", "train_real", "a", None))
    found = data_review.nearest_training_images(spark.createDataFrame(rows, FEATURES).repartition(3)).collect()
    wanted = set()
    for i, _, name, x in (r for r in rows if r[1] == "test_fixed"):
        near = sorted((float(np.linalg.norm(np.subtract(x, y))), j, s, c) for j, s, c, y in rows if s != "test_fixed" and y)
        wanted |= {(i, k + 1, name, j, s, c, d) for k, (d, j, s, c) in enumerate(near[:5])}
    assert {tuple(r) for r in found} == wanted


def test_scenario_is_chosen_without_the_test_images(spark, sf001, scratch_dir):
    rows = {r["experiment"]: r for r in model_selection.select_classifier(spark, sf001, f"{scratch_dir}/one").collect()}
    chosen = [r for r in rows.values() if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["cv_accuracy"] == max(r["cv_accuracy"] for r in rows.values()) > 2 / 8
    assert [e for e, r in rows.items() if r["test_accuracy"] is not None] == [chosen[0]["experiment"]]
    assert rows["E1"]["n_train"] == rows["E2"]["n_train"] + rows["E3"]["n_train"] and rows["E4"]["n_train"] == rows["E3"]["n_train"]
    assert LogisticRegressionModel.load(f"{scratch_dir}/one/classifier").numClasses == 8


def test_nearest_rows_are_exact_despite_estimates():
    """Ties keep their order, equal vectors are at distance 0, and a large common offset does not hide near rows."""
    draw = np.random.default_rng(2)
    y = np.round(draw.standard_normal((300, 4)), 1) + 1e6
    x = np.concatenate((y[:40], np.round(draw.standard_normal((200, 4)), 1) + 1e6))
    found = list(data_review._nearest(x, y, 5))
    want = []
    for i, vector in enumerate(x):
        far = np.sqrt(((y - vector) ** 2).sum(axis=1))
        want += [(i, j, far[j]) for j in np.argsort(far, kind="stable")[:5]]
    assert found == want


def test_pairs_meet_once_and_without_their_bytes(spark):
    rows = [(1, t, 5, b"x") for t in range(3)] + [(2, t, 5, b"y") for t in range(3)] + [(3, 0, 6, b"z"), (4, 1, 6, b"z")]
    found = near_images.shared_places(spark.createDataFrame(rows, "node bigint, table int, place bigint, data binary"))
    assert [r.asDict() for r in found.collect()] == [{"a": 1, "b": 2}]
