"""Training sets: split checks, scenario laws, seeded sample and batches."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from visionlab.operators import datasets, ranking

SCHEMA = "sample_id string, split string, class_name string"


def _samples(spark, n_real, n_syn, n_test=2, classes=("a", "b")):
    rows = [(f"train_real/{classes[i % len(classes)]}/r{i}.png", "train_real", classes[i % len(classes)])
            for i in range(n_real)]
    rows += [(f"train_synthetic/{classes[i % len(classes)]}/s{i}.png", "train_synthetic", classes[i % len(classes)])
             for i in range(n_syn)]
    rows += [(f"test_fixed/{classes[i % len(classes)]}/t{i}.png", "test_fixed", classes[i % len(classes)])
             for i in range(n_test)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("n_real,n_syn", [(0, 5), (5, 3)])
def test_size_matched_sample_limits(spark, n_real, n_syn):
    with pytest.raises(datasets.DataCheckError):
        datasets.size_matched_sample(_samples(spark, n_real, n_syn))


def test_size_matched_sample_takes_every_synthetic_row_when_sizes_match(spark):
    got = datasets.size_matched_sample(_samples(spark, 5, 5)).collect()
    assert sorted(r["sample_id"] for r in got) == sorted(f"train_synthetic/{'ab'[i % 2]}/s{i}.png" for i in range(5))
    assert sorted(r["position"] for r in got) == [1, 2, 3, 4, 5]


def test_scenario_laws_hold_under_any_partitioning(spark, sf001):
    features = spark.read.parquet(f"{sf001}/features.parquet")
    for frame in (features, features.repartition(7, F.rand(3))):
        m = datasets.build_scenarios(frame)
        size = {r["experiment"]: r["n"] for r in
                m.filter("role = 'train'").groupBy("experiment").agg(F.count("*").alias("n")).collect()}
        assert size["E1"] == size["E2"] + size["E3"]
        assert size["E4"] == size["E3"]
        e4 = {r[0] for r in m.filter("experiment = 'E4'  AND role = 'train'").select("sample_id").collect()}
        e2 = {r[0] for r in m.filter("experiment = 'E2'  AND role = 'train'").select("sample_id").collect()}
        assert e4 <= e2
        train = {r[0] for r in m.filter("role = 'train'").select("sample_id").collect()}
        test = {r[0] for r in m.filter("role = 'test'").select("sample_id").collect()}
        assert not train & test


def test_class_missing_from_a_split_is_reported_and_fails_scenarios(spark):
    samples = _samples(spark, 4, 4, 2, classes=("a", "b")).unionByName(
        spark.createDataFrame([("train_real/c/x.png", "train_real", "c")], SCHEMA))
    missing = {(r["split"], r["class_name"]) for r in datasets.class_mismatches(samples).collect()}
    assert missing == {("train_synthetic", "c"), ("test_fixed", "c")}
    with pytest.raises(datasets.DataCheckError):
        datasets.build_scenarios(samples)


def test_split_counts_report_empty_splits(spark):
    got = {r["split"]: r["n_images"] for r in datasets.split_counts(_samples(spark, 3, 0, 1)).collect()}
    assert got == {"train_real": 3, "train_synthetic": 0, "test_fixed": 1, None: 4}


def test_epoch_batches_are_full_except_the_last(spark, sf001):
    features = spark.read.parquet(f"{sf001}/features.parquet")
    b = datasets.epoch_batches(features, epochs=3, batch_size=16)
    sizes = b.groupBy("epoch", "batch").count().collect()
    per_epoch = {}
    for r in sizes:
        per_epoch.setdefault(r["epoch"], []).append((r["batch"], r["count"]))
    for e, items in per_epoch.items():
        items.sort()
        assert all(c == 16 for _, c in items[:-1]) and 0 < items[-1][1] <= 16
    positions = b.filter("epoch = 1").orderBy("position").select("position").collect()
    assert [r[0] for r in positions] == list(range(len(positions)))


def test_labels_and_splits_of_a_small_table(spark):
    rows = [("r1", "train_real", "b"), ("r1", "train_real", "b"), ("s1", "train_synthetic", "a"), ("t1", "test_fixed", "b"),
            ("t2", "test_fixed", "B"), ("x", "scratch", "a"), ("n", "train_real", None)]
    samples = spark.createDataFrame(rows, SCHEMA)
    # classes of the test split only, capitals first; 'a' is none of them
    assert sorted(tuple(r) for r in datasets.encode_labels(samples).collect()) == [
        ("r1", "b", 1), ("r1", "b", 1), ("t1", "b", 1), ("t2", "B", 0)]
    assert [r["sample_id"] for r in datasets.select_split(samples, "train_synthetic").collect()] == ["s1"]
    with pytest.raises(ValueError, match="scratch"):
        datasets.select_split(samples, "scratch")
    assert sorted(r["sample_id"] for r in datasets.union_splits(samples).collect()) == ["n", "r1", "r1", "s1"]


@pytest.mark.parametrize("bucket_rows", [1, 50, 4096])
def test_positions_do_not_depend_on_the_depth_of_buckets(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(ranking, "_BUCKET_ROWS", bucket_rows)
    keys = [(g, hashlib.md5(f"{g}{i}".encode()).hexdigest(), i) for g in "ab" for i in range(2500)] + [("a", "0" * 32, 1), ("a", "0" * 32, 0)]
    frame = spark.createDataFrame(keys, "g string, h string, i int")
    got = ranking.hash_positions(frame, "h", ["i"], group_cols=["g"])
    wanted = {k: n for g in "ab" for n, k in enumerate(sorted(k for k in keys if k[0] == g), 1)}
    assert {(r["g"], r["h"], r["i"]): r["position"] for r in got.collect()} == wanted
    first = ranking.hash_positions(frame, "h", ["i"], limit=700).orderBy("position").collect()
    assert [(r["h"], r["i"]) for r in first] == sorted(k[1:] for k in keys)[:700]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" not in plan
