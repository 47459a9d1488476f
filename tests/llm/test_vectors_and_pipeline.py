"""Near-duplicate vectors against all pairs, and the stages from documents to sequences."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

from visionlab.llm import vector_duplicates

from .conftest import DOCS, prose

VECTORS = "vec_id bigint, embedding array<float>, label int"


def plain(rows, cosine):
    links, parent = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}

    def root(x):
        return x if parent[x] == x else root(parent[x])
    for i, (a, x, la) in enumerate(rows):
        for b, y, lb in rows[i + 1:]:
            if la is None or la != lb or x is None or y is None or None in x or None in y or not x or len(x) != len(y):
                continue
            u, v = np.array(x, np.float32).astype(float), np.array(y, np.float32).astype(float)
            if np.isfinite(u).all() and np.isfinite(v).all() and u.any() and v.any() and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= cosine:
                links[a] += 1
                links[b] += 1
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (n, root(i)) for i, n in links.items()}


def test_links_equal_all_pairs(spark):
    rng, rows = np.random.default_rng(3), []
    for group in range(40):
        centre = rng.standard_normal(16)
        for noise in (0.0, 0.0, 0.02, 0.05, 0.1):
            rows.append((len(rows), (centre + noise * rng.standard_normal(16)).tolist(), group % 3))
    base = rows[0][1]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, base[:5], base[:5], base[:3], [x * 2 for x in base[:3]], [], [x * 1e25 for x in base]]
    rows += [(len(rows) + i, v, 0) for i, v in enumerate(odd)] + [(900, base, None), (901, base, 1)]
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS).repartition(4), 0.93, tile_rows=3).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == plain(rows, 0.93)


def pairs_at(cosine: float, count: int, size: int = 64) -> np.ndarray:
    """``count`` vectors and as many partners at exactly this cosine, one after the other."""
    rng = np.random.default_rng(8)
    x, y = rng.standard_normal((2, count, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    return np.stack((x, cosine * x + (1 - cosine**2) ** 0.5 * y), axis=1).reshape(-1, size)


@pytest.mark.parametrize("cosine, least", [(0.931, 0.98), (0.95, 0.99)])
def test_recall_near_the_threshold(spark, cosine, least):
    rows = [(i, v.tolist(), 1) for i, v in enumerate(pairs_at(cosine, 2000))]
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS), 0.93)
    assert found.where("n_links = 1").count() >= least * len(rows)
    assert found.where("component_id != vec_id - vec_id % 2 and n_links > 0").count() == 0


def test_chance_meetings_stay_level_as_vectors_grow(spark):
    """Vectors without near duplicates: ten times as many meet hardly more others each."""
    rng, met = np.random.default_rng(9), []
    for count in (1000, 10_000):
        vectors = rng.standard_normal((count, 64)).astype(np.float32)
        tables = vector_duplicates.plan_tables(count, 0.93)
        rotation = vector_duplicates.learn_rotation(vectors[:1000], tables.bits)
        signs = rotation.signs(vectors)[:, :tables.count * tables.width].reshape(count, tables.count, tables.width)
        places = signs @ (1 << np.arange(tables.width))
        met.append(sum((np.unique(p, return_counts=True)[1] ** 2).sum() - count for p in places.T) / count)
    assert met[1] < 2 * met[0] and met[1] < 60


def test_no_usable_vectors(spark):
    none = spark.createDataFrame([(1, None, 1)], VECTORS)
    assert [tuple(r) for r in vector_duplicates.near_duplicate_vectors(none).collect()] == [(1, 0, 1)]
    assert vector_duplicates.near_duplicate_vectors(none.limit(0)).count() == 0


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents: 0-199 clean, 200-239 shouted lists, 240-279 insults, copies of 0-9, and one invented secret."""
    insults = "grubfoot mudwit snailbrain "
    texts = [prose(90 + i % 80, i) for i in range(200)] + [" || ".join(prose(45 + i, i).upper().split()) for i in range(40)]
    texts += [insults + prose(90, 300 + i) + " " + insults for i in range(40)] + [prose(90 + i, i) for i in range(10)]
    texts += [prose(150, 999) + " password=abcdef123456", None, ""]
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    out = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows + rows[:1], DOCS).write.parquet(f"{out}/documents.parquet")
    labels = [(i, int(not 200 <= i < 240), int(240 <= i < 280)) for i in range(280)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def test_pipeline_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # columns of the caller's own, named like those that the stages work with
    docs, kept = docs.select("*", *[F.lit(1).alias(c) for c in ("quality", "toxicity", "place", "_rare", "_spans")]), {}
    for name, stage in pipeline.STAGES[:-1]:
        after = pipeline.compute_once(stage(spark, docs, folder))
        assert after.columns == docs.columns
        kept[name], docs = [r["doc_id"] for r in after.select("doc_id").collect()], after
    assert set(kept["quality_rules"]) == {*range(200), *range(240, 291)} and len(kept["quality_rules"]) == 252
    assert set(kept["toxicity"]) == {*range(200), *range(280, 291)}
    assert len(kept["near_duplicates"]) == len(set(kept["near_duplicates"])) and set(range(280, 290)).isdisjoint(kept["near_duplicates"])
    assert docs.where(F.col("text").contains("[assign]")).select("doc_id", F.length("text") - F.col("n_chars")).collect() == [(290, 0)]
    packed = pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
