"""Near-duplicate documents: fingerprints against a plain vote, groups against all pairs."""

import numpy as np
import xxhash
from pyspark.sql import functions as F

from visionlab.llm import fingerprints
from visionlab.llm.links import LinkForest
from visionlab.operators.links import connected_components

from .conftest import prose


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    n = max(1, len(words) - 2)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(n)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: np.ndarray, radius: int) -> list[int]:
    forest = LinkForest(len(values))
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= radius)
    forest.add(a, b)
    return forest.parent.tolist()


def test_fingerprint_is_the_majority_vote():
    for text in ("", " \n", "One", "one TWO", "ÀB c d", "a b c a b c a b c", prose(300, 3), "x\x1cy z w"):
        assert fingerprints.shingle_fingerprint(text, 3, 42) == plain_fingerprint(text)


def test_spark_hash_is_the_same(spark):
    want = np.uint64(xxhash.xxh64_intdigest(b"a b c", 42)).view(np.int64)
    assert spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0] == want


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = [v ^ np.uint64(1 << int(b)) for v in base[:15] for b in rng.integers(0, 64, 6)]
    values = np.unique(np.concatenate((base, np.array(near, np.uint64), [np.uint64(0), np.uint64(2**64 - 1)])))
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")
    links = fingerprints.fingerprint_links(rows, 3, tile_rows=16)
    named = {r["node"]: r["component"] for r in connected_components(links).collect()}
    groups = [named.get(int(v), int(v)) for v in values.view(np.int64)]
    want = plain_groups(values, 3)
    assert len(set(groups)) == len(set(want)) == len(set(zip(groups, want)))


def test_copies_nulls_and_repeated_rows(make_docs):
    text = prose(400, 2)
    docs = make_docs([text, text + " end", None, "", prose(400, 5), text])
    docs = docs.unionByName(docs.limit(1)).withColumn("fingerprint", F.lit("taken"))
    rows = fingerprints.near_duplicate_documents(docs).collect()
    found = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == 7 and found == {0: 0, 1: 0, 5: 0, 2: 2, 3: 2, 4: 4}


def test_empty_table(make_docs):
    assert fingerprints.near_duplicate_documents(make_docs([])).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
