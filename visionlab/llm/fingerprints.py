"""Near-duplicate documents by 64-bit fingerprints of their word shingles.

Documents with equal fingerprints form one class. The different fingerprints
are sorted by the bit counts of their four 16-bit parts and cut into tiles;
each pair of tiles is compared exactly with exclusive-or and bit counts. Two
fingerprints differ in at least as many bits as their parts' counts differ, so
pairs of tiles whose counts lie further apart than the radius are skipped
without losing a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.links import connected_components
from ..session import compute_once
from .links import LinkForest

PARTS = 4
PART_BITS = 16
TILE_ROWS = 16_384
#: Rows of one tile that are compared with the whole other tile at a time.
STRIP_ROWS = 64


def shingle_fingerprint(text: str | None, words_per_shingle: int, seed: int) -> int:
    """Majority vote over the bits of all shingle hashes; 0 for a text without words.

    A-Z are lower-cased, words are what ASCII white space separates, and each
    repetition of a shingle votes again. A shorter text is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    k = min(words_per_shingle, len(words))
    shingles = map(line.__getitem__, map(slice, starts[:len(words) - k + 1].tolist(), (ends[k - 1:] - 1).tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(words) - k + 1)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i:i + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprint_column(text, words_per_shingle: int = 3, seed: int = 42):
    """``text``'s fingerprint as a signed bigint column holding the 64 bits."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            values = [shingle_fingerprint(t.as_py(), words_per_shingle, seed) for t in batch]
            yield pa.array(np.array(values, np.uint64).view(np.int64))

    return fingerprint(text)


def part_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Bit counts of the 16-bit parts, highest part first, as rows of four."""
    parts = fingerprints.astype(">u8").view(">u2").reshape(-1, PARTS)
    return np.bitwise_count(parts.astype(np.uint16)).astype(np.int8)


def cut_tiles(fingerprints: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Tiles of the different values of ``fingerprints(fingerprint)``.

    Returns ``tile`` (id), ``values`` (packed 64-bit fingerprints), and
    ``low`` and ``high``: the least and greatest bit count of each part.
    """
    parts = [F.bit_count(F.shiftrightunsigned("fingerprint", 64 - PART_BITS * (i + 1)).bitwiseAND(0xFFFF))
             for i in range(PARTS)]
    ordered = (fingerprints.select("fingerprint", *[p.alias(f"part{i}") for i, p in enumerate(parts)])
               .repartitionByRange(*[f"part{i}" for i in range(PARTS)], "fingerprint")
               .sortWithinPartitions(*[f"part{i}" for i in range(PARTS)], "fingerprint")
               .select("fingerprint"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tile(values: np.ndarray) -> pa.RecordBatch:
            counts = part_counts(values.view(np.uint64))
            return pa.RecordBatch.from_pydict({
                "tile": pa.array([int(values[0])], pa.int64()), "values": pa.array([values.tobytes()], pa.binary()),
                "low": pa.array([counts.min(axis=0).tolist()], pa.list_(pa.int64())),
                "high": pa.array([counts.max(axis=0).tolist()], pa.list_(pa.int64()))})

        held = np.empty(0, np.int64)
        for batch in batches:
            held = np.concatenate((held, batch.column(0).to_numpy(zero_copy_only=False)))
            while len(held) >= tile_rows:
                yield tile(held[:tile_rows])
                held = held[tile_rows:]
        if len(held):
            yield tile(held)

    # a tile is named by its first fingerprint, which no other tile holds
    return ordered.mapInArrow(pack, "tile bigint, values binary, low array<bigint>, high array<bigint>")


def tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Pairs ``(first, second)`` of tiles that can hold fingerprints within ``radius`` bits.

    Tiles meet on the bit counts that their first parts cover, so only headers
    of neighbouring tiles are joined, and stay if all parts together are near.
    """
    heads = tiles.select("tile", "low", "high")
    left = heads.select(F.col("tile").alias("first"), F.col("low").alias("low1"), F.col("high").alias("high1"),
                        F.explode(F.sequence(F.col("low")[0], F.col("high")[0])).alias("count"))
    right = heads.select(F.col("tile").alias("second"), F.col("low").alias("low2"), F.col("high").alias("high2"),
                         F.explode(F.sequence(F.col("low")[0] - radius, F.col("high")[0] + radius)).alias("count"))
    gap = sum((F.greatest(F.lit(0), F.col("low1")[i] - F.col("high2")[i], F.col("low2")[i] - F.col("high1")[i])
               for i in range(PARTS)), F.lit(0))
    return (left.join(right, "count").where((F.col("first") <= F.col("second")) & (gap <= radius))
            .select("first", "second").distinct())


def linked_in_tiles(first: np.ndarray, second: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles within ``radius`` bits of each other.

    Tiles are sorted, so a strip of one has nearly equal bit counts; it is only
    compared with those of the other whose counts come within the radius.
    """
    forest = LinkForest(len(first) + len(second))
    counts, others = part_counts(first), part_counts(second)
    for i in range(0, len(first), STRIP_ROWS):
        strip = counts[i:i + STRIP_ROWS]
        gaps = np.maximum(np.maximum(strip.min(axis=0) - others, others - strip.max(axis=0)), 0)
        near = np.flatnonzero(gaps.sum(axis=1) <= radius)
        far = np.bitwise_count(first[i:i + STRIP_ROWS, None] ^ second[None, near])
        a, b = np.nonzero(far <= radius)
        forest.add(a + i, near[b] + len(first))
    values = np.concatenate((first, second))
    child, root = forest.edges()
    return values[child], values[root]


def fingerprint_links(fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all different fingerprints within ``radius`` bits."""
    tiles = compute_once(cut_tiles(fingerprints, tile_rows))
    pairs = (tile_pairs(tiles, radius)
             .join(tiles.select(F.col("tile").alias("first"), F.col("values").alias("a")), "first")
             .join(tiles.select(F.col("tile").alias("second"), F.col("values").alias("b")), "second")
             .select("a", "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column("a"), batch.column("b")):
                x, y = linked_in_tiles(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64), radius)
                yield pa.RecordBatch.from_pydict({"a": x.view(np.int64), "b": y.view(np.int64)})

    workers = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(workers).mapInArrow(compare, "a bigint, b bigint").where("a != b").distinct()


def near_duplicate_documents(docs: DataFrame, words_per_shingle: int = 3, radius: int = 3, seed: int = 42,
                             id_col: str = "doc_id", text_col: str = "text",
                             tile_rows: int = TILE_ROWS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: the id column, ``fingerprint``
    (bigint) and ``component_id``, the smallest id of the group. Null and empty
    texts have fingerprint 0 and link with whatever is near 0. Rows with equal
    ids each keep a row; a row with a null id takes part but never names its
    group unless all ids in it are null. An empty table gives no rows.
    """
    marked = compute_once(docs.select(F.col(id_col).alias("_id"), fingerprint_column(
        F.col(text_col), words_per_shingle, seed).alias("fingerprint")))
    classes = compute_once(marked.groupBy("fingerprint").agg(F.min("_id").alias("least")))
    groups = connected_components(fingerprint_links(classes.select("fingerprint"), radius, tile_rows))
    named = (classes.join(groups, classes["fingerprint"] == groups["node"], "left")
             .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("group")))
    smallest = named.groupBy("group").agg(F.min("least").alias("component_id"))
    members = named.join(smallest, "group").select("fingerprint", "component_id")
    return marked.join(members, "fingerprint").select(F.col("_id").alias(id_col), "fingerprint", "component_id")
