"""Near-duplicate vectors: binary codes find candidates, the vectors themselves decide.

Rotations learned by iterative quantisation turn each vector into a long
balanced code. The code is cut into pieces with a table for each, and two
vectors meet where a piece is equal. The more vectors there are, the longer and
the more numerous are the pieces, so that a vector always meets most of its near
duplicates and few others. Only where the first bits of the codes are near as a
whole are the vectors compared, in tiles, and a tile reports counts and a few
connecting links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import acos, ceil, log, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.links import connected_components
from ..session import compute_once
from .links import LinkForest

#: Vectors that the rotation is learned from at most.
SAMPLE_ROWS = 10_000
#: Bits of a code that are compared as a whole.
CODE_BITS = 60
#: More differing bits than this, and vectors are not compared. At cosine 0.93 seven differ on average.
CODE_RADIUS = 16
#: Share of the pairs right at the threshold that meet in a table; nearer pairs meet more often.
RECALL = 0.995
#: Bits of a table's places at least.
LEAST_WIDTH = 8
TILE_ROWS = 1024


@dataclass(frozen=True)
class Rotation:
    """``centre`` and axes whose signs are the bits of a code."""

    centre: np.ndarray
    axes: np.ndarray

    def signs(self, vectors: np.ndarray) -> np.ndarray:
        return (_unit(vectors) - self.centre) @ self.axes >= 0


@dataclass(frozen=True)
class Tables:
    """``count`` tables whose places have ``width`` bits each."""

    count: int
    width: int

    @property
    def bits(self) -> int:
        return max(self.count * self.width, CODE_BITS)


def plan_tables(vectors: int, cosine: float) -> Tables:
    """Tables for so many vectors: a place holds about one that is there by chance, whatever their number."""
    width = max(LEAST_WIDTH, (vectors - 1).bit_length())
    met = (1 - acos(cosine) / pi) ** width  # an angle crosses an axis with a chance in proportion
    return Tables(ceil(log(1 - RECALL) / log(1 - met)) if met < 1 else 1, width)


def _unit(vectors: np.ndarray) -> np.ndarray:
    rows = vectors.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)  # squares of very large or small values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_rotation(vectors: np.ndarray, bits: int, steps: int = 20, seed: int = 3) -> Rotation:
    """``bits`` axes: the main axes of the sample, turned until their signs lose as little as possible.

    Vectors with fewer entries than bits get several such turns, each from
    another start. Without vectors the turns stay as they start.
    """
    rows = _unit(vectors)
    centre = rows.mean(axis=0) if len(rows) else np.zeros(rows.shape[1])
    _, _, main = np.linalg.svd((rows - centre).T @ (rows - centre))
    flat, found, draw = (rows - centre) @ main.T, [], np.random.default_rng(seed)
    for _ in range(-(-bits // rows.shape[1])):
        turn = np.linalg.qr(draw.standard_normal(main.shape))[0]
        for _ in range(steps if len(rows) else 0):
            u, _, w = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
            turn = (u @ w).T
        found.append(main.T @ turn)
    return Rotation(centre, np.concatenate(found, axis=1)[:, :bits])


@lru_cache(16)
def _unlearned(length: int, bits: int) -> Rotation:
    """The rotation of vectors of a length that is too rare for the sample."""
    return learn_rotation(np.zeros((0, length)), bits)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def encode(nodes: DataFrame, rotations: dict[int, Rotation], tables: Tables) -> DataFrame:
    """``nodes(node, kind, copies, vector)`` with their ``code`` and their ``places`` in the tables."""
    weights = [np.int64(1) << np.arange(n, dtype=np.int64) for n in (CODE_BITS, tables.width)]

    @F.arrow_udf("struct<code:bigint,places:array<bigint>>")
    def code(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in vectors:
            sizes = pc.list_value_length(batch).to_numpy(zero_copy_only=False)
            codes, places = np.zeros(len(batch), np.int64), np.zeros((len(batch), tables.count), np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                rotation = rotations.get(int(size)) or _unlearned(int(size), tables.bits)
                signs = rotation.signs(_matrix(batch.take(pa.array(rows))))
                codes[rows] = signs[:, :CODE_BITS] @ weights[0]
                places[rows] = signs[:, :tables.count * tables.width].reshape(len(rows), tables.count, tables.width) @ weights[1]
            ends = np.arange(len(batch) + 1, dtype=np.int32) * tables.count
            yield pa.StructArray.from_arrays([pa.array(codes), pa.ListArray.from_arrays(pa.array(ends), pa.array(places.ravel()))], ["code", "places"])

    return nodes.select("node", "kind", "copies", "vector", code.asNondeterministic()("vector").alias("coded")).select(
        "node", "kind", "copies", "vector", "coded.*")


def near_codes(coded: DataFrame) -> DataFrame:
    """Pairs ``(kind, code1, code2)`` of different codes of a kind that share a place in a table and are near."""
    filed = coded.select("kind", "code", F.posexplode("places").alias("table", "place")).distinct()
    far = F.bit_count(F.col("code1").bitwiseXOR(F.col("code2")))
    return (filed.withColumnRenamed("code", "code1").join(filed.withColumnRenamed("code", "code2"), ["kind", "table", "place"])
            .where((F.col("code1") < F.col("code2")) & (far <= CODE_RADIUS)).select("kind", "code1", "code2").distinct())


_TILE = "kind bigint, code bigint, tile bigint, nodes array<bigint>, copies array<bigint>, vectors binary"


def cut_tiles(coded: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Vectors of one kind and code packed together, at most ``tile_rows`` in a tile."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, code, node, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            vectors = batch.column(4)
            new = np.flatnonzero(np.concatenate(([True], (kind[1:] != kind[:-1]) | (code[1:] != code[:-1]))))[:len(node)]
            cuts = [c for a, b in zip(new, [*new[1:], len(node)]) for c in range(a, b, tile_rows)]
            spans = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(node)])]
            yield pa.RecordBatch.from_arrays([
                pa.array(kind[cuts] if cuts else [], pa.int64()), pa.array(code[cuts] if cuts else [], pa.int64()),
                pa.array(node[cuts] if cuts else [], pa.int64()), pa.array([node[s] for s in spans], pa.list_(pa.int64())),
                pa.array([copies[s] for s in spans], pa.list_(pa.int64())),
                pa.array([vectors[s].flatten().to_numpy(zero_copy_only=False).astype(np.float32).tobytes() for s in spans], pa.binary())],
                ["kind", "code", "tile", "nodes", "copies", "vectors"])

    ordered = coded.repartitionByRange("kind", "code", "node").sortWithinPartitions("kind", "code", "node")
    return ordered.select("kind", "code", "node", "copies", "vector").mapInArrow(pack, _TILE)


def compare_tiles(pairs: DataFrame, cosine: float) -> DataFrame:
    """For each vector of a pair of tiles ``a`` and ``b``: ``node``, ``links`` found there and a connecting ``root``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            for row in range(batch.num_rows):
                a, b = ({f: side[f] for f in ("tile", "nodes", "copies", "vectors")} for side in (batch.column(0)[row], batch.column(1)[row]))
                same = a["tile"].as_py() == b["tile"].as_py()
                sides = [(s["nodes"].values.to_numpy(), s["copies"].values.to_numpy(),
                          _unit(np.frombuffer(s["vectors"].as_buffer(), np.float32).reshape(len(s["nodes"]), -1))) for s in (a, b)]
                (left, left_copies, x), (right, right_copies, y) = sides
                linked = x @ y.T >= cosine
                if same:
                    np.fill_diagonal(linked, False)
                if not linked.any():
                    continue
                forest = LinkForest(len(left) + len(right))
                i, j = np.nonzero(linked)
                forest.add(i, j if same else j + len(left))
                nodes = np.concatenate((left, right))
                links = np.concatenate((linked @ right_copies, np.zeros(len(right), np.int64) if same else left_copies @ linked))
                some = links > 0
                found.append((nodes[some], links[some], nodes[forest.parent][some]))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "links", "root"])

    return pairs.mapInArrow(compare, "node bigint, links bigint, root bigint")


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.93, sample_rows: int = SAMPLE_ROWS, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label", tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per row of ``table``: the id, ``n_links`` (other rows linked
    directly) and ``component_id``, the smallest id reachable. Equal vectors
    are compared once and counted as often as they occur. Vectors are compared
    with those of the same length. A row links with nothing if its id, label or
    vector is null, or if the vector has no direction.
    """
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"),
                        F.col(vector_col).cast("array<float>").alias("vector"))
    good = rows.where(F.col("label").isNotNull() & F.col("id").isNotNull() & usable(F.col("vector")))
    # vectors of one label and length
    kind = F.shiftleft(F.col("label").cast("bigint"), 32) + F.size("vector")
    nodes = compute_once(good.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")).withColumn("kind", kind))
    largest = nodes.groupBy("kind").count().agg(F.max("count")).first()[0]
    if not largest:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    tables = plan_tables(largest, cosine)
    sample = nodes.select("node", "vector").orderBy(F.xxhash64("node"), "node").limit(sample_rows).toArrow()["vector"].combine_chunks()
    lengths = pc.list_value_length(sample)
    rotations = {n: learn_rotation(_matrix(sample.filter(pc.equal(lengths, n))), tables.bits) for n in pc.unique(lengths).to_pylist()}

    coded = compute_once(encode(nodes, rotations, tables))
    tiles = compute_once(cut_tiles(coded, tile_rows))
    heads = tiles.select("kind", "code").distinct()
    meeting = near_codes(coded).unionByName(heads.select("kind", F.col("code").alias("code1"), F.col("code").alias("code2")))

    def side(name: str) -> DataFrame:
        return tiles.select("kind", F.col("code").alias(f"code{name}"), F.col("tile").alias(f"tile{name}"),
                            F.struct("tile", "nodes", "copies", "vectors").alias(f"side{name}"))

    pairs = (meeting.join(side("1"), ["kind", "code1"]).join(side("2"), ["kind", "code2"])
             .where((F.col("code1") != F.col("code2")) | (F.col("tile1") <= F.col("tile2")))
             .where((F.col("tile1") != F.col("tile2")) | (F.size("side1.nodes") > 1)).select("side1", "side2"))
    found = compute_once(compare_tiles(pairs, cosine))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (nodes.join(counted, "node", "left").join(groups, "node", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    return (rows.join(classes, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))
