"""Fixed-length training sequences from documents packed along a space-filling curve.

Each document's tokens are hashed into a vector, the vector is projected to
three dimensions, and its cell's place on a Hilbert curve is the document's
key. Sorted by key, similar documents stand together; each range of the curve
is then cut into full sequences, and its rest into sequences whose lengths are
powers of two, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import compute_once
from .vocabulary import encoding

SEQUENCE_TOKENS = 1024
HASHED_DIMENSIONS = 4096
CURVE_DIMENSIONS = 3
#: Bits of the grid on each axis of the curve; the key has 3 x 16 = 48.
GRID_BITS = 16
#: Documents whose tokens are laid out together in a task.
STEP_ROWS = 1024
#: Tokens that one range of the curve holds on average at most, in bytes; larger tables are cut into more ranges.
RANGE_BYTES = 256 << 20
#: Each document ends with this token.
END_TOKEN = 0


def projection(seed: int = 7) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((HASHED_DIMENSIONS, CURVE_DIMENSIONS))


def curve_cell(tokens: np.ndarray, plane: np.ndarray) -> np.ndarray:
    """Grid cell of a document: its hashed token shares, projected; no tokens give the middle."""
    counts = np.bincount(tokens % HASHED_DIMENSIONS, minlength=HASHED_DIMENSIONS)
    place = counts @ plane / max(len(tokens), 1)
    return ((np.tanh(place) + 1) / 2 * ((1 << GRID_BITS) - 1)).astype(np.int64)


def hilbert_keys(cells: np.ndarray, bits: int = GRID_BITS) -> np.ndarray:
    """Place of each cell (rows of coordinates) on the Hilbert curve through the grid.

    Works down the levels of the grid: the quadrant that a cell lies in is part
    of the key, and decides how the axes are mirrored and swapped inside it.
    """
    x = cells.T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        high, low = np.int64(1) << level, (np.int64(1) << level) - 1
        for i in range(n):
            upper = (x[i] & high) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[i]
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn = np.where((x[n - 1] >> level) & 1 == 1, turn ^ ((np.int64(1) << level) - 1), turn)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


def tokenize(docs: DataFrame, definition, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, curve_key, tokens``: packed 16-bit ids, the end token included. A null text is empty.

    ``definition`` is a broadcast tokenizer file of at most 65,536 ids.
    """

    @F.arrow_udf("struct<curve_key:bigint,tokens:binary>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, plane = encoding(definition.value), projection()
        for batch in texts:
            for i in range(0, len(batch), STEP_ROWS):
                tokens = [vocabulary.encode_to_numpy(t.as_py() or "", allowed_special="all") for t in batch.slice(i, STEP_ROWS)]
                keys = hilbert_keys(np.stack([curve_cell(t, plane) for t in tokens]))
                packed = [np.append(t, END_TOKEN).astype("<u2").tobytes() for t in tokens]
                yield pa.StructArray.from_arrays([pa.array(keys), pa.array(packed, pa.binary())], ["curve_key", "tokens"])

    return docs.select(F.col(id_col).alias("doc_id"), encode.asNondeterministic()(F.col(text_col)).alias("t")).select("doc_id", "t.*")


def sequence_ends(tokens: int, size: int, last: bool) -> np.ndarray:
    """Where sequences end in a run of tokens: full ones, and for the last run also shrinking powers of two."""
    ends = list(range(size, tokens + 1, size))
    at = ends[-1] if ends else 0
    while last and at < tokens:
        at += 1 << (tokens - at).bit_length() - 1
        ends.append(at)
    return np.array(ends, np.int64)


class _Packer:
    """Cuts one task's run of documents into pieces of sequences, keeping less than a sequence for the next step."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.ids, self.starts, self.totals = [], np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.lengths, self.flat = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def add(self, ids: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
        counts = np.array([len(t) for t in tokens], np.int64)
        self.ids = self.ids + ids
        self.starts = np.concatenate((self.starts, np.zeros(len(ids), np.int64)))
        self.totals, self.lengths = np.concatenate((self.totals, counts)), np.concatenate((self.lengths, counts))
        self.flat = np.concatenate((self.flat, *tokens)).astype("<u4")
        return self.cut(last=False)

    def cut(self, last: bool) -> pa.RecordBatch:
        ends = sequence_ends(len(self.flat), self.size, last)
        done = int(ends[-1]) if len(ends) else 0
        doc_ends = np.cumsum(self.lengths)
        stops = np.unique(np.concatenate((doc_ends[doc_ends <= done], ends)))
        begins = np.concatenate(([0], stops[:-1]))[:len(stops)]
        doc = np.searchsorted(doc_ends, begins, side="right")
        sequence = np.searchsorted(ends, begins, side="right")
        opened = np.concatenate(([0], ends))[sequence]
        offsets = pa.py_buffer(np.append(begins, done).astype(np.int32) * 4)
        pieces = pa.RecordBatch.from_pydict({
            "doc_id": pa.array([self.ids[i] for i in doc], pa.int64()),
            "start": self.starts[doc] + begins - (doc_ends - self.lengths)[doc], "length": stops - begins,
            "tokens": pa.Array.from_buffers(pa.binary(), len(stops), [None, offsets, pa.py_buffer(self.flat[:done].tobytes())]),
            "doc_tokens": self.totals[doc], "sequence_id": self.next_id + sequence, "offset": begins - opened})
        self.next_id += len(ends)
        left = int(np.searchsorted(doc_ends, done, side="right"))
        used = done - (doc_ends - self.lengths)[left:]
        used = np.maximum(used, 0)
        self.ids, self.totals = self.ids[left:], self.totals[left:]
        self.starts, self.lengths, self.flat = self.starts[left:] + used, self.lengths[left:] - used, self.flat[done:]
        return pieces


def _order_by_curve(coded: DataFrame, range_bytes: int) -> DataFrame:
    """Documents in ranges along the curve: as many as the session shuffles into, or more if those would grow too large."""
    # equal documents share a key; their place in the table spreads a large group over ranges
    order = ["curve_key", "place"]
    needed = (coded.agg(F.sum(F.octet_length("tokens"))).first()[0] or 0) // range_bytes + 1
    usual = int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = coded.withColumn("place", F.monotonically_increasing_id())
    ranged = placed.repartitionByRange(needed, *order) if needed > usual else placed.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order)


def pack_documents(docs: DataFrame, definition, sequence_tokens: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                   text_col: str = "text", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Pieces of documents laid into sequences of ``sequence_tokens`` (a power of two).

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``tokens`` (little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in its sequence. Every
    document ends with token 0, so an empty text has one piece of one token.
    Rows with equal or null ids are separate documents.
    """
    coded = compute_once(tokenize(docs, definition, id_col, text_col))
    ranged = _order_by_curve(coded, range_bytes).select("doc_id", "tokens")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(sequence_tokens, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for i in range(0, batch.num_rows, STEP_ROWS):
                part = batch.slice(i, STEP_ROWS)
                yield packer.add(part.column(0).to_pylist(), [np.frombuffer(t.as_buffer(), "<u2") for t in part.column(1)])
        yield packer.cut(last=True)

    return ranged.mapInArrow(pack, "doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, "
                                   "sequence_id bigint, offset bigint")
