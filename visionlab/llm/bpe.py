"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its decoder.

Merges act in order of rank, so what follows a token can only change it through
a chain of merges of ever lower rank. ``sufficient_lookahead`` follows those
chains through the merge list once; a token that ends that many symbols before
the end of the buffer can no longer change. Long pieces are therefore encoded
in a buffer of fixed size, emitting tokens as soon as they are stable.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F

#: Symbols that a piece may have to be merged in one go; longer ones are streamed.
BLOCK = 128
#: Words, and pieces of words, whose ids each Python worker remembers.
CACHED_WORDS = 1 << 17
#: Texts whose ids are sent back to Spark together.
OUTPUT_ROWS = 256
#: Control characters that Python's ``split`` takes for white space and Unicode does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: Iterable[tuple[int, int, int]], lengths: dict[int, int]) -> int:
    """Symbols after a token that can still change it.

    ``merges`` lists ``(left, right, merged)`` by rank; ``lengths`` starts with
    the symbols of the alphabet and receives those of all merged tokens.
    ``reach`` is how far beyond its own end the forming of a token looks, and
    ``taken`` how far one must look to know whether a right neighbour takes a
    token away by a merge of lower rank than the one at hand.
    """
    reach: dict[int, int] = {}
    taken: dict[int, int] = {}
    for left, right, merged in merges:
        lengths[merged] = lengths[left] + lengths[right]
        far = max(reach.get(left, 0) - lengths[right], reach.get(right, 0), taken.get(right, 0))
        reach[merged] = max(far, reach.get(merged, 0))
        taken[left] = max(taken.get(left, 0), lengths[right] + far)
    return max([0, *reach.values(), *taken.values()])


class Transducer:
    """Encoder and decoder for a tokenizer file of words with an end mark.

    The file's pipeline must be: NFC, white space to one space, lower case;
    split by its pattern; bytes as symbols; merges with an end-of-word mark.
    Special tokens in a text keep their own ids.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if steps != ["NFC", "Replace", "Lowercase"] or split.get("type") != "Split" or not model["end_of_word_suffix"]:
            raise ValueError("this tokenizer file's normalizer or splitting is not supported")
        vocab, end = dict(model["vocab"]), model["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) or r"(?!)")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        letters = byte_alphabet()
        self.inner = [vocab[letters[b]] for b in range(256)]
        self.last = [vocab[letters[b] + end] for b in range(256)]
        ranked = [(vocab[a], vocab[b], vocab[a + b]) for a, b in (m if isinstance(m, list) else m.split(" ") for m in model["merges"])]
        # rank and merged token in one number, so that the smallest is the next merge
        self.merges = {(a, b): rank << 32 | merged for rank, (a, b, merged) in enumerate(ranked)}
        self.symbols = dict.fromkeys([*self.inner, *self.last], 1)
        self.lookahead = sufficient_lookahead(ranked, self.symbols)
        byte_level = (spec["decoder"] or {}).get("type") == "ByteLevel"
        names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.specials.items()}
        codes = {c: b for b, c in letters.items()}
        # without a decoder in the file, the tokens' names follow one another with a space between
        self.joint = b"" if byte_level else b" "
        self.output = {i: bytes(codes[c] for c in t) if byte_level and i not in self.specials.values() else t.encode()
                       for i, t in names.items()}
        self.encode_word = lru_cache(CACHED_WORDS)(self._encode_word)
        self.encode_piece = lru_cache(CACHED_WORDS)(self._encode_piece)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply all merges to a short list of symbols, lowest rank first, then leftmost."""
        find, none = self.merges.get, 1 << 62
        pairs = [find(p, none) for p in zip(symbols, symbols[1:])]
        while pairs:
            best = min(pairs)
            if best == none:
                break
            i = pairs.index(best)
            merged = best & 0xFFFFFFFF
            symbols[i:i + 2] = [merged]
            del pairs[i]
            if i:
                pairs[i - 1] = find((symbols[i - 1], merged), none)
            if i < len(pairs):
                pairs[i] = find((merged, symbols[i + 1]), none)
        return symbols

    def stream(self, piece: bytes) -> Iterator[int]:
        """Ids of one piece, each emitted once nothing ahead can change it."""
        size, done = BLOCK + self.lookahead, 0
        while len(piece) - done > size:
            window = self.merge([self.inner[b] for b in piece[done:done + size]])
            stable = done + BLOCK
            for token in window:
                if done + self.symbols[token] > stable:
                    break
                done += self.symbols[token]
                yield token
        yield from self.merge([*(self.inner[b] for b in piece[done:-1]), self.last[piece[-1]]])

    def _encode_word(self, word: str) -> bytes:
        text = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        return b"".join(map(self.encode_piece, self.pieces.findall(text)))

    def _encode_piece(self, piece: str) -> bytes:
        return array("i", self.stream(piece.encode())).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as packed 32-bit integers."""
        found, start = [], 0
        for special in self.special.finditer(text):
            found += [self._encode_plain(text[start:special.start()]), np.int32(self.specials[special[0]]).tobytes()]
            start = special.end()
        return b"".join([*found, self._encode_plain(text[start:] if start else text)])

    def _encode_plain(self, text: str) -> bytes:
        odd = any(c in text for c in SEPARATORS)
        return b"".join(map(self.encode_word, regex.split(r"\p{White_Space}+", text) if odd else text.split()))

    def decode(self, ids: Iterable[int]) -> str:
        """Text of ``ids``; bytes become characters as soon as they are complete, broken ones U+FFFD."""
        machine, parts = codecs.getincrementaldecoder("utf-8")("replace"), []
        ids = list(ids)
        for i in range(0, len(ids), 4096):
            chunk = self.joint.join(map(self.output.__getitem__, ids[i:i + 4096]))
            parts.append(machine.decode(self.joint + chunk if i else chunk))
        return "".join([*parts, machine.decode(b"", True)])


@lru_cache(2)
def _transducer(definition: str) -> Transducer:
    return Transducer(definition)


def encode_column(text, definition):
    """``ids`` (array<int>) of each text and the text that they decode to, ``decoded``.

    Null is an empty text. ``definition`` is a broadcast tokenizer file.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _transducer(definition.value)
        for batch in texts:
            for i in range(0, len(batch), OUTPUT_ROWS):
                packed = [np.frombuffer(coder.encode(t.as_py() or ""), np.int32) for t in batch.slice(i, OUTPUT_ROWS)]
                ends = np.cumsum([0, *map(len, packed)])
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(packed)))
                decoded = pa.array([coder.decode(p.tolist()) for p in packed], pa.string())
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return encode.asNondeterministic()(text)


def decode_column(ids, definition):
    """Text of each id list; null stays null."""

    @F.arrow_udf("string")
    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _transducer(definition.value)
        for batch in lists:
            yield pa.array([coder.decode(x.values.to_pylist()) if x.is_valid else None for x in batch], pa.string())

    return decode(ids)


def broadcast_definition(spark, path: str):
    """A tokenizer file (a few MB, whatever the corpus) read on the driver for all tasks."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
