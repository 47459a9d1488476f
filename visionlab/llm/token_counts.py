"""Exact token counts of every prefix of a text, by dynamic programming over its bytes.

Byte-pair encoding splits a text into the only row of tokens of which no two
neighbours would have merged across their border. The last token of a prefix
therefore follows from the last tokens of shorter prefixes, and so does its
count. One pass over a text answers how many tokens it has, how much of it fits
into a budget, and how many tokens any cut costs, without encoding it again.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from .bpe import byte_alphabet
from .vocabulary import PATTERN

#: Words with their leading white space, and pieces of words, whose counts each Python worker remembers.
CACHED_WORDS = 1 << 18
#: Longer words and pieces are not remembered.
CACHED_CHARS = 48
CACHED_PAIRS = 1 << 18
#: Unicode's white space, as a character class.
_SPACE = "\t-\r \x85\xa0  -     　"
#: No token crosses from other signs to white space, so texts are cut there.
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_LEADING_SPACE = re.compile(f"[{_SPACE}]*")
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_NEVER = 1 << 62


class PrefixCounter:
    """Counts for a tokenizer file with a plain byte-level vocabulary.

    Special tokens of the file count as one where a text holds them whole.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        before = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True):
            raise ValueError("not a plain byte-level tokenizer")
        codes = {c: b for b, c in byte_alphabet().items()}
        specials = {t["content"] for t in spec["added_tokens"]}
        vocab = spec["model"]["vocab"]
        tokens = {bytes(codes[c] for c in t): i for t, i in vocab.items() if t not in specials}
        # tokens by their bytes, one level for each; -1 holds the token that ends there
        self.tree: dict = {}
        for token, number in tokens.items():
            node = self.tree
            for byte in token:
                node = node.setdefault(byte, {})
            node[-1] = number
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        ranked = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        self.rank = {(a, b): rank for rank, (a, b, _) in enumerate(ranked)}
        # rank of the merge that makes a token, and its two parts; single bytes are there from the start
        self.made = dict.fromkeys(tokens.values(), (-1, -1, -1)) | {t: (rank, a, b) for rank, (a, b, t) in enumerate(ranked)}
        self.special = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")
        self.pieces = regex.compile(PATTERN)
        self.stay_apart = lru_cache(CACHED_PAIRS)(self._stay_apart)
        self.known_words = lru_cache(CACHED_WORDS)(self._word_counts)
        self.known_pieces = lru_cache(CACHED_WORDS)(self._piece_counts)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two neighbouring tokens.

        Their merges are taken back from the last to the first. At each stage the
        signs at the border would merge if that ranks before the next merge on
        either side; of equal ranks the leftmost merge comes first.
        """
        left_next = right_next = _NEVER
        while True:
            across = self.rank.get((left, right), _NEVER)
            if across < left_next and across <= right_next:
                return False
            (left_rank, _, left_end), (right_rank, right_start, _) = self.made[left], self.made[right]
            if left_rank > right_rank:
                left, left_next = left_end, left_rank
            elif right_rank >= 0:
                right, right_next = right_start, right_rank
            else:
                return True

    def _byte_counts(self, piece: bytes) -> list[int]:
        """Tokens of the first 0, 1, 2 ... bytes of a piece that is merged as a whole."""
        size = len(piece)
        last, counts, stay_apart = [-1] * (size + 1), [0] * (size + 1), self.stay_apart
        for start in range(size):
            node, before, count = self.tree, last[start], counts[start] + 1
            for end in range(start, size):
                node = node.get(piece[end])
                if node is None:
                    break
                if not counts[end + 1] and -1 in node and (start == 0 or stay_apart(before, node[-1])):
                    last[end + 1], counts[end + 1] = node[-1], count
        return counts

    def _piece_counts(self, piece: str) -> list[int]:
        """Tokens after each character of a piece.

        A contraction is only one when it is complete; until then its letters stand alone.
        """
        counts = self._byte_counts(piece.encode())
        if piece in _CONTRACTIONS:
            return [*range(1, len(piece)), counts[-1]]
        return counts[1:] if piece.isascii() else [counts[end] for end in accumulate(len(c.encode()) for c in piece)]

    def _word_counts(self, word: str) -> bytes:
        """Tokens after each character of a word with its leading white space, as packed 32-bit integers.

        White space is one piece as long as nothing follows; then it gives its last sign to the word.
        """
        if word[word[0] == " ":].isalpha():  # one piece, as most words are
            return array("i", self.known_pieces(word) if len(word) <= CACHED_CHARS else self._piece_counts(word)).tobytes()
        space = _LEADING_SPACE.match(word).end()
        counts = [1] if word[:space] == " " else self._piece_counts(word[:space])
        done = total = 0
        for piece in self.pieces.findall(word):
            own = self.known_pieces(piece) if len(piece) <= CACHED_CHARS else self._piece_counts(piece)
            later = own if done >= len(counts) else own[len(counts) - done:]
            counts += [total + n for n in later] if total else later
            done, total = done + len(piece), total + own[-1]
        return array("i", counts).tobytes()

    def _plain(self, text: str) -> np.ndarray:
        words = _WORD.findall(text)
        if not words:
            return np.zeros(1, np.int64)
        packed = b"".join([self.known_words(w) if len(w) <= CACHED_CHARS else self._word_counts(w) for w in words])
        within = np.frombuffer(packed, np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        totals = within[np.cumsum(lengths) - 1]
        return np.concatenate(([0], within + np.repeat(np.cumsum(totals) - totals, lengths)))

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2 ... characters of ``text``, each as if the text ended there."""
        parts, start, before = [], 0, 0
        for special in self.special.finditer(text):
            # until its last sign, a special token is ordinary text
            counts = before + self._plain(text[start:special.end() - 1])
            parts.append(counts)
            before, start = counts[special.start() - start] + 1, special.end()
        return np.concatenate([*parts, before + self._plain(text[start:] if start else text)])


def fitting(counts: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix of at most ``budget`` tokens; a longer prefix may have fewer tokens."""
    return int(np.flatnonzero(counts <= budget)[-1]) if budget >= 0 else 0


@lru_cache(2)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def prefix_counts_column(text, definition) -> Column:
    """Tokens of every prefix of each text as an array that starts with 0 for no text; null is an empty text.

    ``definition`` is a broadcast tokenizer file.
    """

    @F.arrow_udf("array<int>")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(definition.value)
        for batch in texts:
            yield pa.array([counter.prefix_counts(t.as_py() or "").astype(np.int32) for t in batch], pa.list_(pa.int32()))

    return count.asNondeterministic()(text)


def count_column(text, definition, budgets: Sequence[int] = ()) -> Column:
    """``n_tokens`` of each text, and ``fits``: for each budget the characters of the longest prefix within it.

    Null is an empty text. Only these answers leave the Python worker, not the
    counts of all prefixes.
    """

    @F.arrow_udf("struct<n_tokens:bigint,fits:array<bigint>>")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(definition.value)
        for batch in texts:
            totals, fits = [], []
            for text in batch:
                counts = counter.prefix_counts(text.as_py() or "")
                totals.append(int(counts[-1]))
                fits.append([fitting(counts, b) for b in budgets])
            yield pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(fits, pa.list_(pa.int64()))], ["n_tokens", "fits"])

    return count.asNondeterministic()(text)
