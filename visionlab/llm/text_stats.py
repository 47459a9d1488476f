"""Counts that describe a text's form: words, symbols, repetition and layout."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
#: Words of a window whose repetition counts.
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_upper",
          "n_digits", "n_marks", "n_exclaims", "n_distinct_words", "n_twin_words")

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_LATER = (_BYTES & 0xC0) == 0x80  # further bytes of a character in UTF-8
_ODD = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(WINDOW)], np.uint64)


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a window of eight words which the text holds at least twice."""
    n = len(codes) - WINDOW + 1
    if n < 2:
        return 0
    windows = sum((codes[i:i + n] * _ODD[i] for i in range(1, WINDOW)), codes[:n] * _ODD[0])
    order = np.argsort(windows)
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    if not len(same):
        return 0
    edge = np.zeros(len(codes) + 1, np.int64)
    found = np.unique(np.concatenate((order[same], order[same + 1])))
    np.add.at(edge, found, 1)
    np.add.at(edge, found + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edge)))


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS``; all zero for a null or empty text.

    Words are what ASCII white space separates. ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_twin_words`` words that equal
    the word before them, ``n_marks`` other printable ASCII signs.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return (0,) * len(COUNTS)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    letters, upper, digits = (int(count[k].sum()) for k in (_UPPER | _LOWER, _UPPER, _DIGIT))
    chars = len(data) - int(count[_LATER].sum() + count[_SPACE].sum())
    return (len(words), chars, int(count[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated_words(codes),
            len(lines), letters, upper, digits, int(count[33:127].sum()) - letters - digits, int(count[33]),
            len(set(words)), int(np.count_nonzero(codes[1:] == codes[:-1])))


def counts_column(text) -> Column:
    """``COUNTS`` of each text as a struct of bigints."""

    @F.arrow_udf("struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = np.array([count_text(t.as_py()) for t in batch], np.int64).reshape(-1, len(COUNTS))
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T], COUNTS)

    return count.asNondeterministic()(text)


#: Ratios of the counts, all between 0 and about 10, from which quality models learn.
RATIOS = {
    "word_length": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"), "exclaims_per_word": ("n_exclaims", "n_words"),
    "upper_share": ("n_upper", "n_letters"), "digit_share": ("n_digits", "word_chars"),
    "letter_share": ("n_letters", "word_chars"), "repeat_share": ("n_repeat_words", "n_words"),
    "twin_share": ("n_twin_words", "n_words"), "distinct_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"), "words_per_line": ("n_words", "n_lines"),
}


FEATURES = ("n_words", *RATIOS)


def ratio_columns(counts: str) -> list[Column]:
    """``FEATURES`` of a counts struct as double columns; a ratio to nothing is 0."""
    ratio = [F.coalesce(F.try_divide(F.col(f"{counts}.{a}").cast("double"), F.col(f"{counts}.{b}")), F.lit(0.0)).alias(name)
             for name, (a, b) in RATIOS.items()]
    return [F.col(f"{counts}.n_words").cast("double").alias("n_words"), *ratio]


def ratios(counts: np.ndarray) -> np.ndarray:
    """``FEATURES`` of rows of ``COUNTS``, as ``ratio_columns`` gives them."""
    rows = counts.reshape(-1, len(COUNTS)).astype(np.float64)
    column = {name: rows[:, i] for i, name in enumerate(COUNTS)}
    return np.stack([column["n_words"], *(np.divide(column[a], column[b], out=np.zeros(len(rows)), where=column[b] > 0)
                                          for a, b in RATIOS.values())], axis=1)
