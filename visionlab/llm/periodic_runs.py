"""Runs of words in texts: stretches in which a passage follows itself at least three times.

A run holds each of its words at least three times. A word that is rarer than
that within a stretch of text therefore splits it, which makes other words rarer
in turn; ordinary prose falls apart within a few rounds. What is left is
scanned by lag: each position is compared with the next place where the words
from there on recur, and a run shows as a stretch of equal lags.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run is at least so many periods, and so many words, long.
LEAST_PERIODS = 3
LEAST_WORDS = 24
#: Rounds of splitting after which a text that still changes is scanned as it is, with the same result.
MOST_ROUNDS = 100


class Run(NamedTuple):
    """``length`` words from word ``start`` on, each the same as the word ``period`` words later."""

    start: int
    length: int
    period: int


def surviving_segments(codes: np.ndarray) -> list[tuple[int, int]]:
    """Parts ``(start, end)`` of a text that can hold runs, split at words too rare within their part."""
    place = np.arange(len(codes))
    part = np.zeros(len(codes), np.int64)
    for _ in range(MOST_ROUNDS):
        if not len(place):
            return []
        word, n = np.unique(part * (codes.max(initial=0) + 1) + codes[place], return_inverse=True)[1], len(place)
        often = np.bincount(word)[word] >= LEAST_PERIODS
        place = place[often]
        # a part ends where words are missing; parts shorter than a run go
        part = np.cumsum(np.diff(place, prepend=-2) > 1) - 1
        if len(place):
            long = np.bincount(part)[part] >= LEAST_WORDS
            place, part = place[long], part[long]
        if len(place) == n:
            break
    edges = np.flatnonzero(np.diff(place, prepend=-2) > 1)
    ends = np.append(edges[1:], len(place))
    return [(int(place[a]), int(place[b - 1]) + 1) for a, b in zip(edges, ends)] if len(place) else []


def scan_lags(codes: np.ndarray) -> list[Run]:
    """All runs of one segment.

    A run's period is found with windows at least as long as it and less than
    twice as long: within the run, and nowhere beyond, such a window recurs after
    exactly one period. Windows double in length from step to step, and equal
    ones get equal numbers, so the work hardly grows faster than the text.
    """
    runs, window = [], 1
    same = np.unique(codes, return_inverse=True)[1]
    while len(codes) >= LEAST_PERIODS * (window // 2 + 1):
        order = np.argsort(same, kind="stable")
        recurs = np.flatnonzero(same[order[1:]] == same[order[:-1]])
        lag = np.zeros(len(same) + 1, np.int64)
        lag[order[recurs]] = order[recurs + 1] - order[recurs]
        lag[(lag <= window // 2) | (lag > window)] = 0
        edges = np.flatnonzero(np.diff(lag, prepend=0))
        for start, end in zip(edges, edges[1:]):
            period = int(lag[start])
            length = int(end - start) - 1 + window + period
            if period and length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.append(Run(int(start), length, period))
        if len(same) <= window:
            break
        same = np.unique(same[:-window] * len(codes) + same[window:], return_inverse=True)[1]
        window *= 2
    return runs


def find_runs(words: list[bytes] | list[str]) -> list[Run]:
    """All runs of a text by start, then period.

    A run cannot be made longer at either end, and no shorter period fits it.
    Runs may overlap.
    """
    if len(words) < LEAST_WORDS:
        return []
    codes = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    return sorted(Run(start + r.start, r.length, r.period) for start, end in surviving_segments(codes) for r in scan_lags(codes[start:end]))


def strongest(runs: list[Run]) -> Run | None:
    """The run with most repetitions; of equal ones the first, then the one with the shortest period."""
    return max(runs, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period), default=None)


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, without the repetitions: of each run its first period stays."""
    if not runs:
        return b" ".join(words)
    edge = np.zeros(len(words) + 1, np.int64)
    for r in runs:
        edge[r.start + r.period] += 1
        edge[r.start + r.length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0))


_RUN = pa.struct([(f, pa.int64()) for f in Run._fields])


def runs_column(text) -> Column:
    """``n_words``, ``runs`` (start, length, period), the ``strongest`` run and the ``collapsed`` text.

    Words are what ASCII white space separates, numbered from 0. A null or empty
    text has no words, and a text without runs no strongest one.
    """

    @F.arrow_udf("struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,"
                 "strongest:struct<start:bigint,length:bigint,period:bigint>,collapsed:string>")
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            sizes, found, best, kept = [], [], [], []
            for text in batch:
                words = (text.as_py() or "").encode().split()
                runs, top = find_runs(words), None
                if runs:
                    top = strongest(runs)._asdict()
                sizes.append(len(words))
                found.append([r._asdict() for r in runs])
                best.append(top)
                kept.append(collapse(words, runs).decode())
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(found, pa.list_(_RUN)), pa.array(best, _RUN),
                                              pa.array(kept, pa.string())], ["n_words", "runs", "strongest", "collapsed"])

    return scan.asNondeterministic()(text)
