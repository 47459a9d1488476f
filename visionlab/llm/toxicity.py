"""Toxic texts by two Kneser-Ney word models, one of toxic and one of ordinary documents.

Words are counted by the different words they follow, so that a passage copied
into many documents counts once. Both models discount their counts and
give the discounted share to one backoff distribution that they have in common,
the counts of both classes together. A rare word therefore speaks for neither
class. A text is judged by log-likelihood ratios per word, over the whole text
and over its most toxic words, so that length neither helps nor hides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import compute_once
from .labelled import SAMPLE_ROWS, attach_labels, labelled_sample, training_labels

#: Frequent words whose counts are broadcast at most: with 16 bytes each, 32 MB. Texts meet the others in a join.
BROADCAST_WORDS = 1 << 21
#: Pairs of words that a task counts before it hands the counts on.
COUNTED_PAIRS = 1 << 18
#: What a count loses to the backoff at most: only a word met more often speaks for a class.
DISCOUNT = 3
#: Besides all words, so many of the most toxic ones are judged together.
WORST_WORDS = (1, 3)

_WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
_BYTE_CODES = np.random.Generator(np.random.PCG64(1)).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POWERS = _FACTOR ** np.arange(256, dtype=np.uint64)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of each word; case, and all ASCII signs but letters and digits, are ignored."""
    signs = np.frombuffer((text or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES), np.uint8)
    inside = signs != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.zeros(0, np.int64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    powers = _POWERS if lengths.max() <= len(_POWERS) else _FACTOR ** np.arange(lengths.max(), dtype=np.uint64)
    mixed = np.add.reduceat(_BYTE_CODES[signs[inside]] * powers[place], starts)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _FACTOR
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def document_pairs(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different pair of a word and the one before it, and whether the word occurs there for the first time."""
    word = word_hashes(text)
    if not len(word):
        return word, word, np.zeros(0, bool)
    before = np.concatenate(([0], word[:-1]))
    order = np.lexsort((np.arange(len(word)), before, word))
    word, before, place = word[order], before[order], order
    new_word = np.concatenate(([True], word[1:] != word[:-1]))
    new_pair = new_word | np.concatenate(([True], before[1:] != before[:-1]))
    start = np.flatnonzero(new_word)
    first = place == np.repeat(np.minimum.reduceat(place, start), np.diff(np.append(start, len(word))))
    return word[new_pair], before[new_pair], np.logical_or.reduceat(first, np.flatnonzero(new_pair))


def count_words(labelled: DataFrame) -> DataFrame:
    """``word`` (its hash) and its counts ``ordinary`` and ``toxic``: different words before it, but no more than documents.

    A word counts its document where it first occurs there, so one table of
    pairs of neighbours gives both numbers.
    """

    def merge(held: list[tuple]) -> pa.RecordBatch:
        word, before, first, label = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((before, word))
        word, before = word[order], before[order]
        start = np.flatnonzero(np.concatenate(([True], (word[1:] != word[:-1]) | (before[1:] != before[:-1]))))
        documents = [np.add.reduceat((first & (label == i))[order].astype(np.int32), start).astype(np.int32) for i in (0, 1)]
        seen = [np.logical_or.reduceat((label == i)[order], start) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (word[start], before[start], *documents, *seen)],
                                          ["word", "before", "documents0", "documents1", "seen0", "seen1"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                pairs = document_pairs(text.as_py())
                held.append((*pairs, np.full(len(pairs[0]), label, np.int8)))
                size += len(pairs[0])
                if size >= COUNTED_PAIRS:
                    yield merge(held)
                    held, size = [], 0
        if size:
            yield merge(held)

    parts = labelled.select("text", F.when(F.col("label") > 0, 1).otherwise(0)).mapInArrow(
        count, "word bigint, before bigint, documents0 int, documents1 int, seen0 boolean, seen1 boolean")
    pairs = parts.groupBy("word", "before").agg(*[F.sum(f"documents{i}").alias(f"documents{i}") for i in (0, 1)],
                                                *[F.bool_or(f"seen{i}").alias(f"seen{i}") for i in (0, 1)])
    return pairs.groupBy("word").agg(*[F.least(F.sum(f"documents{i}"), F.count_if(f"seen{i}")).cast("int").alias(name)
                                       for i, name in enumerate(("ordinary", "toxic"))])


@dataclass
class WordModels:
    """The two models: sums over all words, and ``counts`` (ordinary, toxic) of the frequent ``words``, which are sorted."""

    words: np.ndarray
    counts: np.ndarray
    total: np.ndarray
    spare: np.ndarray
    vocabulary: int

    def find(self, hashes: np.ndarray, rare: list[dict]) -> np.ndarray:
        """Counts of words in the two classes; those of ``rare`` words come with the text."""
        found = np.zeros((2, len(hashes)), np.int64)
        tables = [(self.words, self.counts)]
        if rare:
            rows = np.array(sorted((r["word"], r["ordinary"], r["toxic"]) for r in rare), np.int64)
            tables.append((rows[:, 0], rows[:, 1:].T))
        for words, counts in tables:
            if len(words):
                place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                found += np.where(words[place] == hashes, counts[:, place], 0)
        return found

    def ratio(self, counts: np.ndarray) -> np.ndarray:
        """Log of toxic over ordinary probability of words with these counts in the two classes."""
        shared = (counts.sum(axis=0) + 0.1) / (self.total.sum() + 0.1 * self.vocabulary)
        ordinary, toxic = ((c - np.minimum(c, DISCOUNT)) / n + max(spare, 1e-6) * shared
                           for c, n, spare in zip(counts, self.total, self.spare))
        return np.log(toxic / ordinary)


def evidence(ratios: np.ndarray) -> list[float]:
    """Mean log ratio of the most toxic words and of all words; a text without words says nothing."""
    if not len(ratios):
        return [0.0] * (len(WORST_WORDS) + 1)
    worst = np.sort(ratios)[::-1]
    return [*(float(worst[:k].mean()) for k in WORST_WORDS), float(ratios.mean())]


def fit_weights(rows: np.ndarray, label: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic weights of the evidence, the constant last."""
    x, weights = np.column_stack((rows, np.ones(len(rows)))), np.zeros(rows.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (label - p) - ridge * np.append(weights[:-1], 0)
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.diag([*[1.0] * rows.shape[1], 1e-3])
        weights = weights + np.linalg.solve(bend, slope)
    return weights


@dataclass
class ToxicityModel:
    """Both word models, the counts of ``rare`` words if not all are broadcast, and the weights of the evidence."""

    models: Broadcast
    rare: DataFrame | None
    weights: np.ndarray


def build_models(counts: DataFrame, broadcast_words: int = BROADCAST_WORDS) -> tuple[Broadcast, DataFrame | None]:
    """The models over ``count_words``: at most ``broadcast_words`` frequent words, and a table of the others.

    A word whose counts are all lost to the backoff has the same ratio as an
    unknown one, so neither part holds it.
    """
    classes = ("ordinary", "toxic")
    sums = counts.agg(F.count("*"), *[F.coalesce(F.sum(c), F.lit(0)) for c in classes],
                      *[F.coalesce(F.sum(F.least(c, F.lit(DISCOUNT))), F.lit(0)) for c in classes]).first()
    telling = counts.where(F.greatest(*classes) > DISCOUNT)
    size = F.floor(F.log2(F.col("ordinary") + F.col("toxic"))).cast("int")
    sizes = dict(telling.groupBy(size).count().collect())  # one row per power of two
    least, held = max(sizes, default=0) + 1, 0
    while least > 0 and held + sizes.get(least - 1, 0) <= broadcast_words:
        least -= 1
        held += sizes.get(least, 0)
    table = telling.where(size >= least).toArrow()  # at most broadcast_words rows
    words = table["word"].to_numpy()
    order = np.argsort(words)
    total = np.array(sums[1:3], np.int64)
    models = WordModels(words[order], np.stack([table[c].to_numpy()[order] for c in classes]), np.maximum(total, 1),
                        np.where(total > 0, np.array(sums[3:5]) / np.maximum(total, 1), 1.0), sums[0] + 1)
    return counts.sparkSession.sparkContext.broadcast(models), telling.where(size < least) if least > 0 else None


def _with_rare_words(docs: DataFrame, models: Broadcast, rare: DataFrame | None) -> DataFrame:
    """``docs`` with ``_rare``: the counts of those of its words that are not broadcast.

    Texts are told apart by their hash, so copies of a text are looked up once.
    """
    if rare is None:
        return docs.withColumn("_rare", F.lit(None).cast("array<struct<word:bigint,ordinary:int,toxic:int>>"))

    @F.arrow_udf("array<bigint>")
    def others(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            asked = (np.unique(word_hashes(t.as_py())) for t in batch)
            yield pa.array([words[~models.value.find(words, []).any(axis=0)] for words in asked], pa.list_(pa.int64()))

    text = F.xxhash64("text").alias("_text")
    asked = docs.select(text, F.explode(others(F.col("text"))).alias("word")).distinct()
    found = asked.join(rare, "word").groupBy("_text").agg(F.collect_list(F.struct("word", "ordinary", "toxic")).alias("_rare"))
    return docs.withColumn("_text", text).join(found, "_text", "left").drop("_text")


def _evidence(models: Broadcast, label: Column) -> Column:
    """Evidence of each text; with a ``label``, its own words are taken out of the counts of that class."""

    @F.arrow_udf("array<double>")
    def judge(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rows:
            found = []
            for text, rare, own in zip(batch.field(0), batch.field(1), batch.field(2).to_pylist()):
                counts = models.value.find(word_hashes(text.as_py()), rare.as_py())
                if own is not None:
                    counts[int(own > 0)] = np.maximum(counts[int(own > 0)] - 1, 0)
                found.append(evidence(models.value.ratio(counts)))
            yield pa.array(found, pa.list_(pa.float64()))

    return judge.asNondeterministic()(F.struct("text", "_rare", label.cast("int").alias("label")))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, broadcast_words: int = BROADCAST_WORDS) -> ToxicityModel:
    """Count the words of all labelled training documents, then weigh the evidence on at most ``sample_rows``.

    A document's own words are taken out of the counts before its evidence is
    weighed, as those of a new document would not be in them.
    Without labelled documents every text scores one half.
    """
    known = attach_labels(docs.select("doc_id", "text"), training_labels(labels, "toxic"))
    models, rare = build_models(compute_once(count_words(known)), broadcast_words)
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", sample_rows).select("text", "label")
    seen = _with_rare_words(sample, models, rare).select(_evidence(models, F.col("label")).alias("evidence"), "label").toArrow()
    rows = np.array(seen["evidence"].to_pylist(), float).reshape(-1, len(WORST_WORDS) + 1)
    return ToxicityModel(models, rare, fit_weights(rows, (seen["label"].to_numpy() > 0).astype(float)))


def score_documents(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of each ``text`` from 0 to 1 in the column ``name``; null counts as empty.

    A column that already has this name is replaced; all others stay as they are.
    """
    rows = docs.select(F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in docs.columns if c != name]).alias("doc"), "text")
    judged = _with_rare_words(rows, model.models, model.rare).select("doc", _evidence(model.models, F.lit(None)).alias("found"))
    margin = sum((F.get("found", F.lit(i)) * float(w) for i, w in enumerate(model.weights[:-1])), F.lit(float(model.weights[-1])))
    return judged.select("doc.*", (1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), margin))))).alias(name))
