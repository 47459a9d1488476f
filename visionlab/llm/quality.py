"""Quality of documents by their form: learned rules, and an additive model's score."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import additive_model, decision_list
from .labelled import SAMPLE_ROWS, labelled_sample
from .text_stats import COUNTS, FEATURES, count_text, counts_column, ratio_columns, ratios

#: A document with fewer words is rejected before any learned rule.
LEAST_WORDS = 20
#: So is one with a greater percentage of words in repeated eight-word windows.
MOST_REPEATED = 30


def _labelled_features(docs: DataFrame, labels: DataFrame, sample_rows: int) -> tuple[np.ndarray, np.ndarray]:
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality", sample_rows)
    found = sample.select("doc_id", "label", counts_column(F.col("text")).alias("c")).select("doc_id", "label", "c.*")
    rows = found.toArrow().sort_by("doc_id")
    return ratios(np.stack([rows[c].to_numpy() for c in COUNTS], axis=1)), rows["label"].to_numpy() > 0


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[list[decision_list.Condition]]:
    """Rules that recognise poor documents, from at most ``sample_rows`` labelled ones."""
    rows, good = _labelled_features(docs, labels, sample_rows)
    return decision_list.learn_rules(dict(zip(FEATURES, rows.T)), ~good)


def base_failed(counts: str) -> Column:
    """Whether a document is too short or repeats itself too much."""
    n = F.col(f"{counts}.n_words")
    return (n < LEAST_WORDS) | (100 * F.col(f"{counts}.n_repeat_words") > MOST_REPEATED * n)


def judge_documents(docs: DataFrame, rules: list[list[decision_list.Condition]], text_col: str = "text",
                    name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name``: the counts, ``base_failed``, ``rule`` and ``kept``.

    ``rule`` is the number of the first learned rule that a document meets, and
    null if it meets none. Null and empty texts have no words and fail. A
    column of ``docs`` called ``name`` is replaced; all others stay.
    """
    inner = [F.struct(F.col(c)).alias(f"c{i}") for i, c in enumerate(_quoted(docs.columns))]
    counted = docs.select(*inner, counts_column(F.col(text_col)).alias("counts"))
    measured = counted.select("*", *ratio_columns("counts"))
    ruled = measured.withColumn("rule", decision_list.first_rule(rules)).withColumn("failed", base_failed("counts"))
    verdict = F.struct("counts.*", F.col("failed").alias("base_failed"), "rule",
                       (~F.col("failed") & F.col("rule").isNull()).alias("kept"))
    kept = [F.col(f"c{i}")[c].alias(c) for i, c in enumerate(docs.columns) if c != name]
    return ruled.select(*kept, verdict.alias(name))


def _quoted(columns: list[str]) -> list[str]:
    return ["`" + c.replace("`", "``") + "`" for c in columns]


def fit_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> additive_model.AdditiveModel:
    """An additive model of good documents, from at most ``sample_rows`` labelled ones."""
    rows, good = _labelled_features(docs, labels, sample_rows)
    return additive_model.fit(rows, good.astype(float))


def score_column(text, model: additive_model.AdditiveModel) -> Column:
    """Probability that each text is good; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            counts = np.array([count_text(t.as_py()) for t in batch], np.int64)
            yield pa.array(model.score(ratios(counts)), pa.float64())

    return score.asNondeterministic()(text)
