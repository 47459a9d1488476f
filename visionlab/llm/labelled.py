"""Labelled documents: folds, bounded samples, and joining labels to texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that a classifier is fitted on at most.
SAMPLE_ROWS = 20_000
#: Labels that are broadcast at most: with 16 bytes a row, 16 MB.
BROADCAST_LABELS = 1_000_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, label)`` of the rows to learn from; of repeated ids the greatest label counts."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
    return known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def attach_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that have a label, with it.

    Texts are large and labels small, so labels go to the texts while they are
    few enough; beyond that both sides meet in a shuffle.
    """
    few = labels.limit(BROADCAST_LABELS + 1).count() <= BROADCAST_LABELS
    return docs.join(F.broadcast(labels) if few else labels, "doc_id")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` documents to learn from, always the same for the same labels."""
    chosen = training_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(chosen), "doc_id")
