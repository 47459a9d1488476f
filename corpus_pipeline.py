"""From raw documents to training sequences, in five stages.

``STAGES`` lists ``(name, function)``. Each function takes the session, the
documents that the stages before it kept, and the folder of tables, from which
it reads labels. All stages but the last return the columns of ``documents``.
``run`` writes each stage's result as Parquet and gives it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionlab.llm import bpe, curve_packing, fingerprints, quality, secret_scan, toxicity
from visionlab.session import compute_once, cut_lineage
from visionlab.sources.tables import read_table

#: A document at least this likely to be toxic is dropped.
TOXIC = 0.5
SHINGLE_WORDS = 3
FINGERPRINT_RADIUS = 3
#: Copies whose places are broadcast at most: with some 50 bytes each, 50 MB.
BROADCAST_COPIES = 1_000_000


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column of its own."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or the learned rules of form."""
    rules = quality.fit_rules(docs, read_table(spark, sf_dir, "labels"))
    name = _free_name(docs, "quality")
    return quality.judge_documents(docs, rules, name=name).where(F.col(name)["kept"]).drop(name)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model takes for toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    name = _free_name(docs, "toxicity")
    return toxicity.score_documents(docs, model, name).where(F.col(name) < TOXIC).drop(name)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id are told apart by their place, so one row stays.
    """
    place = _free_name(docs, "place")
    placed = docs.withColumn(place, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                                             F.monotonically_increasing_id().alias("row")))
    groups = fingerprints.near_duplicate_documents(placed.select(place, "text"), SHINGLE_WORDS, FINGERPRINT_RADIUS, id_col=place)
    others = cut_lineage(groups.where(F.col(place) != F.col("component_id")).select(place))
    # while the copies are few, their places go to the texts; otherwise texts and places meet in a shuffle
    few = others.count() <= BROADCAST_COPIES
    return placed.join(F.broadcast(others) if few else others, place, "left_anti").drop(place)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret by the name of its kind; ``n_chars`` follows the new text."""
    ranks = bpe.broadcast_definition(spark, _tokenizer("byte_bpe_50k.tiktoken"))
    masked = docs.withColumn("text", secret_scan.masked_column(F.col("text"), ranks))
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents into training sequences of 1,024 tokens; see ``pack_documents`` for the columns."""
    definition = bpe.broadcast_definition(spark, _tokenizer("byte_bpe_50k.json"))
    return curve_packing.pack_documents(docs, definition)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn on the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = compute_once(stage(spark, docs, sf_dir))
    return docs
