"""Jobs of ``(spark, folder)`` over the text, page and embedding tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (bpe, chat_windows, curve_packing, fingerprints, periodic_runs, quality, secret_scan, token_counts, toxicity,
               vector_duplicates, whitening)
from .labelled import held_out
from .url_rules import UrlRule, judge_urls

#: Verdicts for hosts with their subdomains, by the start of the path.
SITE_RULES = [UrlRule("||org/", "allow", 1), UrlRule("||example.org/es/", "block", 1), UrlRule("||example.org/en/1", "block", 1),
              UrlRule("||com/fr/", "allow", 1), UrlRule("||com/de/", "block", 1)]
#: Names of hosts and folders that only unwanted pages have; they decide where no site rule does.
UNWANTED = [UrlRule(p, "block") for p in (".spam-farm.", "||spam-farm.", ".link-farm.", "||link-farm.", "/casino/", ".casino.",
                                          "||casino.", "/porn/", ".porn.", "||porn.", "/viagra/")]
#: Words for gambling, adult content, pills, advertising and spam, wherever they stand as whole words in a host.
UNWANTED += [UrlRule(w, "block", host_word=True) for w in (
    "bet bets betting bingo casino casinos gambling jackpot jackpots lottery poker roulette slots "
    "adult adults erotic escort escorts hentai nude nudes porn porno sex sexcam sexy webcams xxx "
    "cialis levitra pill pills tramadol viagra xanax "
    "ad ads adserver adservice advert adverts advertising banners clickbait doubleclick popads popunder "
    "linkfarm malware phishing scam spam spamfarm spammer warez").split()]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle fingerprint and the smallest id of its near-duplicate group."""
    found = fingerprints.near_duplicate_documents(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the text they decode to."""
    definition = bpe.broadcast_definition(spark, _tokenizer("word_bpe_49k.json"))
    coded = read_table(spark, folder, "documents").select(
        "doc_id", bpe.encode_column(F.col("text"), definition).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts of the known kinds, and where all spans lie."""
    ranks = bpe.broadcast_definition(spark, _tokenizer("byte_bpe_50k.tiktoken"))
    found = read_table(spark, folder, "documents").select(
        "doc_id", secret_scan.spans_column(F.col("text"), ranks).alias("spans"))
    known = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.KNOWN_KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in secret_scan.KNOWN_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts of form, and whether it passes the fixed and the learned quality rules."""
    docs = read_table(spark, folder, "documents")
    rules = quality.fit_rules(docs, read_table(spark, folder, "labels"))
    return quality.judge_documents(docs.select("doc_id", "text"), rules).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "rule")])


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_scores(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    scored = toxicity.score_documents(docs.select("doc_id", "text"), model, "score").select("doc_id", held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 1,024 tokens."""
    definition = bpe.broadcast_definition(spark, _tokenizer("byte_bpe_50k.json"))
    pieces = curve_packing.pack_documents(read_table(spark, folder, "documents"), definition)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which site rule."""
    judged = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), SITE_RULES + UNWANTED)
    rule = F.when(F.col("judged.rule").isin([r.text for r in SITE_RULES]), F.col("judged.rule"))
    return judged.select("page_id", "judged.host", "judged.path", rule.alias("rule"), "judged.verdict")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the training windows of each conversation hold, read back from their text.

    One digest covers all turns once, repeated ones left out, and one the text
    under the loss mask. A digest needs the whole conversation in one row.
    """
    windows = chat_windows.format_windows(conversations, max_tokens=1024, history_tokens=256)
    turns = chat_windows.read_turns(F.substring("text", F.col("new_from") + 1, F.length("text")))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(chat_windows.read_targets(F.col("text"), F.col("targets")), "")
    read = windows.select("conv_id", "window", F.size(turns).alias("n"), said.alias("said"), learned.alias("learned"),
                          F.length("text").alias("chars"))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.sum(F.length("learned")).alias("loss_chars"),
                                        F.sort_array(F.collect_list(F.struct("window", "said", "learned"))).alias("w"))
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("w.said", ""), 256).alias("turns_sha256"), "loss_chars",
                        F.sha2(F.array_join("w.learned", ""), 256).alias("loss_sha256"), "formatted_chars")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near duplicates, and whether it is the one of its group to keep."""
    found = vector_duplicates.near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Places of each vector along the four components of largest variance, scaled to variance one."""
    return whitening.whiten_vectors(read_table(spark, folder, "embeddings"), components=4)


def count_tokens(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Tokens of each document, whether they exceed a limit, and how many characters fit into it."""
    definition = bpe.broadcast_definition(spark, _tokenizer("byte_bpe_50k.json"))
    counted = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.count_column(F.col("text"), definition, [limit]).alias("counted"))
    return counted.select("doc_id", "n_bytes", "counted.n_tokens", (F.col("counted.n_tokens") > limit).alias("over_limit"),
                          F.col("counted.fits")[0].alias("fitting_chars"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Passages that repeat at once, three times or more: their number, the strongest, and digests of all and of the text without them."""
    found = documents.select("doc_id", periodic_runs.runs_column(F.col("text")).alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    exponent = F.expr("(1000 * strongest.length) div strongest.period")
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
                        exponent.alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))
