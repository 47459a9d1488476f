"""Repeated passages and token counts, each against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from visionlab.llm import bpe
from visionlab.llm.periodic_runs import Run, collapse, find_runs, runs_column, strongest
from visionlab.llm.token_counts import PrefixCounter, count_column, fitting, prefix_counts_column


def plain_runs(words: list[str]) -> list[Run]:
    """Every period and every start tried in turn."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            shorter = any(words[start:start + length - d] == words[start + d:start + length] for d in range(1, q))
            if end > start and length >= max(24, 3 * q) and not shorter:
                found.append(Run(start, length, q))
            start = max(end, start + 1)
    return sorted(found)


def test_runs_equal_those_of_a_plain_search():
    draw, found = random.Random(5), 0
    for _ in range(800):
        kinds = draw.choice((1, 2, 3, 5, 30))
        words = [str(draw.randrange(kinds)) for _ in range(draw.randint(0, 140))]
        for _ in range(draw.randint(0, 3)):
            if len(words) > 5:
                start = draw.randrange(len(words))
                period = draw.randint(1, max(1, (len(words) - start) // 2))
                for i in range(start, min(len(words), start + draw.randint(10, 120))):
                    words[i] = words[start + (i - start) % period]
        runs = find_runs(words)
        assert runs == plain_runs(words)
        found += len(runs)
    assert found > 200


def test_a_run_keeps_its_first_period():
    words = [b"x", *[b"a", b"b", b"c"] * 9, b"y"]
    runs = find_runs(words)
    assert runs == [Run(1, 27, 3)]
    assert collapse(words, runs) == b"x a b c y"
    assert strongest([Run(0, 30, 10), Run(40, 30, 10), Run(90, 24, 8)]) == Run(0, 30, 10)


def test_long_texts_are_scanned_whole():
    draw = random.Random(1)
    passage = [str(draw.randrange(10**6)) for _ in range(40_000)]
    assert find_runs(passage * 5 + ["end"]) == [Run(0, 200_000, 40_000)]
    assert find_runs([str(draw.randrange(40)) for _ in range(200_000)]) == []


def test_runs_of_odd_rows(spark, make_docs):
    docs = make_docs([None, "", " \n", "no run here", "ha " * 30, "ha " * 30]).withColumn("runs", F.lit("own column"))
    rows = docs.select("doc_id", "runs", runs_column(F.col("text")).alias("found")).orderBy("doc_id").collect()
    assert [r["found"]["n_words"] for r in rows] == [0, 0, 0, 3, 30, 30]
    assert [len(r["found"]["runs"]) for r in rows] == [0, 0, 0, 0, 1, 1]
    assert rows[3]["found"]["strongest"] is None and rows[3]["found"]["collapsed"] == "no run here"
    assert tuple(rows[5]["found"]["strongest"]) == (0, 30, 1) and rows[5]["found"]["collapsed"] == "ha"
    assert runs_of_nothing(docs) == []


def runs_of_nothing(docs):
    return docs.where(F.lit(False)).select(runs_column(F.col("text"))).collect()


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        return PrefixCounter(f.read())


def test_every_prefix_has_the_count_of_the_library(library, counter):
    draw = random.Random(3)
    signs = ["a", "b", "'", "'re", "'ll", "s", "t", " ", "  ", "\n", "\t", "<|endoftext|>", "<|", "é", "中", "🙂", "9", "12", "!!", "=",
             "the", "ing", "\xa0", "é", "hello", "aaaa", "\x1c"]
    for _ in range(400):
        text = "".join(draw.choice(signs) for _ in range(draw.randint(0, 14)))
        wanted = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == wanted, text


def test_long_words_take_no_longer_per_letter(library, counter):
    draw = random.Random(4)
    text = "".join(draw.choice("abcdefgh") for _ in range(100_000))
    assert counter.prefix_counts(text)[-1] == len(library.encode(text, add_special_tokens=False).ids)


def test_cuts_within_a_budget(spark, make_docs, library, tokenizer_file):
    text = prose(300)
    definition = bpe.broadcast_definition(spark, tokenizer_file("byte_bpe_50k.json"))
    docs = make_docs([text, None, "", "word"]).withColumn("counted", F.lit("own column"))
    rows = docs.select("counted", count_column(F.col("text"), definition, [100, 0]).alias("c"),
                       prefix_counts_column(F.col("text"), definition).alias("p")).collect()
    size = len(library.encode(text).ids)
    assert [(r["c"]["n_tokens"], r["p"][-1]) for r in rows] == [(size, size), (0, 0), (0, 0), (1, 1)]
    cut = rows[0]["c"]["fits"][0]
    assert len(library.encode(text[:cut]).ids) <= 100
    assert all(len(library.encode(text[:i]).ids) > 100 for i in range(cut + 1, cut + 40))
    assert [r["c"]["fits"] for r in rows[1:]] == [[0, 0], [0, 0], [4, 0]]


def test_a_longer_prefix_may_have_fewer_tokens(counter):
    counts = counter.prefix_counts("hello")
    assert counts.tolist()[-1] == 1 and fitting(counts, 1) == 5
