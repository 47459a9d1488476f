"""Learned judgements: held-out accuracy on made-up documents, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from visionlab.llm import additive_model, decision_list, quality, text_stats, toxicity
from visionlab.llm.labelled import held_out

from .conftest import prose


def plain_repeats(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    return len({j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)})


@pytest.mark.parametrize("text", ["", " \n", "a b\nc d\n\na b\n \nc d", "x\x85y #1 é*", "u v " * 12, prose(20, 1) + " gap " + prose(20, 1), "a " * 9])
def test_counts_of_a_text(text):
    found = dict(zip(text_stats.COUNTS, text_stats.count_text(text)))
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", text) if w]
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    assert (found["n_words"], found["word_chars"]) == (len(words), sum(map(len, words)))
    assert found["n_symbols"] == sum(c in "#*$%&|<>" for w in words for c in w)
    assert found["n_dup_lines"] == len(lines) - len(set(lines)) and found["n_repeat_words"] == plain_repeats(words)


@pytest.fixture(scope="module")
def corpus(spark):
    """600 invented documents: a tenth insult in a made-up language, a fifth are lists of shouted words."""
    insults, rows, labels = ["grubfoot", "mudwit", "snailbrain"], [], []
    for i in range(600):
        words = prose(60 + i % 50, i).split()
        toxic, poor = i % 10 == 3, i % 5 == 1
        for j in range(toxic * 3):
            words.insert(11 * j + i % 9, insults[(i + j) % 3])
        text = " || ".join(words).upper() if poor else " ".join(words)
        rows.append((i, text))
        labels.append((i, int(not poor), int(toxic)))
    return (spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3),
            spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))


def judged(docs, labels, column):
    rows = docs.select("doc_id", held_out().alias("held"), column.alias("score")).join(labels, "doc_id").where("held").collect()
    assert len(rows) > 80
    return rows


def test_toxicity_on_held_out_documents(spark, corpus):
    docs, labels = corpus
    model = toxicity.fit(docs, labels)
    rows = judged(toxicity.score_documents(docs, model), labels, F.col("toxicity"))
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in rows)
    odd = spark.createDataFrame([(None,), ("",), ("...",), ("grubfoot " * 50000,)], "text string")
    scores = [r["toxicity"] for r in toxicity.score_documents(odd, model).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2] < 0.5 < scores[3]


def test_words_count_once_for_each_word_before_them(spark):
    """Made-up texts; more than 64 contexts are told apart like few."""
    ordinary = [f"w{i} stone" for i in range(300)] + ["copy stone"] * 50 + ["a stone b stone c stone"]
    rows = [(t, 0) for t in ordinary] + [("w1 stone", 1), ("", 1), (None, 0)]
    counts = toxicity.count_words(spark.createDataFrame(rows, "text string, label int").repartition(5))
    stone = int(toxicity.word_hashes("stone")[0])
    assert [tuple(r) for r in counts.where(F.col("word") == stone).collect()] == [(stone, 304, 1)]
    few = toxicity.count_words(spark.createDataFrame([("a stone b stone c stone", 0)], "text string, label int"))
    assert few.agg(F.max("ordinary")).first()[0] == 1  # one document


def test_own_columns_survive_scoring(corpus):
    docs, labels = corpus
    own = docs.limit(3).withColumn("_rare", F.lit(1)).withColumn("_evidence", F.lit(2)).withColumn("doc", F.lit(3))
    scored = toxicity.score_documents(own, toxicity.fit(docs, labels))
    assert scored.columns == [*own.columns, "toxicity"] and {tuple(r)[-4:-1] for r in scored.collect()} == {(1, 2, 3)}


def test_each_word_has_counts_of_its_own(spark, corpus):
    """An ordinary word whose CRC-32 ends in the same 20 bits as that of an insult takes nothing from it."""
    docs, labels = corpus
    mixed = docs.withColumn("text", F.when(F.col("doc_id") % 10 != 3, F.concat("text", F.lit(" plain2435259"))).otherwise(F.col("text")))
    asked = spark.createDataFrame([(prose(40, 1) + " grubfoot",), (prose(40, 1) + " plain2435259",)], "text string")
    insult, plain = (r["toxicity"] for r in toxicity.score_documents(asked, toxicity.fit(mixed, labels)).collect())
    assert plain < 0.5 < insult


@pytest.mark.parametrize("broadcast_words", [0, 20])
def test_words_that_are_not_broadcast_score_the_same(corpus, broadcast_words):
    docs, labels = corpus
    model = toxicity.fit(docs, labels, broadcast_words=broadcast_words)
    assert model.rare.count() > 0 and len(model.models.value.words) <= broadcast_words
    scores, expected = ({r["doc_id"]: r["toxicity"] for r in toxicity.score_documents(docs, m).collect()} for m in (model, toxicity.fit(docs, labels)))
    assert scores == pytest.approx(expected)


def test_models_without_labels(spark, corpus):
    docs, labels = corpus
    none = labels.limit(0)
    model = toxicity.fit(docs, none)
    assert {round(r["toxicity"], 3) for r in toxicity.score_documents(docs.limit(5), model).collect()} == {0.5}
    assert quality.fit_rules(docs, none) == [] and quality.fit_scores(docs.limit(0), labels).score(np.zeros((1, 13)))[0] == 0.5


def test_quality_score_on_held_out_documents(corpus):
    docs, labels = corpus
    model = quality.fit_scores(docs, labels)
    assert all((r["score"] >= 0.3) == bool(r["quality"]) for r in judged(docs, labels, quality.score_column(F.col("text"), model)))


def test_quality_rules_keep_columns_and_reject_poor_documents(spark, corpus):
    docs, labels = corpus
    rules = quality.fit_rules(docs, labels)
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "few words"), (902, "few words")], docs.schema)
    named = docs.unionByName(odd).withColumn("n_words", F.lit("mine")).withColumn("rule", F.lit("mine")).withColumn("counts", F.lit(7))
    result = quality.judge_documents(named, rules)
    assert result.columns == [*named.columns, "quality"] and result.where("n_words != 'mine' or counts != 7").count() == 0
    kept = {r["doc_id"]: r["kept"] for r in result.select("doc_id", "quality.kept").collect()}
    assert kept == {i: i < 900 and i % 5 != 1 for i in [*range(600), 900, 901, 902]}


def test_rules_find_a_conjunction():
    rng = np.random.default_rng(1)
    a, b, noise = rng.random((3, 3000))
    rows, bad = {"a": a, "b": b, "noise": noise}, (a > 0.7) & (b <= 0.4)
    rules = decision_list.learn_rules(rows, bad)
    caught = np.any([np.all([c.holds(rows[c.feature]) for c in r], axis=0) for r in rules], axis=0)
    assert (caught == bad).mean() > 0.98 and {c.feature for c in rules[0]} == {"a", "b"}


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(2)
    rows = rng.random((6000, 4))
    label = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.5)).astype(float)
    model = additive_model.fit(rows[:4000], label[:4000])
    assert (0, 2) in model.pairs and ((model.score(rows[4000:]) >= 0.5) == label[4000:]).mean() > 0.95
