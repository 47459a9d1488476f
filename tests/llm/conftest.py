"""Small documents for the training-data operators. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "river stone quiet lantern meadow copper window harvest silver garden bridge morning thread candle orchard".split()


def prose(n: int, seed: int = 0) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(("", "s", "ly", "er")) for _ in range(n))


@pytest.fixture
def make_docs(spark):
    def make(texts, first_id=0):
        rows = [(first_id + i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)
    return make


@pytest.fixture(scope="session")
def tokenizer_file():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
