"""Builds small document tables for the corpus operators."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, removed string, hits string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "son", "fa") for b in ("ne", "rud", "vi", "pol")]


@pytest.fixture
def table(spark):
    """A documents table of (doc_id, text) rows in several partitions, with
    further columns whose names the operators use inside."""

    def build(rows):
        full = [(i, text, "en", "web", "x", "y") for i, text in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)

    return build


@pytest.fixture
def prose():
    """Made-up sentences, different for each seed."""

    def write(seed, words=60):
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))

    return write


@pytest.fixture
def odd_rows(prose):
    """Null and empty texts, white space, a very long text, repeated rows and
    ids, and a missing id; all texts are made up for the tests."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, prose(4, 30_000)), (5, prose(5)), (5, prose(5)),
            (6, prose(5)), (7, "one"), (7, prose(7)), (None, prose(5)), (None, None),
            (8, "é\U0001f600 x y\x1cz <|endoftext|> 12 ½"), (9, "x" * 5000)]
