"""Rankings of a growing corpus against a count over all lines."""

from collections import Counter

import pytest

from tessera.streaming import corpus_stream

# Made-up deliveries; texts repeat within and across them.
DELIVERIES = [["The cat sat", "the CAT, sat", "", "a cat"], ["a cat!", "1 2 3", "The dog sat on a cat"],
              ["the cat sat"], ["dog dog dog"]]
STOPS = [("the", "word"), ("cat sat", "bigram")]


def _recount(lines):
    texts = {"".join(c if "a" <= c <= "z" else " " for c in line.lower()).strip() for line in lines}
    counts = Counter()
    for tokens in map(str.split, texts):
        counts.update(("word", t) for t in tokens)
        counts.update(("bigram", " ".join(p)) for p in zip(tokens, tokens[1:]))
    for term, kind in STOPS:
        del counts[kind, term]
    ranked = sorted(counts.items(), key=lambda c: (c[0][0], -c[1], c[0][1]))
    place = Counter()
    for (kind, term), n in ranked:
        place[kind] += 1
        yield kind, place[kind], term, n


@pytest.fixture
def stops(spark):
    return spark.createDataFrame(STOPS, "term string, kind string")


def test_every_batch_equals_a_recount(spark, stops, tmp_path):
    target, seen = f"{tmp_path}/target", []
    assert corpus_stream.rankings(spark, target, stops).collect() == []
    for delivery in DELIVERIES:
        seen += delivery
        rows = spark.createDataFrame([(line,) for line in delivery], "line string")
        rows.write.mode("append").parquet(f"{tmp_path}/landing")
        corpus_stream.start_ranking(spark, f"{tmp_path}/landing", target, files_per_batch=1).awaitTermination()
        got = [tuple(r) for r in corpus_stream.rankings(spark, target, stops).collect()]
        assert sorted(got) == sorted(_recount(seen))


def test_a_repeated_batch_changes_nothing(spark, stops, tmp_path):
    lines = spark.createDataFrame([("one two",), ("two",)], "line string")
    for batch in (0, 0, 1):
        corpus_stream.add_lines(lines, str(tmp_path), batch)
    got = {(r.term, r.n) for r in corpus_stream.rankings(spark, str(tmp_path), stops).collect()}
    assert got == {("one", 1), ("two", 2), ("one two", 1)}
