"""Queries without an exact SQL statement: model quality against trivial
predictors, approximate aggregates against exact counts, sample and split
sizes against their allowed error, and shape checks of feature blocks."""

from __future__ import annotations

import math
from functools import partial

import pytest
from pyspark.sql import functions as F

from tessera.plans import claims, connections, integers, messages


def _majority(df, label="label"):
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    return max(counts) / sum(counts)


def test_forest_selection(spark, sf_dir):
    rows = claims.claims_forest_selection(spark, sf_dir, trees=(2, 4), depths=(2, 5)).collect()
    assert [(r.trees, r.depth) for r in rows] == [(2, 2), (2, 5), (4, 2), (4, 5)]
    assert [r.holdout_mse for r in rows if r.chosen] == [min(r.holdout_mse for r in rows)]


def test_claims_loss_regression(spark, sf_dir):
    result = claims.run_claims_loss_regression(spark, sf_dir)
    assert result["holdout_mse"] < result["mean_predictor_mse"]
    scores = result["scores"]
    assert scores.count() == claims.claims(spark, sf_dir, "score").count()
    assert scores.where(F.col("loss").isNull() | F.isnan("loss")).count() == 0


def test_duration_quantiles_rank_error(spark, sf_dir):
    recs = connections.records(spark, sf_dir).select("label", "duration").collect()
    by_label = {}
    for r in recs:
        by_label.setdefault(r["label"], []).append(r["duration"])
    for r in connections.approx_duration_quantiles(spark, sf_dir).collect():
        values = by_label[r["label"]]
        n = len(values)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")):
            v = r[name]
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_integer_laws(spark, sf_dir):
    shards = integers.integer_max_by_shard(spark, sf_dir).collect()
    report = integers.integer_report(spark, sf_dir).first()
    assert sum(r["n"] for r in shards) == report["n_values"]
    assert max(r["max_value"] for r in shards) == report["max_value"]
    ranked = integers.integer_frequency_ranked(spark, sf_dir).where("rank <= 10").orderBy("rank").collect()
    top = integers.top_integers(spark, sf_dir).orderBy("rank").collect()
    assert [(r["value"], r["n"]) for r in ranked] == [(r["value"], r["n"]) for r in top]


def test_message_classifier_beats_majority(spark, sf_dir):
    predictions = messages.classify_messages(spark, sf_dir).persist()
    testing = predictions.where("split = 'testing'")
    assert testing.where("predicted = category").count() > _majority(testing, "category") * testing.count()
    assert predictions.select(F.element_at(F.split("path", "/"), -1).alias("id"), "split").distinct().groupBy(
        "id").count().where("count > 1").isEmpty()


def test_large_dictionaries_give_the_same_codes(spark, small_dir, monkeypatch):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    monkeypatch.setattr(claims, "encode_in_blocks", partial(claims.encode_in_blocks, rows=30))
    train, score = (claims.claims(spark, small_dir, source) for source in ("train", "score"))
    dictionary = claims.category_dictionary(train).persist()
    want = claims.encode_wide(score, dictionary)
    spark.conf.set(limit, "-1")
    try:
        got = claims.encode_wide(score, dictionary, most_values=0)
        assert got.columns == want.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    finally:
        spark.conf.set(limit, before)
