"""Operator and function behaviour on small rows built by the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.numbers import extract_integers
from tessera.functions.text import (bigrams, normalize_text, parent_folder, tokenize, top_terms_of_runs,
                                    with_term_runs)
from tessera.operators.features import fit_category_codes
from tessera.operators.ranking import rank_rows, running_sums, top_k, top_k_per_group
from tessera.operators.sets import subtract_rows
from tessera.operators.stats import column_stats


def test_normalize_and_tokenize(spark):
    df = spark.createDataFrame([("Red, fox!",), ("Don't café 42",), ("123 !!",), ("",)], "line string")
    out = df.select(normalize_text("line").alias("t")).select("t", tokenize("t").alias("tok")).collect()
    assert out[0]["t"] == "red  fox"
    assert out[0]["tok"] == ["red", "fox"]
    assert out[1]["tok"] == ["don", "t", "caf"]
    assert out[2]["tok"] == []
    assert out[3]["tok"] == []


def test_bigrams_of_short_and_long_arrays(spark):
    df = spark.createDataFrame([([],), (["a"],), (["a", "b", "c"],)], "t array<string>")
    got = [r[0] for r in df.select(bigrams("t")).collect()]
    assert got == [[], [], ["a b", "b c"]]


def test_top_terms_ties_by_first_position(spark):
    df = spark.createDataFrame([(["c", "b", "a", "b", "a"],), (["x"],)], "t array<string>")
    runs = with_term_runs(df, "t")
    got = [r[0] for r in runs.select(top_terms_of_runs("runs", 2)).collect()]
    assert got == [["b", "a"], ["x"]]


def test_term_runs_match_brute_force(spark):
    rng = random.Random(3)
    rows = [([rng.choice("abcdef") for _ in range(rng.randint(1, 30))],) for _ in range(200)]
    df = spark.createDataFrame(rows, "t array<string>")
    got = with_term_runs(df, "t").select("t", "runs").collect()
    for r in got:
        expect = {}
        for i, tok in enumerate(r["t"], start=1):
            n, first = expect.get(tok, (0, i))
            expect[tok] = (n + 1, first)
        assert {x["term"]: (-x["neg_n"], x["first"]) for x in r["runs"]} == expect


def test_parent_folder(spark):
    df = spark.createDataFrame([("file:/corpus/space/001",), ("001",)], "p string")
    assert [r[0] for r in df.select(parent_folder("p")).collect()] == ["space", None]


def test_extract_integers(spark):
    lines = spark.createDataFrame([("f", 1, "12#7,abc;-5@3.14"), ("f", 2, "007'12, 9;;+4"),
                                   ("f", 3, ""), ("f", 4, "99999999999999999999999#½#１２#1")],
                                  "file string, line_no int, line string")
    got = [(r["line_no"], r["pos"], r["value"]) for r in
           extract_integers(lines).orderBy("line_no", "pos").collect()]
    assert got == [(1, 0, 12), (1, 1, 7), (1, 4, 5), (1, 5, 3), (1, 6, 14),
                   (2, 0, 7), (2, 1, 12), (4, 3, 1)]


def test_subtract_rows_keeps_repeats_of_the_rest(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,), (None,)], "x int")
    right = spark.createDataFrame([(2,), (None,)], "x int")
    assert sorted(r[0] for r in subtract_rows(left, right).collect()) == [1, 1, 3]


def test_subtract_rows_by_some_columns_and_a_full_bitmap(spark):
    """With eight bits nearly every row looks present and is compared."""
    left = spark.range(-50, 50).selectExpr("id", "id % 7 as x", "if(id % 9 = 0, null, string(id)) as t")
    right = spark.range(0, 80).selectExpr("if(id % 9 = 0, null, string(id)) as t", "id % 3 as x")
    want = {i for i in range(-50, 0) if i % 9}
    for bits in (1 << 27, 8):
        got = subtract_rows(left, right, ["t"], bits)
        assert got.columns == left.columns and {r["id"] for r in got.collect()} == want
    assert subtract_rows(left, right.where("x > 5"), ["t"]).count() == 100


def test_column_stats_sample_variance(spark):
    df = spark.createDataFrame([("normal.", 0), ("normal.", 10), ("normal.", 20), ("guess.", 2000)],
                               "label string, duration bigint")
    stats = {r["label"]: r for r in column_stats(df, ["duration"], ["label"]).collect()}
    normal = stats["normal."]
    assert (normal["mean"], normal["variance"], normal["min"], normal["max"]) == (10.0, 100.0, 0.0, 20.0)
    assert (normal["n"], normal["nonzero"], normal["nulls"]) == (3, 2, 0)
    assert stats["guess."]["variance"] == 0.0 and stats["guess."]["n"] == 1


def test_rank_rows_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 9), v, rng.randint(1, 5)) for v in rng.sample(range(100000), 3000)]
    df = spark.createDataFrame(rows, "g int, v int, n int").repartition(7)
    ranked = rank_rows(df, [F.col("n").desc(), F.col("v").asc()], "r").collect()
    expect = {v: i + 1 for i, (_, v, _) in enumerate(sorted(rows, key=lambda t: (-t[2], t[1])))}
    assert all(r["r"] == expect[r["v"]] for r in ranked) and len(ranked) == len(rows)
    grouped = rank_rows(df, [F.col("v").desc()], "r", group=["g"]).collect()
    for g in range(10):
        vs = sorted((t[1] for t in rows if t[0] == g), reverse=True)
        got = {r["v"]: r["r"] for r in grouped if r["g"] == g}
        assert got == {v: i + 1 for i, v in enumerate(vs)}


def test_top_k_and_per_group(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 5), ("d", 1)], "w string, n int")
    got = [(r["rank"], r["w"]) for r in top_k(df, 3, [F.col("n").desc(), F.col("w").asc()]).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]
    grouped = spark.createDataFrame([("x", "a", 2), ("x", "b", 2), ("x", "c", 1), ("y", "z", 9)],
                                    "g string, w string, n int")
    per = top_k_per_group(grouped, ["g"], 2, [F.col("n").desc(), F.col("w").asc()]).collect()
    assert sorted((r["g"], r["rank"], r["w"]) for r in per) == [("x", 1, "a"), ("x", 2, "b"), ("y", 1, "z")]


def test_category_codes_with_unseen_value(spark):
    train = spark.createDataFrame([("tcp",), ("udp",), ("icmp",), ("tcp",)], "protocol_type string")
    test = spark.createDataFrame([("icmp",), ("tcp",), ("udp",), ("sctp",)], "protocol_type string")
    model = fit_category_codes(train, ["protocol_type"])
    got = {r[0]: r[1] for r in model.transform(test).collect()}
    assert got == {"icmp": 0.0, "tcp": 1.0, "udp": 2.0, "sctp": 3.0}


@pytest.mark.parametrize("ranges", [1, 7])
def test_running_sums_over_any_number_of_ranges(spark, ranges):
    rows = [("big", i, i % 5, 1) for i in range(200)] + [("small", 3, 4, 1)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "name string, at int, x int, one int")
        got = running_sums(df, "name", "at", {"total": "x", "rows": "one"}).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert sorted((r["name"], r["at"], r["total"], r["rows"]) for r in got) == sorted(
        (n, at, sum(x for m, a, x, _ in rows if m == n and a <= at), sum(m == n and a <= at for m, a, *_ in rows))
        for n, at, *_ in rows)
