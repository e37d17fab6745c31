"""Record rules for connection-log and claim lines, on lines built here.
All lines below are made up for the tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tessera.plans import claims as claim_plan
from tessera.plans import connections

RATES = ",".join(["0"] * 16 + ["3", "1", "0.25"] + ["0"] * 16)


def _line(duration="0", protocol="tcp", service="http", flag="SF", src="200", dst="500", label="normal."):
    return ",".join([duration, protocol, service, flag, src, dst, RATES, label])


def test_connection_line_rules(spark):
    lines = [
        _line(), _line(protocol="TCP", label="smurf."), _line(duration="?"), _line(duration="-1"),
        _line(duration="1e3"), _line(duration=""), _line(label="normal"), _line(label="."),
        "#sensor restart", "", _line() + ",extra", _line(src="99999999999999999999"), _line(service=""),
        _line(dst="9223372036854775807"), _line(dst="9223372036854775808"), _line(duration="0009223372036854775807"),
    ]
    rows = [("train/2026-03-01/16/s01.log.gz", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file string, line_no int, line string").withColumn(
        "arrived", F.lit(None).cast("timestamp_ntz"))
    parsed = {r["line_no"]: r for r in connections.parse_lines(df).collect()}
    assert parsed[1]["valid"] and parsed[2]["valid"] and parsed[2]["protocol_type"] == "TCP"
    assert parsed[1]["f22"] == 3.0 and parsed[1]["f24"] == 0.25
    assert [parsed[i]["reason"] for i in range(3, 9)] == ["bad_value"] * 6
    assert [parsed[i]["reason"] for i in (9, 10, 11)] == ["field_count"] * 3
    assert parsed[12]["reason"] == "bad_value" and parsed[13]["reason"] == "bad_value"
    assert parsed[14]["valid"] and parsed[14]["dst_bytes"] == 9223372036854775807
    assert parsed[15]["reason"] == "bad_value"
    assert parsed[16]["valid"] and parsed[16]["duration"] == 9223372036854775807


def test_claim_line_rules(spark):
    header = claim_plan.header_of("train")
    cats = ",".join(["A"] * 116)
    conts = ",".join(["0.5"] * 14)
    good = f"7,{cats},{conts},10.00"
    rows = [("claims/train/a.csv", 1, header), ("claims/train/a.csv", 2, good),
            ("claims/train/a.csv", 3, good.replace(",0.5,", ",,", 1)),
            ("claims/train/a.csv", 4, good.replace(",0.5,", ",NA,", 1)),
            ("claims/train/a.csv", 5, good.replace(",0.5,", ",1,5,", 1)),
            ("claims/train/a.csv", 6, "8,A,B")]
    df = spark.createDataFrame(rows, "file string, line_no int, line string")
    parsed = {r["line_no"]: r for r in claim_plan.parse_claim_lines(df, "train").collect()}
    assert parsed[1]["is_header"]
    assert parsed[2]["reason"] is None and parsed[2]["loss"] == 10.0
    assert parsed[3]["reason"] is None and parsed[3]["cont1"] is None
    assert parsed[4]["reason"] == "bad_value"
    assert parsed[5]["reason"] == "field_count" and parsed[6]["reason"] == "field_count"


def test_incremental_load_skips_loaded_files(spark, small_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="tessera-load-"), "records")
    connections.load_connection_logs(spark, small_dir, target)
    first = connections.loaded_records(spark, target).count()
    # A stopped run leaves an uncommitted folder; readers must not see it.
    spark.range(3).write.parquet(f"{target}/loads/load_id=stopped/status=record")
    connections.load_connection_logs(spark, small_dir, target)
    assert connections.loaded_records(spark, target).count() == first
    expected = connections.records(spark, small_dir, ("train", "test")).count()
    assert first == expected
    quarantined = connections.loaded_quarantine(spark, target).count()
    lines = connections.distinct_lines(connections.log_lines(spark, small_dir, ("train", "test"))).count()
    assert first + quarantined == lines


def test_wide_and_long_encoding_agree(spark, small_dir):
    train = claim_plan.claims(spark, small_dir, "train")
    score = claim_plan.claims(spark, small_dir, "score")
    # Half of the dictionary, so that some values aren't in it.
    dictionary = claim_plan.category_dictionary(train)
    dictionary = dictionary.where(F.col("code") < dictionary.count() // 2)
    wide = claim_plan.encode_wide(score, dictionary)
    assert not any(wide.schema[c + "_code"].metadata for c in claim_plan.CATEGORY_COLUMNS)
    got = {(r["id"], c, r[c + "_code"]) for r in wide.collect() for c in claim_plan.CATEGORY_COLUMNS}
    long = claim_plan.encode_long(claim_plan.category_values(score, ["id"]), dictionary)
    assert got == {(r["id"], r["column_name"], r["code"]) for r in long.collect()}


def test_claims_of_both_tables(spark, small_dir):
    both = claim_plan.ingest_claims(spark, small_dir)
    assert both.groupBy("source", "id").count().where("count > 1").isEmpty()
    assert both.where("(source = 'score') != (loss is null)").isEmpty()
    for source in ("train", "score"):
        assert both.where(F.col("source") == source).count() \
            == claim_plan.claims(spark, small_dir, source).count() > 0


def test_decimals_are_read_together(spark, capsys):
    """A cast for each of the 35 made loading slow; odd text beside them changes nothing."""
    decimals = ["1.", ".5", "007", "0.10", "123456789012345678901"] + ["3"] * 30
    line = ",".join(["5", 'a"b', "c\nd\\", " e ", "6", "7", *decimals, 'x"y.'])
    short = ",".join(["5", "tcp", "http", "SF", "6", "7", *decimals[:-1], "normal."])
    parsed = connections.parse_lines(spark.createDataFrame([(1, line), (2, short)], "line_no int, line string"))
    record, other = parsed.orderBy("line_no").collect()
    assert record["valid"] and [record[name] for name in connections.RATE_FIELDS] == [float(d) for d in decimals]
    assert [record[name] for name in ("protocol_type", "service", "flag", "label")] == ['a"b', "c\nd\\", " e ", 'x"y.']
    assert other["reason"] == "field_count" and other["f06"] is None
    parsed.explain()
    assert "as double" not in capsys.readouterr().out
