"""Record queries give the same result over the typed table written once by
the incremental loader as over freshly parsed raw lines."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import connections
from tests.conftest import rows_of

QUERIES = sorted(n[:-3] for n in dir(connections)
                 if n.endswith("_of") and n != "sensor_of" and hasattr(connections, n[:-3]))


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="typed-"), "records")
    connections.load_connection_logs(spark, data_dir, target)
    table = connections.loaded_records(spark, target, with_line=True).where(F.col("source") == "train")
    return data_dir, table


@pytest.mark.parametrize("name", QUERIES)
def test_query_over_typed_table(spark, loaded, name):
    data_dir, table = loaded
    direct = getattr(connections, name)(spark, data_dir)
    over_table = getattr(connections, name + "_of")(table)
    assert_alike(over_table, direct)


def assert_alike(found, wanted):
    """Equal rows; doubles may differ in the last digits, as their sums depend on
    the order of the rows."""
    found, wanted = rows_of(found), rows_of(wanted)
    assert len(found) == len(wanted)
    for row, other in zip(found, wanted):
        for a, b in zip(row, other, strict=True):
            assert a == b or isinstance(a, float) and math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-6), (row, other)


LINE = ",".join(["5", "tcp", "http", "SF", "1", "2", *["0"] * 35, "normal."])


def _land(spark, folder, name, rows):
    """Write capture lines, made up for the test, as one more input file."""
    lines = spark.createDataFrame([(f, n, None, line) for f, n, line in rows],
                                  "file string, line_no int, arrived timestamp_ntz, line string")
    lines.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_new_files_reach_the_typed_table(spark, tmp_path):
    _land(spark, tmp_path, "netlog_train", [("a", 1, LINE), ("a", 1, LINE), ("a", 2, "broken")])
    assert connections.label_counts(spark, str(tmp_path)).collect() == [("normal.", 1)]
    before = connections.typed_log(spark, str(tmp_path), "train")
    _land(spark, tmp_path, "netlog_train", [("b", 1, LINE.replace("normal", "smurf")), ("a", 1, LINE)])
    assert sorted(connections.label_counts(spark, str(tmp_path)).collect()) == [("normal.", 1), ("smurf.", 1)]
    assert connections.typed_log(spark, str(tmp_path), "train") == before


def test_changed_input_is_loaded_anew(spark, tmp_path):
    _land(spark, tmp_path, "netlog_train", [("a", 1, LINE)])
    assert connections.label_counts(spark, str(tmp_path)).count() == 1
    (spark.createDataFrame([("a", 1, None, "broken")], "file string, line_no int, arrived timestamp_ntz, line string")
     .write.mode("overwrite").parquet(f"{tmp_path}/netlog_train.parquet"))
    assert connections.label_counts(spark, str(tmp_path)).count() == 0


def test_queries_over_the_typed_table_parse_no_lines(spark, loaded):
    plan = connections.label_counts(spark, loaded[0])._jdf.queryExecution().executedPlan().toString()
    assert "split(" not in plan and "RLIKE" not in plan and "line" not in plan.split("ReadSchema")[1]


def test_view_holds_all_records(spark, loaded):
    connections.tcp_long_no_reply(spark, loaded[0])
    everything = spark.sql("SELECT count(*) FROM connection_records").first()[0]
    assert everything == loaded[1].count()


CLAIM_QUERIES = {"claim_category_dictionary": ("train",), "claim_column_stats": ("train",),
                 "claims_loss_by_category": ("train",), "split_claims": ("train",),
                 "encode_claim_categories": ("train", "score"),
                 "claims_unseen_categories": ("train", "score")}


@pytest.mark.parametrize("name", sorted(CLAIM_QUERIES))
def test_claim_query_over_written_claims(spark, data_root, name):
    from tessera.plans import claims

    data_dir = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="claims-")
    tables = {}
    for source in CLAIM_QUERIES[name]:
        claims.claims(spark, data_dir, source).write.parquet(os.path.join(folder, source))
        tables[source] = spark.read.parquet(os.path.join(folder, source))
    direct = getattr(claims, name)(spark, data_dir)
    over_tables = getattr(claims, name + "_of")(*[tables[s] for s in CLAIM_QUERIES[name]])
    assert_alike(over_tables, direct)
