"""Tasks hold a bounded number of rows, however well these compress."""

from __future__ import annotations

from tessera.plans import connections
from tessera.session import in_bounded_tasks


def test_rows_are_dealt_out_when_there_are_many(spark):
    rows = spark.range(3_000)
    dealt = in_bounded_tasks(rows, ["id"], 100)
    assert dealt.rdd.getNumPartitions() == 30
    assert max(dealt.rdd.glom().map(len).collect()) < 200
    assert in_bounded_tasks(rows, ["id"], 1_000).rdd.getNumPartitions() == rows.rdd.getNumPartitions()


def test_load_shares_out_a_long_log(spark, small_dir, tmp_path, monkeypatch):
    whole = connections.records(spark, small_dir)
    monkeypatch.setattr(connections, "LOAD_TASK_LINES", 100)
    connections.load_connection_logs(spark, small_dir, str(tmp_path / "log"), ("train",))
    loaded = connections.loaded_records(spark, str(tmp_path / "log"))
    assert loaded.exceptAll(whole).isEmpty() and whole.exceptAll(loaded).isEmpty()
