"""The streaming job on a landing folder filled by the test: results equal the
batch results after files out of order, a second delivery, and a stop in the
middle of a batch.  The log lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tessera.plans import connections
from tessera.streaming import connections_stream as stream

RATES = ",".join(["0"] * 35)


def _files(spark):
    base = dt.datetime(2026, 3, 1, 10)
    groups = []
    for g in range(4):
        rows = []
        for f in range(2):
            hour = base + dt.timedelta(hours=9 * g)
            name = f"train/{hour:%Y-%m-%d/%H}/s0{f}-p000-0000{g}.log.gz"
            # the last group of the second sensor arrives five hours late
            arrived = hour + dt.timedelta(hours=5 if (g == 3 and f == 1) else 0, minutes=20)
            for i in range(1, 6):
                label = "normal." if i % 2 else "smurf."
                line = f"{i},tcp,http,SF,10,20,{RATES},{label}" if i != 5 else "#restart"
                rows.append((name, i, arrived, line))
        groups.append(spark.createDataFrame(rows, stream.LINE_SCHEMA))
    return groups


def _batch_records(groups):
    lines = groups[0]
    for g in groups[1:]:
        lines = lines.unionByName(g)
    return connections.parse_lines(connections.distinct_lines(lines)).where("valid")


def test_no_line_is_lost_or_counted_twice(spark, monkeypatch):
    groups = _files(spark)
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, target = os.path.join(work, "landing"), os.path.join(work, "out")

    def run():
        stream.start_ingest(spark, landing, target, f"{work}/offsets", files_per_batch=3).awaitTermination()

    # The newest files land first, the others 9 to 27 hours behind them.
    groups[3].write.mode("append").parquet(landing)
    run()
    for g in (groups[1], groups[0], groups[3], groups[2], groups[1]):
        g.write.mode("append").parquet(landing)
    write_counts = stream._write_counts

    def stop_between_writes(lines, target, batch_id):
        if batch_id > 1:
            raise RuntimeError("stopped")
        write_counts(lines, target, batch_id)

    monkeypatch.setattr(stream, "_write_counts", stop_between_writes)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.undo()
    run()

    expected = _batch_records(groups)
    got = stream.ingested_records(spark, target)
    assert got.count() == expected.count() == 32
    assert got.exceptAll(expected.select(*stream.STREAM_COLUMNS)).count() == 0
    assert stream.ingested_quarantine(spark, target).count() == 8
    counts = {r["label"]: r["n"] for r in stream.label_counts(spark, target).collect()}
    assert counts == {r["label"]: r["count"] for r in expected.groupBy("label").count().collect()}
    assert stream.hourly_label_counts(spark, target).agg(F.sum("n")).first()[0] == 7 * 4
    late = stream.late_records(spark, target)
    assert late.count() == 4 and late.select("file").distinct().count() == 1
