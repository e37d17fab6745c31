"""Results on small tables built here, where the given tables show no fault."""

import pytest

from tessera.plans import claims, connections, integers


def corpus_table(spark, folder, lines):
    rows = [(path, n, line) for n, (path, line) in enumerate(lines, 1)]
    spark.createDataFrame(rows, "path string, line_no int, line string").write.parquet(
        f"{folder}/corpus_lines.parquet")
    return str(folder)


def test_mean_of_integers_has_full_precision(spark, tmp_path):
    spark.createDataFrame([("a", 1, "1,1,2")], "file string, line_no int, line string").write.parquet(
        f"{tmp_path}/digit_lines.parquet")
    assert integers.integer_report(spark, str(tmp_path)).first()["mean_value"] == 4 / 3


def test_shares_without_test_records(spark, tmp_path):
    line = "0,tcp,http,SF,1,2," + "0," * 35 + "normal."
    schema = "file string, line_no int, arrived timestamp_ntz, line string"
    spark.createDataFrame([("f", 1, None, line)] * 2, schema).write.parquet(f"{tmp_path}/netlog_train.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/netlog_test.parquet")
    got = connections.train_test_label_shift(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [("normal.", 1, 0, 1.0, None)]


def test_holdout_error_of_the_loss_forest(spark, sf_dir):
    row = claims.claims_loss_holdout_report(spark, sf_dir).first()
    total = claims.claims(spark, sf_dir).count()
    assert row.train_n + row.holdout_n == total
    assert abs(row.train_n - 0.7 * total) <= 4 * (0.21 * total) ** 0.5
    assert row.forest_mse < row.mean_mse
