"""Integers embedded in delimited text lines (``digit_lines``).

Fragments and the integer rule are defined in ``tessera.functions.numbers``.
Shards spread integer occurrences over ten groups by a hash of the
occurrence's position (file, line, fragment), so the assignment does not
depend on how the data is laid out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform, uniform_sql
from tessera.functions.numbers import extract_integers as integer_rows
from tessera.operators.ranking import rank_rows, top_k
from tessera.sources.tables import read_table

SHARDS = 10
SHARD_SEED = 11


def integers(spark: SparkSession, data_dir: str) -> DataFrame:
    return integer_rows(read_table(spark, data_dir, "digit_lines"), "line", ("file", "line_no"))


def extract_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per integer fragment: file, line_no, pos and value."""
    return integers(spark, data_dir)


def integer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return integers(spark, data_dir).groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def integer_max_by_shard(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Occurrences spread over shards 1..``shards``; count and maximum of each
    non-empty shard."""
    ints = integers(spark, data_dir)
    shard = (F.floor(uniform(SHARD_SEED, "file", "line_no", "pos") * shards) + 1).cast("int")
    return ints.groupBy(shard.alias("shard")).agg(F.count(F.lit(1)).alias("n"),
                                                  F.max("value").alias("max_value"))


def top_integers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent integers (count descending, then value)."""
    ranked = top_k(integer_counts(spark, data_dir), k, [F.col("n").desc(), F.col("value").asc()], "rank")
    return ranked.select("rank", "value", "n")


def integer_frequency_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct integer with its count and its rank by count
    descending, then value; the first ten ranks equal ``top_integers``."""
    ranked = rank_rows(integer_counts(spark, data_dir), [F.col("n").desc(), F.col("value").asc()], "rank")
    return ranked.select("value", "n", "rank")


def integer_counts_by_shard(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Every distinct integer with its count, its shard ``value mod 10`` and
    its position in the shard sorted by value descending."""
    counts = integer_counts(spark, data_dir).withColumn("shard", F.pmod("value", F.lit(shards)).cast("int"))
    ranked = rank_rows(counts, [F.col("value").desc()], "shard_rank", group=["shard"])
    return ranked.select("value", "n", "shard", "shard_rank")


def integer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, maximum, exact mean and number of distinct values over all
    integer occurrences.  The sum is taken as a decimal, so it cannot
    overflow; shard maxima and the top ten are the side outputs
    ``integer_max_by_shard`` and ``top_integers``."""
    ints = integers(spark, data_dir)
    total = F.sum(F.col("value").cast("decimal(38,0)"))
    return ints.agg(F.count(F.lit(1)).alias("n_values"), F.max("value").alias("max_value"),
                    (total.cast("double") / F.count(F.lit(1))).alias("mean_value"),
                    F.count_distinct("value").alias("distinct_values"))


def run_integer_report(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The whole report: summary row, per-shard maxima and the top ten."""
    return {"summary": integer_report(spark, data_dir),
            "shard_maxima": integer_max_by_shard(spark, data_dir),
            "top_ten": top_integers(spark, data_dir)}


# ------------------------------------------------- reference queries

INTEGERS_SQL = """
SELECT file, line_no, CAST(pos - 1 AS INTEGER) AS pos, TRY_CAST(frag AS BIGINT) AS value
FROM (SELECT file, line_no, unnest(frags) AS frag, unnest(range(1, len(frags) + 1)) AS pos
      FROM (SELECT file, line_no, regexp_split_to_array(line, '[#,\\-.;@'']') AS frags FROM digit_lines))
WHERE regexp_full_match(frag, '[0-9]+') AND TRY_CAST(frag AS BIGINT) IS NOT NULL
"""

EXTRACT_INTEGERS_SQL = INTEGERS_SQL

INTEGER_MAX_BY_SHARD_SQL = f"""
SELECT CAST(floor({uniform_sql(SHARD_SEED, 'file', 'line_no', 'pos')} * 10) + 1 AS INTEGER) AS shard,
       count(*) AS n, max(value) AS max_value
FROM ({INTEGERS_SQL}) GROUP BY 1
"""

TOP_INTEGERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, value) AS INTEGER) AS rank, value, count(*) AS n
FROM ({INTEGERS_SQL}) GROUP BY value ORDER BY n DESC, value LIMIT 10
"""

INTEGER_FREQUENCY_RANKED_SQL = f"""
SELECT value, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, value) AS rank
FROM ({INTEGERS_SQL}) GROUP BY value
"""

INTEGER_COUNTS_BY_SHARD_SQL = f"""
SELECT value, count(*) AS n, CAST(value % 10 AS INTEGER) AS shard,
       row_number() OVER (PARTITION BY value % 10 ORDER BY value DESC) AS shard_rank
FROM ({INTEGERS_SQL}) GROUP BY value
"""

INTEGER_REPORT_SQL = f"""
SELECT count(*) AS n_values, max(value) AS max_value,
       CAST(sum(CAST(value AS HUGEINT)) AS DOUBLE) / count(*) AS mean_value,
       count(DISTINCT value) AS distinct_values
FROM ({INTEGERS_SQL})
"""
