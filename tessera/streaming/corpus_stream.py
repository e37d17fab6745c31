"""Word and bigram rankings of a corpus that grows.

Lines arrive as files in a landing folder.  Each batch keeps the normalised texts
that no earlier one had and adds their terms to the stored counts, so old lines
are never read again.  A load becomes visible, counts and texts at once, when it
is committed; a batch that was committed before a stop is passed over after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import bigrams, normalize_text, tokenize
from tessera.operators.ranking import top_k_per_group
from tessera.plans.connections import commit_load, committed_loads
from tessera.plans.corpus import drop_stop_terms

RANKED = {"word": 200, "bigram": 100}
TEXTS = "key binary, text string"
COUNTS = "kind string, term string, n bigint"


def _paths(target: str, part: str, loads: list[str]) -> list[str]:
    return [f"{target}/{part}/{load}" for load in loads]


def term_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of every word and every pair of adjacent words."""
    tokens = texts.select(tokenize("text").alias("tokens"))
    kinds = [tokens.select(F.lit("word").alias("kind"), F.explode("tokens").alias("term")),
             tokens.select(F.lit("bigram").alias("kind"), F.explode(bigrams("tokens")).alias("term"))]
    return kinds[0].union(kinds[1]).groupBy("kind", "term").agg(F.count("*").alias("n"))


def add_lines(lines: DataFrame, target: str, batch: int) -> None:
    """Add the texts of ``lines`` that ``target`` doesn't have yet, as ``batch``."""
    spark = lines.sparkSession
    loads = committed_loads(spark, target)
    if loads and int(loads[-1].split("-")[0]) >= batch:
        return
    load = f"{batch:012d}-{uuid.uuid4().hex}"
    texts = (lines.select(normalize_text("line").alias("text")).where("text != ''").distinct()
             .select(F.unhex(F.md5("text")).alias("key"), "text"))
    counts = spark.createDataFrame([], COUNTS)
    if loads:
        known = spark.read.schema(TEXTS).parquet(*_paths(target, "texts", loads)).select("key")
        texts = texts.join(known, "key", "left_anti")
        counts = spark.read.schema(COUNTS).parquet(*_paths(target, "counts", loads[-1:]))
    texts.write.parquet(f"{target}/texts/{load}")
    added = term_counts(spark.read.schema(TEXTS).parquet(f"{target}/texts/{load}"))
    (counts.union(added).groupBy("kind", "term").agg(F.sum("n").alias("n"))
     .write.parquet(f"{target}/counts/{load}"))
    commit_load(spark, target, load)


def start_ranking(spark: SparkSession, landing: str, target: str, available_now: bool = True,
                  files_per_batch: int = 1000) -> StreamingQuery:
    """Start or resume the counts of ``target`` over Parquet files of lines (a
    column ``line``) in ``landing``.  The stream's position is kept in ``target`` too,
    so that both always belong together."""
    lines = (spark.readStream.schema("line string").option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing))
    writer = (lines.writeStream.option("checkpointLocation", f"{target}/position")
              .foreachBatch(lambda batch, number: add_lines(batch, target, number)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def rankings(spark: SparkSession, target: str, stop_terms: DataFrame) -> DataFrame:
    """The most frequent terms of each kind over all lines so far (count
    descending, then term), without ``stop_terms`` (``kind`` and ``term``)."""
    last = committed_loads(spark, target)[-1:]
    counts = (spark.read.schema(COUNTS).parquet(*_paths(target, "counts", last)) if last
              else spark.createDataFrame([], COUNTS))
    kept = [drop_stop_terms(counts.where(F.col("kind") == kind), "term", stop_terms.where(F.col("kind") == kind))
            for kind in RANKED]
    ranked = [top_k_per_group(terms, ["kind"], k, [F.col("n").desc(), F.col("term")])
              for terms, k in zip(kept, RANKED.values())]
    return ranked[0].unionByName(ranked[1]).select("kind", "rank", "term", "n")
