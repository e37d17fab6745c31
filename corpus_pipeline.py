"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns a
DataFrame; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.byte_bpe import read_definition
from tessera.llm.decontamination import drop_contaminated
from tessera.llm.line_dedup import deduplicate_lines
from tessera.llm.packing import pack_documents
from tessera.llm.quality import keep_good
from tessera.llm.simhash_dedup import keep_one_per_group
from tessera.llm.tables import written
from tessera.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def reject_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that look like those labelled good."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that earlier documents have; every document stays."""
    return deduplicate_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return pack_documents(docs, read_definition())


STAGES: list[tuple[str, Stage]] = [
    ("quality", reject_bad),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages; each result is written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
