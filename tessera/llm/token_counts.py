"""Token counts per document without tokenising most of the text.

Texts are cut into pre-tokens where they lie.  A broadcast table holds the
token count of frequent pre-tokens; rarer ones are encoded once per worker
and kept in its cache.  Nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import PRE_TOKEN, encoder, read_definition
from tessera.sources.tables import read_table

# Pre-tokens in the broadcast table, and the documents it is drawn from.  Both
# change the speed only: whatever is missing is encoded by the workers.
FREQUENT_PRE_TOKENS = 50_000
SAMPLED_DOCUMENTS = 1_000

# Lengths a worker keeps before it starts its cache anew.
CACHED_PRE_TOKENS = 400_000

# Sampled texts are read up to this many characters.
SAMPLED_CHARACTERS = 20_000

_find_pre_tokens = regex.compile(PRE_TOKEN).findall
_worker_caches: dict[str, _CachedLengths] = {}


class _CachedLengths(dict):
    """Token count per pre-token, encoded at first use."""

    def __init__(self, definition: str):
        self._encode = encoder(definition).encode_ordinary

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= CACHED_PRE_TOKENS:
            self.clear()
        length = self[pre_token] = len(self._encode(pre_token))
        return length


class _Lengths(dict):
    """The frequent pre-tokens, backed by the worker's cache."""

    def __init__(self, frequent: dict[str, int], definition: str):
        super().__init__(frequent)
        if definition not in _worker_caches:
            _worker_caches[definition] = _CachedLengths(definition)
        self._rest = _worker_caches[definition]

    def __missing__(self, pre_token: str) -> int:
        return self._rest[pre_token]


def frequent_lengths(texts: DataFrame, definition: str, size: int = FREQUENT_PRE_TOKENS,
                     documents: int = SAMPLED_DOCUMENTS) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens in a few documents; only
    the partitions that hold these are read."""
    start = F.substring("text", 1, SAMPLED_CHARACTERS).alias("text")
    seen = Counter()
    for row in texts.where("text is not null").select(start).take(documents):
        seen.update(_find_pre_tokens(row.text))
    encode = encoder(definition).encode_ordinary
    return {pre_token: len(encode(pre_token)) for pre_token, _ in seen.most_common(size)}


def count_tokens(documents: DataFrame, definition: str) -> DataFrame:
    """Columns ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row.

    ``definition`` is the text of a byte-level BPE ``tokenizer.json``.  A null
    text counts as empty (0 and 0), repeated rows are counted each, and other
    columns are left out whatever their names.  Special strings inside a text
    count as their one special token.
    """
    documents = documents.select("doc_id", "text")
    shared = documents.sparkSession.sparkContext.broadcast(
        (definition, frequent_lengths(documents, definition)))

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        definition, frequent = shared.value
        length_of = _Lengths(frequent, definition).__getitem__
        special = regex.compile("|".join(map(regex.escape, encoder(definition).special_tokens_set))
                                or r"(?!)")

        def count(text: str) -> int:
            parts = special.split(text)
            return len(parts) - 1 + sum(sum(map(length_of, _find_pre_tokens(p))) for p in parts)

        for texts in batches:
            yield pa.array([count(t.as_py() or "") for t in texts], pa.int64())

    return documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0))
                            .cast("long").alias("n_bytes"), tokens("text").alias("n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of
    ``limit`` tokens."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), read_definition(tokenizer))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
