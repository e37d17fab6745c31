"""Find benchmark passages in training documents by winnowing.

Of every window of WINDOW words the smallest hash of its GRAM-word sequences
is its fingerprint.  Equal windows have equal fingerprints, so joining those of
documents and benchmark finds every shared window; a match must also agree in
the hash of the whole window, and extends over all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import written
from tessera.llm.word_arrays import (ALPHANUMERIC, find_words, pieces, whole_windows,
                                     window_hashes, word_hashes)
from tessera.sources.tables import read_table

WINDOW = 10
GRAM = 5

# Bits of the map of benchmark fingerprints that every task gets, 8 MB at any size
# of the benchmark.  Document windows that it rules out are not joined.
MAP_BITS = 1 << 26

WINDOWS = pa.list_(pa.struct([("at", pa.int64()), ("words", pa.int64()),
                              ("fingerprint", pa.int64()), ("hash", pa.int64())]))


def _fingerprints(hashes: np.ndarray, window: int) -> np.ndarray:
    """Smallest hash of a short word sequence in each window."""
    gram = min(GRAM, window)
    grams = window_hashes(hashes, gram)
    n = max(0, len(hashes) - window + 1)
    least = grams[:n]
    for i in range(1, window - gram + 1):
        least = np.minimum(least, grams[i:i + n])
    return least


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """The different windows: their number of ``words``, ``fingerprint``, ``hash``
    and the ids of the ``items`` that hold them.  An item shorter than a window
    is one."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = find_words(piece.column("text"), ALPHANUMERIC, lower=True)
            hashes, counts = word_hashes(found), found.counts()
            items = np.repeat(np.arange(len(counts)), counts)
            for length in np.unique(np.minimum(counts[counts > 0], WINDOW)):
                fits = whole_windows(found.first, length)
                if length < WINDOW:
                    fits &= np.repeat(counts == length, counts)[:len(fits)]
                at = np.flatnonzero(fits)
                yield pa.record_batch(
                    [piece.column("item_id").take(pa.array(items[at])),
                     pa.array(np.full(len(at), length, np.int32)),
                     pa.array(_fingerprints(hashes, length)[at].view(np.int64)),
                     pa.array(window_hashes(hashes, length)[at].view(np.int64))],
                    ["item_id", "words", "fingerprint", "hash"])

    return (benchmark.select(F.col("item_id").cast("string"), "text")
            .mapInArrow(split, "item_id string, words int, fingerprint long, hash long")
            .groupBy("words", "fingerprint", "hash")
            .agg(F.array_sort(F.collect_set("item_id")).alias("items")))


def fingerprint_map(windows: DataFrame, bits: int = MAP_BITS) -> np.ndarray:
    """A bitmap with a bit for the end of each ``fingerprint``."""
    place = F.pmod("fingerprint", F.lit(bits)) + 1
    parts = (windows.groupBy((F.bitmap_bucket_number(place) - 1).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")).toArrow())
    made = np.zeros((-(-bits // 2**15), 2**12), np.uint8)
    for part, bitmap in zip(parts["part"].to_pylist(), parts["bitmap"], strict=True):
        made[part] = np.frombuffer(bitmap.as_buffer(), np.uint8)
    return made.ravel()


def _possible_windows(shared: Broadcast, lengths: list[int], bits: int):
    """A column function from text to ``n_words`` and those ``windows`` of the
    given lengths whose fingerprint is in the map."""

    @F.arrow_udf("struct<n_words:bigint,windows:array<struct<at:bigint,words:bigint,fingerprint:bigint,hash:bigint>>>")
    def find(texts: pa.Array) -> pa.Array:
        known, counts, windows = shared.value, [], []
        for piece in pieces(iter([pa.record_batch([texts], ["text"])]), "text"):
            words = find_words(piece.column("text"), ALPHANUMERIC, lower=True)
            hashes, found = word_hashes(words), [np.zeros((4, 0), np.int64)]
            for length in lengths:
                least = _fingerprints(hashes, length)
                place = least & np.uint64(bits - 1)
                marked = known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
                at = np.flatnonzero(marked.astype(bool) & whole_windows(words.first, length))
                whole = window_hashes(hashes[at[:, None] + np.arange(length)].ravel(), length)[::length]
                found.append(np.array([at, np.full(len(at), length), least[at].view(np.int64),
                                       whole.view(np.int64)]))
            found = np.concatenate(found, axis=1)
            found = found[:, np.argsort(found[0], kind="stable")]
            edges = np.searchsorted(found[0], words.first).astype(np.int32)
            found[0] -= np.repeat(words.first[:-1], np.diff(edges))
            counts.append(words.counts())
            windows.append(pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(
                list(map(pa.array, found)), fields=list(WINDOWS.value_type))))
        if not windows:
            counts, windows = [np.zeros(0, np.int64)], [pa.array([], WINDOWS)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(counts).astype(np.int64)), pa.concat_arrays(windows)], ["n_words", "windows"])

    return find


def document_key(documents: DataFrame) -> Column:
    """Tells documents apart; rows with equal id and text share it."""
    return F.struct(documents["doc_id"].alias("id"), F.xxhash64(documents["text"]).alias("text"))


def contamination(documents: DataFrame, benchmark: DataFrame,
                  map_bits: int = MAP_BITS) -> tuple[DataFrame, DataFrame]:
    """Two tables: ``doc_id``, ``key`` and ``n_words`` of every document; and for
    each key with a shared window ``n_hit``, the words in such windows, and
    ``items``, the ids of the benchmark items hit, in order.

    Words are runs of letters and digits, whatever their case.  A null or
    empty text has none; a benchmark item without words hits nothing, one
    without an id marks words but isn't listed.  Repeated rows count alike.
    ``map_bits`` is a power of two and only changes how many windows are joined.
    """
    context = benchmark.sparkSession.sparkContext
    known = written(benchmark_windows(benchmark), "benchmark-windows")
    lengths = sorted(r.words for r in known.select("words").distinct().collect())  # WINDOW at most
    find = _possible_windows(context.broadcast(fingerprint_map(known, map_bits)), lengths, map_bits)
    read = written(documents.select("doc_id", document_key(documents).alias("key"), find("text").alias("found"))
                   .select("doc_id", "key", "found.*"), "document-windows")
    # Spark sends the benchmark's windows to all tasks if they are small, and else
    # splits the partitions of a passage that very many documents hold.
    shared = (read.select("key", F.explode("windows").alias("window")).select("key", "window.*")
              .join(known, ["words", "fingerprint", "hash"]))
    hits = shared.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("at", "words"))).alias("spans"),
                                     F.collect_set("items").alias("items"))
    n_hit = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(span["at"] + span["words"] - F.greatest(seen["end"], span["at"]),
                                    F.lit(0))).alias("n"),
            F.greatest(seen["end"], span["at"] + span["words"]).alias("end")),
        lambda seen: seen["n"])
    hits = hits.select("key", n_hit.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    return read.select("doc_id", "key", "n_words"), written(hits, "benchmark-hits")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and which items."""
    documents, hits = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return documents.join(hits, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Only the documents that share no window with the benchmark; those without
    a text stay."""
    _, hits = contamination(documents, benchmark)
    return documents.join(hits.select("key"), document_key(documents) == hits["key"], "left_anti")
