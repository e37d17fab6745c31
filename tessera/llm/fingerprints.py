"""Document fingerprints that keep every word-shingle hash below a threshold.

All documents share the threshold, so fingerprints can be merged, and a short
text can be looked for in a much longer one.  A document with few hashes below
it keeps its smallest LEAST_HASHES, which is as if its threshold were higher;
two fingerprints are compared below the lower of their thresholds.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.word_arrays import find_words, pieces, window_hashes, word_hashes
from tessera.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = (1 << 32) // 32
LEAST_HASHES = 128

# Ranges of ids per shuffle partition when documents are put in order.
RANGES_PER_PARTITION = 4


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """Sorted 32-bit shingle hashes of each text; a text of fewer words than a
    shingle is one shingle, one without words has none."""
    out = []
    for piece in pieces(iter([pa.record_batch([texts], ["text"])]), "text"):
        words = find_words(piece.column("text"))
        hashes, counts = word_hashes(words), words.counts()
        shingles = (window_hashes(hashes, SHINGLE_WORDS) >> np.uint64(32)).astype(np.uint32)
        for first, count in zip(words.first[:-1].tolist(), counts.tolist(), strict=True):
            if count >= SHINGLE_WORDS:
                own = shingles[first:first + count - SHINGLE_WORDS + 1]
            else:
                own = (window_hashes(hashes[first:first + count], count)[:1]
                       >> np.uint64(32)).astype(np.uint32) if count else shingles[:0]
            out.append(_keep(np.unique(own)))
    return out


def _keep(hashes: np.ndarray) -> np.ndarray:
    return hashes[:max(LEAST_HASHES, int(np.searchsorted(hashes, THRESHOLD)))]


def _reach(hashes: np.ndarray) -> int:
    """The value up to which a fingerprint holds every hash of its text."""
    if len(hashes) < LEAST_HASHES:
        return (1 << 32) - 1
    return max(THRESHOLD - 1, int(hashes[-1]))


def _shared(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    reach = min(_reach(a), _reach(b))
    a, b = (x[:np.searchsorted(x, reach, "right")] for x in (a, b))
    return len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among those of either text; 1 for
    two texts without words."""
    both, in_a, in_b = _shared(a, b)
    return both / (in_a + in_b - both) if in_a + in_b else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has."""
    both, in_a, _ = _shared(a, b)
    return both / in_a if in_a else 1.0


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprint of two texts' shingles taken together."""
    reach = min(_reach(a), _reach(b))
    joined = np.union1d(a, b)
    return _keep(joined[:np.searchsorted(joined, reach, "right")])


def encode(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def with_next_text(documents: DataFrame) -> DataFrame:
    """Columns ``doc_id`` (long), ``text`` and ``next_text``: the text of the document
    that follows by descending id, and for the last one that of the first.

    Null texts count as empty.  Rows with the same id follow one another by
    text, and rows without an id come last.  Ids are cut into ranges; the
    first row of each range also goes to the one before, so ranges can be
    ordered apart.
    """
    spark = documents.sparkSession
    ordered = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                               F.bitwise_not("doc_id").alias("at"))
    # Doubles only cut the ranges: large ids would be equal as such.
    ordered = ordered.withColumn("cut", F.col("at").cast("double"))
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = ordered.agg(F.percentile_approx("cut", [i / ranges for i in range(1, ranges)], 4 * ranges)
                       ).first()[0]
    splits = [-float("inf"), *sorted(set(cuts or [0.0])), float("inf")]
    ordered = Bucketizer(splits=splits, inputCol="cut", outputCol="range",
                         handleInvalid="keep").transform(ordered).drop("cut")
    ordered = ordered.withColumn("range", F.coalesce("range", F.lit(float(len(splits)))))
    heads = ordered.groupBy("range").agg(F.min("at").alias("at")).orderBy("range").collect()
    if not heads:
        return documents.select("doc_id", "text", F.col("text").alias("next_text"))
    before = spark.createDataFrame(
        [(row["range"], row["at"], heads[i - 1]["range"]) for i, row in enumerate(heads)],
        "range double, at long, goes_to double")
    same = (ordered["range"] == before["range"]) & ordered["at"].eqNullSafe(before["at"])
    borders = (ordered.join(F.broadcast(before), same)
               .groupBy("goes_to").agg(F.min("text").alias("text"))
               .select(F.lit(None).cast("long").alias("doc_id"), "text",
                       F.lit(None).cast("long").alias("at"), F.col("goes_to").alias("range"),
                       F.lit(True).alias("border")))
    place = Window.partitionBy("range").orderBy("border", F.asc_nulls_last("at"), "text")
    return (ordered.withColumn("border", F.lit(False)).unionByName(borders)
            .withColumn("next_text", F.lead("text").over(place)).where(~F.col("border"))
            .select("doc_id", "text", "next_text"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, whose last half is
    replaced by the start of the next document, with the estimated likeness
    to the copy and to the next document."""

    @F.arrow_udf("struct<edited_sha256:string,fingerprint:string,edited_fingerprint:string,"
                 "near_edited:double,near_next:double>")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, following in batches:
            both = pa.record_batch([texts, following], ["text", "next"])
            parts = [compared(p.column("text"), p.column("next"))
                     for p in pieces(iter([both]), "text")]
            yield pa.concat_arrays(parts) if parts else compared(texts, following)

    def compared(texts: pa.Array, following: pa.Array) -> pa.Array:
        edited = []
        for text, after in zip(texts.to_pylist(), following.to_pylist(), strict=True):
            half = len(text) // 2
            edited.append(text[:len(text) - half] + after[:half])
        own, changed, other = map(fingerprints, (texts, pa.array(edited, pa.string()), following))
        return pa.StructArray.from_arrays(
            [pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
             pa.array(map(encode, own), pa.string()), pa.array(map(encode, changed), pa.string()),
             pa.array(map(likeness, own, changed), pa.float64()),
             pa.array(map(likeness, own, other), pa.float64())],
            ["edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    pairs = with_next_text(read_table(spark, data_dir, "documents"))
    return pairs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long")
                        .alias("n_chars"), compare("text", "next_text").alias("made")
                        ).select("doc_id", "n_chars", "made.*")
