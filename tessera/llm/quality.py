"""Text quality by a vote of the nearest labelled documents.

Documents are counted into hashed terms (words, their outer shapes, pairs of
shapes, immediate repeats).  A latent-semantic space is fitted to a bounded
sample of labelled documents, whose vectors are broadcast; every document is
compared with all of them in blocks, and the closest vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.folds import held_out
from tessera.llm.word_arrays import Words, find_words, mix, pieces, word_hashes
from tessera.sources.tables import read_table

# Labelled documents to learn from at most; this bounds what is broadcast.
LABELLED_SAMPLE = 4_000
TERMS = 2_048
DIMENSIONS = 64
NEIGHBOURS = 25
GOOD_SCORE = 0.3

# Byte classes for word shapes: letters by case, digits, and each sign itself.
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[0x61:0x7B] = _SHAPE[0x80:] = ord("a")
_SHAPE[0x41:0x5B] = ord("A")
_SHAPE[0x30:0x3A] = ord("0")


class Neighbours(NamedTuple):
    """What scoring needs; ``vectors`` has one unit row per labelled document."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def term_counts(texts: pa.Array) -> np.ndarray:
    """Damped counts of hashed terms, one row per text."""
    words: Words = find_words(texts)
    hashes = word_hashes(words)
    byte = words.data
    shapes = mix(_SHAPE[byte[words.start]] << np.uint64(16)
                 | _SHAPE[byte[np.maximum(words.end - 2, words.start)]] << np.uint64(8)
                 | _SHAPE[byte[words.end - 1]])
    shapes[1:][hashes[1:] == hashes[:-1]] = 1  # a word said twice in a row
    pairs = mix(shapes[1:] * np.uint64(3) + shapes[:-1])
    row = np.repeat(np.arange(len(texts)) * TERMS, words.counts())
    counts = np.zeros(len(texts) * TERMS)
    for terms in (hashes, shapes, pairs):
        at = row[len(row) - len(terms):] + (terms % np.uint64(TERMS)).astype(np.int64)
        counts += np.bincount(at, minlength=len(counts))
    return np.sqrt(counts).reshape(-1, TERMS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_neighbours(counts: np.ndarray, labels: np.ndarray) -> Neighbours:
    """Weigh terms by rarity and find the main directions of the sample by
    subspace iteration from a fixed start."""
    present = (counts > 0).sum(axis=0)
    weights = (np.log((1 + len(counts)) / (1 + present)) + 1).astype(np.float32)
    rows = _unit(counts * weights)
    start = np.random.default_rng(0).standard_normal((TERMS, DIMENSIONS)).astype(np.float32)
    basis = np.linalg.qr(start)[0]
    for _ in range(6 if len(rows) else 0):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    prior = float(labels.mean()) if len(labels) else 0.5
    return Neighbours(weights, basis, _unit(rows @ basis), labels.astype(np.float32), prior)


def learn_quality(documents: DataFrame, labels: DataFrame,
                  sample: int = LABELLED_SAMPLE) -> Neighbours:
    """Fit on at most ``sample`` labelled documents outside the held-out fold,
    drawn by a hash of the id."""
    drawn = (labels.where(F.col("quality").isin(0, 1) & ~held_out())
             .groupBy("doc_id").agg(F.min("quality").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            counts = term_counts(piece.column("text")).astype(np.float16)
            yield pa.record_batch([piece.column("label"), pa.array([r.tobytes() for r in counts])],
                                  ["label", "counts"])

    rows = (documents.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"])
            .select(F.col("label").cast("int"), "text")
            .mapInArrow(count, "label int, counts binary").toArrow())
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float16)
    return fit_neighbours(counts.reshape(-1, TERMS).astype(np.float32), rows["label"].to_numpy())


def vote(model: Neighbours, texts: pa.Array, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Mean label of the most similar labelled documents, weighted by cosine.
    The overall share of good labels counts as one faint neighbour, so a text
    without words gets that share."""
    vectors = _unit((term_counts(texts) * model.weights) @ model.basis)
    similar = np.maximum(vectors @ model.vectors.T, 0)
    k = min(neighbours, similar.shape[1])
    nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k] if k else np.zeros((len(texts), 0), int)
    weight = np.take_along_axis(similar, nearest, axis=1)
    faint = 1e-3
    return ((weight * model.labels[nearest]).sum(axis=1) + faint * model.prior) \
        / (weight.sum(axis=1) + faint)


def quality_score(spark: SparkSession, model: Neighbours):
    """A column function from text to a score between 0 and 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = pieces(iter([pa.record_batch([texts], ["text"])]), "text")
            scores = [vote(shared.value, part.column("text")) for part in parts]
            yield pa.array(np.concatenate(scores or [np.zeros(0)]).astype(float).clip(0, 1))

    return score


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and 1 where it is good enough to keep.

    Null and empty texts get the share of good labels, as does every text if
    there are no labels.  Repeated rows are scored each.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    score = quality_score(spark, learn_quality(documents, read_table(spark, data_dir, "labels")))
    return (documents.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def keep_good(documents: DataFrame, labels: DataFrame, least: float = GOOD_SCORE) -> DataFrame:
    """The documents with a score of ``least`` or more, all columns unchanged."""
    score = quality_score(documents.sparkSession, learn_quality(documents, labels))
    return documents.where(score(documents["text"]) >= least)
