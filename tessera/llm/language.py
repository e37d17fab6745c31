"""Language of a text in two steps: its language family, then the language.

Texts become counts of hashed letter triples.  Both steps decide by linear
support vector machines, one for each two classes; the second step only
compares languages of the chosen family.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.folds import held_out
from tessera.llm.word_arrays import LOWER, pieces, text_bytes
from tessera.operators.joins import broadcast_if_small
from tessera.sources.tables import read_table

# Learning texts over all languages, shared out evenly; this bounds the
# driver's memory and the fitting time.
LEARNING_TEXTS = 6_000
TRIPLES = 4_096
UNKNOWN = "und"

# Families of languages by ISO 639-1 code; any other code is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
}

_LETTERS = LOWER.astype(np.uint32)
_LETTERS[:0x41] = _LETTERS[0x5B:0x61] = _LETTERS[0x7B:0x80] = 0x20


def family_of(language: str) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes), language)


def triple_counts(texts: pa.Array) -> np.ndarray:
    """Unit rows of damped counts of hashed triples of letter bytes."""
    data, offsets = text_bytes(texts)
    letters = _LETTERS[data]
    triples = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761) >> 20
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))[:len(triples)]
    whole = np.arange(len(triples)) + 3 <= offsets[1:][owner]
    counts = np.bincount((owner * TRIPLES + triples)[whole], minlength=len(texts) * TRIPLES)
    rows = np.sqrt(counts).reshape(-1, TRIPLES).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_machine(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-4,
                rounds: int = 150) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss; both
    classes count the same whatever their sizes."""
    rows = np.column_stack([rows, np.ones(len(rows), np.float32)])
    sign = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for i in range(rounds):  # rows have length sqrt(2), so the curvature is at most 4
        slack = np.maximum(0, 1 - sign * (rows @ ahead))
        gradient = penalty * ahead - 2 * rows.T @ (share * sign * slack).astype(np.float32)
        following = ahead - gradient / 4
        ahead, weights = following + i / (i + 3) * (following - weights), following
    return weights


class Machines(NamedTuple):
    """One machine for each two classes of a choice."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    def choose(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class with most pairwise wins (ties go to the larger
        margins) and the logistic value of its narrowest margin."""
        if not self.pairs:
            return np.zeros(len(rows), int), np.ones(len(rows))
        margins = rows @ self.weights[:, :-1].T + self.weights[:, -1]
        votes = np.zeros((len(rows), len(self.classes)))
        narrowest = np.full(votes.shape, np.inf)
        for n, (a, b) in enumerate(self.pairs):
            for which, margin in ((a, margins[:, n]), (b, -margins[:, n])):
                votes[:, which] += (margin > 0) + 1e-3 * np.tanh(margin)
                narrowest[:, which] = np.minimum(narrowest[:, which], margin)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * narrowest[np.arange(len(rows)), best]))


def fit_machines(rows: np.ndarray, labels: np.ndarray) -> Machines:
    classes = sorted(set(labels.tolist()))
    pairs = list(combinations(range(len(classes)), 2))
    fitted = []
    for a, b in pairs:
        own = (labels == classes[a]) | (labels == classes[b])
        fitted.append(fit_machine(rows[own], labels[own] == classes[a]))
    return Machines(classes, pairs, np.array(fitted).reshape(len(pairs), TRIPLES + 1))


class LanguageModel(NamedTuple):
    families: Machines
    languages: dict[str, Machines]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text."""
        rows = triple_counts(texts)
        language = np.full(len(rows), UNKNOWN, dtype=object)
        family, score = self.families.choose(rows)
        for n, name in enumerate(self.families.classes):
            own = np.flatnonzero(family == n)
            if len(own):
                machines = self.languages[name]
                which, sure = machines.choose(rows[own])
                language[own] = np.array(machines.classes, dtype=object)[which]
                score[own] *= sure
        return language, score


def learn_languages(documents: DataFrame, texts: int = LEARNING_TEXTS) -> LanguageModel:
    """Fit on about ``texts`` documents outside the held-out fold, as many of
    each language as far as they go, drawn by a hash of the id."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    rates = sizes.crossJoin(F.broadcast(sizes.agg((texts / F.count("*")).alias("each")))).select(
        "lang", (F.col("each") / F.col("n")).alias("rate"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            rows = triple_counts(piece.column("text")).astype(np.float16)
            yield pa.record_batch([piece.column("lang"), pa.array([r.tobytes() for r in rows])],
                                  ["lang", "counts"])

    drawn = (known.select("doc_id", "lang", "text").join(broadcast_if_small(rates), "lang")
             .where(draw < F.col("rate")).select("lang", "text")
             .mapInArrow(count, "lang string, counts binary").toArrow())
    rows = np.frombuffer(b"".join(drawn["counts"].to_pylist()), np.float16)
    rows = rows.reshape(-1, TRIPLES).astype(np.float32)
    labels = np.array(drawn["lang"].to_pylist(), dtype=object)
    families = np.array([family_of(x) for x in labels], dtype=object)
    return LanguageModel(fit_machines(rows, families),
                         {f: fit_machines(rows[families == f], labels[families == f])
                          for f in set(families.tolist())})


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Columns ``doc_id``, ``lang_pred`` and ``score`` for each row.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for_batch = [shared.value.predict(part.column("text")) for part in
                         pieces(iter([pa.record_batch([texts], ["text"])]), "text")]
            languages, scores = zip(*for_batch, strict=True) if for_batch else ([[]], [[]])
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(languages), pa.string()),
                 pa.array(np.concatenate(scores), pa.float64())], ["lang", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (documents.select("doc_id", lettered.alias("lettered"), predict("text").alias("best"))
            .withColumn("lettered", F.col("lettered") & (F.col("best.lang") != UNKNOWN))
            .select("doc_id",
                    F.when(F.col("lettered"), F.col("best.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(F.col("lettered"), F.col("best.score")).otherwise(0.0).alias("score")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read_table(spark, data_dir, "documents")
    predicted = predict_language(documents, learn_languages(documents))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
