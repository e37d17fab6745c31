"""Remove word passages that an earlier document already has.

Each document is cut into factors that documents with smaller ids have too.  An
index holds every repeated window of WINDOW words with the earliest document that
has it; neighbouring windows with the same earliest document form a factor.  So a
passage copied from one document is several factors where an even earlier one has
part of it.  Each window is looked up, so no repeat is missed at their borders.

To keep unique text out of the index, each window is first known by an anchor,
the smallest hash of its short word sequences.  Equal windows have equal
anchors, so only windows whose anchor occurs twice are indexed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import written
from tessera.llm.word_arrays import (Words, find_words, pieces, whole_windows, window_hashes,
                                     word_hashes)
from tessera.sources.tables import read_table

WINDOW = 13
ANCHOR_WORDS = 4


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """Anchor of each window."""
    grams = window_hashes(hashes, ANCHOR_WORDS)
    n = max(0, len(hashes) - WINDOW + 1)
    least = grams[:n]
    for i in range(1, WINDOW - ANCHOR_WORDS + 1):
        least = np.minimum(least, grams[i:i + n])
    return least


def _text_of_window(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.first) - 1), words.counts())


def repeated_anchors(documents: DataFrame) -> DataFrame:
    """For each ``doc_id`` its ``anchors`` that occur at another place too."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = find_words(piece.column("text"))
            anchors, owner = _anchors(word_hashes(words)), _text_of_window(words)
            at = np.flatnonzero(whole_windows(words.first, WINDOW))
            anchors, owner = anchors[at], owner[at]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
            yield pa.record_batch([piece.column("doc_id").take(pa.array(owner[new])),
                                   pa.array(anchors[new].view(np.int64))], ["doc_id", "anchor"])

    found = written(documents.mapInArrow(find, "doc_id long, anchor long"), "anchors")
    shared = written(found.groupBy("anchor").count().where("count > 1").select("anchor"),
                     "shared-anchors")
    return written(found.join(shared, "anchor", "left_semi").groupBy("doc_id")
                   .agg(F.collect_set("anchor").alias("anchors")), "anchors-by-document")


def earlier_windows(documents: DataFrame) -> DataFrame:
    """For each ``doc_id`` the hashes of its ``windows`` that also start in a
    document with a smaller id, each with the smallest such id."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = find_words(piece.column("text"))
            hashes, lists = word_hashes(words), piece.column("anchors")
            anchors, whole = _anchors(hashes), whole_windows(words.first, WINDOW)
            for i in range(piece.num_rows):
                first = int(words.first[i])
                last = max(first, int(words.first[i + 1]) - WINDOW + 1)
                known = np.sort(lists[i].values.to_numpy().view(np.uint64))
                place = np.minimum(np.searchsorted(known, anchors[first:last]), len(known) - 1)
                whole[first:last] = known[place] == anchors[first:last]
            at = np.flatnonzero(whole)
            yield pa.record_batch(
                [piece.column("doc_id").take(pa.array(_text_of_window(words)[at])),
                 pa.array(window_hashes(hashes, WINDOW)[at].view(np.int64))], ["doc_id", "hash"])

    windows = written(documents.join(repeated_anchors(documents), "doc_id")
                      .mapInArrow(find, "doc_id long, hash long"), "windows")
    index = written(windows.groupBy("hash").agg(F.min("doc_id").alias("source"),
                                                F.count("*").alias("n"))
                    .where("n > 1").select("hash", "source"), "window-index")
    return written(windows.join(index, "hash").where("source < doc_id").groupBy("doc_id")
                   .agg(F.collect_set(F.struct("hash", "source")).alias("windows")),
                   "earlier-windows")


def factors(sources: np.ma.MaskedArray) -> list[tuple[int, int, int]]:
    """Copied runs of words as (first word, words, source id).  ``sources`` has
    the source id of each window, masked if there is none; a run ends where the
    source changes."""
    ids, number = np.unique(sources.data, return_inverse=True)
    number = np.where(sources.mask, -1, number)
    change = np.flatnonzero(np.diff(number, prepend=-1, append=-1))
    return [(a, b - a + WINDOW - 1, int(ids[number[a]]))
            for a, b in zip(change.tolist(), change[1:].tolist(), strict=False) if number[a] >= 0]


def deduplicate_passages(documents: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the
    kept words, joined by spaces) and ``spans``, the copied runs of words.

    A word is removed if some window of WINDOW words around it also starts in
    a document with a smaller id.  Windows are compared by 64-bit
    hashes.  A null text has no words; a document without an id is left whole
    and is no source; rows with the same id don't count as earlier than each
    other.  Other columns are left out.
    """
    documents = documents.select("doc_id", "text")
    known = earlier_windows(documents.where("doc_id is not null and text is not null"))

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept_sha256:string,"
                 "spans:array<struct<start:bigint,words:bigint,source:bigint>>>")
    def parse(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()),
                          ("kept_sha256", pa.string()),
                          ("spans", pa.list_(pa.struct([(n, pa.int64()) for n in
                                                        ("start", "words", "source")])))])
        for texts, windows in batches:
            out = []
            for piece in pieces(iter([pa.record_batch([texts, windows], ["text", "windows"])]),
                                "text"):
                words = find_words(piece.column("text"))
                hashes = window_hashes(word_hashes(words), WINDOW)
                for i, (text, earlier) in enumerate(zip(*piece.columns, strict=True)):
                    own = (text.as_py() or "").encode().split()
                    keep, runs = np.ones(len(own), dtype=bool), []
                    if earlier.is_valid:
                        first = int(words.first[i])
                        last = first + max(0, len(own) - WINDOW + 1)
                        runs = factors(_sources(hashes[first:last], earlier.values))
                    for start, length, _ in runs:
                        keep[start:start + length] = False
                    kept = b" ".join(compress(own, keep) if runs else own)
                    out.append({"n_words": len(own), "n_removed": len(own) - int(keep.sum()),
                                "kept_sha256": hashlib.sha256(kept).hexdigest(),
                                "spans": [{"start": a, "words": n, "source": s}
                                          for a, n, s in runs]})
            yield pa.array(out, kind)

    return (documents.join(known, "doc_id", "left")
            .select("doc_id", parse("text", "windows").alias("parsed")).select("doc_id", "parsed.*"))


def _sources(hashes: np.ndarray, earlier: pa.StructArray) -> np.ma.MaskedArray:
    """Source id of each window, masked where no earlier document has it."""
    known, source = (earlier.field(n).to_numpy() for n in ("hash", "source"))
    order = np.argsort(known.view(np.uint64))
    known, source = known.view(np.uint64)[order], source[order]
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.ma.MaskedArray(source[place], known[place] != hashes)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return deduplicate_passages(read_table(spark, data_dir, "documents"))
