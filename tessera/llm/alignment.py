"""Align the tokens of two tokenizers over the same texts.

``A`` is a byte-level BPE, ``B`` a SentencePiece model.  Both write a text as
the same bytes, so their tokens can be matched by byte offsets: tokens that
overlap are linked, and where tokens of both end at once the text is cut into
groups.

All texts of a block are merged in lockstep: one state vector holds a pointer to
the current A and B token of every text, and each step links these and moves
the pointer whose token ends first.  Finished texts drop out of the vector.
Long texts enter as several strips, so one of them doesn't hold up the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import encoder, read_definition
from tessera.llm.tables import written
from tessera.llm.word_arrays import pieces
from tessera.sources.tables import read_table

# A tokens of one text that are merged one after the other.
STRIP = 128

# Token ids must lie below 2 ** ID_BITS, so that a text's number in its block
# and a pair of ids fit in 63 bits.
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1


def read_piece_model(path: str | None = None) -> bytes:
    """The content of a SentencePiece model; by default ``piece_bpe_32k.model`` in
    the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Tokens(NamedTuple):
    """Tokens of consecutive texts: text ``i`` owns ``first[i]:first[i + 1]``."""

    ids: np.ndarray
    end: np.ndarray  # byte offset of each token's end, over all texts
    first: np.ndarray


class Alignment(NamedTuple):
    a: np.ndarray  # linked tokens, by their number in the block
    b: np.ndarray
    ends_a: np.ndarray  # marks the tokens that end a group
    ends_b: np.ndarray


@lru_cache(maxsize=2)
def _piece_encoder(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The encoder and the bytes of each piece."""
    made = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = ((i, made.id_to_piece(i)) for i in range(made.get_piece_size()))
    return made, [bytes([int(name[1:-1], 16)]) if made.is_byte(i) else name.replace("▁", " ").encode()
                  for i, name in names]


@lru_cache(maxsize=2)
def _byte_sizes(definition: str) -> np.ndarray:
    """Bytes of each token; special ones never come from a text."""
    made = encoder(definition)
    special = set(map(made.encode_single_token, made.special_tokens_set))
    return np.array([0 if i in special else len(made.decode_single_token_bytes(i)) for i in range(made.n_vocab)])


def _tokens(ids: list[np.ndarray], sizes: np.ndarray) -> Tokens:
    flat = np.concatenate([np.zeros(0, np.int64), *ids])
    return Tokens(flat, np.cumsum(sizes[flat]), np.cumsum([0, *map(len, ids)]))


def encode_both(texts: list[str | None], definition: str, model: bytes) -> tuple[Tokens, Tokens]:
    """Tokens of a space and each text.  A text that is null, empty or changed by
    a tokenizer has none."""
    a_encoder, (b_encoder, b_bytes) = encoder(definition), _piece_encoder(model)
    of_a = [np.zeros(0, np.int64)] * len(texts)
    of_b = of_a.copy()
    for i, text in enumerate(texts):
        own = b_encoder.encode(text) if text else []
        # Byte-level BPE keeps every text; the other may change white space.
        if own and b"".join(map(b_bytes.__getitem__, own)) == (" " + text).encode():
            of_a[i] = a_encoder.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
            of_b[i] = np.array(own, np.int64)
    return _tokens(of_a, _byte_sizes(definition)), _tokens(of_b, np.array(list(map(len, b_bytes))))


def align(a: Tokens, b: Tokens, strip: int = STRIP) -> Alignment:
    """Links and group ends of all texts, merged in lockstep."""
    counts = np.diff(a.first)
    strips = -(-counts // strip)
    number = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
    at_a = np.repeat(a.first[:-1], strips) + number * strip
    stop = np.minimum(at_a + strip, np.repeat(a.first[1:], strips))
    # A strip begins in the B token that covers its first byte.
    before = np.where(at_a > 0, a.end[at_a - 1], 0) if len(at_a) else at_a
    at_b = np.searchsorted(b.end, before, side="right")
    links_a, links_b = [at_a[:0]], [at_b[:0]]
    ends_a, ends_b = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
    while len(at_a):
        links_a.append(at_a)
        links_b.append(at_b)
        end_a, end_b = a.end[at_a], b.end[at_b]
        cut = end_a == end_b
        ends_a[at_a[cut]] = ends_b[at_b[cut]] = True
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        going = at_a < stop
        if not going.all():
            at_a, at_b, stop = at_a[going], at_b[going], stop[going]
    return Alignment(np.concatenate(links_a), np.concatenate(links_b), ends_a, ends_b)


def group_texts(a: Tokens, b: Tokens, found: Alignment) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``, in ids."""
    groups_before_a = np.cumsum(found.ends_a) - found.ends_a
    groups_before_b = np.cumsum(found.ends_b) - found.ends_b
    a_until = np.append(np.flatnonzero(found.ends_a) + 1, 0)  # the last entry serves group -1
    b_until = np.append(np.flatnonzero(found.ends_b) + 1, 0)
    # In the text a group's A tokens come before its B tokens.
    place_a = np.arange(len(a.ids)) + b_until[groups_before_a - 1]
    place_b = np.arange(len(b.ids)) + a_until[groups_before_b]
    words = np.empty(len(a.ids) + len(b.ids), np.int64)
    words[place_a] = a.ids * 4 + found.ends_a
    words[place_b] = b.ids * 4 + found.ends_b * 2
    names = _id_names(max(a.ids.max(initial=0), b.ids.max(initial=0)).item())
    edges = (a.first + b.first).tolist()
    words = words.tolist()
    return ["".join(map(names.__getitem__, words[i:j]))[:-1] for i, j in zip(edges, edges[1:])]


@lru_cache(maxsize=8)
def _id_names(largest: int) -> list[str]:
    """Each id followed by each separator: within a group, after its A tokens and
    after the group."""
    return [f"{i}{sign}" for i in range(largest + 1) for sign in (",", "|", ";", "")]


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values in order, and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[starts], np.diff(np.append(starts, len(values)))


BLOCKS = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
          "n_links array<long>, groups_sha256 array<string>, n_pairs array<long>, pair_no array<int>, "
          "times array<int>, pairs array<long>, holders array<int>")


def aligned_blocks(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """A row per block of documents, with lists of what was found for each.

    ``pairs`` are the different pairs of linked ids in the block and ``holders``
    the documents that have each.  ``n_pairs`` says how many entries of
    ``pair_no`` (a place in ``pairs``) and ``times`` belong to each document.
    """
    shared = documents.sparkSession.sparkContext.broadcast((definition, model))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for piece in pieces(batches, "text"):
            a, b = encode_both(piece.column("text").to_pylist(), *shared.value)
            found = align(a, b)
            texts = np.arange(piece.num_rows)
            of_a = np.repeat(texts, np.diff(a.first))
            of_link = of_a[found.a]
            held, times = _counted(of_link << 2 * ID_BITS | a.ids[found.a] << ID_BITS | b.ids[found.b])
            of_held, pair = held >> 2 * ID_BITS, held & (1 << 2 * ID_BITS) - 1
            pairs, holders = _counted(pair)
            columns = [
                piece.column("doc_id"), np.diff(a.first), np.diff(b.first),
                np.bincount(of_a[found.ends_a], minlength=len(texts)), np.bincount(of_link, minlength=len(texts)),
                [sha256(t.encode()).hexdigest() if t else "" for t in group_texts(a, b, found)],
                np.bincount(of_held, minlength=len(texts)), np.searchsorted(pairs, pair).astype(np.int32),
                times.astype(np.int32), pairs, holders.astype(np.int32)]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns]
            yield pa.record_batch([pa.array([block]), *lists],
                                  [part.strip().split()[0] for part in BLOCKS.split(", ")])
            block += 1

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, BLOCKS)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For each ``pair`` of ids the ``n`` documents that hold it linked, and
    whether that is the ``best`` for its A id."""
    counts = (blocks.select(F.explode(F.arrays_zip("pairs", "holders")).alias("of")).select("of.*")
              .groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("n")))
    # An A id has at most as many rows here as B has ids.
    own = Window.partitionBy(F.shiftright("pair", ID_BITS))
    return counts.withColumn("best", F.col("n") == F.max("n").over(own))


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From blocks and the counts of their pairs to a row per document."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].values for name in batch.schema.names if name != "block"}
            n_pairs = row["n_pairs"].to_numpy(zero_copy_only=False)
            of_held = np.repeat(np.arange(len(n_pairs)), n_pairs)
            pair_no, times = row["pair_no"].to_numpy(), row["times"].to_numpy()
            sums = []
            for weights in (row["best"].to_numpy(zero_copy_only=False), row["n"].to_numpy()):
                total = np.zeros(len(n_pairs), np.int64)
                np.add.at(total, of_held, weights.astype(np.int64)[pair_no] * times)
                sums.append(pa.array(total))
            yield pa.record_batch([*[row[c] for c in RESULT[:5]], *sums, row["groups_sha256"]], RESULT)


RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def align_tokenizers(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """For each row the tokens of A and B, groups and links; ``n_best``, the
    links whose pair is held by most documents for its A id (ties included);
    ``count_sum``, these document counts summed over all links; and the digest of
    the groups.

    ``definition`` is the text of a byte-level BPE ``tokenizer.json`` and
    ``model`` the content of a SentencePiece model that puts a space before each
    text.  Special strings are plain text.  Null and empty texts, and those that
    a tokenizer changes, have zeros and an empty digest.  Repeated rows count
    each; other columns are left out.
    """
    blocks = written(aligned_blocks(documents, definition, model), "aligned-blocks")
    counts = written(pair_counts(blocks), "pair-counts")
    asked = blocks.select("block", F.posexplode("pairs").alias("at", "pair"))
    answers = (asked.join(counts, "pair").groupBy("block")
               .agg(F.array_sort(F.collect_list(F.struct("at", "n", "best"))).alias("answers"))
               .select("block", F.col("answers.n").alias("n"), F.col("answers.best").alias("best")))
    none = F.array()
    return (blocks.drop("pairs", "holders").join(answers, "block", "left")
            .withColumns({"n": F.coalesce("n", none.cast("array<long>")),
                          "best": F.coalesce("best", none.cast("array<boolean>"))})
            .mapInArrow(_scored, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                 "n_best long, count_sum long, groups_sha256 string"))


def document_alignment(spark: SparkSession, data_dir: str, a: str | None = None,
                       b: str | None = None) -> DataFrame:
    """How the two tokenizers at paths ``a`` and ``b`` cut every document."""
    return align_tokenizers(read_table(spark, data_dir, "documents"), read_definition(a), read_piece_model(b))
