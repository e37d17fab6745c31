"""Pack tokenised documents into few sequences of a fixed length.

The histogram of piece lengths (at most one entry per length) is all that the
driver sees.  Patterns of two or three pieces that fill a sequence exactly
are repeated as often as a non-negative least-squares fit to the histogram
says; what rounding leaves is packed by best fit.  Every pattern place then
serves a range of ranks within its length, so pieces find their place without
being gathered.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import encoder, read_definition
from tessera.llm.tables import written
from tessera.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
FIT_ROUNDS = 300

# Pieces ranked together: each length is cut into parts of about this size.
RANKED_TOGETHER = 100_000
LEAST_PARTS = 64

Pattern = tuple[tuple[int, ...], int]  # piece lengths, longest first, and repeats


def exact_patterns(counts: np.ndarray) -> np.ndarray:
    """Rows of three lengths (the last may be 0) that add up to a full
    sequence and occur in the histogram ``counts``."""
    full = len(counts) - 1
    have = np.flatnonzero(counts)
    have = have[(have > 0) & (have < full)]
    a, b = (x.ravel() for x in np.meshgrid(have, np.append(have, 0), indexing="ij"))
    c = full - a - b
    fits = (a >= b) & (c >= 0) & (c <= b)
    pairs = (b > 0) & (a >= b) & (c == 0)
    rows = np.stack([a, b, c], axis=1)[fits]
    known = np.append(have, 0)
    return rows[np.isin(rows[:, 2], known) & ((rows[:, 1] > 0) | pairs[fits])]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """Non-negative repeats whose use of lengths is closest to ``counts`` in
    least squares, by accelerated projected gradient steps."""
    if len(patterns) == 0:
        return np.zeros(0)
    weights = (patterns > 0).astype(float)

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (weights * x[:, None]).ravel(), len(counts))

    def gradient(x: np.ndarray) -> np.ndarray:
        return ((used(x) - counts)[patterns] * weights).sum(axis=1)

    # The largest row sum bounds the curvature from above.
    curvature = (used(np.ones(len(patterns)))[patterns] * weights).sum(axis=1).max()
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(rounds):
        step = np.maximum(0, ahead - gradient(ahead) / curvature)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = step + (momentum - 1) / following * (step - x)
        x, momentum = step, following
    return x


def choose_patterns(counts: np.ndarray) -> list[Pattern]:
    """Patterns that use every piece of the histogram exactly once.
    ``counts[n]`` is the number of pieces of ``n`` tokens."""
    left = counts.astype(np.int64).copy()
    full, chosen = len(counts) - 1, []

    def take(pattern: list[int], repeats: int) -> None:
        if repeats > 0:
            np.subtract.at(left, pattern, repeats)
            chosen.append((tuple(pattern), int(repeats)))

    def available(pattern: list[int]) -> int:
        return min(left[n] // pattern.count(n) for n in pattern)

    take([full], left[full])
    rows = exact_patterns(left)
    repeats = np.rint(fit_repeats(rows, left)).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
        pattern = [int(n) for n in rows[i] if n]
        take(pattern, min(repeats[i], available(pattern)))
    while left.any():  # best fit: the longest piece, then always the longest that fits
        pattern, room, free = [], full, left.copy()
        while (fitting := np.flatnonzero(free[:room + 1])).size:
            longest = int(fitting[-1])
            pattern.append(longest)
            free[longest] -= 1
            room -= longest
        take(pattern, available(pattern))
    return chosen


def token_pieces(documents: DataFrame, definition: str, end: int = END_OF_DOCUMENT,
                 size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and the
    CRC-32 of its ids.  Only documents above ``size`` tokens are cut; their
    first piece takes the remainder."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids_crc32:bigint>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(shared.value)

        def pieces(text: str) -> list[dict]:
            ids = np.append(bpe.encode_to_numpy(text, allowed_special="all"), end).astype("<u4")
            first = len(ids) % size or size
            edges = [0, *range(first, len(ids) + 1, size)]
            return [{"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])}
                    for a, b in zip(edges, edges[1:], strict=False)]

        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "ids_crc32")]))
        for texts in batches:
            yield pa.array([pieces(t.as_py() or "") for t in texts], kind)

    return (documents.select("doc_id", F.posexplode(cut("text")).alias("piece", "cut"))
            .select("doc_id", "piece", "cut.*"))


def _places(patterns: list[Pattern], size: int) -> tuple[np.ndarray, ...]:
    """For each place in a pattern the first rank it serves (keyed by length),
    the first sequence and the offset, sorted by key."""
    served, places, sequence = np.zeros(size + 1, np.int64), [], 0
    for pattern, repeats in patterns:
        offset = 0
        for length in pattern:
            places.append((length << 44 | int(served[length]), sequence, offset))
            served[length] += repeats
            offset += length
        sequence += repeats
    return tuple(np.array(sorted(places), np.int64).reshape(-1, 3).T)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``size`` tokens, so
    that the pieces of a sequence lie side by side from 0 on."""
    total = pieces.count()
    parts = max(LEAST_PARTS, total // RANKED_TOGETHER)
    keyed = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"),
                                             F.lit(parts)))
    sizes = written(keyed.groupBy("length", "part").agg(F.count("*").alias("n")), "length-parts")
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    shared = pieces.sparkSession.sparkContext.broadcast(_places(choose_patterns(counts), size))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        keys, sequences, offsets = shared.value
        wanted = lengths.to_numpy() << 44 | ranks.to_numpy()
        at = np.searchsorted(keys, wanted, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(sequences[at] + wanted - keys[at]), pa.array(offsets[at])],
            ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0))
                          .alias("earlier"))
    within = F.row_number().over(Window.partitionBy("length", "part")
                                 .orderBy("doc_id", "piece", "ids_crc32"))
    return (keyed.withColumn("within", within).join(starts, ["length", "part"])
            .withColumn("place", place("length", F.col("earlier") + F.col("within") - 1))
            .select(*pieces.columns, "place.*"))


def pack_documents(documents: DataFrame, definition: str) -> DataFrame:
    """Tokenise and pack documents; one row per piece.

    A null text counts as empty and takes one token, the end mark.  Repeated
    rows are packed each; columns other than ``doc_id`` and ``text`` are left
    out.  An empty table gives no rows.
    """
    return pack(written(token_pieces(documents, definition), "token-pieces"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_definition(tokenizer))
