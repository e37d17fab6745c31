"""Remove lines that repeat, also with small changes, across documents.

Lines are normalised (ASCII lower case, single spaces).  For each different
line, several hash functions pick the smallest of its character sequences; a
key is made of a few of these minima.  Lines that share most of their sequences
share a key almost surely, wherever they were edited.  Lines that share a key are
compared by their SimHash, and by edit distance where it is close.  Of each group
of linked lines the first occurrence stays.

Blocks of the SimHash itself don't serve as keys: edits of a fifth of a line
spread over its bits, so that blocks which still match also match for many
unrelated lines of the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.groups import connected_components, group_members
from tessera.llm.tables import written
from tessera.llm.word_arrays import (Words, byte_window_hashes, find_words, joined_words, mix,
                                     pieces, run_hashes, text_bytes, whole_windows, word_hashes)
from tessera.sources.tables import read_table

LEAST_WORDS = 5
LEAST_SIMILARITY = 0.8

# Characters (bytes) per sequence, hash functions, and keys per line.  Any two
# keys have at most one minimum in common.
SEQUENCE = 6
MINIMA = 21
MINIMA_OF_KEY = np.array([0, 1, 4, 6])
KEYS = 14

_SEEDS = np.random.default_rng(20240301).integers(0, 2**32, (MINIMA, 2), dtype=np.uint32) | np.uint32(1)

# 64-bit words of a SimHash, and the share of its bits in which similar lines may
# differ.  Almost all similar ones do (99 % in measured text), no unrelated ones.
SIMHASH_WORDS = 4
MOST_DIFFERING = 0.2
# The eight bits of each byte, one in each byte of a 64-bit word.
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]

# Groups of up to this many lines are merged where they have their first line in common.
SMALL_GROUP = 250
# One key in so many is compared first.
FIRST_KEYS = 5
# Lines whose SimHashes are made together.
LINES_AT_ONCE = 256
# Lines a task remembers so that it puts out a frequent one once.
REMEMBERED_LINES = 500_000

# Identifies a row while lines are apart: equal rows share it.
ROW = "_row_key"
LINES = "_lines"


def line_keys(words: Words, lines: np.ndarray) -> np.ndarray:
    """The keys of the marked ``lines``, a row for each of the KEYS."""
    data, edges = joined_words(words, lines)
    found = byte_window_hashes(data, SEQUENCE)[whole_windows(edges, SEQUENCE)]
    found = (found >> np.uint64(32)).astype(np.uint32)
    starts = edges[:-1] - np.arange(len(edges) - 1) * (SEQUENCE - 1)
    minima = np.empty((MINIMA, len(starts)), np.uint64)
    mixed = np.empty_like(found)
    for least, (flip, factor) in zip(minima, _SEEDS):
        np.multiply(np.bitwise_xor(found, flip, out=mixed), factor, out=mixed)
        least[:] = np.minimum.reduceat(mixed, starts)
    keys = []
    for number in range(KEYS):
        key = np.full(len(starts), number, np.uint64)
        for least in minima[(number + MINIMA_OF_KEY) % MINIMA]:
            key = mix(key ^ least) + least
        keys.append(key)
    return np.array(keys)


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of all texts, and the number of lines of each text."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    counts = np.diff(np.searchsorted(breaks, offsets)) + 1
    edges = np.append(starts, offsets[-1]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(data)), counts


def _hash_lines(texts: pa.Array) -> pa.Array:
    lines, counts = split_lines(texts)
    words = find_words(lines, lower=True)
    hashes = run_hashes(word_hashes(words), words.first)
    made = pa.array(hashes.view(np.int64), mask=words.counts() < LEAST_WORDS)
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), made)


def _line_hashes():
    @F.arrow_udf("array<bigint>")
    def hash_lines(texts: pa.Array) -> pa.Array:
        parts = [_hash_lines(p.column("text"))
                 for p in pieces(iter([pa.record_batch([texts], ["text"])]), "text")]
        return pa.concat_arrays(parts) if parts else _hash_lines(texts)

    return hash_lines


def _different_lines(
        batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words, np.ndarray, np.ndarray]]:
    """Lines and their words, with a mark for the long lines, each different
    one about once in a task, and the hashes of those marked."""
    seen = set()
    for piece in pieces(batches, "text"):
        lines, _ = split_lines(piece.column("text"))
        words = find_words(lines, lower=True)
        hashes = run_hashes(word_hashes(words), words.first)
        long = np.flatnonzero(words.counts() >= LEAST_WORDS)
        if len(seen) > REMEMBERED_LINES:
            seen.clear()
        marked = np.zeros(len(lines), dtype=bool)
        for line, own in zip(long.tolist(), hashes[long].tolist()):
            if own not in seen:
                seen.add(own)
                marked[line] = True
        if marked.any():
            yield lines, words, marked, hashes[marked].view(np.int64)


def lines_by_key(documents: DataFrame) -> DataFrame:
    """``key`` and ``item``, the hash of a line that has this key."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, marked, hashes in _different_lines(batches):
            keys = line_keys(words, marked).view(np.int64)
            yield pa.record_batch([pa.array(keys.ravel()), pa.array(np.tile(hashes, KEYS))],
                                  ["key", "item"])

    return documents.select("text").mapInArrow(find, "key long, item long")


# Numbers of words to leave out of two texts until they agree again.
_SKIPS = sorted(((x, y) for x in range(5) for y in range(5) if x or y), key=lambda s: (sum(s), max(s)))


def aligned_edits(a: str, b: str) -> int:
    """An upper bound of the edit distance, from left to right by whole words;
    where only some words differ it is quick and close."""
    own, other = a.split(" "), b.split(" ")
    i = j = edits = 0
    while i < len(own) and j < len(other):
        if own[i] == other[j]:
            i, j = i + 1, j + 1
            continue
        x, y = next(((x, y) for x, y in _SKIPS if i + x < len(own) and j + y < len(other)
                     and own[i + x] == other[j + y]), (1, 1))
        edits += max(sum(map(len, own[i:i + x])) + x, sum(map(len, other[j:j + y])) + y)
        i, j = i + x, j + y
    return edits + max(sum(map(len, own[i:])) + len(own) - i, sum(map(len, other[j:])) + len(other) - j)


def edit_distance(a: str, b: str, most: float = float("inf")) -> int:
    """Levenshtein distance; a column of the table is held in one integer.  Once
    it must be above ``most``, a lower bound above ``most`` is returned."""
    # What both start or end with costs nothing.
    start = len(commonprefix((a, b)))
    a, b = a[start:], b[start:]
    end = len(commonprefix((a[::-1], b[::-1])))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    at = {}
    for i, character in enumerate(a):
        at[character] = at.get(character, 0) | 1 << i
    full, last, distance = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    up, down = full, 0
    for left_over, character in zip(range(len(b) - 1, -1, -1), b, strict=True):
        equal = at.get(character, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right & last) - bool(left & last)
        if distance - left_over > most:
            return distance - left_over
        right, left = right << 1 | 1, left << 1
        up, down = (left | ~(diagonal | right)) & full, right & diagonal & full
    return distance


def similar(a: str, b: str, least: float = LEAST_SIMILARITY) -> bool:
    """Whether at most a share of 1 - ``least`` of the longer text is edited."""
    longer = max(len(a), len(b))
    allowed = (1 - least) * longer + 1e-9
    return abs(len(a) - len(b)) <= allowed and (
        aligned_edits(a, b) <= allowed or edit_distance(a, b, allowed) <= allowed)


def simhashes(texts: list[str]) -> np.ndarray:
    """A row of SIMHASH_WORDS words for each text: majority bits over the hashes
    of its different words, zero without words."""
    words = find_words(pa.array(texts, pa.large_string()))
    hashes = word_hashes(words)
    of_text = np.repeat(np.arange(len(texts)), words.counts())
    order = np.lexsort((hashes, of_text))
    hashes, of_text = hashes[order], of_text[order]
    if not len(hashes):
        return np.zeros((len(texts), SIMHASH_WORDS), np.uint64)
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (of_text[1:] != of_text[:-1]))
    hashes, of_text = hashes[new], of_text[new]
    wide = np.stack([mix(hashes + np.uint64(i)) for i in range(SIMHASH_WORDS)], axis=1)
    filled, starts, sizes = np.unique(of_text, return_index=True, return_counts=True)
    # Eight counts of a byte each are added at once, so 255 words at most.
    parts = np.union1d(starts, np.arange(0, len(hashes), 255))
    counts = np.add.reduceat(_BITS_OF_BYTE[wide.view(np.uint8)], parts, axis=0).view(np.uint8)
    counts = np.add.reduceat(counts, np.searchsorted(parts, starts), axis=0, dtype=np.int32)
    prints = np.zeros((len(texts), SIMHASH_WORDS), np.uint64)
    prints[filled] = np.packbits(2 * counts > sizes[:, None], axis=1).view(np.uint64)
    return prints


def link_similar(hashes: list[int], texts: list[str], roots: list[int],
                 prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all similar texts, given with their SimHashes; those that
    are already connected (by equal ``roots`` or a link) aren't compared."""
    if len(texts) == 2:
        close = np.bitwise_count(prints[0] ^ prints[1]).sum(dtype=np.int32) <= MOST_DIFFERING * 64 * SIMHASH_WORDS
        return [tuple(hashes)] if roots[0] != roots[1] and close and similar(*texts) else []
    # Edited copies resemble their original more than each other.  It lies in
    # their middle, so the first comparisons from there connect most of them.
    middle = np.packbits(2 * np.unpackbits(prints.view(np.uint8), axis=1).sum(axis=0) > len(texts)).view(np.uint64)
    order = np.argsort(np.bitwise_count(prints ^ middle).sum(axis=1), kind="stable")
    prints = prints[order]
    root, links = np.unique(roots, return_inverse=True)[1][order], []
    for i in range(len(texts) - 1):
        others = np.flatnonzero(root[i + 1:] != root[i]) + i + 1
        if not len(others):
            continue
        differing = np.bitwise_count(prints[others] ^ prints[i]).sum(axis=1, dtype=np.int32)
        for j in others[differing <= MOST_DIFFERING * 64 * SIMHASH_WORDS].tolist():
            a, b = order[i], order[j]
            if root[i] != root[j] and similar(texts[a], texts[b]):
                root[root == root[j]] = root[i]
                links.append((hashes[a], hashes[b]))
    return links


def _links_of_groups(groups: list[list[dict]]) -> Iterator[list[tuple[int, int]]]:
    """The links of each group.  Most groups are small, so the SimHashes of all
    their lines are made together."""
    texts = [" ".join(m["line"].encode().lower().decode().split()) for group in groups for m in group]
    prints = np.concatenate([simhashes(texts[i:i + LINES_AT_ONCE]) for i in range(0, len(texts), LINES_AT_ONCE)])
    end = 0
    for group in groups:
        start, end = end, end + len(group)
        yield link_similar([m["hash"] for m in group], texts[start:end], [m["root"] for m in group],
                           prints[start:end])


def _similar_lines():
    """A column function from members (hash, line, root) to links."""

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def link(groups: pa.Array) -> pa.Array:
        out, waiting, lines = [], [], 0
        for number, group in enumerate(groups, 1):
            waiting.append(sorted(group.as_py(), key=lambda m: m["hash"]))
            lines += len(waiting[-1])
            if lines >= LINES_AT_ONCE or number == len(groups):
                out += [[{"a": a, "b": b} for a, b in links] for links in _links_of_groups(waiting)]
                waiting, lines = [], 0
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return link


def _line_texts(documents: DataFrame, hashes: DataFrame) -> DataFrame:
    """One text for each of the given line ``hash`` values."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines, _, marked, own in _different_lines(batches):
            yield pa.record_batch([pa.array(own), lines.filter(pa.array(marked)).cast(pa.string())],
                                  ["hash", "line"])

    # Most lines may be asked for, so the hashes are never broadcast.
    return (documents.select("text").mapInArrow(find, "hash long, line string")
            .join(hashes.hint("merge"), "hash", "left_semi")
            .groupBy("hash").agg(F.min("line").alias("line")))


def compare_groups(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between similar lines that share a key.

    ``shared`` has ``key`` and ``item``, ``texts`` a ``hash``, ``line`` and ``root``
    for each item.
    """
    sized = shared.withColumn("size", F.count("*").over(Window.partitionBy("key")))
    # Similar lines mostly meet under several keys; such groups start with the
    # same line and become one.
    members = group_members(sized).select(F.array_sort("members").alias("members"))
    group = F.when(F.size("members") <= SMALL_GROUP, F.element_at("members", 1)).otherwise(F.xxhash64("members"))
    groups = members.select(group.alias("group"), F.explode("members").alias("hash")).distinct()
    members = (groups.join(texts.hint("merge"), "hash").groupBy("group")
               .agg(F.collect_list(F.struct("hash", "line", "root")).alias("members")))
    return written(members.select(F.explode(_similar_lines()("members")).alias("link"))
                   .select("link.*"), "line-links")


def similar_lines(documents: DataFrame) -> DataFrame:
    """For each linked line ``hash`` the ``root`` of its group, except for the
    roots."""
    same = Window.partitionBy("key")
    shared = written(lines_by_key(documents).select(
        "key", "item", F.min("item").over(same).alias("low"), F.max("item").over(same).alias("high"))
        .where("low < high").select("key", "item").distinct(), "shared-keys")
    texts = written(_line_texts(documents, shared.select(F.col("item").alias("hash")).distinct()), "line-texts")
    # A few keys connect most similar lines.  Under the other keys only groups
    # with lines that aren't connected yet are left to compare.
    few = F.pmod("key", F.lit(FIRST_KEYS)) == 0
    links = compare_groups(shared.where(few), texts.withColumn("root", F.col("hash")))
    found = written(connected_components(links).toDF("hash", "root"), "first-groups")
    texts = written(texts.join(found.hint("merge"), "hash", "left")
                    .withColumn("root", F.coalesce("root", "hash")), "line-texts-and-groups")
    rest = (shared.where(~few).join(texts.select(F.col("hash").alias("item"), "root").hint("merge"), "item")
            .select("key", "item", F.min("root").over(same).alias("low"), F.max("root").over(same).alias("high"))
            .where("low < high").select("key", "item"))
    more = compare_groups(written(rest, "open-keys"), texts)
    return connected_components(links.union(more)).toDF("hash", "root")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """For each row key (column ROW) the numbers of its ``removed`` lines."""
    filled = documents.where("text is not null").select("doc_id", ROW, "text")
    lines = written(
        filled.select("doc_id", ROW, F.posexplode(_line_hashes()("text")).alias("line_no", "hash"))
        .where("hash is not null"), "lines")
    place = F.struct("doc_id", ROW, "line_no")
    distinct = written(lines.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")),
                       "distinct-lines")
    groups = written(similar_lines(filled), "similar-lines")
    rooted = written(distinct.join(groups, "hash", "left")
                     .select("hash", "first", "n", F.coalesce("root", "hash").alias("root")),
                     "rooted-lines")
    kept = (rooted.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("n"))
            .where("n > 1").select("root", "kept"))
    kept = written(rooted.join(kept, "root").select("hash", "kept"), "kept-lines")
    return (lines.join(kept, "hash").where(place != F.col("kept"))
            .groupBy(ROW).agg(F.collect_set("line_no").alias("removed")))


def deduplicate_lines(documents: DataFrame) -> DataFrame:
    """The documents with repeated lines taken out of ``text``, and ``n_chars``
    brought up to date where there is such a column.

    Lines of fewer than LEAST_WORDS words always stay.  The occurrence that
    stays is the first by id (null first), then by place.  Every row stays,
    also with an empty text if all its lines are gone; null texts stay null.
    Rows with equal id and text count as one and get the same result.
    """
    keyed = documents.select(F.struct("*").alias("document"), "doc_id", "text",
                             F.xxhash64("doc_id", "text").alias(ROW))
    removed = written(repeated_lines(keyed), "removed-lines")
    # Lines are a column of their own: split inside the function over them, the
    # text would be split again for each line.
    lines = F.when(F.col("removed").isNotNull(), F.split("text", "\n", -1))
    left = F.array_except(F.sequence(F.lit(0), F.size(LINES) - 1), "removed")
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(LINES, i)), "\n"))
    made = {"text": F.col("text")}
    if "n_chars" in documents.columns:
        made["n_chars"] = F.char_length("text").cast(documents.schema["n_chars"].dataType)
    # How much is removed has no bound, so it is never broadcast.
    left_over = (keyed.join(removed.hint("merge"), ROW, "left").withColumn(LINES, lines)
                 .select("document", text.alias("text")))
    return left_over.select(*[made.get(c, F.col("document")[c]).alias(c) for c in documents.columns])


def documents_with_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that no earlier document has, and how many
    characters were taken out."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.char_length("text").alias("n_chars"))
    return deduplicate_lines(documents).select("doc_id", "n_chars", "text")
