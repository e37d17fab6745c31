"""Near-duplicate documents by SimHash with deletion-variant signatures.

Fingerprints that differ in at most three bits have a half that differs in at
most one.  Each half is indexed as it is and with every single bit left out,
so such fingerprints meet under an equal key; their distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm.groups import connected_components, group_members, grouped_items
from tessera.llm.tables import written
from tessera.operators.joins import broadcast_if_small
from tessera.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
HASH_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 majority bits over the hashes of a text's word shingles; bytes
    ``lower`` and ``split`` touch ASCII only.  Zero for a text without words."""
    words = (text or "").encode().lower().split()
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    if len(hashes) == 0:
        return 0
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = np.add.reduce(bits, axis=0, dtype=np.int32) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        prints = np.fromiter((text_fingerprint(t.as_py()) for t in texts), np.uint64, len(texts))
        yield pa.array(prints.view(np.int64))


def deletion_variants(prints: DataFrame) -> DataFrame:
    """Keys of each fingerprint: both halves, whole and with one bit left out.
    ``side`` is the bit left out, null for a whole half."""
    half = F.explode(F.array(*[F.struct(F.lit(n).cast("long").alias("half"), value.alias("value"))
                               for n, value in enumerate(
                                   [F.col("fingerprint").bitwiseAND(0xFFFFFFFF),
                                    F.shiftrightunsigned("fingerprint", 32)])])).alias("h")
    bit = F.explode(F.sequence(F.lit(0), F.lit(32))).alias("bit")
    return (prints.select(F.col("fingerprint").alias("item"), half).select("item", "h.*", bit)
            .selectExpr("shiftleft(half * 33 + bit, 32) | (value & ~shiftleft(1L, bit)"
                        " & 4294967295L) as key",
                        "if(bit = 32, null, shiftright(value, bit) & 1) as side", "item"))


def _links(max_bits: int):
    """A column function from members to (member, smallest member in reach)."""

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def link(groups: pa.Array) -> pa.Array:
        out = []
        for group in groups:
            items = np.sort(np.array(group.as_py(), dtype=np.int64))
            near = np.bitwise_count((items[:, None] ^ items).view(np.uint64)) <= max_bits
            reach, before = np.argmax(near, axis=1), None
            while before is None or (reach != before).any():
                before, reach = reach, np.where(near, reach, len(items)).min(axis=1)
            far = np.flatnonzero(reach != np.arange(len(items)))
            out.append([{"a": a, "b": b} for a, b in
                        zip(items[far].tolist(), items[reach[far]].tolist(), strict=True)])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return link


def near_duplicate_groups(documents: DataFrame, max_bits: int = MAX_DIFFERING_BITS) -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` (long) and ``component_id``: the
    smallest id that can be reached over links of at most ``max_bits`` (up to
    three) differing bits.

    Every row is kept, repeated ones too.  Null, empty and blank texts have
    fingerprint zero and are linked like any other; null ids are passed over
    when the smallest is taken.  Other columns are left out.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves guarantee matches up to three differing bits only")
    prints = written(documents.select("doc_id", fingerprint("text").alias("fingerprint")),
                     "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")),
                       "distinct-fingerprints")
    links = (group_members(grouped_items(deletion_variants(distinct)))
             .select(F.explode(_links(max_bits)("members")).alias("link")).select("link.*"))
    reached = written(connected_components(links).toDF("fingerprint", "root"), "components")
    labels = distinct.join(reached, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    labels = written(labels, "labelled-fingerprints")
    smallest = labels.groupBy("root").agg(F.min("smallest").alias("component_id"))
    component = written(labels.join(smallest, "root").select("fingerprint", "component_id"),
                        "component-ids")
    return (prints.join(component, "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """Of each near-duplicate group only the document with the smallest id.

    Rows that repeat an id count as one document, of which one row stays.
    Rows without an id stay unless they share a group with one that has an id;
    a group with no ids at all keeps its rows.
    """
    groups = near_duplicate_groups(documents)
    same = F.col("doc_id").eqNullSafe(F.col("component_id"))
    dropped = broadcast_if_small(written(groups.where(~same).select("doc_id").distinct(),
                                         "near-duplicates"))
    kept = documents.join(dropped, documents["doc_id"].eqNullSafe(dropped["doc_id"]), "left_anti")
    repeated = written(groups.where("doc_id is not null").groupBy("doc_id").count()
                       .where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_small(repeated)
    return (kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])))
