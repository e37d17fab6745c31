"""Compare the members of many groups without forming all pairs in Spark,
and join the links found into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written

# Members of one group that a task compares with as many others at once.
GROUP_MEMBERS = 1_000


def grouped_items(keyed: DataFrame) -> DataFrame:
    """The rows of ``keyed`` (``key``, ``side``, ``item``) whose key has several
    items, with the key's ``size`` instead of the side.

    Keys whose items all have the same non-null side are left out too: such
    items meet under another key.
    """
    sizes = written(
        keyed.groupBy("key").agg(F.count("*").alias("size"), F.min("side").alias("low"),
                                 F.max("side").alias("high"))
        .where("size > 1 and (low is null or low < high)").select("key", "size"), "group-sizes")
    return keyed.select("key", "item").join(sizes, "key")


def group_members(grouped: DataFrame, limit: int = GROUP_MEMBERS) -> DataFrame:
    """Rows of ``members`` arrays in which any two items that share a key meet.

    ``grouped`` has ``key``, ``item`` and ``size``.  A group larger than
    ``limit`` is cut into parts, and each two parts form a row, so no task gets
    a whole large group.
    """
    parts = F.ceil(F.col("size") / limit)
    own = F.pmod(F.xxhash64("item"), parts)
    met = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    return (grouped.select("key", "item", own.alias("own"), met.alias("met"))
            .groupBy("key", F.least("own", "met"), F.greatest("own", "met"))
            .agg(F.collect_set("item").alias("members"))
            .where(F.size("members") > 1).select("members"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest ``root`` that each linked ``node`` can reach.

    ``links`` has two columns of comparable ids.  Each round points the
    neighbours of a node at the smallest one, first the larger neighbours and
    then the smaller, which halves distances; only per-node minima and single
    links are shuffled.  Nodes without links are not listed.
    """
    a, b = links.columns
    edges = written(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                    .where("node > root").distinct(), "links")
    before = None
    while (state := _digest(edges)) != before:
        before = state
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        least = written(both.groupBy("node").agg(F.min("near").alias("least"))
                        .select("node", F.least("node", "least").alias("root")), "least")
        large = written(both.where("near > node").join(least, "node")
                        .select(F.col("near").alias("node"), "root").distinct(), "large-star")
        least = written(large.groupBy("node").agg(F.min("root").alias("least")), "least")
        small = (large.join(least, "node").where("root > least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")))
        edges = written(small.union(least).distinct(), "small-star")
    return edges


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
