"""A Merkle manifest of a dataset: one root digest that vouches for every row.

The rows of each source form a tree, and the roots of these trees form another.
A node is the SHA-256 of up to FANOUT children.  While a task hashes a node it
keeps a copy of the hash state before each child.  To fold a changed row up to
the root, the copied state takes in the replacement and the siblings to its
right only.

Trees are cut into blocks of a few levels.  A block fits in one task whatever
the size of its source, and the blocks' top nodes are the rows of the next
tier.  Tiers are hashed upwards first; then the siblings above each block are
handed down, one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.llm.tables import written

FANOUT = 16
# Levels of a tree that one task hashes at once: up to 4,096 rows.
BLOCK_LEVELS = 3


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field's length in bytes, a colon and its value;
    ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` in its ``tree`` by ``order``, from 0, and the
    ``total`` of the tree.  Rows are spread by ranges, so a large tree is
    shared by many tasks."""
    keys = ["tree", *order]
    placed = written(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("at", F.monotonically_increasing_id())
                     .withColumn("part", F.shiftright("at", 33)), "ordered-nodes")
    tree = Window.partitionBy("tree")
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    runs = runs.select(F.col("tree").alias("of"), F.col("part").alias("run"),
                       (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("total"))
    return (placed.join(runs, placed["tree"].eqNullSafe(runs["of"]) & (F.col("part") == F.col("run")))
            .withColumn("position", F.col("at") + F.col("shift"))
            .drop("at", "part", "of", "run", "shift"))


def _levels(nodes: list[str], total: int, levels: int) -> list[list[str]]:
    """A block's nodes and those above them; the last level has one node."""
    made = [nodes]
    while len(made) <= levels if total > FANOUT ** levels else len(made[-1]) > 1:
        made.append([sha256("".join(made[-1][i:i + FANOUT]).encode()).hexdigest()
                     for i in range(0, len(made[-1]), FANOUT)])
    return made


def _slots(nodes: list[str]) -> Iterator[tuple]:
    """For each node the hash state of its parent before it, and the siblings
    to its left and right."""
    for start in range(0, len(nodes), FANOUT):
        run, state = nodes[start:start + FANOUT], sha256()
        for i, node in enumerate(run):
            yield state.copy(), "".join(run[:i]), "".join(run[i + 1:])
            state.update(node.encode())


def _steps(levels: list[list[str]], above: list[str]) -> Iterator[list[tuple]]:
    """For each node of the lowest level its slots up to the root; ``above``
    holds left and right siblings in turn."""
    slots = [list(_slots(nodes)) for nodes in levels[:-1]]
    shared = [(sha256(left.encode()), left, right) for left, right in zip(above[::2], above[1::2])]
    for i in range(len(levels[0])):
        yield [own[i // FANOUT ** k] for k, own in enumerate(slots)] + shared


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Tree, block and rows (without these two columns) of each block."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (tree, block), own in groupby(rows, itemgetter(0, 1)):
        yield tree, block, [row[2:] for row in own]


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "position")


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    made = []
    for row in rows:
        made.append(row)
        if len(made) == 4096:
            yield pa.record_batch(list(map(pa.array, zip(*made), schema.types)), schema=schema)
            made = []
    if made:
        yield pa.record_batch(list(map(pa.array, zip(*made), schema.types)), schema=schema)


_TOPS = pa.schema([("tree", pa.string()), ("position", pa.int64()), ("node", pa.string()),
                   ("total", pa.int64())])
_PATHS = pa.schema([("tree", pa.string()), ("position", pa.int64()), ("path", pa.list_(pa.string()))])
_PROOFS = pa.schema([("doc_id", pa.int64()), ("leaf", pa.string()), ("path", pa.string()),
                     ("folded_root", pa.string()), ("tree", pa.string())])


def block_tops(tier: DataFrame, levels: int) -> DataFrame:
    """The top node of every block of ``tier``, as nodes of the next one."""

    def hash_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tops():
            for tree, block, rows in _blocks(batches):
                total = rows[0][2]
                top = _levels([node for _, node, _ in rows], total, levels)[-1][0]
                yield tree, block, top, -(-total // FANOUT ** levels)

        return _batches(tops(), _TOPS)

    return _by_block(tier.select("tree", "block", "position", "node", "total")).mapInArrow(
        hash_up, "tree string, position long, node string, total long")


def tree_tiers(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """All tiers of the trees over numbered ``nodes``, and the trees' roots."""
    block = F.floor(F.col("position") / FANOUT ** levels).alias("block")
    tiers, roots = [], []
    while not tiers or not nodes.isEmpty():
        tiers.append(nodes.select("*", block))
        tops = written(block_tops(tiers[-1], levels), "block-tops")
        # A tree of one block is done; its total is then one.
        roots.append(tops.where("total = 1").select("tree", "node"))
        nodes = tops.where("total > 1")
    return tiers, reduce(DataFrame.union, roots)


def _with_paths(tier: DataFrame, paths: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of a tier by block, each block led by a row with its path."""
    own = tier.select("tree", "block", "position", "node", "total", F.lit(None).cast(
        "array<string>").alias("path"), *columns)
    heads = paths.select("tree", F.col("position").alias("block"), F.lit(-1).cast("long").alias("position"),
                         F.lit(None).cast("string").alias("node"), F.lit(None).cast("long").alias("total"),
                         "path", *[F.lit(None).cast(tier.schema[c].dataType).alias(c) for c in columns])
    return _by_block(own.union(heads))


def node_paths(tier: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """Left and right siblings of every node of ``tier``, level by level up to
    the root; ``paths`` holds those of its blocks."""

    def hand_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made():
            for tree, _, (head, *rows) in _blocks(batches):
                own = _levels([row[1] for row in rows], rows[0][2], levels)
                for row, steps in zip(rows, _steps(own, head[3]), strict=True):
                    yield tree, row[0], [part for _, left, right in steps for part in (left, right)]

        return _batches(made(), _PATHS)

    return _with_paths(tier, paths, []).mapInArrow(hand_down, "tree string, position long, path array<string>")


def leaf_proofs(tier: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """For every leaf the digest of its siblings up to the root, and the root
    that follows from its ``claimed`` digest (null: from the leaf's own)."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made():
            for tree, _, (head, *rows) in _blocks(batches):
                own = _levels([row[1] for row in rows], rows[0][2], levels)
                for row, steps in zip(rows, _steps(own, head[3]), strict=True):
                    _, leaf, _, _, doc_id, claimed = row
                    folded, siblings = claimed or leaf, sha256()
                    for state, left, right in steps:
                        resumed = state.copy()
                        resumed.update((folded + right).encode())
                        folded = resumed.hexdigest()
                        siblings.update((left + right).encode())
                    yield doc_id, leaf, siblings.hexdigest(), folded, tree

        return _batches(made(), _PROOFS)

    return _with_paths(tier, paths, ["doc_id", "claimed"]).mapInArrow(
        fold, "doc_id long, leaf string, proof_sha256 string, folded_root string, tree string")


def _all_paths(tiers: list[DataFrame], roots: DataFrame, levels: int) -> DataFrame:
    """The paths of the lowest tier's blocks.  ``roots`` holds the ``path`` above
    each tree."""
    below = None
    for tier in reversed(tiers):
        # Trees whose only block is in this tier start from the path of their root.
        ending = tier.where(F.col("total") <= FANOUT ** levels).select("tree").distinct()
        started = (roots.join(ending.withColumnRenamed("tree", "of"), F.col("tree").eqNullSafe(F.col("of")))
                   .select("tree", F.lit(0).cast("long").alias("position"), "path"))
        paths = started if below is None else started.union(below)
        if tier is tiers[0]:
            return paths
        below = written(node_paths(tier, paths, levels), "node-paths")
    raise ValueError("a tree has at least one tier")


def manifest(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Proofs of all rows of ``leaves``: ``doc_id``, ``source``, ``leaf`` and
    ``claimed``, the digest to check in its place (null: the leaf itself).

    Returns ``doc_id``, ``leaf``, ``subroot`` (of the source), ``root``,
    ``proof_sha256`` (of all siblings from the leaf to the root),
    ``folded_root`` (what the claimed digest leads to) and ``verified``.

    Leaves are ordered by source and id, null first, and equal ids by digest;
    repeated rows are leaves of their own.  No rows give no proofs.  Other
    columns are left out.
    """
    leaves = leaves.select(F.col("source").alias("tree"), "doc_id", F.col("leaf").alias("node"), "claimed")
    tiers, subroots = tree_tiers(written(numbered(leaves, ["doc_id", "node"]), "leaves"), levels)
    subroots = written(subroots, "subroots")
    sources = numbered(subroots.select(F.lit(None).cast("string").alias("tree"),
                                       F.col("tree").alias("source"), "node"), ["source"])
    sources = written(sources, "sources")
    top_tiers, top = tree_tiers(sources, levels)
    top = top.withColumn("path", F.array().cast("array<string>"))
    root = top.first()  # of the whole dataset; none for an empty one
    above = node_paths(top_tiers[0], _all_paths(top_tiers, top, levels), levels)
    above = written(sources.join(above.select("position", "path"), "position")
                    .select(F.col("source").alias("tree"), "node", "path"), "source-paths")
    proofs = leaf_proofs(tiers[0], _all_paths(tiers, above, levels), levels)
    named = above.select(F.col("tree").alias("of"), F.col("node").alias("subroot"))
    return (proofs.join(named, F.col("tree").eqNullSafe(F.col("of")))
            .withColumn("root", F.lit(root and root["node"]).cast("string"))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
