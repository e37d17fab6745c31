"""The dataset manifest against a plain recursive one."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
    return H(*fields)


def _above(nodes):
    """The root over ``nodes``, and for each the siblings (left, right) by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            start = i // 16 * 16
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 16])))
        nodes = [H(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def _changed(row):
    """A text to check in place of the row's own: some are changed."""
    return "other" if (row[0] or 0) % 5 == 1 else row[4]


def _plain_manifest(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        own = sorted(sources[source], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees.append((own, *_above([_leaf(r) for r in own])))
    root, upper = _above([subroot for _, subroot, _ in trees])
    for (own, subroot, paths), rest in zip(trees, upper):
        for row, path in zip(own, paths):
            folded = _leaf((*row[:4], _changed(row)))
            for left, right in path + rest:
                folded = H(left, folded, right)
            yield (row[0], _leaf(row), subroot, root, H(*(a + b for a, b in path + rest)), folded,
                   folded == root)


def _rows(odd_rows):
    """Made-up documents: one large source, many of one row, and odd texts."""
    odd = [(i, "odd", None, None, text) for i, text in odd_rows]
    large = [(i, "web", "en", i % 7, f"Row {i}" if i % 3 else f"row {i}") for i in range(-5, 600)]
    single = [(i, f"é{i}", "fr", 3, "A") for i in range(40)]
    return [*odd, *large, *single, (7, None, "de", 1, "No source"), (2**62, "", None, 0, "")]


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_a_plain_one(spark, odd_rows, levels):
    rows = _rows(odd_rows)
    fields = ["doc_id", "source", "lang", "n_chars"]
    table = spark.createDataFrame(
        [(*r, _changed(r), "x", 0) for r in rows], "doc_id long, source string, lang string, n_chars long, "
        "text string, changed string, node string, position long").repartition(7)
    leaves = table.withColumns({"leaf": merkle.row_digest(*map(F.col, [*fields, "text"])),
                                "claimed": merkle.row_digest(*map(F.col, [*fields, "changed"]))})
    got = [tuple(r) for r in merkle.manifest(leaves, levels).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, _plain_manifest(rows)))
    assert {verified for *_, verified in got} == {True, False}


def test_manifest_of_one_row_and_of_none(spark):
    leaves = spark.createDataFrame([(1, "a", "ff", None)], "doc_id long, source string, leaf string, claimed string")
    one = merkle.manifest(leaves).collect()
    assert [tuple(r) for r in one] == [(1, "ff", "ff", "ff", sha256().hexdigest(), "ff", True)]
    assert merkle.manifest(leaves.where("doc_id > 1")).collect() == []
