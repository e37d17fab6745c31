"""Text expressions for line-oriented corpora.

Normalisation lower-cases a line, turns every character outside ``a-z`` into
one space (accented letters included, so ``café`` becomes ``caf``) and trims
spaces at both ends; inner runs of spaces stay, so ``a, b`` and ``a b`` are
different texts.  Tokens are the non-empty pieces between single spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_text(col) -> Column:
    """Lower-case, replace each non a-z character by a space, trim spaces."""
    return F.trim(F.regexp_replace(F.lower(_c(col)), "[^a-z]", " "))


def tokenize(col) -> Column:
    """Split normalised text on single spaces and drop empty strings."""
    return F.array_remove(F.split(_c(col), " ", -1), "")


def bigrams(tokens) -> Column:
    """Adjacent token pairs joined by one space, in order, repeats kept.
    A line of fewer than two tokens gives an empty array."""
    t = _c(tokens)
    n = F.greatest(F.size(t) - 1, F.lit(0))
    return F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def path_segment(path, index: int) -> Column:
    """Segment ``index`` of a '/'-separated path (negative counts from the
    end); null when the path is too short."""
    return F.try_element_at(F.split(_c(path), "/", -1), F.lit(index))


def parent_folder(path) -> Column:
    """Second-to-last path segment: the class folder of a corpus file."""
    return path_segment(path, -2)


def last_segment(path) -> Column:
    """Last path segment: the file name."""
    return path_segment(path, -1)


def _positions(n: Column) -> Column:
    """1..n, empty for n = 0 (``sequence(1, 0)`` would count down)."""
    return F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable,
    so the optimizer cannot copy the expression into every use."""
    return F.get(F.transform(F.array(value), body), 0)


def term_runs(tokens) -> Column:
    """The distinct terms of a token array with their counts and first
    positions, as ``array<struct<neg_n, first, term>>``.

    Works in O(L log L) per row without leaving the row: tokens are sorted
    together with their positions, runs of equal tokens are located, and each
    run gives one term, its length (negated, so an ascending sort puts the
    most frequent first) and its smallest position."""
    t = _c(tokens)
    zipped = F.array_sort(F.arrays_zip(t.alias("tok"), _positions(F.size(t)).alias("pos")))

    def runs_of(z: Column) -> Column:
        starts = F.filter(_positions(F.size(z)),
                          lambda i: (i == 1) | (F.get(z, i - 1)["tok"] != F.get(z, i - 2)["tok"]))

        def build(st: Column) -> Column:
            return F.transform(_positions(F.size(st)), lambda j: F.struct(
                (F.get(st, j - 1) - F.coalesce(F.get(st, j), F.size(z) + 1)).alias("neg_n"),
                F.get(z, F.get(st, j - 1) - 1)["pos"].alias("first"),
                F.get(z, F.get(st, j - 1) - 1)["tok"].alias("term")))

        return _let(starts, build)

    return _let(zipped, runs_of)


def with_term_runs(df: DataFrame, tokens: str, out: str = "runs") -> DataFrame:
    """Add ``out`` = ``term_runs(tokens)``."""
    return df.withColumn(out, term_runs(tokens))


def top_terms_of_runs(runs, k: int) -> Column:
    """The ``k`` most frequent distinct terms, most frequent first, ties by
    first position in the line."""
    return F.transform(F.slice(F.array_sort(_c(runs)), 1, k), lambda r: r["term"])
