"""Integers embedded in delimited text.

A line is cut at every one of ``# , - . ; @ '`` (space is not a separator,
neighbouring separators give empty fragments).  A fragment counts as an
integer when it is non-empty, made only of ASCII digits and fits a signed
64-bit integer; leading zeros are allowed.  Anything else (`` 7``, ``+4``,
``½``, full-width digits, 25-digit numbers) is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fragment separators, as a regular-expression character class.
SEPARATOR_PATTERN = "[#,\\-.;@']"
# Java regex anchors \A and \z: '$' would also match before a final newline.
DIGITS_PATTERN = "\\A[0-9]+\\z"


def fragments(col) -> Column:
    """All fragments of a line, empty ones included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, SEPARATOR_PATTERN, -1)


def integer_value(fragment) -> Column:
    """The fragment's value, or null when it is not an integer."""
    c = F.col(fragment) if isinstance(fragment, str) else fragment
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))


def extract_integers(lines: DataFrame, text_col: str = "line",
                     keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """One row per integer fragment: the ``keep`` columns, ``pos`` (0-based
    index among all fragments of the line) and ``value``."""
    exploded = lines.select(*keep, F.posexplode(fragments(text_col)).alias("pos", "fragment"))
    return (exploded
            .select(*keep, F.col("pos").cast("int").alias("pos"),
                    integer_value("fragment").alias("value"))
            .where(F.col("value").isNotNull()))
