"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup side is shipped to every task.
DEFAULT_BROADCAST_ROWS = 200_000
# The same in bytes of the rows written as JSON.
BROADCAST_BYTES = 64 << 20


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and BROADCAST_BYTES bytes
    (reads at most one row more)."""
    size = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0)).alias("bytes")).first()
    return size["rows"] <= max_rows and size["bytes"] <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it is proven small; otherwise return it
    unchanged, so the join falls back to a shuffle (sort-merge) join."""
    return F.broadcast(df) if fits(df, max_rows) else df
