"""Reproducible pseudo-random numbers derived from row keys.

``uniform(seed, *keys)`` maps a row key to [0, 1) through the first 32 bits
of an MD5 digest of ``"seed:k1:k2..."``.  Unlike ``rand(seed)`` it does not
depend on partitioning or row order, so samples and splits are the same on
any layout and after a task is retried on another executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_text(*keys) -> Column:
    """Join key columns as text with ':' between them."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.concat_ws(":", *[c.cast("string") for c in cols])


def uniform(seed: int, *keys) -> Column:
    """Deterministic value in [0, 1) for the row identified by ``keys``."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key_text(*keys)))
    high32 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return high32 / F.lit(TWO_POW_32)


def uniform_sql(seed: int, *key_sql: str) -> str:
    """The same value as a DuckDB expression, for reference queries."""
    parts = " || ':' || ".join(f"CAST({k} AS VARCHAR)" for k in key_sql)
    return (f"(('0x' || substr(md5('{seed}:' || {parts}), 1, 8))::BIGINT"
            f" / 4294967296.0::DOUBLE)")
