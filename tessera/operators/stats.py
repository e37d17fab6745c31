"""Per-column summaries in one pass.

``column_stats`` computes, for every listed numeric column, the mean, sample
variance, standard deviation, minimum, maximum, non-null count, null count
and non-zero count in a single aggregation (partial aggregates combine on the
map side), then reshapes the wide result into one row per column with
``inline``.  The sample variance of a single value is 0, of no value null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAT_FIELDS = ("mean", "variance", "stddev", "min", "max", "n", "nulls", "nonzero")


def column_stats(df: DataFrame, columns: list[str], group: list[str] | None = None,
                 name_col: str = "column_name") -> DataFrame:
    """One row per (group..., column) with the statistics of ``STAT_FIELDS``.

    The listed columns are first unpivoted into (name, value) rows, so a
    single small aggregate per (group, name) key does the work; partial
    aggregates combine on the map side before the shuffle."""
    group = list(group or [])
    long = unpivot_columns(df.select(*group, *[F.col(c).cast("double").alias(c) for c in columns]),
                           group, columns, name_col, "_x")
    x = F.col("_x")
    n = F.count(x)
    variance = F.when(n == 1, F.lit(0.0)).otherwise(F.var_samp(x))
    return long.groupBy(*group, name_col).agg(
        F.avg(x).alias("mean"),
        variance.alias("variance"),
        F.sqrt(variance).alias("stddev"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        n.alias("n"),
        F.count_if(x.isNull()).cast("bigint").alias("nulls"),
        F.count_if(x != 0).cast("bigint").alias("nonzero"))


def unpivot_columns(df: DataFrame, keep: list[str], columns: list[str],
                    name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Turn ``columns`` into (name, value) rows next to the ``keep`` columns."""
    pairs = [F.struct(F.lit(c).alias(name_col), F.col(c).alias(value_col)) for c in columns]
    return df.select(*keep, F.inline(F.array(*pairs)))
