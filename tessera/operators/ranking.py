"""Top-k and full rankings.

* ``top_k`` keeps the first k rows of a total order.  Spark plans it as
  ``TakeOrderedAndProject``: each task keeps its own k best rows and only
  those reach the final merge.
* ``top_k_per_group`` ranks within groups; the rank filter lets Spark insert
  a partial ``WindowGroupLimit`` before the shuffle, so no group sends more
  than k rows per map task.
* ``rank_rows`` numbers every row of a total order without gathering the
  data in one task: a range-partitioned sort is checkpointed, each partition
  is counted, and a row's rank is its partition's offset plus its position
  inside the partition.
* ``running_sums`` adds up values along an order in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.session import checkpoint_dir


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must be a total order), with a
    1-based ``rank_col``.  The window only sees the k surviving rows."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank",
              group: list[str] | None = None) -> DataFrame:
    """Add a 1-based ``rank_col``: the row's position in ``order`` (a total
    order), counted within ``group`` when given.  Works for any number of
    rows and any group size."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    group = list(group or [])
    keys = [F.col(g).asc() for g in group] + list(order)
    ordered = df.orderBy(*keys).checkpoint(eager=True)
    located = (ordered
               .withColumn("__rr_part", F.spark_partition_id())
               .withColumn("__rr_mid", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits and the row's position within the partition in the lower 33.
    located = located.withColumn(
        "__rr_idx", F.col("__rr_mid") - F.shiftleft(F.col("__rr_part").cast("bigint"), 33))
    sizes = located.groupBy("__rr_part").agg(F.count(F.lit(1)).alias("__rr_n"))
    offsets = sizes.withColumn(
        "__rr_offset",
        F.coalesce(F.sum("__rr_n").over(Window.orderBy("__rr_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    # One row per partition: bounded by the partition count.
    placed = (located.join(F.broadcast(offsets.select("__rr_part", "__rr_offset")), "__rr_part")
              .withColumn("__rr_pos", F.col("__rr_offset") + F.col("__rr_idx") + 1))
    if group:
        # One row per group: broadcast when the group count is proven small,
        # so a hot group never meets a skewed shuffle join.
        starts = broadcast_if_small(placed.groupBy(*group).agg(F.min("__rr_pos").alias("__rr_start")))
        placed = (placed.join(starts, group)
                  .withColumn("__rr_pos", F.col("__rr_pos") - F.col("__rr_start") + 1)
                  .drop("__rr_start"))
    return placed.withColumn(rank_col, F.col("__rr_pos")).drop("__rr_part", "__rr_mid", "__rr_idx", "__rr_offset", "__rr_pos")


def running_sums(df: DataFrame, group: str, order: str, sums: dict[str, str]) -> DataFrame:
    """Add, for each ``{new column: column}``, the sum of the column over the rows
    of the same ``group`` up to this one by ``order``.

    Rows are cut into ranges, so a group with very many rows is spread over
    tasks; each adds the totals of the ranges before its own."""
    checkpoint_dir(df.sparkSession)
    cut = df.repartitionByRange(group, order).checkpoint(eager=True).withColumn("_range", F.spark_partition_id())
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range and group within it.
    totals = (cut.groupBy(group, "_range").agg(*[F.sum(c).alias(f"_{new}") for new, c in sums.items()])
              .select(group, "_range", *[F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}")
                                         for new in sums]))
    inside = Window.partitionBy(group, "_range").orderBy(order)
    return cut.join(broadcast_if_small(totals), [group, "_range"]).select(
        *df.columns, *[(F.sum(c).over(inside) + F.col(f"_{new}")).alias(new) for new, c in sums.items()])
