"""Set operations with bag semantics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the bitmap that marks the hashes of one side; 16 MB at most, whatever
# the number of rows.  It stays selective for some hundred million of them.
PRESENCE_BITS = 1 << 27


def _place(on: list[str], bits: int) -> Column:
    """The bit of a row, by a hash of its columns; numbered from 1, as the
    bitmap functions do."""
    return F.pmod(F.xxhash64(*on), F.lit(bits)) + 1


def presence_bitmap(df: DataFrame, on: list[str], bits: int = PRESENCE_BITS) -> DataFrame:
    """Which hashes occur in ``df``: a ``bucket`` and its ``bitmap`` per row.
    Bitmaps of parts of a table can be merged with ``bitmap_or_agg``."""
    placed = df.select(_place(on, bits).alias("place"))
    return (placed.groupBy(F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap")))


def may_occur(bitmap: Column, place: Column) -> Column:
    """False only if no row with this place went into the bitmap."""
    position = F.bitmap_bit_position(place).cast("int")
    byte = F.substring(bitmap, F.shiftright(position, 3) + 1, F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.coalesce(F.getbit(value, position.bitwiseAND(7)) == 1, F.lit(False))


def subtract_rows(df: DataFrame, other: DataFrame, on: list[str] | None = None,
                  bits: int = PRESENCE_BITS) -> DataFrame:
    """Remove every row of ``df`` that matches some row of ``other`` on
    ``on`` (all columns by default, nulls equal), keeping repeats of the rest.
    ``[1, 1, 2, 2, 3]`` minus ``[2]`` is ``[1, 1, 3]``: unlike ``subtract``
    nothing is deduplicated, unlike ``exceptAll`` every copy is removed.

    A bitmap of the hashes in ``other`` goes to every task.  Rows that it rules
    out stay where they are; only the rest is shuffled and compared.  ``df`` is
    read once for each of the two."""
    on = list(on or df.columns)
    bitmap = F.broadcast(presence_bitmap(other, on, bits))
    marked = (df.withColumn("_place", _place(on, bits))
              .withColumn("_bucket", F.bitmap_bucket_number("_place"))
              .join(bitmap.toDF("_bucket", "_bitmap"), "_bucket", "left")
              .withColumn("_maybe", may_occur(F.col("_bitmap"), F.col("_place")))
              .select(*df.columns, "_maybe"))
    right = other.select(*[F.col(c).alias(f"_other_{i}") for i, c in enumerate(on)]).distinct()
    rest = marked.where("_maybe")
    same = [rest[c].eqNullSafe(right[f"_other_{i}"]) for i, c in enumerate(on)]
    return marked.where("not _maybe").drop("_maybe").union(rest.join(right, same, "left_anti").drop("_maybe"))
