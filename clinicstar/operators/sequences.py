"""Running counts along each key's own history, without gathering a key in one task.

A window partitioned by patient would put every appointment of the walk-in
placeholder record (or any other hot patient) into a single task.  Here rows
are range-partitioned by (key, order), so a hot key's history is cut into
several consecutive ranges.  Each range counts its own rows, and the counts
carried over from earlier ranges are added afterwards.  Only a key that
continues from one range into the next carries anything, and each range has
at most one such key, so the carry table has at most one row per range and
is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .keys import default_buckets, in_ranges


def running_count_before(df: DataFrame, key: str, order: list[str], flag: str, name: str,
                         partitions: int | None = None) -> DataFrame:
    """Add ``name``: for each row, how many earlier rows of the same ``key``
    (by ``order``, which must be total within a key) have ``flag`` set."""
    n_parts = partitions or default_buckets(df)
    ranged = in_ranges(df, n_parts, [key, *order]).withColumn("_hit", F.col(flag).cast("long"))
    earlier = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_hit").over(earlier), F.lit(0)))
    per_range = ranged.groupBy("_range", key).agg(F.sum("_hit").alias("_hits"))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = (per_range.withColumn("_carry", F.sum("_hits").over(before))
             .where(F.col("_carry") > 0).select("_range", key, "_carry"))
    out = local.join(F.broadcast(carry), ["_range", key], "left")
    total: Column = F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))
    return out.select(*df.columns, total.alias(name))
