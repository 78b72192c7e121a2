"""Joins of the appointment rows to their lookup tables.

Lookup tables are broadcast only after a check of their row count; a table
past the limit is joined by shuffle instead.  A shuffled join is where a hot
key hurts: one provider or one walk-in patient record can own a large share of
all appointments, and every row of that key would land in one task.  The
salted join therefore finds the hot keys first (keys owning more than one
task's share of the rows; there can be at most ``1 / share`` of them, so that
list is safe to broadcast), spreads each hot key's rows over ``salts``
sub-keys and copies only the hot keys' lookup rows once per sub-key.  Cold
keys keep one sub-key.  The result is one shuffle join in which no key holds
more than a task's share.

Hot keys are counted on a sample of a narrow source that has the key
distribution of the joined rows (the raw extract), not on the joined rows
themselves, so a chain
of joins references each intermediate result once and the plan stays linear
in the number of joins.  Which keys count as hot only shapes the work, never
the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 200_000
# Share of the rows sampled to find hot keys for a salted join.  Only the
# plan depends on the sample; every row is still joined.
HOT_KEY_SAMPLE = 0.05


# Words of 64 bits in the table that tells which ids may belong to a set: 8 MB of bits, however large the set is.
BIT_WORDS = 1 << 20


def split_by_ids(rows: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be among ``ids``, and those whose key surely is not.

    Each id sets one bit of a table of fixed size, which is broadcast, so no
    row is shuffled.  Other ids with the same bit only enlarge the first part."""
    word, bit = f"pmod(shiftright(xxhash64(`{key}`), 6), {BIT_WORDS}L)", f"cast(xxhash64(`{key}`) & 63L AS int)"
    bits = ids.groupBy(F.expr(word).alias("_word")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_bits"))
    marked = rows.withColumn("_word", F.expr(word)).join(F.broadcast(bits), "_word", "left")
    may = F.expr(f"coalesce(getbit(_bits, {bit}) = 1, false)")
    return marked.where(may).select(*rows.columns), marked.where(~may).select(*rows.columns)


def source_join(big: DataFrame, sources, table: str, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``lookup_join`` against a projection of one of the source lookup tables,
    using the size check that ``sources`` keeps for all of them and the raw
    appointment extract for the key distribution."""
    return lookup_join(big, lookup, key, how, small=sources.is_small(table, BROADCAST_MAX_ROWS),
                       hot_from=sources.appointments)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """Whether ``df`` has at most ``limit`` rows.

    A plain count: partial counts per task and one small final sum (a
    ``limit`` would funnel up to ``limit`` rows of every task into one)."""
    return df.count() <= limit


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def hot_keys(big: DataFrame, key: str, share: float | None = None, fraction: float | None = None) -> DataFrame:
    """Keys owning more than ``share`` of the rows of ``big`` (at most ``1 / share`` keys).

    The counts are aggregated partially before the shuffle, and the total is a
    scalar subquery, so the whole thing stays one lazy plan.  ``fraction``
    counts a fixed-seed sample of the rows instead of all of them."""
    if share is None:
        share = 1.0 / _partitions(big)
    keyed = big.select(key).where(F.col(key).isNotNull())
    if fraction is not None and fraction < 1.0:
        keyed = keyed.sample(fraction=fraction, seed=17)
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).scalar()
    return counts.where(F.col("_rows") > total * F.lit(share)).select(key)


def lookup_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                broadcast_max_rows: int = BROADCAST_MAX_ROWS, share: float | None = None,
                sized_by: DataFrame | None = None, small: bool | None = None,
                hot_from: DataFrame | None = None, salts: int | None = None) -> DataFrame:
    """Join ``big`` to ``lookup`` (unique on ``key``): broadcast when the
    lookup is small enough, otherwise one shuffle join with hot keys salted.

    ``small`` is the answer of a size check the caller already made;
    otherwise ``sized_by`` (a cheaper DataFrame with at least as many rows as
    ``lookup``) or ``lookup`` itself is counted, up to the limit.
    ``hot_from`` holds ``key`` with the distribution of ``big``'s keys; when
    it is None the keys of ``big`` are taken to be spread already (one row
    per key, as after an aggregation) and no salting is done."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if small is None:
        small = row_count_at_most(sized_by if sized_by is not None else lookup, broadcast_max_rows)
    if small:
        return big.join(F.broadcast(lookup), key, how)
    if hot_from is None:
        return big.join(lookup, key, how)
    n_salts = salts or _partitions(big)
    hot = F.broadcast(hot_keys(hot_from, key, share, HOT_KEY_SAMPLE).withColumn("_hot", F.lit(True)))
    salted_big = (big.join(hot, key, "left")
                  .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]),
                                                                     F.lit(n_salts)).cast("int"))
                              .otherwise(F.lit(0)))
                  .drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(n_salts - 1))).otherwise(F.array(F.lit(0)))
    salted_lookup = lookup.join(hot, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    # Hashing the lookup's partitions spares the sort of the larger side, which would spill.
    return salted_big.join(salted_lookup.hint("shuffle_hash"), [key, "_salt"], how).drop("_salt")
