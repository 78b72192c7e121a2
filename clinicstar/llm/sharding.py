"""Dealing documents to shards of near equal size by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie together.
Keys drawn with a chance that grows with a document's size give boundaries
that cut this order into ranges of about equal size.  Where one text fills
several ranges, its copies are told apart by a hash of their id, which
subdivides the overfull range.  The exact sizes of the ranges then place every
document, and each range is handled by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .common import text_or_empty

# Sampled keys for each range; more make the ranges more even.
KEYS_PER_RANGE = 32
# Rows of a range at most, as far as the sample can tell.
ROWS_PER_RANGE = 1_000_000
# Copies of one text stay in one shard if they fill no more than this share of it.
GROUP_SHARE = 0.01


def find_range(splitters: list[tuple[int, int]], text_key: Column, id_key: Column, first: int = 0) -> Column:
    """The number of splitters at or below a key, by binary search."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    text_at, id_at = splitters[mid]
    below = (text_key < text_at) | ((text_key == text_at) & (id_key < id_at))
    return F.when(below, find_range(splitters[:mid], text_key, id_key, first)).otherwise(
        find_range(splitters[mid + 1 :], text_key, id_key, first + mid + 1))


def _splitters(rows: DataFrame, ranges: int, total: int) -> list[tuple[int, int]]:
    """Boundary keys from a size-weighted sample; the sample's size depends on ``ranges`` alone."""
    wanted = ranges * KEYS_PER_RANGE
    chance = F.pmod(F.xxhash64("id_key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    hits = F.floor(F.col("size") * F.lit(wanted / total) + chance)
    sample = rows.withColumn("hits", hits).where("hits > 0").select("text_key", "id_key", "hits").collect()
    keys = [key for text, own, hits in sorted(map(tuple, sample)) for key in [(text, own)] * hits]
    cuts = [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []
    lowest = -(1 << 63)
    # A text that is met once starts a range with its first copy, so that its copies stay together.
    return sorted({(text, lowest) for text, _ in cuts} | {
        cut for before, cut in zip(cuts, cuts[1:]) if before[0] == cut[0]})


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document in one of ``shards`` shards of near equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32``,
    ``shard`` and ``slot``, which counts the shard's documents from 0.  Null
    texts count as empty.  Copies of one text share a shard unless they would
    overfill it.  An empty table gives an empty result."""
    whole = text_or_empty(text)
    rows = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(whole) + 1).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"), F.xxhash64(whole).alias("text_key"),
        F.xxhash64(F.col(doc_id), F.lit("tie")).alias("id_key")), "sizes")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    ranges = max(4 * shards, -(-count // ROWS_PER_RANGE))
    splitters = _splitters(rows, ranges, total)
    ranged = materialize(rows.withColumn("range", find_range(splitters, F.col("text_key"), F.col("id_key"))), "ranges")

    sizes = ranged.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = sizes.select("range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before")
                                      for c in ("rows", "bytes")])
    order = Window.partitionBy("range").orderBy("text_key", "id_key", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy("range", "text_key")
    target = total / shards
    placed = (ranged.repartition("range").join(F.broadcast(offsets), "range")
              .withColumn("rank", F.col("rows_before") + F.row_number().over(order) - 1)
              .withColumn("at", F.col("bytes_before") + F.sum("size").over(order) - F.col("size"))
              .withColumn("group_at", F.min("at").over(group))
              .withColumn("group_bytes", F.sum("size").over(group)))
    start = F.when(F.col("group_bytes") <= GROUP_SHARE * target, F.col("group_at")).otherwise(F.col("at"))
    placed = materialize(placed.select("doc_id", "size", "text_crc32", "rank",
                                       F.floor(start / F.lit(target)).cast("int").alias("shard")), "placed")
    firsts = placed.groupBy("shard").agg(F.min("rank").alias("first"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))
