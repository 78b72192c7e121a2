"""Helpers shared by the corpus operators: guarded broadcasts and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import row_count_at_most
from ..session import materialize

# Narrow id tables (two fixed-width columns) up to this many rows are broadcast: about 32 MB.
BROADCAST_MAX_IDS = 2_000_000


def small_batches(spark: SparkSession) -> None:
    """From now on hand rows to Python a thousand at a time, so that a worker holds few texts at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def text_or_empty(column: str = "text") -> Column:
    """The text, a null one taken as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def join_ids(docs: DataFrame, ids: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """Join whole documents to a narrow table that is unique on ``key``.

    The table is broadcast after a check of its row count, so that the texts
    need not be shuffled; a larger one is joined by shuffle."""
    small = row_count_at_most(ids, BROADCAST_MAX_IDS)
    return docs.join(F.broadcast(ids) if small else ids, key, how)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every linked node: ``node``, ``component`` (its smallest node).

    Alternates two contractions until nothing changes: every node passes its
    smallest neighbour to its larger neighbours, then to its smaller ones.
    Both are aggregations and joins keyed by node, so a node with very many
    links is combined before the shuffle and never gathered in one task, and
    the rounds grow with the logarithm of the longest chain.  All joins are
    merge joins, so no round broadcasts links through the driver."""
    edges = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(),
                        "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(lowest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.union(lowest.where("m < u").select("u", "m")).distinct()
        parent = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(parent.hint("merge"), "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(smaller.union(parent.select("u", "m")).distinct(), "stars")
        state = edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v")), F.count_distinct("u")).first()
        if state == before or state[0] == 0:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
