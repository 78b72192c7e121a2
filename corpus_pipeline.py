"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept, and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicstar.llm import kneser_ney, packing, simhash, toxicity
from clinicstar.llm.common import join_ids
from clinicstar.llm.jobs import MIN_TOXICITY
from clinicstar.session import materialize


def _beside_text(docs: DataFrame, *columns: str) -> DataFrame:
    """The text beside the whole ``row``, so that no column of the documents clashes with an operator's results."""
    return docs.select(F.struct("*").alias("row"), "text", *columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity lies outside the range of trusted text in their language."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return kneser_ney.fit_filter(docs, trusted).judge(_beside_text(docs, "lang")).where("accepted").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic passages."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.with_passages(_beside_text(docs), model).where(F.col("toxicity") < MIN_TOXICITY).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by id and text, so an id that repeats with another
    text is a document of its own; of rows equal in both, one stays."""
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    keyed = docs.select(key.alias("key"), "text")
    groups = materialize(simhash.near_duplicates(keyed, shingle_words=4, max_distance=4, doc_id="key"), "groups")
    rows = groups.groupBy(F.col("doc_id").alias("_key")).agg(
        F.first(F.col("doc_id") != F.col("component_id")).alias("extra"), F.count("*").alias("n"))
    extra, repeated = (rows.where(test).select("_key") for test in ("extra", "not extra and n > 1"))
    kept = join_ids(docs.withColumn("_key", key), extra, "_key", "left_anti")
    once = join_ids(kept, repeated, "_key", "left_anti")
    return once.union(join_ids(kept, repeated, "_key", "left_semi").dropDuplicates(["_key"])).drop("_key")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_classifier", keep_good_text),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
