"""One entry point per corpus operator: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the tables as ``<name>.parquet``.  Tokenizer files are taken
from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from . import (collocations, kneser_ney, language_id, packing, sharding, simhash, spherical_filters, token_alignment,
               toxicity, tree_bpe, url_trust, warc)

SHARDS = 16
MIN_TOXICITY = 0.7
URL_RULES = [
    url_trust.Rule("org", "/", True), url_trust.Rule("example.org", "/es/", False),
    url_trust.Rule("example.org", "/en/1", False), url_trust.Rule("com", "/fr/", True),
    url_trust.Rule("com", "/de/", False),
]
CRAWL_DATE = "2026-02-24T00:00:00Z"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return spherical_filters.near_vectors(_table(spark, data_dir, "embeddings"), min_cosine=0.93)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's perplexity under a model of the trusted text, and whether it is accepted."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return kneser_ney.fit_filter(docs, labels.where("quality = 1")).judge(docs).select(
        "doc_id", "lang", "perplexity", "fresh_perplexity", "lowest", "highest", "accepted")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the text they decode to, to compare tokenised corpora."""
    return tree_bpe.encode_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the links between hosts."""
    return url_trust.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of near equal bytes."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and return their index, with lengths and digests of the payloads read back."""
    warc.register(spark)
    folder = new_work_dir(spark, "warc")
    warc.page_records(_table(spark, data_dir, "pages"), CRAWL_DATE).write.format("warc").mode("append").save(folder)
    return warc.payload_index(spark.read.format("warc").load(folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most 4 bits."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum of each piece's tokens."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "step_group")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from two thirds of the labels; the rest is held out to measure it."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.with_passages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= MIN_TOXICITY).cast("int").alias("predicted"), "passages")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words keep together best."""
    return collocations.phrases(_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens of two tokenizers line up, with a digest of the groups."""
    aligned = token_alignment.align_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                                              _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    n_groups = F.aggregate("pair_n", F.lit(0).cast("long"), lambda total, n: total + n)
    digests = aligned.select("doc_id", "n_a", "n_b", n_groups.alias("n_groups"), digest.alias("groups_sha256"), "pairs", "pair_n")
    return token_alignment.with_link_counts(digests).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language, learnt from three quarters of the documents; the rest is held out to measure it."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language_id.predict(docs.select("doc_id", "text"), language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
